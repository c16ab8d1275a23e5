"""Compare Spark results with DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_NAMES = {"integer": "int", "varchar": "string", "varchar[]": "array<string>"}


def query_tables(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    table: pa.Table = df.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (
                (value is not None, value)
                if not isinstance(value, float)
                else (False, None)
            )
            for value in row
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query, and return the row count."""
    expected = query_tables(data_dir, sql)
    expected_types = [
        _SPARK_NAMES.get(str(data_type).lower(), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    rows = collect_sorted_rows(df)
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> list[int]:
    """Run the query and return ``metric`` for every plan node whose name starts with ``node_prefix``."""
    df.collect()
    values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        plan = stack.pop()
        name, children = plan.nodeName(), plan.children()
        if name.startswith(node_prefix):
            values.append(plan.metrics().apply(metric).value())
        if name == "AdaptiveSparkPlan":
            stack.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(plan.plan())
        stack += map(children.apply, range(children.size()))
    return values


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
