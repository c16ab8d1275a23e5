"""Tests that every job with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.definitions import get_definition_sql, statements
from tallyhouse.jobs import get_all_jobs
from tests.comparing import assert_matches_sql, get_physical_plan

DEFINED_JOBS = [name for name in get_all_jobs() if name in statements()]

# Physical plan nodes that compare every pair of rows or run Python code outside the JVM.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Return completed futures for the selected comparisons, run concurrently since each mostly waits on Spark."""
    original_write_parquet = DataFrameWriter.parquet

    def assert_scalable(df) -> None:
        plan = get_physical_plan(df)
        assert not [node for node in UNSCALABLE_NODES if node in plan]

    def write_with_plan_check(writer, *args, **kwargs) -> None:
        assert_scalable(writer._df)
        original_write_parquet(writer, *args, **kwargs)

    def compare_with_sql(job: str, data_dir: str) -> None:
        result = get_all_jobs()[job](spark, data_dir)
        assert_scalable(result)
        row_count = assert_matches_sql(result, data_dir, get_definition_sql(job))
        assert row_count > 0, "the data gives this job nothing to do"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        return {
            (case["job"], case["data"]): pool.submit(
                compare_with_sql, case["job"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 1 AS a, 2.001::DOUBLE AS b",
        "SELECT 1 AS a, NULL::DOUBLE AS b",
        "SELECT 1::BIGINT AS a, 2::DOUBLE AS b",
        "SELECT 1 AS a, 2::DOUBLE AS b FROM range(2)",
    ],
)
def test_comparison_detects_value_type_or_row_count_mismatch(spark, hostile_dir, sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS a, 2D AS b"), hostile_dir, sql)
