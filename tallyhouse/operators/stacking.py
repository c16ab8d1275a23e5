"""Union DataFrames by column name, and combine sparse facts without joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.numbers import money_total, total


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, adding a column with the name of each row's source DataFrame."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS {label_col}", "*")
        for name, df in dfs.items()
    )


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, returning 0 where all values are null.

    On a union of fact tables, this replaces a chain of outer joins with one shuffle. Including a key-only
    DataFrame in the union makes the result a dense grid.
    """
    totals = {
        field.name: (
            money_total(field.name)
            if isinstance(field.dataType, DecimalType)
            else total(field.name)
        )
        for field in df.schema
        if field.name not in keys
    }
    return df.groupBy(*keys).agg(*named_columns(**totals))


def outer_join_as_structs(
    dfs: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join inputs that are unique on ``keys``, returning one struct column per input (null if unmatched).

    Any number of inputs takes one shuffle. A null struct takes no space, so wide, sparse rows stay cheap to shuffle.
    No task has duplicate keys before the shuffle, so repartitioning first avoids a needless map-side sort.
    """
    struct_dfs = (
        df.selectExpr(
            *keys,
            f"struct({', '.join(c for c in df.columns if c not in keys)}) AS {name}",
        )
        for name, df in dfs.items()
    )
    return (
        union_by_name(struct_dfs)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(*named_columns(**{name: f"any_value({name}, true)" for name in dfs}))
    )


def fill_nulls_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given numeric columns, e.g. for unmatched rows after a lookup."""
    columns_to_fill = set(columns)
    return df.selectExpr(
        *(f"coalesce({c}, 0) AS {c}" if c in columns_to_fill else c for c in df.columns)
    )
