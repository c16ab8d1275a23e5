"""Prune month partitions based on a query's dates.

A date-partitioned table can be read with an extra column holding each row's partition value. Predicates on that
column are evaluated before any file is opened. Tables without it pass through these functions unpruned.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import all_of
from tallyhouse.plans.layouts import month_partition_column
from tallyhouse.plans.stages import Stage, build_stages
from tallyhouse.plans.store import Store


def open_prunable_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stages: Iterable[Stage],
    *targets: str,
) -> dict[str, DataFrame]:
    """Refresh the target stages and read them with their month partition columns, so model queries can prune them."""
    store = Store(spark, output_dir)
    build_stages(spark, data_dir, store.root.path, stages, *targets)
    return {name: store.read(name, with_months=True) for name in targets}


def filter_with_pruning(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Filter by all predicates, pruning months in which no day satisfies the date-only predicates.

    These can be any SQL over the date column, such as a range, a fiscal quarter or a week number.
    """
    for date_col in _partitioned_date_columns(df):
        if date_predicates := [
            sql
            for sql in predicates
            if set(re.findall(r"\w+", sql.lower())) & _lowercase_column_names(df)
            == {date_col.lower()}
        ]:
            month_col = month_partition_column(date_col)
            any_day_matches = f"exists(sequence({month_col}, last_day({month_col})), {date_col} -> {all_of(date_predicates)})"
            df = df.filter(f"{month_col} IS NULL OR {any_day_matches}")
    return df.filter(all_of(predicates))


def prune_months_for_join(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Before an inner join on a date column, prune the month partitions that have no dates in ``other_df``.

    The months are computed at runtime by a scalar subquery that runs before the scan. Unlike Spark's dynamic
    partition pruning, this does not depend on ``other_df`` being broadcast, or on the form of its filter.
    """
    for date_col in _partitioned_date_columns(df):
        if date_col in other_df.columns:
            months = other_df.selectExpr(
                f"collect_set({month_start(date_col)})"
            ).scalar()
            df = df.filter(
                array_contains(months, col(month_partition_column(date_col)))
            )
    return df


def _partitioned_date_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if month_partition_column(name) in df.columns]


def _lowercase_column_names(df: DataFrame) -> set[str]:
    return set(map(str.lower, df.columns))
