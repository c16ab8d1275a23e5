"""Partitioning and file sort order for stored tables."""

from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType

from tallyhouse.functions.dates import month_start
from tallyhouse.session import get_shuffle_task_count

# Spark and Parquet store decimals up to this precision as longs, and wider ones as byte arrays.
SHORT_DIGITS = 18


@dataclass(frozen=True)
class Layout:
    """A layout partitioned by the ``partition`` column, which is derived from ``expression``.

    Files are sorted by ``cluster``, so min/max statistics let a filter on those columns skip most of a
    partition. A large partition is always written by many tasks.

    With ``short_decimals``, decimals are written with precision :data:`SHORT_DIGITS`, which is much faster to sort and
    write. The table schema keeps the wider types for reads. The caller must ensure that all values fit.
    """

    partition: str
    expression: str
    cluster: tuple[str, ...]
    shuffle: Literal["rebalance", "range", "none"] = "rebalance"
    short_decimals: bool = field(default=False, repr=False)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, then distribute and sort the rows for writing."""
        df = df.withColumn(self.partition, expr(self.expression))
        if self.short_decimals:
            df = df.withColumns(
                {
                    column.name: col(column.name).cast(
                        DecimalType(SHORT_DIGITS, column.dataType.scale)
                    )
                    for column in df.schema
                    if isinstance(column.dataType, DecimalType)
                    and column.dataType.precision > SHORT_DIGITS
                }
            )
        if self.shuffle == "range":
            df = df.repartitionByRange(
                get_shuffle_task_count(df.sparkSession), self.partition, *self.cluster
            )
        elif self.shuffle == "rebalance":
            df = df.hint("rebalance", self.partition, *self.cluster[:1])
        return df.sortWithinPartitions(self.partition, *self.cluster)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. The result is bounded by the table's partition count."""
        return {
            value
            for (value,) in df.selectExpr(f"string({self.expression})")
            .distinct()
            .collect()
        }


def by_date(column: str, *cluster_cols: str, is_clustered: bool = False) -> Layout:
    """Partition by month and cluster by date, for tables that are written in full.

    A filter on one date reads only its month's partition. ``Store.read_days`` prunes for a date range, and a model
    for any dates. If each task already holds only a few months (``is_clustered``), rows are sorted without a shuffle.
    """
    return Layout(
        f"{column}_month",
        month_start(column),
        (column, *cluster_cols),
        "none" if is_clustered else "rebalance",
    )


def month_partition_column(column: str) -> str:
    """Return the name of the partition column that a :func:`by_date` table exposes when read ``with_months``."""
    return f"_month_of_{column}"


def by_day(column: str, *cluster_cols: str, is_clustered: bool = False) -> Layout:
    """Partition by day, for tables that are overwritten by day. ``cluster_cols`` split a large day across tasks."""
    return Layout(column, column, cluster_cols, "none" if is_clustered else "range")


def by_bucket(key: str, num_buckets: int) -> Layout:
    """Hash-partition into a fixed number of buckets, for tables that are upserted by key."""
    return Layout(f"{key}_bucket", f"int(pmod(xxhash64({key}), {num_buckets}))", ())


def by_label(column: str) -> Layout:
    """Partition by a column with so few distinct values per write that every task can write to every partition."""
    return Layout(column, column, (), shuffle="none")
