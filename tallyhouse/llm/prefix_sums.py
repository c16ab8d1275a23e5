"""Global prefix sums over a DataFrame without moving all rows to a single partition."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.steps import prepare_workers, store

Batches = Iterator[pa.RecordBatch]


def with_prefix_sums(sorted_df: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based row index (``rank``) and the exclusive prefix sum of ``size`` (``offset``).

    ``sorted_df`` must be sorted within and across partitions. Partition-local sums are materialized, then shifted
    by the totals of the preceding partitions. Also returns the grand total of ``size``.
    """
    return add_partition_offsets(store(partition_sums(sorted_df)))


def partition_sums(
    sorted_df: DataFrame,
    transform: Callable[[Batches], Batches] = iter,
    schema_ddl: str | None = None,
) -> DataFrame:
    """Compute ranks and offsets within each partition (``part``), the first phase of :func:`with_prefix_sums`.

    ``transform`` optionally preprocesses the batches in the same Python worker. ``schema_ddl`` describes its output.
    """
    prepare_workers(sorted_df.sparkSession)
    schema = StructType.fromDDL(schema_ddl) if schema_ddl else sorted_df.schema
    output_schema = StructType(
        [*schema, *StructType.fromDDL("rank bigint, offset bigint")]
    )
    local_sums = sorted_df.mapInArrow(
        lambda batches: _append_running_sums(transform(batches)), output_schema
    )
    return local_sums.withColumn("part", spark_partition_id())


def add_partition_offsets(local_sums: DataFrame) -> tuple[DataFrame, int]:
    """Convert materialized :func:`partition_sums` to global sums, the second phase of :func:`with_prefix_sums`."""
    spark = local_sums.sparkSession
    data_cols = local_sums.drop("rank", "offset", "part").columns
    totals = (
        local_sums.groupBy("part")
        .agg(*named_columns(n_rows="count(*)", size="sum(size)"))
        .toArrow()
        .sort_by("part")
    )
    ranks = counts_to_offsets(totals["n_rows"].to_numpy())
    offsets = counts_to_offsets(totals["size"].to_numpy())
    partition_starts = pa.table(
        {"part": totals["part"], "first_rank": ranks[:-1], "first_offset": offsets[:-1]}
    )
    global_sums = local_sums.join(
        broadcast(spark.createDataFrame(partition_starts)), "part"
    ).select(
        *data_cols,
        *named_columns(rank="first_rank + rank", offset="first_offset + offset")
    )
    return global_sums, int(offsets[-1])


def _append_running_sums(batches: Batches) -> Batches:
    rank = offset = 0
    for batch in batches:
        ranks = rank + np.arange(len(batch))
        offsets = offset + counts_to_offsets(batch["size"].to_numpy())
        yield batch.append_column("rank", pa.array(ranks)).append_column(
            "offset", pa.array(offsets[:-1])
        )
        rank, offset = rank + len(batch), offsets[-1]
