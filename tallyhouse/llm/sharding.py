"""Split an ordered corpus into contiguous shards of roughly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tallyhouse.functions.expressions import named_columns
from tallyhouse.llm.prefix_sums import with_prefix_sums
from tallyhouse.llm.steps import DOC_ID, broadcast_if_small, read_corpus, store
from tallyhouse.session import get_shuffle_task_count

# Stored size of a document: its text plus an eight-byte header.
DOCUMENT_SIZE = "bigint(coalesce(octet_length(string(text)), 0)) + 8"
_TEXT_CRC32 = "crc32(binary(coalesce(string(text), '')))"


def assign_shards(
    df: DataFrame, size_expr: str, order: Sequence[str], n_shards: int
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, sorted by the ``order`` expressions.

    The cumulative sum of ``size_expr`` is split into ``n_shards`` equal ranges. Each row goes to the range that
    contains its midpoint, so no shard misses its target size by more than the largest row. No step processes a
    whole shard at once, and rows with equal keys are also spread across tasks.

    Nulls sort first. Ties and duplicate rows are adjacent, in unspecified order. A null or negative size counts
    as 0. Rows are never split, so oversized rows, or fewer rows than shards, can leave some shards empty. Empty
    input gives empty output. All columns are preserved, except that ``shard`` and ``slot`` are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = {f"key_{index}": key for index, key in enumerate(order)}
    keyed = df.select(
        struct("*").dropFields("shard", "slot").alias("row"),
        *named_columns(
            size=f"greatest(bigint({size_expr}), 0)",
            origin="spark_partition_id()",
            **sort_keys,
        ),
    )
    ordered = keyed.repartitionByRange(
        get_shuffle_task_count(df.sparkSession), *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    with_offsets, total_size = with_prefix_sums(ordered.select("row", "size"))

    shard_expr = f"cast(2 * offset + size AS decimal(20)) * {n_shards} div {2 * max(total_size, 1)}"
    sharded = with_offsets.selectExpr(
        "row", "rank", f"int(least({shard_expr}, {n_shards - 1})) AS shard"
    )
    shard_starts = store(
        sharded.groupBy("shard").agg(*named_columns(first_rank="min(rank)"))
    )
    return sharded.join(broadcast_if_small(shard_starts), "shard").selectExpr(
        "row.*", "shard", "rank - first_rank AS slot"
    )


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write full documents to a new Parquet directory, partitioned by ``shard`` and with a ``slot`` column."""
    sharded = assign_shards(
        docs, DOCUMENT_SIZE, ["doc_id", _TEXT_CRC32, DOCUMENT_SIZE], n_shards
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign documents, in id order, to shards of roughly equal byte size.

    A document's size is its UTF-8 byte length plus 8. Null text is treated as empty. Duplicate texts are assigned
    by id like any others, since colocating a large group would skew the shards.
    """
    doc_sizes = read_corpus(spark, data_dir).selectExpr(
        DOC_ID, f"{DOCUMENT_SIZE} AS size", f"{_TEXT_CRC32} AS text_crc32"
    )
    return assign_shards(
        doc_sizes, "size", ["doc_id", "text_crc32", "size"], n_shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
