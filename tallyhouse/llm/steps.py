"""Shared helpers for corpus operators: reading, materializing, filtering, replicating and sorting rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from tallyhouse.session import changed_settings, get_shuffle_task_count
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import Tables
from tallyhouse.workers import distribute_library

DOC_ID = "bigint(doc_id) AS doc_id"

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]
TEXT_HASH = "xxhash64(string(text)) AS text_hash"

# Maximum row count for a broadcast. These rows hold only keys and numbers, under 100 bytes per row.
BROADCAST_ROWS = 500_000

# Maximum copies of a single row generated by one task.
COPIES_PER_TASK = 1024

# Shuffle files are no longer needed once a step is materialized. Small row groups limit reader memory.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "parquet.block.size": str(16 << 20),
}

# A task and its Python worker hold several off-heap copies of each batch, which is costly at the 64 MB default.
_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


class CorpusTables(Tables):
    """Reader for corpus tables, which may have arbitrary extra columns, unlike report tables."""

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the library to workers and lower the session's Arrow batch size unless it is already set."""
    distribute_library(spark)
    if spark.conf.get(_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_BATCH_LIMIT)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return CorpusTables(spark, data_dir)[table]


def digest(expression: str) -> str:
    """Return SQL for the SHA-256 digest of ``expression``, truncated to 128 bits."""
    return f"unhex(left(sha2({expression}, 256), 32))"


def store(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage so they survive executor loss, and read them back."""
    with changed_settings(rows.sparkSession, STEP_SETTINGS):
        return truncate_lineage(rows)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count the rows and hint a broadcast join up to ``BROADCAST_ROWS``, or a sort-merge join above that."""
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= BROADCAST_ROWS else "merge"
    )


def keep_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return documents whose ``DOCUMENT_KEY`` is in the materialized table ``listed``, with all columns."""
    return docs.join(*_prepare_document_join(docs, listed), "left_semi")


def drop_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return documents whose ``DOCUMENT_KEY`` is not in the materialized table ``listed``, with all columns."""
    return docs.join(*_prepare_document_join(docs, listed), "left_anti")


def repeat_rows(rows: DataFrame, most: float) -> DataFrame:
    """Replicate each row by its ``copies`` column, adding a zero-based ``copy`` index.

    ``most`` is the approximate maximum of ``copies``. If it is large, chunks of copies are repartitioned first.
    """
    chunks = rows.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_TASK})) AS run"
    )
    if most > COPIES_PER_TASK:
        chunks = chunks.repartition(get_shuffle_task_count(rows.sparkSession))
    copy_expr = (
        f"explode(sequence(run, least(run + {COPIES_PER_TASK}, copies) - 1)) AS copy"
    )
    return chunks.selectExpr("*", copy_expr).drop("copies", "run")


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based index among identical rows. Rows are not shuffled if ``doc_id`` is unique."""
    max_copies = rows.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    if max_copies <= 1:
        return rows.selectExpr("*", "0L AS repeat")
    row_counts = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    return repeat_rows(row_counts, max_copies).withColumnRenamed("copy", "repeat")


def sort_by_hash(rows: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    """Sort globally by a uniformly distributed ``bigint``. Known partition bounds avoid a sampling pass."""
    n_partitions = get_shuffle_task_count(rows.sparkSession)
    partition_id = expr(
        f"int(shiftright((shiftright({key}, 32) + {2**31}) * {n_partitions}, 32))"
    )
    return rows.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        key, *tiebreakers
    )


def _prepare_document_join(
    docs: DataFrame, listed: DataFrame
) -> tuple[DataFrame, Column]:
    keys = broadcast_if_small(
        listed.selectExpr("doc_id AS listed_id", "text_hash AS listed_hash")
    )
    same_id = docs["doc_id"].cast("bigint").eqNullSafe(keys["listed_id"])
    return keys, same_id & (
        xxhash64(docs["text"].cast("string")) == keys["listed_hash"]
    )
