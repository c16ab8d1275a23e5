"""Exactly-once micro-batch processing of incoming files.

Rows can arrive weeks late and must not be dropped, so permanent state is kept in partitioned tables rather than a
state store. Each batch appends to them or rewrites only the affected date partitions. Every table commit records its
batch ID, so when Spark replays a batch after a restart, tables that have already committed it are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.incremental import upsert
from tallyhouse.plans.layouts import Layout
from tallyhouse.plans.store import Store
from tallyhouse.sources.schemas import get_schema

# Maximum input size per micro-batch. Larger backlogs are split across multiple batches.
MAX_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Batch:
    """A micro-batch's rows and batch ID, with idempotent write methods."""

    rows: DataFrame
    number: int
    store: Store

    @property
    def notes(self) -> dict[str, int]:
        """The commit metadata recorded with every write from this batch."""
        return {"batch": self.number}

    def is_pending(self, table: str) -> bool:
        """Return whether this batch still needs to be committed to the table."""
        commit = self.store.latest(table)
        if commit is not None and commit.notes["batch"] > self.number:
            raise RuntimeError(
                f"{table} is ahead of its stream's saved progress; was the progress folder lost?"
            )
        return commit is None or commit.notes["batch"] < self.number

    def append(self, table: str, df: DataFrame, layout: Layout) -> None:
        """Append rows to a table, unless this batch is already committed to it."""
        if self.is_pending(table):
            self.store.compact(table, layout)
            self.store.add(table, df, layout, notes=self.notes)

    def upsert(
        self,
        table: str,
        changes: DataFrame,
        layout: Layout,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert changes into a table's affected partitions, unless this batch is already committed to it."""
        if self.is_pending(table):
            upsert(self.store, table, changes, layout, merge_fn, self.notes)

    def first_arrivals(
        self, log_table: str, df: DataFrame, id_column: str, layout: Layout
    ) -> DataFrame:
        """Append rows whose IDs are not yet in ``log_table`` and return them as stored. ``df`` must be deduplicated.

        Duplicates always share a partition, so only the partitions present in ``df`` are scanned.
        """
        if self.is_pending(log_table) and self.store.latest(log_table) is not None:
            existing_ids = self.store.read(log_table, layout.partitions_of(df)).select(
                id_column
            )
            df = df.join(existing_ids, id_column, "left_anti")
        self.append(log_table, df, layout)
        return self.store.last_added(log_table)


def read_incoming_stream(
    spark: SparkSession, incoming_dir: str, table: str
) -> DataFrame:
    """Stream Parquet files recursively from ``<incoming_dir>/<table>`` using the table's declared schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )
    return reader.schema(get_schema(table)).parquet(f"{incoming_dir}/{table}")


def read_incoming_batch(
    spark: SparkSession, incoming_dir: str, table: str, max_age: timedelta | None = None
) -> DataFrame:
    """Batch-read the source files of :func:`read_incoming_stream`, optionally only those modified within ``max_age``."""
    reader = spark.read.schema(get_schema(table)).options(
        recursiveFileLookup=True, timeZone="UTC"
    )
    if max_age:
        reader = reader.option(
            "modifiedAfter", f"{datetime.now(UTC) - max_age:%Y-%m-%dT%H:%M:%S}"
        )
    return reader.parquet(f"{incoming_dir}/{table}")


def process_micro_batches(
    stream: DataFrame,
    store: Store,
    table: str,
    process_batch: Callable[[Batch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch to update ``table``, checkpointing in the table's directory.

    By default, return once all available data is processed. With a ``trigger_interval`` such as '5 minutes',
    run indefinitely.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(Batch(batch_df, batch_id, store))
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer.start(
        outputMode=output_mode,
        checkpointLocation=(store.root / table / "progress").path,
    ).awaitTermination()
    if store.latest(table) is None:
        process_batch(
            Batch(store.spark.read.schema(stream.schema).parquet(), -1, store)
        )
