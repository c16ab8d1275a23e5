"""Maintain the latest value of every opportunity field from the change stream.

Changed keys are spread across the whole state table, so merging every batch would require a full rewrite. Upserts
use merge-on-read instead: each batch appends its latest rows, and readers select the latest row per key. Once the
appended rows outnumber the rows from the last merge, the table is merged again. This keeps the amortized number
of writes per change constant.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import one_of
from tallyhouse.operators.ranking import last_per_key
from tallyhouse.plans.layouts import by_bucket
from tallyhouse.plans.store import Store
from tallyhouse.sales.opportunities import TRACKED_FIELDS
from tallyhouse.streaming.batches import (
    Batch,
    read_incoming_stream,
    process_micro_batches,
)

OPPORTUNITY_STATE = "opportunity_state"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per opportunity and field, by event time rather than arrival time."""
    return last_per_key(
        changes, ["opportunity_id", "field_name"], ["changed_at", "change_id"]
    )


def apply_changes(batch: Batch, buckets: int) -> None:
    """Upsert a batch of changes into the state table."""
    if not batch.is_pending(OPPORTUNITY_STATE):
        return
    store = batch.store
    layout = by_bucket("opportunity_id", buckets)
    valid_df = batch.rows.filter(
        f"NOT is_deleted AND new_value IS NOT NULL AND {one_of('field_name', TRACKED_FIELDS)}"
    )
    changes = valid_df.selectExpr(
        "opportunity_id",
        "field_name",
        "new_value AS current_value",
        "change_id",
        "changed_at",
    )
    latest_df = get_latest_changes(changes)

    previous_commit = store.latest(OPPORTUNITY_STATE)
    row_counts = previous_commit.notes if previous_commit else {}
    merged_count = row_counts.get("merged_rows", 0)
    added_count = row_counts.get("added_rows", 0) + latest_df.count()
    replaced_partitions = set()
    if added_count > merged_count:
        latest_df = (
            get_latest_changes(latest_df.unionByName(store.read(OPPORTUNITY_STATE)))
            if previous_commit
            else latest_df
        )
        merged_count = latest_df.count()
        added_count = 0
        replaced_partitions = store.partitions(OPPORTUNITY_STATE)
    else:
        store.compact(OPPORTUNITY_STATE, layout)
    store.add(
        OPPORTUNITY_STATE,
        latest_df,
        layout,
        replaced_partitions,
        batch.notes | {"merged_rows": merged_count, "added_rows": added_count},
    )


def follow_opportunity_state(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str | None = None,
    buckets: int = 16,
    every: str | None = None,
) -> DataFrame:
    """Maintain each opportunity's current field values from ``<incoming_dir>/opportunity_changes``.

    The state is bucketed by opportunity ID, and the first run fixes the number of ``buckets``. Readers must
    deduplicate it with :func:`get_latest_changes`, as this job does for its result.
    """
    store = Store(spark, output_dir)
    changes = read_incoming_stream(spark, incoming_dir, "opportunity_changes")
    process_micro_batches(
        changes,
        store,
        OPPORTUNITY_STATE,
        lambda batch: apply_changes(batch, buckets),
        every,
    )
    return get_latest_changes(store.read(OPPORTUNITY_STATE)).selectExpr(
        "opportunity_id",
        "field_name",
        "current_value",
        "change_id",
        "date(changed_at) AS changed_on",
    )
