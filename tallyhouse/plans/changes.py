"""Detect changes in a source since it was last loaded into a stored table.

Append-only sources are tracked with a high watermark on arrival time. Sources updated in place are compared with a
stored snapshot. The table commits the watermark or snapshot version atomically with its own rows, so retrying an
interrupted run detects the same changes.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.store import Notes, Store


@dataclass(frozen=True)
class IncrementalBatch:
    """A source's new ``rows`` and the watermark (``mark``) for the next run.

    ``rows`` is ``None`` if the new rows cannot be identified and a full load is required.
    """

    mark: Notes
    rows: DataFrame | None


def get_incremental_batch(
    source: DataFrame, arrival_col: str, prev_watermark: Notes | None, until: datetime
) -> IncrementalBatch:
    """Return the batch of rows whose ``arrival_col`` is later than the previous run's watermark.

    A watermark also records the row count at or before it. If that count changes, rows were deleted or arrived late,
    and the watermark is invalid. It never advances past ``until``, so future-dated rows cannot cause skipped rows.
    """
    prev_timestamp = prev_watermark and prev_watermark["through"]
    is_processed = (
        f"{arrival_col} <= {literal(datetime.fromisoformat(prev_timestamp))}"
        if prev_timestamp
        else "false"
    )
    is_within_cutoff = f"{arrival_col} <= {literal(until)}"
    watermark = (
        source.agg(
            *named_columns(
                through=f"string(max(if({is_within_cutoff}, {arrival_col}, NULL)))",
                rows_behind=f"count_if({is_within_cutoff})",
                all_rows="count(*)",
                known_rows=f"count_if({is_processed})",
            )
        )
        .first()
        .asDict()
    )
    counts_match = watermark.pop("known_rows") == (
        prev_watermark and prev_watermark["rows_behind"]
    )
    return IncrementalBatch(
        watermark,
        (
            source.filter(f"NOT ({is_processed}) OR {arrival_col} IS NULL")
            if counts_match
            else None
        ),
    )


def fingerprint(df: DataFrame) -> str | None:
    """Compute an order-independent checksum by summing row hashes, without shuffling the rows."""
    # Spark's hash skips nulls, so without the null flags a value could move to the next column undetected.
    fields = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
    return df.selectExpr(
        f"string(sum(cast(xxhash64({fields}) AS decimal(28))))"
    ).first()[0]


def write_if_changed(store: Store, name: str, df: DataFrame) -> int:
    """Write ``df`` unless the latest version has the same fingerprint, and return the current version number."""
    metadata = {"fingerprint": fingerprint(df)}
    latest_version = store.latest(name)
    if latest_version is None or latest_version.notes != metadata:
        store.write(name, df, notes=metadata)
    return store.latest(name).number


def symmetric_difference(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return rows found on only one side: deletes, inserts, and both versions of updates. Comparison is null-safe."""
    combined_df = union_by_name(
        df.selectExpr("*", f"{side} AS _side")
        for side, df in enumerate((before_df, after_df))
    )
    compared_df = combined_df.groupBy(*before_df.columns).agg(
        *named_columns(_is_alone="min(_side) = max(_side)")
    )
    return compared_df.filter("_is_alone").drop("_is_alone")
