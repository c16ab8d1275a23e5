"""Measure how much late-arriving records have restated the revenue of closed months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.archive.freezing import get_finance_tables_as_of
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import literal, named_columns, within
from tallyhouse.functions.numbers import NEGLIGIBLE, snap_to_zero, total
from tallyhouse.operators.stacking import sum_by_key, union_by_name
from tallyhouse.plans.snapshots import Snapshots
from tallyhouse.plans.store import Store
from tallyhouse.revenue.close import revenue_fact
from tallyhouse.sources.tables import Tables

_ENTRY_KEY = ("order_id", "revenue_type", "rec_date")


def restated_entries(frozen: DataFrame, live: DataFrame) -> DataFrame:
    """Return entries whose revenue differs between two closes, with both values. A missing entry counts as 0."""
    entries = sum_by_key(_union_closes(frozen, live), _ENTRY_KEY).selectExpr(
        "*", "live_revenue - frozen_revenue AS change"
    )
    return entries.filter(f"abs(change) >= {literal(NEGLIGIBLE)}")


def summarize_restatements(
    frozen: DataFrame, live: DataFrame, restated: DataFrame
) -> DataFrame:
    """Aggregate each close's entry count and revenue, plus restatements up and down, by month and revenue type."""
    facts = union_by_name(
        [_union_closes(frozen, live), restated.select(*_ENTRY_KEY, "change")]
    )
    return facts.groupBy(
        *named_columns(rec_month=month_start("rec_date")), "revenue_type"
    ).agg(
        *named_columns(
            frozen_entries="count(frozen_revenue)",
            live_entries="count(live_revenue)",
            frozen_revenue=snap_to_zero(total("frozen_revenue")),
            live_revenue=snap_to_zero(total("live_revenue")),
            restated_entries="count(change)",
            restated_up=total("change", where="change > 0"),
            restated_down=total("change", where="change < 0"),
        )
    )


def revenue_lookback_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2018, 12, 31),
) -> DataFrame:
    """Run the revenue close on a snapshot and on the live tables, and compare the months through ``as_of``.

    The snapshot is created once and is immutable. Its close and the ``restated_entries`` table are stored under
    ``lookbacks/<as_of>``, separately from the stages of the live close.
    """
    root = Store(spark, output_dir).root
    snapshot_dir = Snapshots(spark, root.path).freeze(
        as_of, get_finance_tables_as_of(Tables(spark, data_dir), as_of)
    )
    lookback_dir = (root / "lookbacks" / str(as_of)).path
    frozen, live = (
        revenue_fact(spark, input_dir, stages_dir).filter(
            within("rec_date", last=as_of)
        )
        for input_dir, stages_dir in (
            (snapshot_dir, lookback_dir),
            (data_dir, root.path),
        )
    )
    restated = Store(spark, lookback_dir).write(
        "restated_entries", restated_entries(frozen, live)
    )
    return summarize_restatements(frozen, live, restated)


def _union_closes(frozen: DataFrame, live: DataFrame) -> DataFrame:
    closes = {"frozen_revenue": frozen, "live_revenue": live}
    return union_by_name(
        fact.selectExpr(*_ENTRY_KEY, f"coalesce(revenue, 0) AS {alias}")
        for alias, fact in closes.items()
    )
