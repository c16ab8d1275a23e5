"""Incremental refresh and TTL caching for gaming tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import in_date_range
from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.numbers import money_total
from tallyhouse.plans.expiry import Clock, CacheResult, get_or_build, utc_now
from tallyhouse.plans.incremental import refresh_recent_partitions
from tallyhouse.plans.layouts import by_day
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table

WAGER_DAYS_TABLE = "player_wager_days"


def update_wager_days(store: Store, wagers: DataFrame, lookback_days: int = 1) -> None:
    """Incrementally update the stored wager totals per player and UTC day. ``written_by`` holds the run number."""
    previous_version = store.latest(WAGER_DAYS_TABLE)
    run_no = previous_version.number + 1 if previous_version else 1

    def build_daily_totals(start_date: date | None) -> DataFrame:
        recent_wagers = wagers.filter(in_date_range("played_at", start_date))
        grouped = recent_wagers.dropDuplicates(["wager_id"]).groupBy(
            "player_id", *named_columns(report_date="date(played_at)")
        )
        return grouped.agg(
            *named_columns(
                wager_count="count(*)",
                bet_amount=money_total("stake"),
                written_by=str(run_no),
            )
        )

    refresh_recent_partitions(
        store,
        WAGER_DAYS_TABLE,
        build_daily_totals,
        by_day("report_date", "player_id"),
        lookback_days,
    )


def serve_entry_counts(
    store: Store, events: DataFrame, time_to_live: timedelta, clock: Clock = utc_now
) -> CacheResult:
    """Return cached entry counts by kind, rebuilding them once ``time_to_live`` has expired."""

    def build_entry_counts(now: datetime) -> DataFrame:
        loaded_events = events.filter(f"loaded_at <= {literal(now)}")
        return loaded_events.groupBy("kind").agg(
            *named_columns(entries="count(DISTINCT entry_id)")
        )

    return get_or_build(store, "entry_counts", build_entry_counts, time_to_live, clock)


def refresh_wager_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_to_redo: int = 1,
) -> DataFrame:
    """Refresh the daily wager table by overwriting only its most recent partitions.

    Late-arriving wagers for earlier days are not picked up; increase ``days_to_redo`` to include them.
    """
    store = Store(spark, output_dir)
    update_wager_days(store, read_table(spark, data_dir, "wagers"), days_to_redo)
    return store.read(WAGER_DAYS_TABLE)
