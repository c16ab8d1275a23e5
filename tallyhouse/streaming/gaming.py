"""Streaming aggregations of gaming account entries and wagers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.numbers import money_total
from tallyhouse.gaming.accounts import ENTRY_FIGURES
from tallyhouse.gaming.activity import (
    GGR,
    PLAYER_DAY_KEY,
    distinct_entries,
    with_local_report_date,
    player_local_date,
    get_settled_wagers,
)
from tallyhouse.operators.stacking import sum_by_key
from tallyhouse.plans.layouts import by_day
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.batches import (
    Batch,
    read_incoming_stream,
    process_micro_batches,
)

COUNTERS = "player_day_counters"
DAILY_REVENUE = "daily_revenue"
LATE_WAGERS = "late_wagers"

_COUNTER_COLUMNS = (
    "sessions",
    "session_minutes",
    "deposits",
    "deposit_amount",
    "withdrawal_amount",
)
_SITE_DAY_KEYS = ("site", "currency", "report_date")


def update_player_counters(batch: Batch, players: DataFrame) -> None:
    """Deduplicate a batch of account entries and increment each player's daily counters."""
    entries = with_local_report_date(
        distinct_entries(batch.rows, ["LOGIN", "DEPOSIT", "WITHDRAWAL"]), players
    ).select("entry_id", *PLAYER_DAY_KEY, "kind", "occurred_at", "ended_at", "amount")
    new_entries = batch.first_arrivals(
        "counted_entries", entries, "entry_id", by_day("report_date", "entry_id")
    )
    increments = new_entries.groupBy(*PLAYER_DAY_KEY).agg(
        *named_columns(**{name: ENTRY_FIGURES[name] for name in _COUNTER_COLUMNS})
    )
    batch.upsert(
        COUNTERS,
        increments,
        by_day("report_date", "player_id"),
        lambda df: sum_by_key(df, PLAYER_DAY_KEY),
    )


def update_daily_revenue(batch: Batch, players: DataFrame, days_allowed: int) -> None:
    """Add a batch of wagers to the daily revenue totals, tracking late wagers separately."""
    wagers = get_settled_wagers(players, batch.rows).select(
        "wager_id",
        "player_id",
        *_SITE_DAY_KEYS,
        "loaded_at",
        "stake",
        *named_columns(
            ggr=GGR,
            is_late=f"datediff({player_local_date('loaded_at')}, report_date) > {days_allowed}",
        ),
    )
    layout = by_day("report_date", "wager_id")
    new_wagers = batch.first_arrivals("booked_wagers", wagers, "wager_id", layout)
    batch.append(LATE_WAGERS, new_wagers.filter("is_late").drop("is_late"), layout)
    increments = new_wagers.groupBy(*_SITE_DAY_KEYS).agg(
        *named_columns(
            wager_count="count_if(NOT is_late)",
            bet_amount=money_total("stake", where="NOT is_late"),
            ggr=money_total("ggr", where="NOT is_late"),
            late_count="count_if(is_late)",
            late_amount=money_total("stake", where="is_late"),
        )
    )
    batch.upsert(
        DAILY_REVENUE,
        increments,
        by_day("report_date"),
        lambda df: sum_by_key(df, _SITE_DAY_KEYS),
    )


def follow_player_counters(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream ``<incoming_dir>/player_events`` into login and wallet counters per player and local date.

    Each entry is counted exactly once, even if it is duplicated or arrives late.
    """
    store = Store(spark, output_dir)

    def process_batch(batch: Batch) -> None:
        update_player_counters(batch, read_table(spark, data_dir, "players"))

    process_micro_batches(
        read_incoming_stream(spark, incoming_dir, "player_events"),
        store,
        COUNTERS,
        process_batch,
        every,
    )
    return store.read(COUNTERS)


def follow_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    incoming_dir: str,
    output_dir: str | None = None,
    days_allowed: int = 1,
    every: str | None = None,
) -> DataFrame:
    """Stream ``<incoming_dir>/wagers`` into daily gaming revenue per site.

    Wagers loaded more than ``days_allowed`` local days after their report date are excluded from that day's
    revenue. They are counted separately and written to the ``late_wagers`` table.
    """
    store = Store(spark, output_dir)

    def process_batch(batch: Batch) -> None:
        update_daily_revenue(
            batch, read_table(spark, data_dir, "players"), days_allowed
        )

    process_micro_batches(
        read_incoming_stream(spark, incoming_dir, "wagers"),
        store,
        DAILY_REVENUE,
        process_batch,
        every,
    )
    return store.read(DAILY_REVENUE)
