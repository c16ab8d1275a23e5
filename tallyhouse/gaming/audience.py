"""Exact and approximate distinct counts of active players.

Daily distinct counts are not additive. Longer periods use one HyperLogLog sketch per site and day, since
sketches are bounded in size and can be merged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import explode_days, period_start
from tallyhouse.functions.expressions import (
    inline_structs,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.numbers import total
from tallyhouse.gaming.accounts import site_launches
from tallyhouse.gaming.activity import (
    distinct_entries,
    deduplicate_wagers,
    with_local_report_date,
)
from tallyhouse.operators.stacking import fill_nulls_with_zero, union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_tables

# A sketch of 2**14 registers takes about 8 KB and has a standard error below one percent.
SKETCH_BITS = 14
PERIODS = ("week", "month", "quarter", "year")

_SITE_DAY_KEY = ["site", "report_date"]

# Each metric counts the players whose daily aggregate is positive.
_ACTIVITY = {
    "depositors": total("amount", where="kind = 'DEPOSIT'"),
    "login_players": "count_if(kind = 'LOGIN')",
    "bettors": total("stake"),
    "sports_bettors": total("stake", where="product_line = 'SBOOK'"),
    "casino_bettors": total("stake", where="product_line != 'SBOOK'"),
    "real_money_bettors": f"{total('stake')} - {total('bonus_stake')}",
}


def count_active_players(
    players: DataFrame, wagers: DataFrame, events: DataFrame, comparison_date: date
) -> DataFrame:
    """Compute exact active player counts for each activity type, per site and local date."""
    facts = union_by_name(
        [
            deduplicate_wagers(wagers).select(
                "player_id", "moment", "product_line", "stake", "bonus_stake"
            ),
            distinct_entries(events, ["DEPOSIT", "LOGIN"]).select(
                "player_id", "moment", "kind", "amount"
            ),
        ]
    )
    player_totals = (
        with_local_report_date(facts, players)
        .groupBy(*_SITE_DAY_KEY, "player_id")
        .agg(*named_columns(**_ACTIVITY))
    )
    daily_counts = player_totals.groupBy(*_SITE_DAY_KEY).agg(
        *named_columns(**{name: f"count_if({name} > 0)" for name in _ACTIVITY})
    )
    return daily_counts.join(site_launches(players), "site").selectExpr(
        *_SITE_DAY_KEY,
        "concat(site, '|', string(report_date)) AS row_key",
        *_ACTIVITY,
        "datediff(report_date, launch_date) + 1 AS days_live",
        f"report_date = {literal(comparison_date)} AS is_comparison_date",
    )


def build_daily_sketches(players: DataFrame, activity: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of non-internal players per site and local date.

    ``activity`` must have ``player_id`` and ``moment`` columns. Duplicates do not affect a sketch, so deduplicating
    by row ID is unnecessary. Reducing to distinct player-days first keeps most of the work in plain hash aggregation.
    """
    player_days = (
        with_local_report_date(activity, players)
        .select(*_SITE_DAY_KEY, "player_id")
        .distinct()
    )
    return player_days.groupBy(*_SITE_DAY_KEY).agg(
        *named_columns(sketch=f"hll_sketch_agg(player_id, {SKETCH_BITS})")
    )


def estimate_period_counts(sketches: DataFrame, output_column: str) -> DataFrame:
    """Estimate distinct players for each grain in :data:`PERIODS`, per site and across all sites (null ``site``)."""
    grains = inline_structs(
        struct_of(grain=literal(p), period_start=period_start("report_date", p))
        for p in PERIODS
    )
    site_sketches = (
        sketches.selectExpr("site", "sketch", grains)
        .groupBy("grain", "period_start", "site")
        .agg(*named_columns(sketch="hll_union_agg(sketch)"))
    )
    rollup_sketches = site_sketches.selectExpr(
        "grain", "period_start", "explode(array(site, NULL)) AS site", "sketch"
    )
    return rollup_sketches.groupBy("grain", "period_start", "site").agg(
        *named_columns(**{output_column: _hll_estimate()})
    )


def estimate_trailing_counts(
    sketches: DataFrame, window_sizes: Sequence[int], today: date
) -> DataFrame:
    """Estimate distinct players in trailing windows for each date from a site's first activity through ``today``."""
    last_window_end = (
        f"least(date_add(report_date, {max(window_sizes) - 1}), {literal(today)})"
    )
    exploded_sketches = sketches.selectExpr(
        "site",
        "sketch",
        "report_date AS active_on",
        f"{explode_days('report_date', last_window_end)} AS report_date",
    )
    estimates = {
        f"active_{days}": _hll_estimate(f"datediff(report_date, active_on) < {days}")
        for days in window_sizes
    }
    date_spine = (
        sketches.groupBy("site")
        .agg(*named_columns(first_day="min(report_date)"))
        .selectExpr(
            "site", f"{explode_days('first_day', literal(today))} AS report_date"
        )
    )
    return fill_nulls_with_zero(
        union_by_name([exploded_sketches, date_spine])
        .groupBy(*_SITE_DAY_KEY)
        .agg(*named_columns(**estimates)),
        estimates,
    )


def daily_active_players(
    spark: SparkSession, data_dir: str, comparison_date: date = date(2019, 2, 3)
) -> DataFrame:
    """Count daily depositors, logged-in players and bettors per site, with days live and a comparison date flag."""
    return count_active_players(
        *read_tables(spark, data_dir, "players", "wagers", "player_events"),
        comparison_date,
    )


def approx_unique_bettors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct bettors per week, month, quarter and year from one stored sketch per site and day."""
    players, wagers = read_tables(spark, data_dir, "players", "wagers")
    bets = wagers.filter("stake > 0").selectExpr("player_id", "played_at AS moment")
    sketches = Store(spark, output_dir).write(
        "daily_bettor_sketches", build_daily_sketches(players, bets)
    )
    return estimate_period_counts(sketches, "bettors")


def approx_rolling_active_players(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spans: Sequence[int] = (7, 30),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Estimate rolling counts of players who wagered or logged in, per site and day (default: 7 and 30 days)."""
    players, wagers, events = read_tables(
        spark, data_dir, "players", "wagers", "player_events"
    )
    activity = union_by_name(
        [
            wagers.selectExpr("player_id", "played_at AS moment"),
            events.filter("kind = 'LOGIN'").selectExpr(
                "player_id", "occurred_at AS moment"
            ),
        ]
    )
    sketches = Store(spark, output_dir).write(
        "daily_active_sketches", build_daily_sketches(players, activity)
    )
    return estimate_trailing_counts(sketches, spans, today)


def _hll_estimate(where: str = "true") -> str:
    return f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {where}))"
