"""Monthly cohort analysis of players, grouped by month of first play."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import explode_months, month_start
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.numbers import converted_total, money_total, snap_to_zero
from tallyhouse.gaming.activity import (
    GGR,
    PLAYER_DAY_KEY,
    exclude_internal_players,
    get_settled_wagers,
)
from tallyhouse.gaming.play import PLAYER_CLASSES, preferences
from tallyhouse.gaming.player_days import lifetimes
from tallyhouse.gaming.reinvestment import DOLLAR_RATES
from tallyhouse.sources.tables import read_tables

_COHORT_KEY = ("cohort_month", *PLAYER_CLASSES)


def compute_monthly_cohort_metrics(
    players: DataFrame, wagers: DataFrame, rates: Mapping[str, float], today: date
) -> DataFrame:
    """Compute player counts and net revenue per cohort and month.

    Inactive players are counted by generating one row per month rather than one per day.
    """
    player_lifetimes = lifetimes(
        exclude_internal_players(players).select("player_id", "currency", "signup_at"),
        today,
    )
    daily_totals = (
        get_settled_wagers(players, wagers)
        .groupBy(*PLAYER_DAY_KEY)
        .agg(
            *named_columns(
                bet_amount=money_total("bet_amount"),
                ngr=money_total(f"{GGR} - bonus_bet_amount"),
            )
        )
    )
    monthly_activity = (
        daily_totals.join(player_lifetimes, "player_id")
        .filter("report_date BETWEEN start_date AND end_date")
        .groupBy("player_id", *named_columns(report_month=month_start("report_date")))
        .agg(*named_columns(has_bet="bool_or(bet_amount > 0)", ngr=money_total("ngr")))
    )
    player_months = player_lifetimes.join(
        preferences(wagers), "player_id", "left"
    ).select(
        "player_id",
        "currency",
        *named_columns(
            cohort_month=month_start("first_date"),
            **PLAYER_CLASSES,
            last_month=month_start("last_date"),
            later_start=month_start("greatest(first_sports_date, first_casino_date)"),
            report_month=explode_months("start_date", "end_date"),
        ),
    )
    cohort_metrics = (
        player_months.join(monthly_activity, ["player_id", "report_month"], "left")
        .groupBy(*_COHORT_KEY, "report_month")
        .agg(
            *named_columns(
                player_count="count(*)",
                bettors="count_if(has_bet)",
                last_played="count_if(last_month = report_month)",
                crossed_over="count_if(user_type = 'Cross-Over' AND later_start = report_month)",
                ngr=snap_to_zero(converted_total("ngr", "currency", rates)),
            )
        )
    )
    running_total = (
        f"sum(ngr) OVER (PARTITION BY {', '.join(_COHORT_KEY)} ORDER BY report_month)"
    )
    return cohort_metrics.select(
        "*", *named_columns(cumulative_ngr=snap_to_zero(running_total))
    )


def player_cohort_report(
    spark: SparkSession,
    data_dir: str,
    rates: Mapping[str, float] = DOLLAR_RATES,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Report monthly retention, crossovers and revenue in dollars by first-play month and player segment.

    Players who never played are grouped under a null cohort month.
    """
    return compute_monthly_cohort_metrics(
        *read_tables(spark, data_dir, "players", "wagers"), rates, today
    )
