"""Annual recurring revenue (ARR) from device subscriptions and its movements between snapshot dates.

Subscriptions are matched to snapshot dates with an interval join, which avoids generating a row for every day.
Revenue is then aggregated per user and date, so a plan change counts as expansion or contraction, and each user's
window partition is bounded by the number of snapshot dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import period_start
from tallyhouse.functions.expressions import (
    inline_structs,
    decode,
    first_matching_label,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.numbers import money_total, ratio
from tallyhouse.metrics.filters import equal_to
from tallyhouse.operators.calendars import calendar
from tallyhouse.operators.grouping import GROUPING_SET_MASK, group_by_sets
from tallyhouse.operators.intervals import join_dates_in_periods
from tallyhouse.operators.joins import lookup
from tallyhouse.sales.funnel import build_snapshot_filter
from tallyhouse.sales.subscriptions import get_valid_subscriptions
from tallyhouse.sources.tables import read_table

# Billing cycles per year for plans that are not billed monthly.
BILLS_PER_YEAR = {"annual": 1}

# Rules that classify a user's ARR movement between two snapshots. The first matching rule applies.
MOVEMENTS = {
    "new": "opening = 0 AND (first_day <= period_start) IS NOT TRUE",
    "reactivated": "opening = 0",
    "churned": "closing = 0",
    "expanded": "closing > opening",
    "contracted": "closing < opening",
}


def get_paying_periods(subscriptions: DataFrame) -> DataFrame:
    """Return each paid subscription's active date range, based on end-of-day status, and annualized ``revenue``.

    Canceled subscriptions with no end date are excluded because their paid duration is unknown.
    """
    paid_subscriptions = get_valid_subscriptions(subscriptions).filter(
        "is_paid AND price_cents > 0"
    )
    return paid_subscriptions.filter("is_live OR ended_on > created_on").select(
        "user_id",
        *named_columns(
            start_date="created_on",
            end_date="date_sub(ended_on, 1)",
            revenue=f"price_cents * 0.01 * {decode('plan_code', BILLS_PER_YEAR, otherwise=12)}",
        ),
    )


def compute_user_movements(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute ``opening`` and ``closing`` ARR per user and snapshot (``period_end``), where either is positive.

    ``first_day`` is the user's earliest start date across all paying periods, including those between snapshots.
    A user who paid on or before a period's opening snapshot is therefore never classified as new in that period,
    regardless of the requested dates.
    """
    snapshot_periods = (
        snapshots.select("period_end")
        .distinct()
        .select(
            "period_end",
            *named_columns(
                period_start="lag(period_end) OVER (ORDER BY period_end)",
                next_end="lead(period_end) OVER (ORDER BY period_end)",
            ),
        )
    )
    user_revenue = (
        join_dates_in_periods(periods, snapshots, [], "period_end", keep_missed=True)
        .groupBy("user_id", "period_end")
        .agg(*named_columns(revenue=money_total("revenue"), since="min(start_date)"))
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY period_end)"
    user_snapshots = lookup(user_revenue, snapshot_periods, ["period_end"]).select(
        "*",
        *named_columns(
            first_day="min(since) OVER (PARTITION BY user_id)",
            before=f"if(lag(period_end) {user_window} = period_start, lag(revenue) {user_window}, 0)",
            stays=f"lead(period_end) {user_window} = next_end",
        ),
    )
    movements = user_snapshots.selectExpr(
        "user_id",
        "first_day",
        inline_structs(
            [
                struct_of(
                    period_start="period_start",
                    period_end="period_end",
                    opening="before",
                    closing="revenue",
                ),
                struct_of(
                    period_start="period_end",
                    period_end="if(stays, NULL, next_end)",
                    opening="revenue",
                    closing="0",
                ),
            ]
        ),
    )
    return movements.filter("period_end IS NOT NULL").select(
        "*", *named_columns(movement=first_matching_label(MOVEMENTS, "unchanged"))
    )


def build_revenue_bridge(movements: DataFrame) -> DataFrame:
    """Aggregate opening ARR, each movement and closing ARR by period and ``cohort`` (the user's first paid quarter).

    Rows with a null cohort are period totals. The retention rates are the share of opening ARR retained from
    existing users: ``net_retention`` includes expansion and ``gross_retention`` excludes it.
    """
    cohorts = movements.select(
        "*", *named_columns(cohort=period_start("first_day", "quarter"))
    )
    totals = group_by_sets(
        cohorts,
        [["period_end"], ["period_end", "cohort"]],
        opening_users="count_if(opening > 0)",
        closing_users="count_if(closing > 0)",
        opening_revenue=money_total("opening"),
        **{
            name: money_total("closing - opening", where=f"movement = {literal(name)}")
            for name in MOVEMENTS
        },
        closing_revenue=money_total("closing"),
    )
    retained_revenue = "opening_revenue + churned + contracted"
    return totals.drop(GROUPING_SET_MASK).select(
        "*",
        *named_columns(
            gross_retention=ratio(retained_revenue, "opening_revenue"),
            net_retention=ratio(f"{retained_revenue} + expanded", "opening_revenue"),
        ),
    )


def recurring_revenue_bridge(
    spark: SparkSession,
    data_dir: str,
    snapshot_dates: Sequence[date] = (),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Break down the monthly change in ARR into new business, reactivation, churn, expansion and contraction.

    Snapshots default to today and every earlier month end. If ``snapshot_dates`` is given, the earliest date is only
    used as the baseline. Periods with no paying users at either snapshot are omitted.
    """
    periods = get_paying_periods(read_table(spark, data_dir, "subscriptions"))
    if snapshot_dates:
        min_date = min(snapshot_dates)
        max_date = max(snapshot_dates)
        is_snapshot = equal_to(*snapshot_dates)
    else:
        min_date = periods.selectExpr("min(start_date)").first()[0]
        max_date = today
        is_snapshot = build_snapshot_filter(today)
    movements = compute_user_movements(
        periods,
        calendar(spark, min_date, max_date, "period_end").filter(
            is_snapshot("period_end")
        ),
    )
    return build_revenue_bridge(
        movements.filter("period_start IS NOT NULL") if snapshot_dates else movements
    )
