"""Wagering and account activity trends by time grain, with drill-down from months to individual wagers."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE, FISCAL_MONTH_OFFSET
from tallyhouse.functions.dates import month_start, in_date_range
from tallyhouse.functions.expressions import (
    inline_structs,
    case,
    decode,
    named_columns,
    struct_of,
)
from tallyhouse.functions.grains import build_time_grains
from tallyhouse.functions.numbers import money, ratio
from tallyhouse.gaming.activity import (
    GGR,
    IS_SETTLED,
    with_local_report_date,
    get_settled_wagers,
)
from tallyhouse.metrics.comparisons import DateRange, pivot_periods, align_ranges
from tallyhouse.metrics.exploring import drill
from tallyhouse.metrics.measures import Measure, distinct_count_of, sum_of
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.parameters import resolve_choice, resolve_choices
from tallyhouse.sources.tables import read_table, read_tables

_REPORT_DATE_GRAINS = build_time_grains("report_date")
ROW_GRAINS = {
    "month": _REPORT_DATE_GRAINS["month_name"],
    "week": _REPORT_DATE_GRAINS["week_of_year"],
    "day_of_month": _REPORT_DATE_GRAINS["day_of_month"],
    "weekday": _REPORT_DATE_GRAINS["day_of_week"],
    "date": _REPORT_DATE_GRAINS["date"],
}
COLUMN_GRAINS = {
    name: _REPORT_DATE_GRAINS[name]
    for name in ("year", "quarter", "month", "week", "date", "day_of_year")
}

REPORTED_GRAINS = (
    "minute15",
    "hour",
    "date",
    "week",
    "month",
    "quarter",
    "year",
    "hour_of_day",
    "day_of_week",
    "day_of_month",
    "day_of_year",
    "week_of_year",
    "month_name",
    "fiscal_quarter",
)

# Sets of detail columns available in a drill-down.
FIELD_SETS = {
    "wager": ("wager_id", "player_id", "game_code", "stake"),
    "outcome": (
        "wager_id",
        "player_id",
        "played_at",
        "game_type",
        "stake",
        "payout",
        "adjustment",
    ),
    "promotion": (
        "wager_id",
        "player_id",
        "reward_type",
        "stake",
        "bonus_stake",
        "boost",
    ),
}

_DISTINCT_PLAYERS = distinct_count_of("player_id")


def pivot_by_period(
    wagers: DataFrame, row_grain: str, column_grain: str, periods: Sequence[str] | None
) -> DataFrame:
    """Aggregate gross revenue and distinct players by site, currency and row grain, pivoted by period.

    If ``periods`` is None, pivot on every period in the data. Their cardinality is bounded by the calendar.
    """
    row_spec = resolve_choice("row grain", row_grain, ROW_GRAINS)
    column_spec = resolve_choice("column grain", column_grain, COLUMN_GRAINS)
    if periods is None:
        periods = [
            label
            for _, label in sorted(
                wagers.selectExpr(column_spec.order, column_spec.label)
                .distinct()
                .collect()
            )
        ]
    row_dimensions = {
        f"{row_grain}_no": row_spec.order,
        f"{row_grain}_name": row_spec.label,
    }
    measures = {"ggr": Measure(money(f"sum({GGR})")), "players": _DISTINCT_PLAYERS}
    return pivot_periods(
        wagers.select("*", *named_columns(**row_dimensions)),
        ["site", "currency", *row_dimensions],
        column_spec.label,
        periods,
        measures,
    )


def compare_promotion_days(
    players: DataFrame, wagers: DataFrame, baseline: DateRange, promotion: DateRange
) -> DataFrame:
    """Compare stakes and distinct players between two date ranges, aligned by day number within each range."""
    ranges = {"pre": baseline, "promo": promotion}
    # Local and UTC dates differ by at most one day, so a padded UTC filter can be pushed down to the wager scan.
    margin = timedelta(days=1)
    scan_filter = " OR ".join(
        in_date_range("played_at", start_date - margin, end_date + margin)
        for start_date, end_date in ranges.values()
    )
    daily_totals = pivot_periods(
        align_ranges(
            get_settled_wagers(players, wagers.filter(scan_filter)),
            "report_date",
            ranges,
        ),
        keys=["site", "currency", "day_no"],
        period="period",
        periods=list(ranges),
        measures={"handle": sum_of("stake"), "players": _DISTINCT_PLAYERS},
        column_name="{period}_{measure}",
    )
    return daily_totals.select(
        "*", *named_columns(handle_ratio=ratio("promo_handle", "pre_handle"))
    )


def count_entries_by_grain(
    events: DataFrame, grains: Sequence[str], fiscal_month_offset: int
) -> DataFrame:
    """Count entries and distinct players per time bucket for each selected grain.

    Daily and coarser grains use rows pre-aggregated by player and day. Buckets use numeric keys during aggregation
    and are labelled afterwards.
    """
    selected_grains = resolve_choices(
        "grain", grains, build_time_grains("moment", fiscal_month_offset)
    )
    if not selected_grains:
        raise ValueError("choose at least one grain")
    grains_by_index = dict(enumerate(selected_grains.values()))
    entries = events.selectExpr(
        "entry_id", "player_id", "occurred_at AS moment"
    ).distinct()
    daily_counts = entries.groupBy("player_id", *named_columns(day="date(moment)")).agg(
        *named_columns(moment="min(moment)", entries="count(*)")
    )
    bucketed_dfs = []
    for df, is_intraday in (
        (entries.selectExpr("*", "1L AS entries"), True),
        (daily_counts, False),
    ):
        buckets = [
            struct_of(grain_no=str(index), bucket_no=f"bigint({grain.order})")
            for index, grain in grains_by_index.items()
            if grain.within_day == is_intraday
        ]
        if buckets:
            bucketed_dfs.append(
                df.selectExpr("player_id", "moment", "entries", inline_structs(buckets))
            )
    totals = (
        union_by_name(bucketed_dfs)
        .groupBy("grain_no", "bucket_no")
        .agg(
            *named_columns(
                moment="min(moment)",
                entries="sum(entries)",
                player_count="count(DISTINCT player_id)",
            )
        )
    )
    bucket_label = case(
        (f"grain_no = {index}", grain.label) for index, grain in grains_by_index.items()
    )
    grain_name = decode("grain_no", dict(enumerate(selected_grains)))
    return totals.select(
        *named_columns(grain=grain_name, bucket=bucket_label), "entries", "player_count"
    )


def period_over_period(
    spark: SparkSession,
    data_dir: str,
    row_grain: str = "weekday",
    column_grain: str = "year",
    periods: Sequence[str] | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Compare periods in a pivot table, with one time grain for the rows and another for the columns.

    ``periods`` lists the pivot values, e.g. '2018-Q4'. It defaults to the last three years, or all periods for other grains.
    """
    if periods is None and column_grain == "year":
        periods = [str(today.year - years_ago) for years_ago in (2, 1, 0)]
    settled_wagers = get_settled_wagers(
        *read_tables(spark, data_dir, "players", "wagers")
    )
    return pivot_by_period(settled_wagers, row_grain, column_grain, periods)


def promotion_period_comparison(
    spark: SparkSession,
    data_dir: str,
    before: DateRange = (date(2019, 2, 1), date(2019, 2, 28)),
    promotion: DateRange = (date(2019, 3, 1), date(2019, 3, 31)),
) -> DataFrame:
    """Compare each day of a promotion with the corresponding day of an earlier baseline period."""
    return compare_promotion_days(
        *read_tables(spark, data_dir, "players", "wagers"), before, promotion
    )


def time_grains(
    spark: SparkSession,
    data_dir: str,
    grains: Sequence[str] = REPORTED_GRAINS,
    fiscal_month_offset: int = FISCAL_MONTH_OFFSET,
) -> DataFrame:
    """Count account entries and distinct players at the given time grains, from 15 minutes to fiscal years, in UTC."""
    return count_entries_by_grain(
        read_table(spark, data_dir, "player_events"), grains, fiscal_month_offset
    )


def drill_to_rows(
    spark: SparkSession,
    data_dir: str,
    field_set: str = "wager",
    rows_per_cell: int = 100,
) -> DataFrame:
    """Return the top wagers by stake for each site and month, along with the group's total stake."""
    fields = resolve_choice("field set", field_set, FIELD_SETS)
    players, wagers = read_tables(spark, data_dir, "players", "wagers")
    settled_wagers = with_local_report_date(
        wagers.filter(IS_SETTLED).selectExpr("*", "played_at AS moment"), players
    )
    settled_wagers = settled_wagers.select(
        "*", *named_columns(report_month=month_start("report_date"))
    )
    group_keys = ["site", "report_month"]
    top_wagers = drill(settled_wagers, group_keys, "wager_id", "stake", rows_per_cell)
    return top_wagers.select(
        *group_keys, "row_no", *fields, *named_columns(cell_stake=money("cell_total"))
    )
