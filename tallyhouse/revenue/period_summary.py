"""Closed revenue, booked revenue and bank deposits joined to a shared calendar dimension."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.reconciliation import build_reconciliation_stages
from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.grains import build_date_grains
from tallyhouse.functions.numbers import money_total, snap_to_zero
from tallyhouse.metrics.filters import Filter, between, equal_to
from tallyhouse.metrics.measures import Measure, count_of, distinct_count_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.views import Cardinality, Join, View
from tallyhouse.operators.calendars import calendar
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.layouts import by_date
from tallyhouse.plans.pruning import open_prunable_stages
from tallyhouse.plans.stages import Stage
from tallyhouse.revenue import close
from tallyhouse.revenue.booked import posted_entries
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import read_table, get_reference_sheet

CALENDAR = View(
    "calendar",
    primary_key=("report_date",),
    dimensions={
        **build_date_grains("report_date", "report_"),
        **{name: name for name in ("report_date", "is_business_day", "is_month_end")},
    },
)
CLOSED = View(
    "revenue_fact",
    primary_key=("order_id", "revenue_type", "rec_date"),
    measures={
        "closed_revenue": Measure(snap_to_zero("sum(revenue)"), "usd", empty="0"),
        "closed_orders": distinct_count_of("order_id"),
    },
)
BOOKED_REVENUE = View(
    "booked_entries_by_date",
    primary_key=("order_id", "entry_no"),
    measures={"booked_revenue": Measure(money_total("revenue"), "usd", empty="0")},
)
BANK_DEPOSITS = View(
    "bank_feeds_consolidate",
    primary_key=("line_id",),
    measures={
        "deposits": count_of(),
        "deposit_total": Measure(money_total("deposit_amount"), "usd", empty="0"),
    },
)
FINANCE_DAYS = Model(
    CALENDAR,
    joins=tuple(
        Join("calendar", view, {"report_date": date_col}, Cardinality.ONE_TO_MANY)
        for view, date_col in (
            (CLOSED, "rec_date"),
            (BOOKED_REVENUE, "rec_date"),
            (BANK_DEPOSITS, "deposit_date"),
        )
    ),
)


def build_business_calendar(
    sheets: DataFrame, required_dates: Sequence[date]
) -> DataFrame:
    """Build a daily calendar that spans all business days and ``required_dates``.

    ``is_month_end`` flags the last business day of each month.
    """
    business_days = get_reference_sheet(
        sheets, "business_day", "start_date AS report_date"
    )
    boundary_dates = [
        *required_dates,
        *filter(
            None,
            business_days.selectExpr("min(report_date)", "max(report_date)").first(),
        ),
    ]
    calendar_df = calendar(
        sheets.sparkSession, min(boundary_dates), max(boundary_dates), "report_date"
    )
    last_business_day = f"max(if(is_business_day, report_date, NULL)) OVER (PARTITION BY {month_start('report_date')})"
    flagged = with_match_flag(
        calendar_df, business_days, ["report_date"], "is_business_day"
    )
    return flagged.selectExpr(
        "*", f"report_date <=> {last_business_day} AS is_month_end"
    )


def get_recent_date_ranges(today: date) -> dict[str, tuple[date, date]]:
    """Return date ranges for the last complete quarter and the 30 days ending on ``today``."""
    quarter_end = date(today.year, today.month - (today.month - 1) % 3, 1) - timedelta(
        1
    )
    return {
        "last_quarter": (date(quarter_end.year, quarter_end.month - 2, 1), quarter_end),
        "last_30_days": (today - timedelta(29), today),
    }


def finance_period_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Mapping[str, tuple[date, date]] | None = None,
    calendar_filters: Mapping[str, Mapping[str, Filter]] | None = None,
    dimensions: Sequence[str] = ("report_date",),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Compare closed revenue, booked revenue and deposits, pruning reads to the requested months.

    Each named request is either a date range or a set of filters on the business calendar. The defaults are the last
    quarter, the last 30 days, and the last business day of each month. Reruns with the same ``output_dir`` reuse
    the materialized stages.
    """
    if not ranges and not calendar_filters:
        ranges, calendar_filters = get_recent_date_ranges(today), {
            "month_ends": {"is_month_end": equal_to(True)}
        }
    ranges = ranges or {}
    requests = {
        name: {"report_date": between(*bounds)} for name, bounds in ranges.items()
    } | dict(calendar_filters or {})

    booked_stage = Stage(
        BOOKED_REVENUE.table,
        posted_entries,
        ("lab_orders",),
        layout=by_date("rec_date"),
    )
    stages = (*close.STAGES, *build_reconciliation_stages(), booked_stage)
    tables = open_prunable_stages(
        spark,
        data_dir,
        output_dir,
        stages,
        CLOSED.table,
        BOOKED_REVENUE.table,
        BANK_DEPOSITS.table,
    )
    sheets = read_table(spark, data_dir, "reference_sheets")
    tables[CALENDAR.table] = truncate_lineage(
        build_business_calendar(sheets, [today, *chain(*ranges.values())])
    )
    measures = list(FINANCE_DAYS.measures)
    results = {
        name: FINANCE_DAYS.query(tables, dimensions, measures, filters)
        for name, filters in requests.items()
    }
    return union_with_label(results, "request_name")
