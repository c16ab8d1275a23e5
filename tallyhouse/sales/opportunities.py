"""Point-in-time history of sales opportunities, reconstructed from the field change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE, FISCAL_MONTH_OFFSET
from tallyhouse.functions.dates import fiscal_quarter, fiscal_year
from tallyhouse.functions.expressions import (
    literal,
    named_columns,
    one_of,
    struct_of,
    within,
)
from tallyhouse.functions.numbers import money, money_total
from tallyhouse.functions.text import cast_if_matches
from tallyhouse.operators.periods import daily_totals, with_end_dates
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_tables

AMOUNT_FIELDS = ("amount", "arr", "incremental_arr")
TRACKED_FIELDS = ("stage", "forecast_category", "close_date", *AMOUNT_FIELDS)

_TABLES = ("opportunities", "opportunity_changes")


def aggregate_daily_changes(changes: DataFrame) -> DataFrame:
    """Return each field's first change and last new value, per opportunity and day with a valid change.

    ``first_<field>`` is a struct that sorts in change order and holds the old ``value``.
    """
    agg_exprs = {}
    for field in TRACKED_FIELDS:
        old_col, new_col = f"old_{field}", f"new_{field}"
        old_tiebreaker = new_tiebreaker = "change_id"
        if field == "close_date":
            # One edit can be logged as several changes, so break ties by the earliest old and latest new date.
            old_tiebreaker = f"coalesce({old_col}, {literal(date.max)})"
            new_tiebreaker = new_col
        old_struct = struct_of(at="changed_at", tie=old_tiebreaker, value=old_col)
        new_struct = struct_of(at="changed_at", tie=new_tiebreaker, value=new_col)
        agg_exprs[f"first_{field}"] = (
            f"min({old_struct}) FILTER (WHERE coalesce({old_col}, {new_col}) IS NOT NULL)"
        )
        agg_exprs[f"last_{field}"] = (
            f"(max({new_struct}) FILTER (WHERE {new_col} IS NOT NULL)).value"
        )
    cast_exprs = {
        f"{prefix}_{field}": _cast_field_expr(field, f"{prefix}_value")
        for field in TRACKED_FIELDS
        for prefix in ("old", "new")
    }
    return (
        changes.filter(f"NOT is_deleted AND {one_of('field_name', TRACKED_FIELDS)}")
        .select(
            "opportunity_id", "changed_at", "change_id", *named_columns(**cast_exprs)
        )
        .groupBy("opportunity_id", *named_columns(start_date="date(changed_at)"))
        .agg(*named_columns(**agg_exprs))
        .dropna(how="all", subset=[f"first_{field}" for field in TRACKED_FIELDS])
    )


def build_field_history(
    opportunities: DataFrame, changes: DataFrame, today: date
) -> DataFrame:
    """Build contiguous validity periods for each opportunity, from its creation through ``today``.

    Each period holds the end-of-day values of its start date. A field's initial value is the old value of its first
    change, falling back to its current value. Changes are aggregated by day before any window function runs, so
    each opportunity's window partition is bounded by the number of days.
    """
    creation_events = opportunities.filter("NOT is_deleted").selectExpr(
        "opportunity_id",
        "date(created_at) AS start_date",
        "true AS is_creation",
        *TRACKED_FIELDS,
    )
    full_window = "OVER (PARTITION BY opportunity_id)"
    running_window = "OVER (PARTITION BY opportunity_id ORDER BY start_date)"
    fill_exprs = {
        field: f"""coalesce(
            last(last_{field}) IGNORE NULLS {running_window}, (min(first_{field}) {full_window}).value, max({field}) {full_window})"""
        for field in TRACKED_FIELDS
    }
    daily_states = union_by_name(
        [creation_events, aggregate_daily_changes(changes)]
    ).select(
        "opportunity_id",
        "start_date",
        "is_creation",
        *named_columns(
            created_on=f"max(if(is_creation, start_date, NULL)) {full_window}",
            **fill_exprs,
        ),
    )
    period_starts = daily_states.filter("is_creation OR start_date > created_on")
    periods = with_end_dates(period_starts, "opportunity_id", "start_date", today)
    return periods.select("opportunity_id", "start_date", "end_date", *TRACKED_FIELDS)


def aggregate_funnel_by_day(history: DataFrame) -> DataFrame:
    """Aggregate opportunity counts and amounts by day and stage."""
    totals = daily_totals(
        history,
        ["stage"],
        "snapshot_date",
        opportunity_count="1",
        **{f: f for f in AMOUNT_FIELDS},
    )
    return totals.select(
        "snapshot_date",
        "stage",
        "opportunity_count",
        *named_columns(**{f: money(f) for f in AMOUNT_FIELDS}),
    )


def compare_forecast_to_outcome(
    history: DataFrame,
    opportunities: DataFrame,
    snapshot_date: date,
    fiscal_month_offset: int,
) -> DataFrame:
    """Compare an opportunity snapshot with the current state, by expected fiscal close quarter and forecast category."""
    snapshot_df = history.filter(
        f"{literal(snapshot_date)} BETWEEN start_date AND end_date"
    )
    current_df = opportunities.selectExpr(
        "opportunity_id",
        "amount AS amount_now",
        "stage AS stage_now",
        "close_date AS close_now",
    )
    fiscal_cols = named_columns(
        fiscal_year=fiscal_year("close_date", fiscal_month_offset),
        fiscal_quarter=fiscal_quarter("close_date", fiscal_month_offset),
    )
    return (
        snapshot_df.join(current_df, "opportunity_id")
        .groupBy(*fiscal_cols, "forecast_category")
        .agg(
            *named_columns(
                opportunity_count="count(*)",
                snapshot_amount=money_total("amount"),
                current_amount=money_total("amount_now"),
                won_amount=money_total("amount_now", where="stage_now = 'Closed Won'"),
                slipped="count_if(close_now > close_date)",
            )
        )
    )


def opportunity_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Rebuild the SCD Type 2 history of the tracked fields. Malformed amounts and dates are treated as null."""
    history = build_field_history(*read_tables(spark, data_dir, *_TABLES), today)
    return Store(spark, output_dir).write("opportunity_history", history)


def opportunity_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Return daily sales funnel snapshots, optionally limited to ``first_day`` through ``last_day``."""
    history = build_field_history(*read_tables(spark, data_dir, *_TABLES), today)
    overlapping_periods = history.filter(
        f"{within('end_date', first=first_day)} AND {within('start_date', last=last_day)}"
    )
    return aggregate_funnel_by_day(overlapping_periods).filter(
        within("snapshot_date", first_day, last_day)
    )


def opportunity_fiscal_forecast(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = date(2018, 10, 31),
    fiscal_month_offset: int = FISCAL_MONTH_OFFSET,
) -> DataFrame:
    """Backtest the forecast as of ``snapshot_date`` against won amounts and slipped deals, by fiscal quarter."""
    opportunities, changes = read_tables(spark, data_dir, *_TABLES)
    history = build_field_history(opportunities, changes, snapshot_date)
    return compare_forecast_to_outcome(
        history, opportunities, snapshot_date, fiscal_month_offset
    )


def _cast_field_expr(field: str, value_expr: str) -> str:
    """Build SQL that casts a logged string to the field's type, or yields null if malformed or for another field."""
    if field in AMOUNT_FIELDS:
        value_expr = cast_if_matches(
            value_expr, r"-?\d{1,16}(\.\d{1,2})?", "decimal(18, 2)"
        )
    elif field == "close_date":
        value_expr = cast_if_matches(value_expr, r"\d{4}-\d{2}-\d{2}", "date")
    return f"if(field_name = {literal(field)}, {value_expr}, NULL)"
