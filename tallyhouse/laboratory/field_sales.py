"""Field sales expenses per rep, compared with the order volume and revenue of the rep's clinics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import explode_months, month_start
from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.numbers import money_total, ratio
from tallyhouse.functions.text import contains_ignore_case
from tallyhouse.operators.joins import lookup, skew_aware_join
from tallyhouse.operators.stacking import (
    sum_by_key,
    fill_nulls_with_zero,
    union_by_name,
)
from tallyhouse.plans.stages import Stage, build_stage
from tallyhouse.sources.tables import get_reference_sheet

FIELD_SALES_TITLE = "clinical account"
_REP_MONTH_KEY = ["rep", "report_month"]


def get_field_sales_reps(sheets: DataFrame) -> DataFrame:
    """Return one row per field sales rep, with their alphabetically first field sales title as ``job_title``."""
    staff = (
        get_reference_sheet(sheets, "staff", "rep", "caption")
        .filter(contains_ignore_case("caption", FIELD_SALES_TITLE))
        .dropna()
    )
    return staff.groupBy("rep").agg(*named_columns(job_title="min(caption)"))


def rep_expenses(sheets: DataFrame) -> DataFrame:
    """Aggregate all expenses by rep, month and category, adding the job title for field sales reps."""
    month_expr = f"{month_start('start_date')} AS report_month"
    grouped_expenses = get_reference_sheet(
        sheets, "expense", "rep", month_expr, "caption AS category", "amount"
    ).groupBy(*_REP_MONTH_KEY, "category")
    totals = grouped_expenses.agg(
        *named_columns(expense_count="count(*)", expense=money_total("amount"))
    )
    return lookup(totals, get_field_sales_reps(sheets), ["rep"]).select(
        *_REP_MONTH_KEY, "category", "job_title", "expense_count", "expense"
    )


def rep_volume(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count completed orders per rep and month."""
    clinic_volume = orders.select(
        "clinic_id",
        *named_columns(report_month=month_start("completed_at"), volume="1"),
    )
    return _attribute_to_reps(clinic_volume, sheets)


def rep_revenue(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sum booked revenue per rep and recognition month."""
    entries = orders.selectExpr("clinic_id", "inline(booked)")
    return _attribute_to_reps(
        entries.select(
            "clinic_id", *named_columns(report_month=month_start("rec_date")), "revenue"
        ),
        sheets,
    )


def rep_summary(
    sheets: DataFrame, *figures: DataFrame, first_day: date, today: date
) -> DataFrame:
    """Return expense, volume, revenue and their ratios for every field sales rep and month."""
    rep_month_spine = get_field_sales_reps(sheets).select(
        "rep",
        *named_columns(report_month=explode_months(literal(first_day), literal(today))),
    )
    totals = sum_by_key(
        union_by_name(figures).select(*_REP_MONTH_KEY, "expense", "volume", "revenue"),
        _REP_MONTH_KEY,
    )
    monthly_metrics = rep_month_spine.join(totals, _REP_MONTH_KEY, "left")
    return fill_nulls_with_zero(
        monthly_metrics, ["expense", "volume", "revenue"]
    ).select(
        "*",
        *named_columns(
            expense_per_order=ratio("expense", "volume"),
            revenue_per_order=ratio("revenue", "volume"),
            revenue_to_expense=ratio("revenue", "expense"),
        ),
    )


_EXPENSES_STAGE = Stage(
    "field_sales_expenses", rep_expenses, ("reference_sheets",), version=2
)


def field_expenses_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report total expenses per rep, month and category, with the job title for field sales reps."""
    return build_stage(
        spark, data_dir, output_dir, [_EXPENSES_STAGE], _EXPENSES_STAGE.name
    )


def field_sales_expense_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2017, 1, 1),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Compare each field sales rep's monthly expenses with the orders and revenue of the rep's clinics."""
    stages = (
        _EXPENSES_STAGE,
        Stage("field_sales_volume", rep_volume, ("lab_orders", "reference_sheets")),
        Stage("field_sales_revenue", rep_revenue, ("lab_orders", "reference_sheets")),
        Stage(
            "field_sales_expense_summary",
            rep_summary,
            (
                "reference_sheets",
                "field_sales_expenses",
                "field_sales_volume",
                "field_sales_revenue",
            ),
            options={"first_day": first_day, "today": today},
        ),
    )
    return build_stage(
        spark, data_dir, output_dir, stages, "field_sales_expense_summary"
    )


def _attribute_to_reps(clinic_metrics: DataFrame, sheets: DataFrame) -> DataFrame:
    """Attribute each clinic's monthly totals in full to every rep who covers it."""
    territories = get_reference_sheet(
        sheets, "territory", "clinic_id", "rep"
    ).distinct()
    clinic_totals = sum_by_key(
        clinic_metrics.filter("report_month IS NOT NULL"), ["clinic_id", "report_month"]
    )
    return sum_by_key(
        skew_aware_join(clinic_totals, territories, ["clinic_id"]).drop("clinic_id"),
        _REP_MONTH_KEY,
    )
