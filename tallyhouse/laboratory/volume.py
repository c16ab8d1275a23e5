"""Test volume reports: daily backlog and actuals versus forecast."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import explode_days, week_start
from tallyhouse.functions.expressions import (
    inline_structs,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.ranking import running_total
from tallyhouse.operators.stacking import sum_by_key, fill_nulls_with_zero
from tallyhouse.sources.files import read_csv
from tallyhouse.sources.tables import read_table, get_reference_sheet

FORECAST_COLUMNS = "product string, start_date date, amount decimal(18,2)"


def compute_daily_backlog(orders: DataFrame, today: date) -> DataFrame:
    """Count created and completed tests per product and day since the first order, with the running backlog."""
    orders = orders.filter("NOT is_internal AND product IS NOT NULL")
    events = orders.selectExpr(
        "product",
        inline_structs(
            [
                struct_of(report_date="date(created_at)", created="1", completed="0"),
                struct_of(report_date="date(completed_at)", created="0", completed="1"),
            ]
        ),
    )
    first_day = orders.selectExpr("date(min(created_at))").scalar()
    date_spine = (
        orders.select("product")
        .distinct()
        .withColumn("first_day", first_day)
        .select(
            "product",
            *named_columns(report_date=explode_days("first_day", literal(today)))
        )
    )
    join_keys = ["product", "report_date"]
    daily_counts = fill_nulls_with_zero(
        date_spine.join(sum_by_key(events, join_keys), join_keys, "left"),
        ["created", "completed"],
    )
    daily_counts = daily_counts.selectExpr("*", "created - completed AS net_created")
    return running_total(
        daily_counts, ["product"], "report_date", "net_created", "backlog"
    )


def compare_volume_to_forecast(orders: DataFrame, forecast: DataFrame) -> DataFrame:
    """Compute completed orders per week and product as a percentage of that week's maximum forecast."""
    weekly_volume = orders.groupBy(
        *named_columns(week_start=week_start("completed_at")), "product"
    ).agg(*named_columns(volume="count(*)"))
    weekly_forecast = forecast.groupBy(
        *named_columns(week_start="start_date"), "product"
    ).agg(*named_columns(forecast="max(amount)"))
    joined = weekly_volume.join(weekly_forecast, ["week_start", "product"])
    return joined.select(
        "*", *named_columns(percent_of_plan=ratio("100 * volume", "forecast"))
    )


def net_tests_created(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Track the laboratory's backlog: tests created minus tests completed, per day and product."""
    return compute_daily_backlog(read_table(spark, data_dir, "lab_orders"), today)


def percent_to_plan(
    spark: SparkSession, data_dir: str, forecast_csv: str | None = None
) -> DataFrame:
    """Compare weekly completed volume with an uploaded CSV forecast, defaulting to the forecast sheet."""
    if forecast_csv is None:
        forecast = get_reference_sheet(
            read_table(spark, data_dir, "reference_sheets"), "forecast", "*"
        )
    else:
        forecast = read_csv(spark, forecast_csv, FORECAST_COLUMNS)
    return compare_volume_to_forecast(
        read_table(spark, data_dir, "lab_orders"), forecast
    )
