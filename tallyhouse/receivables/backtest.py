"""Backtest price estimates and the revenue close against the cash collected for each order."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.numbers import money_total, snap_to_zero, total
from tallyhouse.receivables.order_cash import cash_per_order
from tallyhouse.revenue.close import revenue_by_order
from tallyhouse.revenue.estimates import expected_from_estimates
from tallyhouse.sources.tables import read_tables

_SUM_COLUMNS = (
    "patient_expected",
    "cash_expected",
    "estimated_revenue",
    "closed_revenue",
    "collected",
)


def compare_forecasts(
    orders: DataFrame, closed_revenue: DataFrame, cash: DataFrame
) -> DataFrame:
    """Sum estimated, closed and collected revenue by payer, product and month, with each forecast's MAE."""
    active_orders = orders.filter("order_status != 'canceled'")
    estimates = expected_from_estimates(
        active_orders, keeping=("payer_id", "product", "completed_at")
    )
    outcomes = (
        estimates.filter("pay_class IN ('Insurance', 'Cash')")
        .join(
            closed_revenue.selectExpr("order_id", "total_revenue AS closed_revenue"),
            "order_id",
        )
        .join(
            cash.selectExpr("order_id", "patient_paid + insurer_paid AS collected"),
            "order_id",
            "left",
        )
    )

    def mean_absolute_error(forecast_column: str) -> str:
        return snap_to_zero(f"avg(abs({forecast_column} - coalesce(collected, 0)))")

    return outcomes.groupBy(
        "payer_id",
        "product",
        *named_columns(completed_month=month_start("completed_at")),
    ).agg(
        *named_columns(
            order_count="count(*)",
            payer_amount=money_total("payer_amount"),
            **{name: snap_to_zero(total(name)) for name in _SUM_COLUMNS},
            estimate_error=mean_absolute_error("estimated_revenue"),
            close_error=mean_absolute_error("closed_revenue"),
        )
    )


def estimate_accrual_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare how accurately price estimates and the revenue close predict collected cash, by payer and product."""
    orders, payments, remittances = read_tables(
        spark, data_dir, "lab_orders", "payments", "remittances"
    )
    closed_revenue = revenue_by_order(spark, data_dir, output_dir)
    return compare_forecasts(
        orders, closed_revenue, cash_per_order(orders, payments, remittances)
    )
