"""Headline order and cash totals, materialized for dashboards and rebuilt only when a cheap count check changes."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.numbers import money_total
from tallyhouse.parameters import resolve_choice
from tallyhouse.plans.stages import Stage, Trigger, build_stage


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Count orders per creation month and product."""
    return orders.groupBy(
        *named_columns(created_month=month_start("created_at")), "product"
    ).agg(*named_columns(orders="count(*)"))


def product_totals(months: DataFrame) -> DataFrame:
    """Roll up monthly order counts by product."""
    return months.groupBy("product").agg(*named_columns(orders="sum(orders)"))


def cash_by_method(payments: DataFrame) -> DataFrame:
    """Sum posted amounts per payment method."""
    return payments.groupBy("pay_method").agg(
        *named_columns(amount=money_total("amount"))
    )


STAGES = (
    Stage(
        "orders_by_month",
        orders_by_month,
        ("lab_orders",),
        trigger=Trigger("lab_orders", "count(*)"),
    ),
    Stage(
        "product_totals",
        product_totals,
        ("orders_by_month",),
        trigger=Trigger("orders_by_month", "coalesce(sum(orders), 0)"),
    ),
    Stage(
        "cash_by_method",
        cash_by_method,
        ("payments",),
        trigger=Trigger("payments", "count(*)"),
    ),
)


def headline_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "product_totals",
) -> DataFrame:
    """Return a headline table, rebuilding it only if orders or payments were added since it was materialized."""
    stage = resolve_choice("table", table, {stage.name: stage for stage in STAGES})
    return build_stage(spark, data_dir, output_dir, STAGES, stage.name)
