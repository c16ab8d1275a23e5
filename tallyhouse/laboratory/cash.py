"""Shared cash definitions and aggregations for laboratory invoices and claims.

An invoice can have a large number of both orders and payments. To avoid a many-to-many join explosion, payments are
pre-aggregated per invoice, or per invoice and date. Orders are also pre-aggregated wherever the result allows it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import literal, named_columns, one_of
from tallyhouse.functions.numbers import money, money_total
from tallyhouse.operators.joins import lookup, skew_aware_join
from tallyhouse.operators.stacking import fill_nulls_with_zero

# Payment methods: card, check and electronic payments are inflows; refunds are negative; a comp is a write-off.
MONEY_IN = ("cc", "chck", "et")
NET_CASH = (*MONEY_IN, "ref")
WRITE_OFF = ("comp",)

# Days after test completion at which cash yield is measured.
YIELD_DAYS = (15, 30, 45, 60, 90, 120, 180, 365)


def is_mature_week(week_start: str, days: int | str, today: date) -> str:
    """Return a SQL predicate that checks whether the week's last day is at least ``days`` days before ``today``."""
    return f"datediff({literal(today)}, {week_start}) > {days} + 5"


def exclude_voided_payments(
    payments: DataFrame, methods: Sequence[str] | None = None
) -> DataFrame:
    """Filter out voided payments, optionally keeping only the given payment methods."""
    valid_payments = payments.filter("voided_by_payment_id IS NULL")
    return (
        valid_payments
        if methods is None
        else valid_payments.filter(one_of("pay_method", methods))
    )


def exclude_duplicate_batches(remittances: DataFrame) -> DataFrame:
    """Filter out remittance lines from batches flagged as duplicates."""
    return remittances.filter("duplicate_of_batch_id IS NULL")


def compute_invoice_totals(payments: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate payments to one row per invoice."""
    return (
        payments.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(*named_columns(**aggregates))
    )


def compute_invoice_cash(payments: DataFrame, monthly: bool = False) -> DataFrame:
    """Compute ``cash`` and ``payment_count`` per invoice and ``paid_on`` date (the month start if ``monthly``)."""
    paid_on = month_start("paid_at") if monthly else "date(paid_at)"
    return (
        payments.filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id", *named_columns(paid_on=paid_on))
        .agg(*named_columns(cash=money_total("amount"), payment_count="count(*)"))
    )


def compute_cohort_cash(orders: DataFrame, invoice_cash: DataFrame) -> DataFrame:
    """Join orders to the output of :func:`compute_invoice_cash`, attributing an invoice's full cash to each order.

    ``orders`` has ``invoice_id`` and a few low-cardinality columns. Orders that match on all of them are grouped.
    """
    cohorts = (
        orders.filter("invoice_id IS NOT NULL")
        .groupBy(*orders.columns)
        .agg(*named_columns(_orders="count(*)"))
    )
    return (
        skew_aware_join(cohorts, invoice_cash, ["invoice_id"])
        .withColumn("cash", expr(money("cash * _orders")))
        .drop("_orders")
    )


def with_lagged_totals(
    orders: DataFrame, postings: DataFrame, **aggregates: str
) -> DataFrame:
    """Add totals of each order's ``postings``, which have one row per invoice and day (``paid_on``).

    The aggregates can reference ``lag``, the days since the order was invoiced. Orders without postings get 0.
    """
    join_keys = ["invoice_id", "invoiced_on"]
    dated_orders = orders.selectExpr("*", "date(invoiced_at) AS invoiced_on")
    invoice_totals = (
        skew_aware_join(
            dated_orders.select(*join_keys).distinct(), postings, ["invoice_id"]
        )
        .selectExpr("*", "datediff(paid_on, invoiced_on) AS lag")
        .groupBy(*join_keys)
        .agg(*named_columns(**aggregates))
    )
    return fill_nulls_with_zero(
        lookup(dated_orders, invoice_totals, join_keys, nulls_match=True), aggregates
    )


def compute_insurer_cash(remittances: DataFrame) -> DataFrame:
    """Count non-duplicate remittance lines per order and sum them as ``insurer_paid`` (null if all amounts are null)."""
    lines = exclude_duplicate_batches(remittances).filter("order_id IS NOT NULL")
    return lines.groupBy("order_id").agg(
        *named_columns(insurer_paid="sum(paid)", remittance_count="count(*)")
    )
