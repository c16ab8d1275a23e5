"""Balances, collection rates and payment timing for patient invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start, in_date_range
from tallyhouse.functions.expressions import first_matching_label, named_columns, one_of
from tallyhouse.functions.numbers import money, money_total, ratio
from tallyhouse.laboratory.cash import (
    NET_CASH,
    WRITE_OFF,
    exclude_voided_payments,
    with_lagged_totals,
)
from tallyhouse.operators.stacking import sum_by_key
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_tables

IS_PATIENT_INVOICE = "bill_type IN ('in', 'cc') AND invoice_id IS NOT NULL"
HORIZON_DAYS = (30, 60, 90, 120)

# Write-offs that are price corrections rather than bad debt.
PRICE_CORRECTIONS = ("COMP_OPR", "COMP_HONOR")

_TIER = first_matching_label(
    {
        "750+": "invoice_amount >= 750",
        "500-749": "invoice_amount >= 500",
        "350-499": "invoice_amount >= 349",
        "1-349": "invoice_amount > 0",
        "0": "invoice_amount = 0",
    },
    otherwise="none",
)
_PAID_WITHIN_COLUMNS = [f"paid_{days}" for days in HORIZON_DAYS]


def invoice_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each patient order's invoice cash (total and by horizon), write-offs and outstanding balance."""
    is_write_off = one_of("pay_method", WRITE_OFF)
    postings = exclude_voided_payments(payments, (*NET_CASH, *WRITE_OFF)).select(
        "invoice_id",
        *named_columns(
            paid_on="date(paid_at)",
            collected=f"if({is_write_off}, NULL, amount)",
            comps=f"if({is_write_off}, amount, NULL)",
            corrections=f"if({is_write_off} AND {one_of('transaction_id', PRICE_CORRECTIONS)}, amount, NULL)",
        ),
    )
    balances = with_lagged_totals(
        orders.filter(IS_PATIENT_INVOICE).withColumnRenamed(
            "item_amount", "invoice_amount"
        ),
        sum_by_key(postings, ["invoice_id", "paid_on"]),
        **{name: money_total(name) for name in ("collected", "comps", "corrections")},
        **{
            f"paid_{days}": money_total("collected", where=f"lag <= {days}")
            for days in HORIZON_DAYS
        },
    )
    outstanding = money("coalesce(invoice_amount, 0) - collected - comps")
    return balances.select("*", *named_columns(tier=_TIER, outstanding=outstanding))


def monthly_rates(balances: DataFrame) -> DataFrame:
    """Compute collection percentages by invoice month and product as ratios of totals (0 if the denominator is 0)."""

    def percent(numerator: str, denominator: str) -> str:
        return f"coalesce(100 * {ratio(numerator, denominator)}, 0)"

    amounts = balances.filter("invoiced_at IS NOT NULL").select(
        *named_columns(
            invoice_month=month_start("invoiced_at"), invoiced="invoice_amount"
        ),
        "product",
        "collected",
        "corrections",
        "outstanding",
        *_PAID_WITHIN_COLUMNS,
    )
    totals = sum_by_key(amounts, ["invoice_month", "product"])
    return totals.select(
        "*", *named_columns(net_invoiced=money("invoiced - corrections"))
    ).select(
        "invoice_month",
        "product",
        "invoiced",
        "net_invoiced",
        "collected",
        *named_columns(
            rate_before_comp=percent("collected", "invoiced"),
            rate_after_comp=percent("collected", "net_invoiced"),
            **{
                f"rate_{days}": percent(f"paid_{days}", "net_invoiced")
                for days in HORIZON_DAYS
            },
            outstanding_rate=percent("outstanding", "invoiced"),
        ),
    )


def patient_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    completed_from: date | None = None,
    completed_through: date | None = None,
) -> DataFrame:
    """List every patient invoice with its cash, write-offs, payment timing and open balance."""
    balances = _load_invoice_balances(
        spark, data_dir, completed_from, completed_through
    ).select(
        "order_id",
        "invoice_amount",
        "tier",
        "collected",
        "comps",
        *_PAID_WITHIN_COLUMNS,
        "outstanding",
    )
    return Store(spark, output_dir).write("patient_collections", balances)


def collection_rates(
    spark: SparkSession,
    data_dir: str,
    completed_from: date | None = None,
    completed_through: date | None = None,
) -> DataFrame:
    """Report monthly patient collection rates, overall and by horizon, and the share still outstanding."""
    return monthly_rates(
        _load_invoice_balances(spark, data_dir, completed_from, completed_through)
    )


def _load_invoice_balances(
    spark: SparkSession, data_dir: str, start_date: date | None, end_date: date | None
) -> DataFrame:
    orders, payments = read_tables(spark, data_dir, "lab_orders", "payments")
    return invoice_balances(
        orders.filter(in_date_range("completed_at", start_date, end_date)), payments
    )
