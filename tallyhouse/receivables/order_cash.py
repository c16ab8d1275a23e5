"""Order-level payments, daily postings and claims without a remittance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import days_between
from tallyhouse.functions.expressions import all_of, literal, named_columns
from tallyhouse.functions.numbers import money, ratio
from tallyhouse.laboratory.cash import (
    NET_CASH,
    WRITE_OFF,
    compute_insurer_cash,
    compute_invoice_totals,
    exclude_duplicate_batches,
    exclude_voided_payments,
)
from tallyhouse.laboratory.network import with_network
from tallyhouse.operators.joins import anti_join, semi_join, lookup, skew_aware_join
from tallyhouse.operators.stacking import sum_by_key, union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_tables, get_reference_sheet

# Reason codes that mark a write-off as the reversal of a canceled order.
CANCELLATION_REASONS = ("COMP_CANC", "COMP CANCEL", "CANCELED REF", "CANCELED_REF")


def cash_per_order(
    orders: DataFrame, payments: DataFrame, remittances: DataFrame
) -> DataFrame:
    """Allocate invoice payments evenly across orders and add their remittances, omitting orders with neither."""
    invoice_totals = compute_invoice_totals(
        union_by_name(
            [
                exclude_voided_payments(payments, NET_CASH).select(
                    "invoice_id", "amount"
                ),
                orders.select("invoice_id", "order_id"),
            ]
        ),
        cash="sum(amount)",
        orders="count(order_id)",
    )
    orders_with_cash = lookup(
        lookup(orders, invoice_totals, ["invoice_id"]),
        compute_insurer_cash(remittances),
        ["order_id"],
    )
    allocated_cash = f"coalesce({ratio('cash', 'orders')}, 0)"
    return orders_with_cash.filter(
        "cash IS NOT NULL OR remittance_count IS NOT NULL"
    ).select(
        "order_id",
        *named_columns(
            invoice_orders="coalesce(orders, 0)",
            patient_paid=f"if(bill_type = 'cnsmt', 0, {allocated_cash})",
            physician_paid=f"if(bill_type = 'cnsmt', {allocated_cash}, 0)",
            insurer_paid=money("coalesce(insurer_paid, 0)"),
        ),
    )


def daily_postings(
    orders: DataFrame, payments: DataFrame, reference_sheets: DataFrame
) -> DataFrame:
    """Sum the postings on each order's invoice by day and pay method, excluding cancellation write-offs."""
    is_not_cancellation = all_of(
        f"NOT contains(transaction_id, {literal(reason)})"
        for reason in CANCELLATION_REASONS
    )
    postings = (
        exclude_voided_payments(payments, (*NET_CASH, *WRITE_OFF, "transfer"))
        .filter(f"pay_method != 'comp' OR {is_not_cancellation}")
        .selectExpr(
            "invoice_id", "pay_method", "date(paid_at) AS transaction_date", "amount"
        )
    )
    daily_totals = sum_by_key(
        postings, ["invoice_id", "pay_method", "transaction_date"]
    )
    return skew_aware_join(
        with_network(orders, reference_sheets), daily_totals, ["invoice_id"]
    ).selectExpr(
        "order_id",
        "pay_method",
        "transaction_date",
        "concat(year(transaction_date), ' - Q', quarter(transaction_date)) AS quarter_label",
        "amount",
        "if(bill_type NOT IN ('cc', 'cnsmt'), network, NULL) AS network",
    )


def find_claims_without_remittance(
    orders: DataFrame, remittances: DataFrame, reference_sheets: DataFrame, today: date
) -> DataFrame:
    """Find completed claims with no non-duplicate remittance, excluding test clinics and payers that never remit."""
    claims = semi_join(
        orders.filter("bill_type = 'in' AND completed_at IS NOT NULL"),
        remittances,
        ["payer_id"],
    )
    claims = anti_join(
        claims,
        get_reference_sheet(reference_sheets, "test_clinic", "clinic_id"),
        ["clinic_id"],
    )
    return anti_join(
        claims, exclude_duplicate_batches(remittances), ["order_id"]
    ).select(
        "order_id",
        "payer_id",
        "claim_status",
        "total_charges",
        *named_columns(days_open=days_between("completed_at", literal(today))),
    )


def order_level_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each order's payments by source: patient, clinic or insurer."""
    cash = cash_per_order(
        *read_tables(spark, data_dir, "lab_orders", "payments", "remittances")
    )
    return Store(spark, output_dir).write("order_level_payments", cash)


def patient_refunds_and_comps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each order's payments, refunds, write-offs and transfers by day, with the quarter and the network."""
    postings = daily_postings(
        *read_tables(spark, data_dir, "lab_orders", "payments", "reference_sheets")
    )
    return Store(spark, output_dir).write("patient_refunds_and_comps", postings)


def unanswered_claims(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """List claims that need follow-up: they have no remittance, although their payer sends remittances."""
    tables = read_tables(
        spark, data_dir, "lab_orders", "remittances", "reference_sheets"
    )
    return find_claims_without_remittance(*tables, today)
