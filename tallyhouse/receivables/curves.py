"""Patient collection curves by days since invoicing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import days_between, in_date_range
from tallyhouse.functions.expressions import first_matching_label, named_columns
from tallyhouse.functions.numbers import clamp, money, money_total, ratio, total
from tallyhouse.laboratory.cash import (
    NET_CASH,
    compute_cohort_cash,
    compute_invoice_cash,
    exclude_voided_payments,
)
from tallyhouse.laboratory.claims import CURRENT_ESTIMATE
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.stacking import sum_by_key, union_by_name
from tallyhouse.parameters import resolve_choices
from tallyhouse.receivables.invoices import IS_PATIENT_INVOICE
from tallyhouse.sources.tables import read_tables

# Dimensions available for segmenting the collection curve.
CURVE_SPLITS = {
    "tier": first_matching_label(
        {
            "500+": "item_amount >= 500",
            "350-499": "item_amount > 349",
            "349": "item_amount = 349",
            "100-348": "item_amount >= 100",
        },
        otherwise="0-99",
    ),
    "accuracy": first_matching_label(
        {
            "Chose Cash": "claim_status = 'chose_cash'",
            "Accurate Estimate": "abs(item_amount - estimated) <= 25",
            "Over Estimate": "item_amount < estimated",
        },
        otherwise="Other",
    ),
}

_LAG = days_between("invoiced_on", "paid_on")


def cumulative_collections(
    orders: DataFrame, payments: DataFrame, splits: Sequence[str]
) -> DataFrame:
    """Compute insured patients' payments by 30-day lag bucket, as a cumulative share of the total invoiced."""
    split_exprs = resolve_choices("split", splits, CURVE_SPLITS)
    invoices = (
        orders.filter(
            "bill_type = 'in' AND invoice_id IS NOT NULL AND invoiced_at IS NOT NULL AND item_amount >= 0"
        )
        .selectExpr("*", f"{CURRENT_ESTIMATE}.out_of_pocket AS estimated")
        .select(
            "invoice_id",
            "item_amount",
            *named_columns(invoiced_on="date(invoiced_at)", **split_exprs),
        )
    )
    cohort_cash = compute_cohort_cash(
        invoices.drop("item_amount"),
        compute_invoice_cash(exclude_voided_payments(payments, NET_CASH)),
    )
    # Invoiced amounts go in an extra bucket with a null lag, so each curve has at most twelve rows.
    facts = union_by_name(
        [
            invoices.selectExpr(*splits, "item_amount"),
            cohort_cash.select(
                *splits,
                *named_columns(
                    lag_bucket=f"int({clamp(f'({_LAG} - 1) DIV 30', 0, 10)} * 30)",
                    paid="cash",
                ),
            ),
        ]
    )
    partition_clause = f"PARTITION BY {', '.join(splits)}" if splits else ""
    bucket_totals = sum_by_key(facts, [*splits, "lag_bucket"]).select(
        *splits,
        "lag_bucket",
        *named_columns(
            invoiced=money(f"sum(item_amount) OVER ({partition_clause})"),
            paid="paid",
            running_paid=money(
                f"sum(paid) OVER ({partition_clause} ORDER BY lag_bucket)"
            ),
        ),
    )
    return bucket_totals.filter("lag_bucket IS NOT NULL").select(
        "*", *named_columns(running_share=ratio("running_paid", "invoiced"))
    )


def ten_day_bands(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments into ten-day lag bands. Band -1 holds payments before the invoice date or after day 210."""
    invoices = orders.filter(f"{IS_PATIENT_INVOICE} AND invoiced_at IS NOT NULL")
    cash = compute_invoice_cash(exclude_voided_payments(payments, NET_CASH)).selectExpr(
        "*", "sum(cash) OVER (PARTITION BY invoice_id) AS invoice_cash"
    )
    # An order's paid share is invoice cash / price, so sum(1 / price) can be pre-aggregated per invoice and date.
    invoice_totals = invoices.groupBy(
        "invoice_id", *named_columns(invoiced_on="date(invoiced_at)")
    ).agg(
        *named_columns(
            orders="count(*)", inverse_prices=total(ratio("1", "item_amount"))
        )
    )
    pair_count = "sum(payment_count * orders)"
    bands = (
        skew_aware_join(invoice_totals, cash, ["invoice_id"])
        .groupBy(
            *named_columns(
                band=f"if({_LAG} BETWEEN 0 AND 210, int(({_LAG} - 1) DIV 10), -1)"
            )
        )
        .agg(
            *named_columns(
                payment_count=pair_count,
                paid=money_total("cash * orders"),
                avg_paid_share=ratio(
                    "sum(invoice_cash * inverse_prices * payment_count)", pair_count
                ),
            )
        )
    )
    with_total = bands.withColumn(
        "invoiced", invoices.selectExpr("sum(item_amount)").scalar()
    )
    return with_total.select(
        *bands.columns, *named_columns(share_of_invoiced=ratio("paid", "invoiced"))
    )


def collection_curve(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str] = tuple(CURVE_SPLITS),
    completed_from: date | None = None,
    completed_through: date | None = None,
    invoiced_from: date | None = None,
    invoiced_through: date | None = None,
) -> DataFrame:
    """Report how quickly insured patients pay, by invoice amount tier and estimate accuracy."""
    orders, payments = read_tables(spark, data_dir, "lab_orders", "payments")
    filtered_orders = orders.filter(
        in_date_range("completed_at", completed_from, completed_through)
    )
    filtered_orders = filtered_orders.filter(
        in_date_range("invoiced_at", invoiced_from, invoiced_through)
    )
    return cumulative_collections(filtered_orders, payments, splits)


def collection_ten_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final paid share of invoices per ten-day lag band, to show whether late payers pay less."""
    return ten_day_bands(*read_tables(spark, data_dir, "lab_orders", "payments"))
