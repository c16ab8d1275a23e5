"""Cash-basis revenue, recognised only once payment is received."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named_columns
from tallyhouse.laboratory.cash import (
    NET_CASH,
    compute_invoice_cash,
    exclude_duplicate_batches,
    exclude_voided_payments,
)
from tallyhouse.laboratory.network import with_network
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.stacking import sum_by_key, union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.revenue.consignment import allocate_by_price, get_clinic_orders
from tallyhouse.sources.tables import read_tables

_REC_DATE = "greatest(completed_date, paid_on)"


def recognise_receipts(
    orders: DataFrame, payments: DataFrame, remittances: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Sum out-of-network and self-pay receipts by order, revenue type and the later of completion and payment date."""
    completed_orders = with_network(
        orders.dropna(subset=["barcode", "completed_at"]), sheets
    )
    cash_basis_orders = completed_orders.filter(
        "bill_type = 'cc' OR (bill_type = 'in' AND network = 'OON')"
    ).selectExpr(
        "order_id", "invoice_id", "bill_type", "date(completed_at) AS completed_date"
    )
    remittance_lines = (
        exclude_duplicate_batches(remittances)
        .filter("date_paid IS NOT NULL")
        .selectExpr("order_id", "pay_method", "date_paid AS paid_on", "paid")
    )
    payer_cash = skew_aware_join(
        remittance_lines, cash_basis_orders.filter("bill_type = 'in'"), ["order_id"]
    )
    patient_cash = skew_aware_join(
        cash_basis_orders,
        compute_invoice_cash(exclude_voided_payments(payments, NET_CASH)),
        ["invoice_id"],
    )
    receipts = union_by_name(
        [
            payer_cash.select(
                "order_id",
                *named_columns(
                    revenue_type="if(pay_method = 'non', 'insurer_non_payment', 'oon_insurer')",
                    rec_date=_REC_DATE,
                    revenue="paid",
                )
            ),
            patient_cash.select(
                "order_id",
                *named_columns(
                    revenue_type="if(bill_type = 'cc', 'card_customer', 'oon_customer')",
                    rec_date=_REC_DATE,
                    revenue="cash",
                )
            ),
        ]
    )
    return sum_by_key(receipts, ["order_id", "revenue_type", "rec_date"]).filter(
        "revenue != 0"
    )


def recognise_clinic_receipts(
    orders: DataFrame, payments: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Allocate invoice receipts to non-accrued clinic orders, pro rata by price."""
    unaccrued_orders = get_clinic_orders(orders, sheets).filter("NOT is_accrued")
    allocations = allocate_by_price(
        unaccrued_orders, orders, exclude_voided_payments(payments, NET_CASH)
    )
    return allocations.groupBy(
        "order_id", "clinic_id", *named_columns(rec_date=_REC_DATE)
    ).agg(*named_columns(revenue="sum(cash)"))


def cash_basis_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recognise out-of-network and self-pay revenue once the test is completed and payment is received."""
    tables = read_tables(
        spark, data_dir, "lab_orders", "payments", "remittances", "reference_sheets"
    )
    return Store(spark, output_dir).write(
        "cash_basis_revenue", recognise_receipts(*tables)
    )


def clinic_cash_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recognise revenue on a cash basis for clinics that are delinquent or not on accrual."""
    tables = read_tables(spark, data_dir, "lab_orders", "payments", "reference_sheets")
    return Store(spark, output_dir).write(
        "clinic_cash_revenue", recognise_clinic_receipts(*tables)
    )
