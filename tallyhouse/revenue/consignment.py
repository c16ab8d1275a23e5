"""Revenue from orders that are billed to the clinic."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named_columns
from tallyhouse.laboratory.cash import compute_invoice_cash
from tallyhouse.operators.allocation import split_by_weight
from tallyhouse.operators.joins import anti_join, with_match_flag
from tallyhouse.operators.periods import with_covering_window_start
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.stages import Stage, build_stage
from tallyhouse.sources.tables import get_reference_sheet


def get_clinic_orders(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return completed, invoiced clinic orders, excluding test clinics.

    ``is_accrued`` is true if the clinic was on accrual and not delinquent on the completion date.
    """
    clinic_orders = orders.filter("bill_type = 'cnsmt'").dropna(
        subset=["barcode", "invoice_id", "completed_at"]
    )
    clinic_orders = clinic_orders.selectExpr(
        "order_id",
        "clinic_id",
        "invoice_id",
        "invoiced_at",
        "item_amount",
        "date(completed_at) AS completed_date",
    )
    clinic_orders = anti_join(
        clinic_orders,
        get_reference_sheet(sheets, "test_clinic", "clinic_id"),
        ["clinic_id"],
    )
    for status in ("accrued", "delinquent"):
        windows = get_reference_sheet(
            sheets, f"{status}_clinic", "clinic_id", "start_date", "end_date"
        )
        clinic_orders = with_covering_window_start(
            clinic_orders, windows, ["clinic_id"], "completed_date", f"{status}_since"
        )
    clinic_orders = clinic_orders.selectExpr(
        "*", "accrued_since IS NOT NULL AND delinquent_since IS NULL AS is_accrued"
    )
    return with_match_flag(
        clinic_orders,
        get_reference_sheet(sheets, "sponsored_clinic", "clinic_id"),
        ["clinic_id"],
        "is_sponsored",
    )


def allocate_by_price(
    items: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Allocate invoice ``cash`` to each item per ``paid_on`` date, pro rata by price over all the invoice's orders."""
    return split_by_weight(
        compute_invoice_cash(payments),
        items,
        orders,
        "invoice_id",
        "cash",
        weight="item_amount",
    )


def accrue_consignment(
    orders: DataFrame, payments: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Return each accrued clinic order's price as revenue and its share of invoice write-offs as negative revenue."""
    accrued_orders = get_clinic_orders(orders, sheets).filter("is_accrued")
    # A sponsored clinic owes nothing until its billing period has closed.
    rec_date = """
        CASE WHEN NOT is_sponsored THEN completed_date
             WHEN invoiced_at IS NOT NULL THEN greatest(completed_date, date_sub(date(invoiced_at), 1))
        END"""
    write_offs = allocate_by_price(
        accrued_orders, orders, payments.filter("pay_method = 'comp'")
    )
    revenue_by_type = {
        "consignment": accrued_orders.select(
            "order_id",
            *named_columns(rec_date=rec_date, revenue="coalesce(item_amount, 0D)"),
        ),
        "consignment_comp": write_offs.select(
            "order_id", *named_columns(rec_date="paid_on", revenue="0 - cash")
        ),
    }
    return union_with_label(revenue_by_type, "revenue_type")


STAGE = Stage(
    "consignment_revenue",
    accrue_consignment,
    ("lab_orders", "payments", "reference_sheets"),
    columns="order_id bigint, revenue_type string, rec_date date, revenue double",
)


def consignment_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accrue orders billed to clinics in good standing, less write-offs allocated to orders by price."""
    return build_stage(spark, data_dir, output_dir, [STAGE], STAGE.name)
