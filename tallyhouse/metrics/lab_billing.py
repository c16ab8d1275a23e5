"""Lab billing model: laboratory orders joined to their remittances and payments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import ordered_category
from tallyhouse.laboratory.cash import NET_CASH, exclude_duplicate_batches
from tallyhouse.metrics.exploring import suggest_values
from tallyhouse.metrics.filters import Filter, equal_to, other_than
from tallyhouse.metrics.measures import (
    RunningTotal,
    ShareOfTotal,
    average_of,
    count_of,
    ratio_of,
    sum_of,
)
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import Cardinality, Join, View
from tallyhouse.parameters import resolve_choices
from tallyhouse.sources.tables import Tables, read_table, read_tables

TEXT_FIELDS = ("product", "panel", "plan_type", "plan_name", "claim_status")

LAB_ORDERS = View(
    "lab_orders",
    primary_key=("order_id",),
    dimensions={
        **{
            name: name
            for name in (
                *TEXT_FIELDS,
                "bill_type",
                "order_status",
                "payer_id",
                "clinic_id",
            )
        },
        "completed_month": month_start("completed_at"),
        "charge_tier": ordered_category(
            {
                "under 500": "total_charges < 500",
                "500-999": "total_charges < 1000",
                "1000+": "total_charges >= 1000",
            }
        ),
    },
    measures={
        "order_count": count_of().drilling_to("order"),
        "charges": sum_of("total_charges").drilling_to("order"),
        "avg_charges": average_of("total_charges").drilling_to("order"),
    },
    field_sets={"order": ("order_id", "barcode")},
)
REMITTANCES = View(
    "remittances",
    primary_key=("remittance_id",),
    dimensions={
        "remitted_month": month_start("date_paid"),
        "is_duplicate": "duplicate_of_batch_id IS NOT NULL",
    },
    measures={"remittance_count": count_of(), "insurer_paid": sum_of("paid")},
)
PAYMENTS = View(
    "payments",
    primary_key=("payment_id",),
    dimensions={
        "pay_method": "pay_method",
        "paid_month": month_start("paid_at"),
        "is_voided": "voided_by_payment_id IS NOT NULL",
    },
    measures={
        "payment_count": count_of(),
        "payment_total": sum_of("amount"),
        "avg_payment": average_of("amount"),
    },
)

LAB_BILLING = Model(
    LAB_ORDERS,
    joins=(
        Join(
            "lab_orders", REMITTANCES, {"order_id": "order_id"}, Cardinality.ONE_TO_MANY
        ),
        Join(
            "lab_orders",
            PAYMENTS,
            {"invoice_id": "invoice_id"},
            Cardinality.MANY_TO_MANY,
        ),
    ),
    derived={
        "insurer_share": ratio_of("insurer_paid", "charges", "percent"),
        "share_of_total": ShareOfTotal(("insurer_paid",)),
        "running_paid": RunningTotal(("insurer_paid",), "usd"),
        "row_no": RunningTotal(),
    },
)
PATIENT_PAYMENTS = LAB_BILLING.extend(
    default_filters={
        "bill_type": equal_to("in", "cc"),
        "pay_method": equal_to(*NET_CASH),
        "is_voided": equal_to(False),
    }
)


def explore_fanout_safe(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("product", "bill_type"),
    measures: Sequence[str] = (
        "order_count",
        "charges",
        "avg_charges",
        "remittance_count",
        "insurer_paid",
        "payment_count",
        "payment_total",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    limit: int | None = None,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Report on orders, remittances and payments together, without double-counting from join fan-out."""
    return LAB_BILLING.query(
        Tables(spark, data_dir),
        dimensions,
        measures,
        filters,
        sort,
        limit,
        subtotals,
        pivot,
    )


def patient_payment_summary(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("paid_month", "pay_method"),
    measures: Sequence[str] = (
        "payment_count",
        "payment_total",
        "avg_payment",
        "order_count",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    limit: int | None = None,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Sum and average the non-voided payments and refunds on patient invoices, by month and payment method."""
    tables = Tables(spark, data_dir)
    return PATIENT_PAYMENTS.query(
        tables, dimensions, measures, filters, sort, limit, subtotals, pivot
    )


def top_payers(
    spark: SparkSession,
    data_dir: str,
    sort: Sequence[str] = ("-insurer_paid",),
    limit: int | None = 20,
) -> DataFrame:
    """Rank insurers by amount paid, with a running total and each insurer's share of the grand total."""
    orders_df, remittances_df = read_tables(
        spark, data_dir, "lab_orders", "remittances"
    )
    tables = {
        "lab_orders": orders_df,
        "remittances": exclude_duplicate_batches(remittances_df),
    }
    measures = (
        "order_count",
        "charges",
        "insurer_paid",
        "running_paid",
        "share_of_total",
    )
    ranked_df = LAB_BILLING.query(
        tables,
        ["payer_id"],
        ["row_no", *measures],
        {"payer_id": other_than()},
        sort,
        limit,
    )
    return ranked_df.select("row_no", "payer_id", *measures)


def filter_suggestions(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """List suggested filter values for order fields, using the most common spelling of each value."""
    dimensions = resolve_choices("dimension", fields, LAB_ORDERS.dimensions)
    return suggest_values(read_table(spark, data_dir, LAB_ORDERS.table), dimensions)
