"""Audits and summaries of posted revenue entries.

Entries are stored in an array column on each order, so most transformations run per row and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import first_matching_label, named_columns, one_of
from tallyhouse.functions.numbers import money, money_total, ratio
from tallyhouse.laboratory.claims import UNFILED_STATUSES
from tallyhouse.laboratory.network import with_network
from tallyhouse.operators.stacking import sum_by_key, union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table, read_tables

_PAYER_TYPES = ("inn_payer", "oon_payer")
_PATIENT_SHARE_TYPES = ("inn_patient", "oon_patient", "inn_flux", "oon_flux")
_CUSTOMER_TYPES = (*_PATIENT_SHARE_TYPES, "inn_cash", "oon_cash")
_CLINIC_TYPES = ("consignment", "consignment_comp")

# Maps each reporting bucket to the revenue types it sums. Buckets overlap.
BUCKETS = {
    "payer_revenue": _PAYER_TYPES,
    "customer_revenue": _CUSTOMER_TYPES,
    "physician_revenue": _CLINIC_TYPES,
    "self_pay_revenue": ("self_pay",),
    "recurring_revenue": (*_PAYER_TYPES, *_CUSTOMER_TYPES, *_CLINIC_TYPES, "self_pay"),
    "trueups": ("payer_trueup", "patient_trueup"),
    "adjustments": ("adjustment",),
}

NEGATIVE_ALLOWED_TYPES = ("consignment_comp", "inn_flux", "oon_flux")
_IS_ACCRUED = "aggregate_type IN ('INN', 'Consignment')"

# Audit checks in priority order: each entry is labelled with the first check it fails.
CHECKS = {
    ">$1.5k": "aggregate_type != 'INN' AND order_total > 1500",
    "<$0": f"entry.revenue < 0 AND NOT {one_of('entry.revenue_type', NEGATIVE_ALLOWED_TYPES)}",
    "Completed No Revenue": f"{_IS_ACCRUED} AND completed_at IS NOT NULL AND order_total = 0",
    "Multiple Types": "type_count > 1",
    "INN/CNSMT Rev Rec Date": f"{_IS_ACCRUED} AND entry.rec_date != date(completed_at)",
}

_AGGREGATE_TYPE = first_matching_label(
    {
        "INN": "startswith(entry.revenue_type, 'inn_')",
        "OON": "startswith(entry.revenue_type, 'oon_')",
        "Consignment": "startswith(entry.revenue_type, 'consignment')",
        "CC": "entry.revenue_type = 'self_pay'",
    }
)


def posted_entries(orders: DataFrame) -> DataFrame:
    """Explode booked entries with their array index. ``is_repeat`` flags duplicates of an order's earlier entries."""
    entries = orders.selectExpr(
        "order_id", "booked", "posexplode(booked) AS (entry_no, entry)"
    )
    is_duplicate = "array_position(booked, entry) <= entry_no AS is_repeat"
    return entries.filter("entry IS NOT NULL").selectExpr(
        "order_id", "entry_no", "entry.*", is_duplicate
    )


def audit_entries(orders: DataFrame) -> DataFrame:
    """Label each booked entry with its first failed check in :data:`CHECKS`, or null if none fail."""
    order_totals = orders.select(
        "order_id",
        "completed_at",
        "booked",
        *named_columns(
            order_total=f"coalesce({_booked_sum_expr()}, 0)",
            type_count=f"size(array_distinct(array_compact(transform(booked, entry -> {_AGGREGATE_TYPE}))))",
        ),
    )
    entries = order_totals.selectExpr("*", "posexplode(booked) AS (position, entry)")
    return entries.selectExpr("*", f"{_AGGREGATE_TYPE} AS aggregate_type").selectExpr(
        "order_id",
        "position + 1 AS entry_no",
        "aggregate_type",
        "order_total",
        f"{first_matching_label(CHECKS)} AS check_failure",
    )


def find_revenue_over_charges(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the overage for each filed claim and recognition date where booked revenue exceeds charges."""
    filed_claims = with_network(
        orders.filter(f"NOT {one_of('claim_status', UNFILED_STATUSES)}"), sheets
    )
    daily = (
        filed_claims.selectExpr(
            "order_id",
            "network",
            f"{money('coalesce(total_charges, 0)')} AS charges",
            "inline(booked)",
        )
        .filter(one_of("revenue_type", (*_PAYER_TYPES, *_PATIENT_SHARE_TYPES)))
        .groupBy("order_id", "rec_date", "charges", "network")
        .agg(*named_columns(total_revenue=money_total("revenue")))
    )
    return daily.filter("total_revenue > charges").select(
        "order_id",
        "rec_date",
        "charges",
        "total_revenue",
        *named_columns(
            overage=money("charges - total_revenue"),
            adjustment_type="concat(network, ' Charge Cap Adjustment')",
        ),
    )


def bucket_entries(orders: DataFrame, keeping: Sequence[str] = ()) -> DataFrame:
    """Sum each order's booked revenue by bucket and count its duplicate entries."""
    entries_expr = "transform(booked, entry -> struct(entry.revenue_type, entry.rec_date, entry.revenue))"
    return orders.select(
        "order_id",
        "bill_type",
        *keeping,
        *named_columns(
            **{
                bucket: _booked_sum_expr(revenue_types)
                for bucket, revenue_types in BUCKETS.items()
            },
            booked_revenue=_booked_sum_expr(),
            repeated_entries=f"coalesce(array_size(booked) - array_size(array_distinct({entries_expr})), 0)",
        ),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate booked revenue and completed order counts by product and day."""
    orders = orders.filter("product IS NOT NULL")
    facts = union_by_name(
        [
            orders.selectExpr("product", "inline(booked)").selectExpr(
                "product", "rec_date AS report_date", "revenue"
            ),
            orders.selectExpr(
                "product", "date(completed_at) AS report_date", "1 AS order_count"
            ),
        ]
    )
    return sum_by_key(
        facts.filter("report_date IS NOT NULL"), ["product", "report_date"]
    )


def compute_average_selling_prices(daily: DataFrame) -> DataFrame:
    """Compute revenue per completed order by product and month, excluding days with no completed orders."""
    grouped = daily.filter("order_count > 0").groupBy(
        "product", *named_columns(completed_month=month_start("report_date"))
    )
    monthly = grouped.agg(
        *named_columns(
            order_count="sum(order_count)",
            revenue=money_total("revenue"),
            distinct_revenue=money("sum(DISTINCT revenue)"),
        )
    )
    return monthly.select(
        "*",
        *named_columns(
            asp=ratio("revenue", "order_count"),
            legacy_asp=ratio("distinct_revenue", "order_count"),
        ),
    )


def revenue_sanity_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag booked entries with excessive, negative or missing revenue, mixed types or incorrect dates."""
    entries = audit_entries(read_table(spark, data_dir, "lab_orders"))
    return Store(spark, output_dir).write("revenue_sanity_checks", entries)


def revenue_charge_cap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the negative adjustments that cap a claim's revenue at its billed charges."""
    adjustments = find_revenue_over_charges(
        *read_tables(spark, data_dir, "lab_orders", "reference_sheets")
    )
    return Store(spark, output_dir).write("revenue_charge_cap", adjustments)


def booked_revenue_by_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each order's booked revenue by reporting bucket, with a count of duplicate entries."""
    buckets = bucket_entries(read_table(spark, data_dir, "lab_orders"))
    return Store(spark, output_dir).write("booked_revenue_by_order", buckets)


def average_selling_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the monthly average selling price per product.

    ``legacy_asp`` sums only distinct daily revenue values, as older reports did, and is included for comparison.
    """
    daily = daily_revenue(read_table(spark, data_dir, "lab_orders"))
    return compute_average_selling_prices(
        Store(spark, output_dir).write("daily_booked_revenue", daily)
    )


def _booked_sum_expr(revenue_types: Sequence[str] | None = None) -> str:
    """Build SQL summing an order's booked revenue for the given types (default: all); null if there are no values."""
    predicate = "entry.revenue IS NOT NULL" + (
        f" AND {one_of('entry.revenue_type', revenue_types)}" if revenue_types else ""
    )
    sum_expr = money("coalesce(so_far, 0) + entry.revenue")
    return f"aggregate(booked, {money('NULL')}, (so_far, entry) -> if({predicate}, {sum_expr}, so_far))"
