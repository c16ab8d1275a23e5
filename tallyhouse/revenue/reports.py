"""Reports on closed and booked revenue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start, period_start
from tallyhouse.functions.expressions import (
    case,
    first_matching_label,
    literal,
    named_columns,
    one_of,
)
from tallyhouse.functions.numbers import money, money_total, total
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.lab_billing import LAB_ORDERS
from tallyhouse.metrics.measures import (
    average_of,
    count_of,
    distinct_count_of,
    ratio_of,
    running_total_of,
    sum_of,
)
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import Cardinality, Join, View
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.parameters import resolve_choices
from tallyhouse.plans.pruning import open_prunable_stages
from tallyhouse.revenue.booked import BUCKETS, bucket_entries, posted_entries
from tallyhouse.revenue.close import STAGES, revenue_fact
from tallyhouse.sources.tables import read_table

REVENUE = Model(
    View(
        "revenue_fact",
        primary_key=("order_id", "revenue_type", "rec_date"),
        dimensions={
            **{name: name for name in ("revenue_type", "aggregate_type", "rec_date")},
            **{
                f"rec_{period}": period_start("rec_date", period)
                for period in ("month", "quarter", "year")
            },
        },
        measures={"revenue": sum_of("revenue")},
    ),
    joins=(
        Join(
            "revenue_fact",
            LAB_ORDERS,
            {"order_id": "order_id"},
            Cardinality.MANY_TO_ONE,
        ),
    ),
    derived={
        "revenue_per_order": ratio_of("revenue", "order_count", "usd"),
        "cumulative_revenue": running_total_of("revenue", along="rec_month"),
    },
)

_BOOKED_BUCKETS = (*BUCKETS, "booked_revenue")
BOOKED = Model(
    View(
        "booked_by_order",
        primary_key=("order_id",),
        dimensions={
            "bill_type": "bill_type",
            "product": "product",
            "completed_month": month_start("completed_at"),
        },
        measures={
            "order_count": count_of(),
            **{f"total_{bucket}": sum_of(bucket) for bucket in _BOOKED_BUCKETS},
            **{f"avg_{bucket}": average_of(bucket) for bucket in _BOOKED_BUCKETS},
        },
    )
)

# Maps each date grain to the dimension that holds a booked entry's period start date.
PERIODS = {
    "date": "rec_date",
    **{period: f"rec_{period}" for period in ("week", "month", "quarter", "year")},
}
_CORRECTION_TYPES = (*BUCKETS["trueups"], *BUCKETS["adjustments"])
BOOKED_ENTRIES = Model(
    View(
        "booked_entries",
        primary_key=("order_id", "entry_no"),
        dimensions={
            "rec_date": "rec_date",
            **{
                name: period_start("rec_date", grain)
                for grain, name in PERIODS.items()
                if grain != "date"
            },
            "revenue_type": "revenue_type",
            "booked_type": f"if(NOT {one_of('revenue_type', _CORRECTION_TYPES)}, 'Recurring Revenue', revenue_type)",
        },
        measures={
            "revenue": sum_of("revenue"),
            "entry_count": count_of(),
            "distinct_entries": count_of(
                where="NOT is_repeat AND rec_date IS NOT NULL AND revenue_type IS NOT NULL AND revenue IS NOT NULL"
            ),
            "order_count": distinct_count_of("order_id"),
        },
    ),
    joins=(
        Join(
            "booked_entries",
            View(
                "lab_orders",
                LAB_ORDERS.primary_key,
                LAB_ORDERS.dimensions,
                {"charges": sum_of("total_charges")},
            ),
            {"order_id": "order_id"},
            Cardinality.MANY_TO_ONE,
        ),
    ),
)

# Maps each revenue type to its correcting entry type: a payer or patient true-up, otherwise an adjustment.
_CORRECTION_TYPE_EXPR = first_matching_label(
    {
        "payer_trueup": one_of(
            "revenue_type", (*BUCKETS["payer_revenue"], "payer_trueup")
        ),
        "patient_trueup": one_of(
            "revenue_type",
            (
                *BUCKETS["customer_revenue"],
                *BUCKETS["self_pay_revenue"],
                "patient_trueup",
            ),
        ),
    },
    otherwise="adjustment",
)


def compare_with_books(closed_revenue: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile closed and booked revenue per order and party, to the cent, and return the non-zero true-ups."""
    posted = orders.selectExpr("order_id", "inline(booked)")
    combined = union_by_name(
        [
            closed_revenue.withColumnRenamed("revenue", "accrued"),
            posted.withColumnRenamed("revenue", "booked"),
        ]
    )
    # Round to six decimal places first so floating-point error cannot affect how half a cent is rounded.
    totals = combined.groupBy(
        "order_id", *named_columns(revenue_type=_CORRECTION_TYPE_EXPR)
    ).agg(
        *named_columns(
            accrued=money(money(total("accrued"), scale=6)),
            booked=money_total("booked"),
        )
    )
    return totals.select("*", *named_columns(true_up=money("accrued - booked"))).filter(
        "true_up != 0"
    )


def revenue_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = ("rec_month", "aggregate_type", "product"),
    measures: Sequence[str] = (
        "revenue",
        "order_count",
        "revenue_per_order",
        "cumulative_revenue",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    limit: int | None = None,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Query closed revenue joined to its orders. Defaults to monthly and cumulative revenue by product."""
    tables = open_prunable_stages(spark, data_dir, output_dir, STAGES, "revenue_fact")
    tables["lab_orders"] = read_table(spark, data_dir, "lab_orders")
    return REVENUE.query(
        tables, dimensions, measures, filters, sort, limit, subtotals, pivot
    )


def booked_revenue_averages(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("bill_type", "product"),
    measures: Sequence[str] = (
        "order_count",
        *(f"avg_{bucket}" for bucket in _BOOKED_BUCKETS),
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    limit: int | None = None,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Average each booked revenue bucket over the orders with entries in that bucket, by bill type and product."""
    buckets = bucket_entries(
        read_table(spark, data_dir, "lab_orders"), keeping=("product", "completed_at")
    )
    return BOOKED.query(
        {"booked_by_order": buckets},
        dimensions,
        measures,
        filters,
        sort,
        limit,
        subtotals,
        pivot,
    )


def booked_revenue_by_period(
    spark: SparkSession,
    data_dir: str,
    grains: Sequence[str] = tuple(PERIODS),
    dimensions: Sequence[str] = ("revenue_type", "booked_type"),
    measures: Sequence[str] = (
        "revenue",
        "entry_count",
        "distinct_entries",
        "order_count",
    ),
    filters: Mapping[str, Filter | None] | None = None,
) -> DataFrame:
    """Aggregate posted revenue by type and recognition date at each grain, reporting corrections separately."""
    orders = read_table(spark, data_dir, "lab_orders")
    period_cols = resolve_choices("grain", grains, PERIODS)
    tables = {"booked_entries": posted_entries(orders), "lab_orders": orders}
    grouping_sets = {
        grain: [period_col, *dimensions] for grain, period_col in period_cols.items()
    }
    period_start_expr = case(
        (f"request = {literal(grain)}", period_col)
        for grain, period_col in period_cols.items()
    )
    totals = BOOKED_ENTRIES.query_sets(tables, grouping_sets, measures, filters)
    return totals.selectExpr(
        "request AS grain",
        f"{period_start_expr} AS period_start",
        *dimensions,
        *measures,
    )


def revenue_true_ups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose true-up entries that reconcile each order's booked revenue with its closed revenue, to the cent.

    Earlier true-ups and adjustments count as booked, so a rerun after posting the proposals returns no rows.
    """
    return compare_with_books(
        revenue_fact(spark, data_dir, output_dir),
        read_table(spark, data_dir, "lab_orders"),
    )
