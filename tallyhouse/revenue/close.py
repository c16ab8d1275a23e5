"""The revenue close: union all accrual stages into one fact table and pivot it by order."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import (
    inline_structs,
    named_columns,
    one_of,
    struct_of,
)
from tallyhouse.functions.numbers import NEGLIGIBLE, snap_to_zero, sum_where
from tallyhouse.operators.joins import anti_join, lookup
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.layouts import by_date
from tallyhouse.plans.stages import Stage, build_stage
from tallyhouse.revenue import accruals, consignment, flux

# Maps each column of the per-order table to the revenue types it sums.
ORDER_COLUMNS = {
    "inn_payer_revenue": ("inn_payer",),
    "oon_payer_revenue": ("oon_payer",),
    "patient_revenue": ("inn_patient", "oon_patient"),
    "cash_revenue": ("inn_cash", "oon_cash"),
    "flux_revenue": ("inn_flux", "oon_flux"),
    "self_pay_revenue": ("self_pay",),
    "consignment_revenue": ("consignment",),
    "comp_revenue": ("consignment_comp",),
}
ROLL_UPS = {
    "insurance_revenue": ("inn_payer_revenue", "oon_payer_revenue"),
    "customer_revenue": (
        "patient_revenue",
        "cash_revenue",
        "flux_revenue",
        "self_pay_revenue",
    ),
    "physician_revenue": ("consignment_revenue", "comp_revenue"),
    "total_revenue": tuple(ORDER_COLUMNS),
}


def apply_flux(
    in_network: DataFrame,
    out_of_network: DataFrame,
    factors: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return accruals for non-canceled orders, with the flux adjustment to their patient and cash revenue."""
    accrued_orders = _exclude_canceled_orders(
        union_by_name([in_network, out_of_network]), orders
    )
    enriched = lookup(
        accrued_orders, factors.select(*flux.FLUX_KEYS, "flux_factor"), flux.FLUX_KEYS
    )
    return enriched.selectExpr(
        "*",
        "coalesce((patient_revenue + cash_revenue) * (flux_factor - 1), 0) AS flux_revenue",
    )


def show_flux(*insured: DataFrame) -> DataFrame:
    """Return each order's patient revenue before and after the flux adjustment, omitting negligible amounts."""
    adjusted = apply_flux(*insured).selectExpr(
        "*", "patient_revenue + cash_revenue AS original_revenue"
    )
    return adjusted.filter(f"abs(original_revenue) >= {NEGLIGIBLE}").selectExpr(
        "order_id",
        *flux.FLUX_KEYS,
        "flux_factor",
        "original_revenue",
        "flux_revenue",
        "original_revenue + flux_revenue AS adjusted_revenue",
    )


def stack_revenue(
    in_network: DataFrame,
    out_of_network: DataFrame,
    factors: DataFrame,
    orders: DataFrame,
    clinic_revenue: DataFrame,
    self_pay: DataFrame,
) -> DataFrame:
    """Union all revenue streams into one row per order, revenue type and day, excluding canceled orders."""
    unpivot_expr = inline_structs(
        struct_of(
            revenue_type=f"if(network = 'INN', 'inn_{component}', 'oon_{component}')",
            revenue=f"{component}_revenue",
        )
        for component in ("payer", "patient", "cash", "flux")
    )
    insured_revenue = apply_flux(
        in_network, out_of_network, factors, orders
    ).selectExpr(
        "order_id",
        "completed_date AS rec_date",
        "network AS aggregate_type",
        unpivot_expr,
    )
    other_revenue = union_by_name(
        [
            clinic_revenue.filter("rec_date IS NOT NULL").selectExpr(
                "*", "'Consignment' AS aggregate_type"
            ),
            self_pay.select(
                "order_id",
                *named_columns(
                    revenue_type="'self_pay'",
                    rec_date="completed_date",
                    aggregate_type="'CC'",
                    revenue="double(accrual)",
                ),
            ),
        ]
    )
    return union_by_name(
        [insured_revenue, _exclude_canceled_orders(other_revenue, orders)]
    ).select(
        "order_id",
        "revenue_type",
        "rec_date",
        "aggregate_type",
        *named_columns(revenue=snap_to_zero("revenue")),
    )


def pivot_by_order(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Pivot to one row per order, with revenue by category (null if absent) and by paying party (never null)."""
    pivot_exprs = {
        column: snap_to_zero(
            sum_where("revenue", one_of("revenue_type", revenue_types))
        )
        for column, revenue_types in ORDER_COLUMNS.items()
    }
    rollup_exprs = {
        column: snap_to_zero(
            " + ".join(f"coalesce({component}, 0)" for component in components)
        )
        for column, components in ROLL_UPS.items()
    }
    pivoted = (
        union_by_name([fact, orders.select("order_id")])
        .groupBy("order_id")
        .agg(*named_columns(**pivot_exprs))
    )
    return pivoted.select("*", *named_columns(**rollup_exprs))


_INSURED_INPUTS = (
    "in_network_accrual",
    "out_of_network_accrual",
    "invoice_flux_factor",
    "lab_orders",
)
STAGES = (
    *accruals.STAGES,
    flux.STAGE,
    consignment.STAGE,
    Stage(
        "revenue_fact",
        stack_revenue,
        (*_INSURED_INPUTS, "consignment_revenue", "self_pay_accrual"),
        columns="order_id bigint, revenue_type string, rec_date date, aggregate_type string, revenue double",
        layout=by_date("rec_date"),
    ),
    Stage("flux_adjusted_revenue", show_flux, _INSURED_INPUTS, version=2),
    Stage("revenue_by_order", pivot_by_order, ("revenue_fact", "lab_orders")),
)


def revenue_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the revenue close: build every accrual stage and union all revenue streams into a long-format fact table.

    Reruns with the same ``output_dir`` build only missing or stale stages.
    """
    return build_stage(spark, data_dir, output_dir, STAGES, "revenue_fact")


def revenue_by_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report closed revenue as one row per order, with insurer, patient and clinic rollups."""
    return build_stage(spark, data_dir, output_dir, STAGES, "revenue_by_order")


def flux_adjusted_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each order's patient revenue, flux factor and resulting adjustment in the revenue close."""
    return build_stage(spark, data_dir, output_dir, STAGES, "flux_adjusted_revenue")


def _exclude_canceled_orders(df: DataFrame, orders: DataFrame) -> DataFrame:
    return anti_join(df, orders.filter("order_status = 'canceled'"), ["order_id"])
