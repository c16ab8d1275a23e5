"""Revenue accrued on completed orders ahead of cash collection."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import literal, named_columns, one_of
from tallyhouse.functions.numbers import money
from tallyhouse.laboratory.claims import PAYS_CASH, UNFILED_STATUSES
from tallyhouse.operators.joins import anti_join, with_match_flag, lookup
from tallyhouse.plans.stages import Stage, build_stage
from tallyhouse.revenue import rates
from tallyhouse.revenue.flux import FLUX_KEYS
from tallyhouse.revenue.lookback import SEGMENT_KEYS
from tallyhouse.sources.tables import get_reference_sheet

# Claim statuses that accrue neither payer nor patient revenue.
_COMMON_VOID_STATUSES = (
    "canceled",
    "on_hold",
    "denied",
    "retraction",
    *UNFILED_STATUSES,
)
VOID_STATUSES = {
    "INN": _COMMON_VOID_STATUSES,
    "OON": (*_COMMON_VOID_STATUSES, "unmatched_payer"),
}
# Claims completed before this date that are still in 'more_info' status are treated as void.
MORE_INFO_DEADLINE = date(2018, 1, 1)

SELF_PAY_COLLECTION_RATE = Decimal("0.95")

# Stored accruals include the join keys that the revenue close uses to look up the flux factor.
_ACCRUAL_COLUMNS = """
    order_id bigint, completed_date date, payer_revenue double, patient_revenue double, cash_revenue double,
    network string, pool string, product string, completed_month date"""


def accrue_claims(
    claims: DataFrame,
    claim_rates: DataFrame,
    cash_rates: DataFrame,
    sheets: DataFrame,
    network: str,
) -> DataFrame:
    """Apply a network's accrual rates to its orders. Patients of sponsored clinics are not billed."""
    network_filter = f"network = {literal(network)}"
    cash_join_keys = ["completed_month", "product", "panel", "payer_id"]
    cash_rates = cash_rates.filter(network_filter).selectExpr(
        *cash_join_keys, "avg_payment AS avg_cash_payment"
    )
    orders = claims.filter(f"{network_filter} AND has_barcode")
    enriched = lookup(
        orders, claim_rates, ["completed_month", *SEGMENT_KEYS], nulls_match=True
    )
    enriched = lookup(enriched, cash_rates, cash_join_keys, nulls_match=True)
    enriched = with_match_flag(
        enriched,
        get_reference_sheet(sheets, "sponsored_clinic", "clinic_id"),
        ["clinic_id"],
        "is_sponsored",
    )

    is_void = f"""(
        {one_of('claim_status', VOID_STATUSES[network])}
        OR (claim_status = 'more_info' AND completed_date < {literal(MORE_INFO_DEADLINE)}))"""
    payer_share = "if(network = 'OON' AND revenue_percent > 1, 1, revenue_percent)"
    return enriched.select(
        "order_id",
        "completed_date",
        *FLUX_KEYS,
        *named_columns(
            payer_revenue=f"if({is_void}, 0, coalesce({payer_share} * total_charges, 0))",
            patient_revenue=f"if({is_void} OR is_sponsored, 0, coalesce(avg_payment, 0))",
            cash_revenue=f"if({PAYS_CASH} AND NOT is_sponsored, coalesce(avg_cash_payment, 0), 0)",
        ),
    )


def accrue_self_pay(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compute expected collections for each completed, invoiced self-pay order, excluding test clinics."""
    invoiced = orders.filter("bill_type = 'cc'").dropna(
        subset=["completed_at", "invoice_id", "clinic_id"]
    )
    accrual = money(
        f"{literal(SELF_PAY_COLLECTION_RATE)} * coalesce(item_amount, 0)", scale=4
    )
    return anti_join(
        invoiced, get_reference_sheet(sheets, "test_clinic", "clinic_id"), ["clinic_id"]
    ).selectExpr(
        "order_id",
        "date(completed_at) AS completed_date",
        "clinic_id",
        "item_amount AS invoice_amount",
        f"{accrual} AS accrual",
    )


STAGES = (
    *rates.STAGES,
    Stage(
        "in_network_accrual",
        accrue_claims,
        ("completed_claims", "in_network_rates", "cash_pay_rates", "reference_sheets"),
        columns=_ACCRUAL_COLUMNS,
        options={"network": "INN"},
    ),
    Stage(
        "out_of_network_accrual",
        accrue_claims,
        (
            "completed_claims",
            "out_of_network_rates",
            "cash_pay_rates",
            "reference_sheets",
        ),
        columns=_ACCRUAL_COLUMNS,
        options={"network": "OON"},
    ),
    Stage(
        "self_pay_accrual",
        accrue_self_pay,
        ("lab_orders", "reference_sheets"),
        columns="""
            order_id bigint, completed_date date, clinic_id bigint,
            invoice_amount decimal(18,2), accrual decimal(28,4)""",
    ),
)


def in_network_accrual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accrue payer, patient and cash revenue for every completed in-network order, using historical rates."""
    return build_stage(spark, data_dir, output_dir, STAGES, "in_network_accrual").drop(
        *FLUX_KEYS
    )


def out_of_network_accrual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accrue revenue for every completed out-of-network order. Payer revenue is capped at total charges."""
    return build_stage(
        spark, data_dir, output_dir, STAGES, "out_of_network_accrual"
    ).drop(*FLUX_KEYS)


def self_pay_accrual(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accrue 95 percent of the invoiced amount for every completed self-pay order, excluding test clinics."""
    return build_stage(spark, data_dir, output_dir, STAGES, "self_pay_accrual")
