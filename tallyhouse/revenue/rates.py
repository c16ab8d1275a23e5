"""Expected payment rates for each month's claims, estimated from similar claims in earlier months.

The lookback for month M uses month M-3 as of horizon 1, month M-4 as of horizon 2, and so on, so it only
includes cash received before M began. Those collections are still incomplete, so they are grossed up by
the expected outstanding share from the lag sheets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import literal, named_columns, one_of
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.fallback import Fallback, match_history_with_fallback
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.stages import Stage, build_stage
from tallyhouse.revenue import lookback
from tallyhouse.revenue.lookback import SEGMENT_KEYS, SEGMENT_COLUMNS

# Length of the lookback window per network, in months.
LOOKBACK_MONTHS = {"INN": 6, "OON": 3}
# Lag sheet with the outstanding share for each payment column. In-network payers pay promptly and need none.
LAG_SHEETS = {
    "INN": {"patient_paid": "lag_patient"},
    "OON": {"payer_paid": "lag_oon_payer", "patient_paid": "lag_oon_patient"},
}
# Cap on the expected payment from an out-of-network cash-pay patient.
CASH_PRICE = 349

FALLBACKS = {
    ("INN", "claim"): Fallback(
        levels=(
            ("product", "panel", "payer_id", "plan_type", "plan_name"),
            ("product", "panel", "payer_id", "plan_type"),
            ("product", "panel", "payer_id", "plan_name"),
            ("product", "panel", "payer_id"),
            ("panel", "payer_id"),
            ("product", "payer_id"),
            ("product",),
        ),
        min_support=4,
    ),
    ("OON", "claim"): Fallback(
        levels=(
            ("product", "panel", "payer_id", "plan_type", "plan_name"),
            ("product", "panel", "payer_id", "plan_name"),
            ("product", "panel", "payer_id", "plan_type"),
            ("product", "panel", "payer_id"),
            ("panel", "payer_id"),
            ("product", "payer_id"),
            ("product", "panel"),
            ("product",),
        ),
    ),
    ("INN", "cash"): Fallback(
        levels=(("product", "payer_id"), ("product",)), min_support=4
    ),
    ("OON", "cash"): Fallback(
        levels=(
            ("panel", "payer_id"),
            ("product", "payer_id"),
            ("product", "panel"),
            ("product",),
        ),
    ),
}

_CASH_SEGMENT_KEYS = ("product", "panel", "payer_id")
_RATE_COLUMNS = f"""
    completed_month date, {SEGMENT_COLUMNS},
    match_level int, lookback_orders bigint, revenue_percent double, avg_payment double"""


def gross_up_history(base: DataFrame, sheets: DataFrame, network: str) -> DataFrame:
    """Shift history rows to their target month and gross up their payments to the expected final amounts.

    If a lag sheet applies but has no valid factor, the payment is set to 0.
    """
    lag_sheets = LAG_SHEETS[network]
    unpaid_shares = {
        name: f"max(factor) FILTER (WHERE sheet = {literal(name)})"
        for name in lag_sheets.values()
    }
    lag_factors = (
        sheets.filter(f"{one_of('sheet', unpaid_shares)} AND factor < 1")
        .groupBy(*named_columns(completed_month="start_date"), "horizon")
        .agg(*named_columns(**unpaid_shares))
    )
    shifted_history = base.filter(f"horizon <= {LOOKBACK_MONTHS[network]}").withColumn(
        "completed_month", expr("add_months(completed_month, horizon + 2)")
    )
    grossed_up_cols = {
        paid_col: expr(f"coalesce({paid_col} / (1 - {factor_col}), 0)")
        for paid_col, factor_col in lag_sheets.items()
    }
    return lookup(
        shifted_history, lag_factors, ["completed_month", "horizon"]
    ).withColumns(grossed_up_cols)


def estimate_rates(
    base: DataFrame, sheets: DataFrame, network: str, pool: str
) -> DataFrame:
    """Estimate the payer share of charges and average patient payment per segment and month for one pool."""
    pool_df = base.filter(f"network = {literal(network)} AND pool = {literal(pool)}")
    targets = pool_df.filter("horizon = 1").select(
        "completed_month", *(SEGMENT_KEYS if pool == "claim" else _CASH_SEGMENT_KEYS)
    )
    matched = match_history_with_fallback(
        targets,
        gross_up_history(pool_df, sheets, network),
        ["completed_month"],
        FALLBACKS[network, pool],
        support="lookback_orders",
        lookback_orders="order_count",
        charges="charges",
        payer_cash="payer_paid",
        patient_cash="patient_paid",
    )
    return matched.select(
        *targets.columns,
        "match_level",
        "lookback_orders",
        *named_columns(
            revenue_percent=ratio("payer_cash", "charges"),
            avg_payment=ratio("patient_cash", "lookback_orders"),
        ),
    )


def contracted_rates(base: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return rates for the in-network segments that have enough history."""
    return estimate_rates(base, sheets, "INN", "claim").filter(
        "match_level IS NOT NULL"
    )


def uncontracted_rates(base: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return rates for all out-of-network segments, with nulls where there is no history."""
    return estimate_rates(base, sheets, "OON", "claim")


def cash_rates(base: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the expected payment from cash-pay patients in both networks."""
    rates = union_with_label(
        {
            network: estimate_rates(base, sheets, network, "cash")
            for network in LOOKBACK_MONTHS
        },
        "network",
    )
    capped_payment = f"if(network = 'OON', least(coalesce(avg_payment, 0), {CASH_PRICE}), avg_payment)"
    return rates.select(
        "network",
        "completed_month",
        *_CASH_SEGMENT_KEYS,
        "match_level",
        *named_columns(avg_payment=capped_payment),
    )


_INPUTS = ("accrual_lookback_base", "reference_sheets")
STAGES = (
    *lookback.STAGES,
    Stage("in_network_rates", contracted_rates, _INPUTS, columns=_RATE_COLUMNS),
    Stage("out_of_network_rates", uncontracted_rates, _INPUTS, columns=_RATE_COLUMNS),
    Stage(
        "cash_pay_rates",
        cash_rates,
        _INPUTS,
        columns="""
            network string, completed_month date, product string, panel string, payer_id bigint,
            match_level int, avg_payment double""",
    ),
)


def in_network_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate in-network payer shares and patient payments at the first fallback level with at least four orders."""
    return build_stage(spark, data_dir, output_dir, STAGES, "in_network_rates")


def out_of_network_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate out-of-network payer shares and patient payments at the first fallback level with any history."""
    return build_stage(spark, data_dir, output_dir, STAGES, "out_of_network_rates")


def cash_pay_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate payments from insured patients who chose the cash price, using each network's fallback levels."""
    return build_stage(spark, data_dir, output_dir, STAGES, "cash_pay_rates")
