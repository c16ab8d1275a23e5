"""Payment history used to estimate accrual rates."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import month_start, months_between
from tallyhouse.functions.expressions import (
    inline_structs,
    named_columns,
    one_of,
    struct_of,
)
from tallyhouse.functions.numbers import money_total
from tallyhouse.functions.text import empty_to_null
from tallyhouse.laboratory.cash import (
    MONEY_IN,
    compute_invoice_cash,
    exclude_duplicate_batches,
    exclude_voided_payments,
)
from tallyhouse.laboratory.claims import IS_COMPLETED_CLAIM, PAYS_CASH
from tallyhouse.laboratory.network import with_network
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.stages import Stage, build_stage

# Horizon h includes cash received through the (h + 1)-th calendar month after completion.
HORIZONS = range(1, 7)
SEGMENT_KEYS = ("product", "panel", "payer_id", "plan_type", "plan_name")
_COHORT_KEYS = ("network", "pool", "completed_month", *SEGMENT_KEYS)

SEGMENT_COLUMNS = (
    "product string, panel string, payer_id bigint, plan_type string, plan_name string"
)


def completed_claims(orders: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return completed insured orders with their network, pool ('claim' or 'cash') and segment keys."""
    in_cash_pool = (
        f"{PAYS_CASH} OR (network = 'INN' AND claim_status = 'chose_consignment')"
    )
    return with_network(orders.filter(IS_COMPLETED_CLAIM), sheets).select(
        "order_id",
        "network",
        "product",
        "panel",
        "payer_id",
        "clinic_id",
        "claim_status",
        "total_charges",
        "invoice_id",
        "item_amount",
        *named_columns(
            pool=f"if({in_cash_pool}, 'cash', 'claim')",
            completed_date="date(completed_at)",
            completed_month=month_start("completed_at"),
            plan_type=empty_to_null("plan_type"),
            plan_name=empty_to_null("plan_name"),
            has_barcode="barcode IS NOT NULL",
        ),
    )


def lookback_base(
    claims: DataFrame, remittances: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate order counts, charges, and cumulative payer and patient cash by segment, month and horizon.

    Cash is summed for all horizons in a single pass. Only the aggregated totals are unpivoted by horizon.
    """
    is_abandoned = f"network = 'OON' AND {one_of('claim_status', ('canceled', 'chose_consignment'))}"
    claims = claims.filter(f"NOT ({is_abandoned})")
    lag_months = months_between("completed_month", "paid_on")
    payer_cash = skew_aware_join(
        exclude_duplicate_batches(remittances).selectExpr(
            "order_id", "date_paid AS paid_on", "paid"
        ),
        claims,
        ["order_id"],
    )
    patient_cash = skew_aware_join(
        claims,
        compute_invoice_cash(exclude_voided_payments(payments, MONEY_IN), monthly=True),
        ["invoice_id"],
    )
    facts = union_by_name(
        [
            claims.selectExpr(*_COHORT_KEYS, "order_id", "total_charges"),
            payer_cash.selectExpr(
                *_COHORT_KEYS, f"{lag_months} AS age", "paid AS payer_paid"
            ),
            patient_cash.selectExpr(
                *_COHORT_KEYS, f"{lag_months} AS age", "cash AS patient_paid"
            ),
        ]
    )
    paid_exprs = {
        f"{column}_{horizon}": money_total(column, where=f"age <= {horizon + 1}")
        for column in ("payer_paid", "patient_paid")
        for horizon in HORIZONS
    }
    totals = facts.groupBy(*_COHORT_KEYS).agg(
        *named_columns(
            orders="count(order_id)", charged=money_total("total_charges"), **paid_exprs
        )
    )
    return totals.selectExpr(
        *_COHORT_KEYS,
        inline_structs(
            struct_of(
                horizon=str(horizon),
                order_count="orders",
                charges="charged",
                payer_paid=f"payer_paid_{horizon}",
                patient_paid=f"patient_paid_{horizon}",
            )
            for horizon in HORIZONS
        ),
    )


STAGES = (
    Stage(
        "completed_claims",
        completed_claims,
        ("lab_orders", "reference_sheets"),
        columns=f"""
            order_id bigint, network string, pool string, completed_date date, completed_month date,
            {SEGMENT_COLUMNS}, clinic_id bigint, claim_status string, has_barcode boolean,
            total_charges decimal(18,2), invoice_id bigint, item_amount decimal(18,2)""",
    ),
    Stage(
        "accrual_lookback_base",
        lookback_base,
        ("completed_claims", "remittances", "payments"),
        columns=f"""
            network string, pool string, completed_month date, {SEGMENT_COLUMNS}, horizon int,
            order_count bigint, charges decimal(28,2), payer_paid decimal(28,2), patient_paid decimal(28,2)""",
    ),
)


def accrual_lookback_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the base table for all accrual rates: cumulative payments per claim segment at six horizons."""
    return build_stage(spark, data_dir, output_dir, STAGES, "accrual_lookback_base")
