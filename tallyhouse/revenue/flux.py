"""Change in patient invoice amounts relative to the lookback window used for accrual rates.

Deductibles reset and prices change, so patients may owe more or less in a given month than during its lookback
window. The flux factor scales the patient accrual accordingly.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import case, literal, named_columns
from tallyhouse.functions.numbers import ratio, total
from tallyhouse.laboratory.cash import compute_invoice_totals
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.stages import Stage, build_stage
from tallyhouse.revenue import lookback
from tallyhouse.revenue.rates import LOOKBACK_MONTHS

FLUX_KEYS = ("network", "pool", "product", "completed_month")


def flux_factors(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Divide each month's average invoice, net of write-offs, by the mean of its lookback months' averages."""
    write_offs = compute_invoice_totals(
        payments.filter("pay_method = 'comp'"), written_off="sum(amount)"
    )
    invoiced = lookup(
        claims.dropna(subset=["product", "invoice_id"]), write_offs, ["invoice_id"]
    )
    monthly = invoiced.groupBy(*FLUX_KEYS).agg(
        *named_columns(
            avg_net=ratio(
                f"{total('item_amount')} - {total('written_off')}", "count(*)"
            )
        )
    )
    with_lookback = monthly.select(
        "*",
        *named_columns(
            lookback_months=f"int({_lookback_window_expr('count(avg_net)')})",
            lookback_avg=_lookback_window_expr("avg(avg_net)"),
        ),
    )
    return with_lookback.select(
        "*", *named_columns(flux_factor=ratio("avg_net", "lookback_avg"))
    )


def _lookback_window_expr(agg_expr: str) -> str:
    """Build SQL that evaluates ``agg_expr`` over the calendar-month lookback window for the row's network."""
    window = "PARTITION BY network, pool, product ORDER BY year(completed_month) * 12 + month(completed_month)"
    frames = {
        network: f"RANGE BETWEEN {months + 2} PRECEDING AND 3 PRECEDING"
        for network, months in LOOKBACK_MONTHS.items()
    }
    return case(
        (
            f"network = {literal(network)}",
            f"{agg_expr} OVER ({window} {frames[network]})",
        )
        for network in frames
    )


STAGE = Stage(
    "invoice_flux_factor",
    flux_factors,
    ("completed_claims", "payments"),
    columns="""
        network string, pool string, product string, completed_month date,
        avg_net double, lookback_months int, lookback_avg double, flux_factor double""",
)


def invoice_flux_factor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the ratio of each month's average net patient invoice to its lookback average."""
    return build_stage(
        spark, data_dir, output_dir, (*lookback.STAGES, STAGE), STAGE.name
    )
