"""Patient payments on invoices billed at the patient share, and the cash impact of the pricing policy."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import days_between, epoch_seconds
from tallyhouse.functions.expressions import (
    explode_values,
    first_matching_label,
    literal,
    named_columns,
    one_of,
)
from tallyhouse.functions.numbers import money, money_total, sum_where
from tallyhouse.laboratory.cash import (
    MONEY_IN,
    compute_insurer_cash,
    compute_invoice_totals,
    exclude_voided_payments,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import running_total
from tallyhouse.operators.stacking import (
    sum_by_key,
    fill_nulls_with_zero,
    union_by_name,
)
from tallyhouse.plans.expiry import Clock, get_or_build, utc_now
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_tables

AMOUNT_TIERS = (100, 350, 500, 1000)
DEADLINE_DAYS = (30, 60, 90)

# Expected patient collection rate, which decreases as the invoice amount increases.
EXPECTED_SHARE = first_matching_label(
    {
        Decimal("0.37"): "item_amount > 1000",
        Decimal("0.48"): "item_amount > 500",
        Decimal("0.60"): "item_amount > 350",
        Decimal("0.75"): "item_amount > 100",
    },
    otherwise=Decimal("0.90"),
)

# Multiplier that projects final collections on a recent invoice, by invoice age in days.
_UPLIFT = first_matching_label(
    {
        Decimal("1.08"): "age BETWEEN 91 AND 119",
        Decimal("1.15"): "age > 60",
        Decimal("1.40"): "age > 30",
    },
    otherwise=Decimal("1.00"),
)

_IS_INVOICED_AT_PATIENT_SHARE = "invoice_id IS NOT NULL AND patient_share = item_amount"


def with_patient_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's expected payment and its invoice's cash, COMP_HONOR and COMP_OPR write-off totals."""
    invoice_totals = compute_invoice_totals(
        exclude_voided_payments(payments),
        honor_comps=sum_where("amount", "transaction_id = 'COMP_HONOR'"),
        opr_comps=sum_where("amount", "transaction_id = 'COMP_OPR'"),
        paid=sum_where("amount", one_of("pay_method", MONEY_IN)),
    )
    enriched = fill_nulls_with_zero(
        lookup(orders, invoice_totals, ["invoice_id"]), ["paid"]
    )
    return enriched.select(
        "*",
        *named_columns(
            expected_payment=money(f"item_amount * {EXPECTED_SHARE}", scale=4)
        ),
    )


def sum_cash_before_deadlines(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum the cash received strictly before each deadline, per ``invoice_id`` and ``invoiced_at``.

    Deadlines are exact timestamps, so payments cannot be pre-aggregated by day. Instead, deadlines and payments
    are unioned into one timeline per invoice, and each deadline row takes the running total at that point.
    """
    distinct_invoices = invoices.select("invoice_id", "invoiced_at").dropna().distinct()
    deadlines = distinct_invoices.selectExpr(
        "*", f"{explode_values(DEADLINE_DAYS)} AS days"
    )
    cash = (
        exclude_voided_payments(payments, MONEY_IN)
        .selectExpr("invoice_id", "paid_at AS moment", "amount")
        .dropna()
    )
    timeline = union_by_name(
        [
            deadlines.selectExpr("*", "invoiced_at + make_dt_interval(days) AS moment"),
            sum_by_key(cash, ["invoice_id", "moment"]),
        ]
    )
    cumulative = running_total(
        timeline,
        ["invoice_id"],
        order="moment, days IS NULL",
        value="coalesce(amount, 0)",
        name="so_far",
        blocks=[f"floor({epoch_seconds('moment')} / 3600)"],
    )
    paid_exprs = {
        f"paid_{days}": money_total("so_far", where=f"days = {days}")
        for days in DEADLINE_DAYS
    }
    return (
        cumulative.filter("days IS NOT NULL")
        .groupBy("invoice_id", "invoiced_at")
        .agg(*named_columns(**paid_exprs))
    )


def compute_patient_share_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute expected and actual payments for orders invoiced at exactly the insurer-assigned patient share."""
    invoices = orders.filter(_IS_INVOICED_AT_PATIENT_SHARE)
    deadline_columns = [f"paid_{days}" for days in DEADLINE_DAYS]
    enriched = lookup(
        with_patient_payments(invoices, payments),
        sum_cash_before_deadlines(invoices, payments),
        ["invoice_id", "invoiced_at"],
    )
    return fill_nulls_with_zero(enriched, deadline_columns).selectExpr(
        "order_id",
        " + ".join(f"int(item_amount >= {threshold})" for threshold in AMOUNT_TIERS)
        + " AS amount_tier",
        "expected_payment",
        "honor_comps",
        "opr_comps",
        f"{money('item_amount - coalesce(honor_comps, 0)')} AS net_of_honor",
        "paid",
        *deadline_columns,
    )


def compute_policy_effects(
    orders: DataFrame, payments: DataFrame, remittances: DataFrame, today: date
) -> DataFrame:
    """Compute each claim's cash loss from honouring a low estimate and its cash gain from delayed filing.

    Delayed filing lets other providers exhaust the deductible, so the payer share increases from the first
    estimate to the last, or to the amount actually paid. Half of that increase is counted as a gain.
    """

    def payer_share_expr(index: int) -> str:
        return f"try_element_at(estimates, {index}).allowed - try_element_at(estimates, {index}).out_of_pocket"

    claims = with_patient_payments(orders.filter("claim_status IS NOT NULL"), payments)
    claims = lookup(claims, compute_insurer_cash(remittances), ["order_id"]).select(
        "*",
        *named_columns(
            age=days_between("invoiced_at", literal(today)),
            first_part=payer_share_expr(1),
            last_part=payer_share_expr(-1),
        ),
    )
    gain = "if(last_part IS NULL, 0, coalesce(insurer_paid, last_part)) - coalesce(first_part, 0)"
    loss = f"if({_IS_INVOICED_AT_PATIENT_SHARE} AND honor_comps > 0, expected_payment - paid * {_UPLIFT}, 0)"
    return claims.select(
        "order_id",
        *named_columns(
            cash_loss=money(loss, scale=4),
            cash_pickup=money(f"greatest({gain}, 0) * 0.5", scale=4),
        ),
    )


def historical_patient_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_to_live: timedelta = timedelta(hours=24),
    clock: Clock = utc_now,
) -> DataFrame:
    """Compare expected and actual payments on patient-share invoices. The result is cached for 24 hours by default."""

    def build(_now) -> DataFrame:
        return compute_patient_share_payments(
            *read_tables(spark, data_dir, "lab_orders", "payments")
        )

    return get_or_build(
        Store(spark, output_dir),
        "historical_patient_payments",
        build,
        time_to_live,
        clock,
    ).rows


def price_strategy_metrics(
    spark: SparkSession,
    data_dir: str,
    products: Sequence[str] | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Compare the cost of honouring price estimates with the gain from delayed filing, per claim."""
    orders, payments, remittances = read_tables(
        spark, data_dir, "lab_orders", "payments", "remittances"
    )
    if products is not None:
        orders = orders.filter(one_of("product", products))
    return compute_policy_effects(orders, payments, remittances, today)
