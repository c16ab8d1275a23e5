"""Payment lag metrics: the time from test completion to cash receipt."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import (
    days_between,
    month_start,
    months_between,
    week_start,
)
from tallyhouse.functions.expressions import (
    inline_structs,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.numbers import money, money_total, ratio, total
from tallyhouse.laboratory.cash import (
    MONEY_IN,
    NET_CASH,
    YIELD_DAYS,
    compute_cohort_cash,
    compute_invoice_cash,
    is_mature_week,
    exclude_duplicate_batches,
    exclude_voided_payments,
)
from tallyhouse.laboratory.claims import IS_COMPLETED_CLAIM
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.revenue.lookback import HORIZONS
from tallyhouse.sources.tables import read_tables

# Patient collections are treated as final this many calendar months after completion.
MONTHS_TO_SETTLE = 12
PERCENTILES = (50, 90, 99)


def compute_yield_by_cohort(
    orders: DataFrame, payments: DataFrame, remittances: DataFrame, today: date
) -> DataFrame:
    """Compute total cash and average cash per mature claim, by completion week and horizon."""
    claims = orders.filter(IS_COMPLETED_CLAIM).selectExpr(
        "order_id", "invoice_id", "date(completed_at) AS completed_on"
    )
    payer_cash = exclude_duplicate_batches(remittances).selectExpr(
        "order_id", "date_paid AS paid_on", "paid AS cash"
    )
    facts = union_by_name(
        [
            claims.selectExpr("completed_on", "true AS is_claim"),
            skew_aware_join(payer_cash, claims, ["order_id"]),
            compute_cohort_cash(
                claims.drop("order_id"),
                compute_invoice_cash(exclude_voided_payments(payments, NET_CASH)),
            ),
        ]
    )
    lag_days = days_between("completed_on", "paid_on")
    daily = facts.groupBy("completed_on").agg(
        *named_columns(
            claims="count(is_claim)",
            **{
                f"cash_{horizon}": money_total("cash", where=f"{lag_days} <= {horizon}")
                for horizon in YIELD_DAYS
            },
        )
    )
    unpivoted = daily.selectExpr(
        "completed_on",
        "claims",
        inline_structs(struct_of(horizon=str(h), cash=f"cash_{h}") for h in YIELD_DAYS),
    )
    is_eligible = f"datediff({literal(today)}, completed_on) >= horizon"
    weekly = unpivoted.groupBy(
        *named_columns(completed_week=week_start("completed_on")), "horizon"
    ).agg(
        *named_columns(
            cash=money_total("cash"),
            eligible_claims=total("claims", where=is_eligible),
            eligible_cash=total("cash", where=is_eligible),
        )
    )
    is_mature = is_mature_week("completed_week", "horizon", today)
    avg_cash = f"if({is_mature}, {ratio('eligible_cash', 'eligible_claims')}, NULL)"
    return weekly.select(
        "completed_week",
        "horizon",
        "cash",
        "eligible_claims",
        *named_columns(avg_cash=avg_cash),
    )


def compute_unpaid_shares(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the outstanding share of patient cash per month and horizon, using only prior settled months."""
    claims = orders.filter("bill_type = 'in' AND completed_at IS NOT NULL").select(
        "invoice_id", *named_columns(target_month=month_start("completed_at"))
    )
    patient_cash = compute_cohort_cash(
        claims,
        compute_invoice_cash(exclude_voided_payments(payments, MONEY_IN), monthly=True),
    )
    lag_months = months_between("target_month", "paid_on")
    monthly = (
        union_by_name(
            [claims.selectExpr("target_month", "true AS is_claim"), patient_cash]
        )
        .groupBy("target_month")
        .agg(
            *named_columns(
                orders="count(is_claim)",
                final=money_total("cash", where=f"{lag_months} < {MONTHS_TO_SETTLE}"),
                **{
                    f"early_{horizon}": money_total(
                        "cash", where=f"{lag_months} <= {horizon + 1}"
                    )
                    for horizon in HORIZONS
                },
            )
        )
    )
    unpivoted = monthly.selectExpr(
        "target_month",
        "orders",
        "final",
        inline_structs(struct_of(horizon=str(h), early=f"early_{h}") for h in HORIZONS),
    )
    settled_window = f"""OVER (
        PARTITION BY horizon ORDER BY year(target_month) * 12 + month(target_month)
        RANGE BETWEEN UNBOUNDED PRECEDING AND {MONTHS_TO_SETTLE} PRECEDING)"""
    history = unpivoted.select(
        "target_month",
        "horizon",
        *named_columns(
            history_orders=f"sum(orders) {settled_window}",
            early_cash=money(f"sum(early) {settled_window}"),
            final_cash=money(f"sum(final) {settled_window}"),
        ),
    )
    return history.filter("history_orders > 0").select(
        "*", *named_columns(lag_factor=ratio("final_cash - early_cash", "final_cash"))
    )


def compute_lag_percentiles(orders: DataFrame, remittances: DataFrame) -> DataFrame:
    """Compute percentiles of the days from completion to payment, per payer and product.

    Lags are whole days, so their histogram has a bounded size, supports map-side partial aggregation, and
    yields exact percentiles.
    """
    paid_lines = (
        exclude_duplicate_batches(remittances)
        .filter("paid > 0 AND date_paid IS NOT NULL")
        .select("order_id", "date_paid")
    )
    histogram = (
        skew_aware_join(
            paid_lines, orders.filter("completed_at IS NOT NULL"), ["order_id"]
        )
        .groupBy(
            "payer_id",
            "product",
            *named_columns(lag=days_between("completed_at", "date_paid")),
        )
        .agg(*named_columns(lines="count(*)"))
    )
    cumulative = histogram.select(
        "*",
        *named_columns(
            lines_so_far="sum(lines) OVER (PARTITION BY payer_id, product ORDER BY lag)",
            all_lines="sum(lines) OVER (PARTITION BY payer_id, product)",
        ),
    )
    percentiles = {
        f"p{p}": f"min(lag) FILTER (WHERE 100 * lines_so_far >= {p} * all_lines)"
        for p in PERCENTILES
    }
    return cumulative.groupBy("payer_id", "product").agg(
        *named_columns(line_count="sum(lines)", **percentiles)
    )


def cash_yield_curve(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Report the cash collected per claim within 15 to 365 days of completion, for mature weekly cohorts."""
    return compute_yield_by_cohort(
        *read_tables(spark, data_dir, "lab_orders", "payments", "remittances"), today
    )


def payment_lag_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive lag factors from payment history and write them as rows that can replace the manual reference sheet."""
    store = Store(spark, output_dir)
    factors = store.write(
        "payment_lag_factors",
        compute_unpaid_shares(*read_tables(spark, data_dir, "lab_orders", "payments")),
    )
    store.write(
        "lag_patient_sheet",
        factors.selectExpr(
            "'lag_patient' AS sheet",
            "target_month AS start_date",
            "horizon",
            "lag_factor AS factor",
        ),
    )
    return factors


def approx_payment_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail payment lag in days per payer and product, to help choose lookback horizons."""
    return compute_lag_percentiles(
        *read_tables(spark, data_dir, "lab_orders", "remittances")
    )
