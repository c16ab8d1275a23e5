"""Book-to-bank reconciliation: find posted receipts that do not match exactly one deposit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.feeds import FIRST_OPEN_DAY
from tallyhouse.banking.reconciliation import (
    select_best_matches,
    build_reconciliation_stages,
)
from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.numbers import money
from tallyhouse.laboratory.cash import NET_CASH, exclude_voided_payments
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.stages import build_stages
from tallyhouse.sources.tables import read_table


def find_exceptions(
    best_matches: DataFrame,
    batches: DataFrame,
    payments: DataFrame,
    first_day: date,
    today: date,
) -> DataFrame:
    """Return the batches and payments that match zero or multiple deposits in ``best_matches``."""

    def with_deposit_counts(
        receipts: DataFrame, matches: DataFrame, *keys: str
    ) -> DataFrame:
        deposit_counts = matches.groupBy(*keys).agg(
            *named_columns(
                deposits="count(DISTINCT line_id)", first_line_id="min(line_id)"
            )
        )
        is_open = (
            f"amount != 0 AND coalesce(receipt_date >= {literal(first_day)}, true)"
        )
        return lookup(receipts.filter(is_open), deposit_counts, keys)

    batches = batches.select(
        "*",
        *named_columns(
            receipt_id="batch_id", receipt_date="date_paid", amount="batch_paid"
        ),
    )
    posted = exclude_voided_payments(payments, NET_CASH).select(
        "*", *named_columns(receipt_id="payment_id", receipt_date="date(paid_at)")
    )
    matches_by_method = best_matches.selectExpr(
        "*", "explode(pay_methods) AS pay_method"
    )
    receipts_by_type = {
        "batch": with_deposit_counts(batches, best_matches, "batch_id"),
        "payment": with_deposit_counts(
            posted, matches_by_method, "transaction_id", "pay_method"
        ),
    }
    return (
        union_with_label(receipts_by_type, "receipt_type")
        .filter("deposits IS DISTINCT FROM 1")
        .selectExpr(
            "receipt_type",
            "receipt_id",
            "receipt_date",
            f"{money('amount')} AS amount",
            "coalesce(deposits, 0) AS deposit_count",
            "first_line_id",
            "if(deposits IS NULL, 'unbanked', 'claimed_again') AS finding",
            f"datediff({literal(today)}, receipt_date) AS age_days",
        )
    )


def receipt_exceptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_OPEN_DAY,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """List posted payments and insurer batches that are unmatched or matched to multiple deposits."""
    stage_outputs = build_stages(
        spark,
        data_dir,
        output_dir,
        build_reconciliation_stages(first_day),
        "deposit_reconciliation",
    )
    best_matches = select_best_matches(
        stage_outputs["deposit_reconciliation"], stage_outputs["deposit_matches"]
    )
    return find_exceptions(
        best_matches,
        stage_outputs["claim_batches"],
        read_table(spark, data_dir, "payments"),
        first_day,
        today,
    )
