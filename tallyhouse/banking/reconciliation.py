"""Bank reconciliation pipeline: materialized stages for feeds, matching and match status, plus their reports."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking import feeds, matching
from tallyhouse.banking.batches import claim_batches
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import (
    array_of,
    decode,
    first_matching_label,
    literal,
    named_columns,
    one_of,
)
from tallyhouse.functions.numbers import money, money_total, ratio
from tallyhouse.laboratory.cash import (
    exclude_duplicate_batches,
    exclude_voided_payments,
)
from tallyhouse.laboratory.network import with_network
from tallyhouse.operators.allocation import split_evenly
from tallyhouse.operators.joins import (
    anti_join,
    with_match_flag,
    lookup,
    skew_aware_join,
)
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.operators.stacking import (
    fill_nulls_with_zero,
    union_by_name,
    union_with_label,
)
from tallyhouse.plans.layouts import by_date
from tallyhouse.plans.stages import Stage, build_stage
from tallyhouse.sources.tables import get_reference_sheet

# Match sources in priority order. Each deposit uses the first source that has a match.
MATCH_PRIORITY = ("remittance", "payment", "card", "wire", "bulk", "manual")

RECONCILIATION_COLUMNS = """
    line_id bigint, deposit_date date, deposit_amount decimal(28,2), match_source string, match_count bigint,
    recorded decimal(28,2), adjustment decimal(28,2), variance decimal(28,2), match_type string"""
TRANSACTION_COLUMNS = """
    line_id bigint, remittance_id bigint, payment_id bigint, order_id bigint, deposit_date date,
    match_source string, amount double, network string, recognition_date date"""

_DEPOSIT_COLUMNS = ("line_id", "match_source", "deposit_date")


def stack_matches(
    remittance: DataFrame,
    payment: DataFrame,
    card: DataFrame,
    wire: DataFrame,
    bulk: DataFrame,
    manual: DataFrame,
) -> DataFrame:
    """Union all matches into one schema. Each references a batch, or a transaction and its summed payment methods."""

    def build_receipt_columns(amount_col: str, methods: Iterable[str]) -> list[str]:
        return [
            "line_id",
            "transaction_id",
            f"{amount_col} AS recorded",
            f"{array_of(methods)} AS pay_methods",
        ]

    batch_columns = [
        "line_id",
        "batch_id",
        "batch_paid AS recorded",
        "adjustments AS adjustment",
    ]
    card_method = decode(
        "direction",
        {direction: method for method, direction in matching.CARD_DIRECTIONS.items()},
    )
    matches_by_source = {
        "remittance": remittance.selectExpr(*batch_columns),
        "payment": payment.selectExpr(
            *build_receipt_columns(
                "receipt_amount", map(literal, matching.CASCADE_METHODS)
            )
        ),
        "card": card.selectExpr(
            *build_receipt_columns("receipt_amount", [card_method]), "fee AS adjustment"
        ),
        "wire": wire.selectExpr(
            *build_receipt_columns(
                "receipt_amount", map(literal, matching.WIRE_METHODS)
            )
        ),
        "bulk": bulk.selectExpr(
            *build_receipt_columns(
                "matched_amount", map(literal, matching.BULK_METHODS)
            ),
            "batch_id",
        ),
        "manual": manual.selectExpr(*batch_columns),
    }
    return union_with_label(matches_by_source, "match_source")


def give_verdicts(
    bank: DataFrame,
    cards: DataFrame,
    identifiers: DataFrame,
    matches: DataFrame,
    first_day: date,
) -> DataFrame:
    """Return each deposit with its highest-priority match source, recorded amount, variance and match status."""
    # A card payout appears as a single bank line. Exclude it and reconcile its individual charges instead.
    credits = bank.filter(f"{one_of('type_code', feeds.DEBIT_CODES)} IS NOT TRUE")
    credits = anti_join(
        credits, identifiers.filter("transfer_id IS NOT NULL"), ["line_id"]
    )
    deposits = union_by_name(
        df.select("line_id", "deposit_date", "deposit_amount")
        for df in (credits, cards)
    )

    source_totals = matches.groupBy("line_id", "match_source").agg(
        *named_columns(
            match_count="count(*)",
            recorded=money_total("recorded"),
            adjustment="max(adjustment)",
            priority=f"array_position({array_of(map(literal, MATCH_PRIORITY))}, match_source)",
        )
    )
    best_sources = first_per_key(source_totals, ["line_id"], ["priority"]).drop(
        "priority"
    )
    enriched_deposits = lookup(
        deposits.filter(f"deposit_date >= {literal(first_day)}"),
        best_sources,
        ["line_id"],
    )
    match_type_expr = first_matching_label(
        {
            "Unmatched": "match_source IS NULL OR variance IS NULL",
            "Matched No Var": f"abs(variance) < {matching.AMOUNT_TOLERANCE}",
        },
        otherwise="Matched With Var",
    )
    return (
        fill_nulls_with_zero(
            enriched_deposits, ["match_count", "recorded", "adjustment"]
        )
        .select(
            "*",
            *named_columns(variance=money("deposit_amount - recorded + adjustment")),
        )
        .select("*", *named_columns(match_type=match_type_expr))
    )


def select_best_matches(reconciliation: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the matches from each deposit's highest-priority source, with ``deposit_date`` added."""
    return skew_aware_join(
        matches, reconciliation.select(*_DEPOSIT_COLUMNS), ["line_id", "match_source"]
    )


def expand_matches(
    reconciliation: DataFrame,
    matches: DataFrame,
    remittances: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    sheets: DataFrame,
) -> DataFrame:
    """Expand each deposit's best matches into order-level remittance lines and payments.

    A payment is split evenly across the patient orders on its invoice.
    """
    best_matches = select_best_matches(reconciliation, matches)
    claim_lines = (
        exclude_duplicate_batches(remittances)
        .filter("order_id IS NOT NULL")
        .selectExpr(
            "batch_id",
            "remittance_id",
            "order_id",
            "double(coalesce(paid, 0)) AS amount",
        )
    )
    matched_remittances = skew_aware_join(
        best_matches.select(*_DEPOSIT_COLUMNS, "batch_id"), claim_lines, ["batch_id"]
    )

    matched_payments = skew_aware_join(
        best_matches.selectExpr(
            *_DEPOSIT_COLUMNS, "transaction_id", "explode(pay_methods) AS pay_method"
        ),
        exclude_voided_payments(payments),
        ["transaction_id", "pay_method"],
    )
    invoice_orders = orders.filter(
        "bill_type IN ('in', 'cc') AND invoice_id IS NOT NULL"
    ).select("invoice_id", "order_id")
    matched_payments = matched_payments.selectExpr(
        *_DEPOSIT_COLUMNS, "payment_id", "invoice_id", "double(amount) AS amount"
    )
    allocated_payments = split_evenly(
        matched_payments, invoice_orders, "invoice_id", "amount"
    ).drop("invoice_id")

    order_attributes = with_network(orders, sheets).selectExpr(
        "order_id",
        "if(bill_type = 'in', network, NULL) AS network",
        "date(completed_at) AS completed_date",
    )
    recognition_date = """
        if(network = 'INN' OR completed_date IS NULL, completed_date, greatest(completed_date, deposit_date))"""
    transactions = lookup(
        union_by_name([matched_remittances.drop("batch_id"), allocated_payments]),
        order_attributes,
        ["order_id"],
    )
    return transactions.selectExpr("*", f"{recognition_date} AS recognition_date").drop(
        "completed_date"
    )


def summarize_months(reconciliation: DataFrame, sheets: DataFrame) -> DataFrame:
    """Aggregate counts and totals by deposit month, including the amount deposited per business day."""
    daily_totals = reconciliation.groupBy("deposit_date").agg(
        *named_columns(
            deposits="count(*)",
            unmatched="count_if(match_type = 'Unmatched')",
            with_variance="count_if(match_type = 'Matched With Var')",
            deposit_total=money_total("deposit_amount"),
            variance_total=money_total("variance"),
        )
    )
    calendar = get_reference_sheet(sheets, "business_day", "start_date AS deposit_date")
    monthly_totals = (
        with_match_flag(daily_totals, calendar, ["deposit_date"], "is_business_day")
        .groupBy(*named_columns(deposit_month=month_start("deposit_date")))
        .agg(
            *named_columns(
                deposits="sum(deposits)",
                unmatched="sum(unmatched)",
                with_variance="sum(with_variance)",
                deposit_total=money_total("deposit_total"),
                variance_total=money_total("variance_total"),
                business_days="count_if(is_business_day)",
            )
        )
    )
    return monthly_totals.select(
        "*", *named_columns(per_business_day=ratio("deposit_total", "business_days"))
    )


def build_reconciliation_stages(
    first_day: date = feeds.FIRST_OPEN_DAY,
) -> tuple[Stage, ...]:
    """Return the stages that reconcile deposits from ``first_day`` onward."""
    date_options = {"first_day": first_day}
    matchers = (
        Stage(
            "remittance_match_cascade",
            matching.match_remittances,
            ("open_deposits", "claim_batches"),
        ),
        Stage(
            "payment_match_cascade",
            matching.match_payments,
            ("open_deposits", "posted_totals"),
        ),
        Stage(
            "card_payment_match",
            matching.match_cards,
            ("card_gateway_deposits", "posted_totals"),
            options=date_options,
        ),
        Stage("wire_match", matching.match_wires, ("open_deposits", "posted_totals")),
        Stage(
            "bulk_deposit_match",
            matching.match_bulk_checks,
            ("open_deposits", "claim_batches", "posted_totals"),
        ),
        Stage(
            "manual_match", matching.match_by_hand, ("deposit_lines", "claim_batches")
        ),
    )
    return (
        Stage("deposit_lines", feeds.deposit_lines, ("bank_lines",)),
        Stage(
            "bank_feeds_consolidate",
            feeds.consolidate_feeds,
            ("deposit_lines",),
            layout=by_date("deposit_date"),
        ),
        Stage("card_gateway_deposits", feeds.card_deposits, ("deposit_lines",)),
        Stage(
            "open_deposits",
            feeds.open_deposits,
            ("deposit_lines",),
            options=date_options,
        ),
        Stage("posted_totals", matching.posted_totals, ("payments",)),
        Stage("claim_batches", claim_batches, ("remittances",)),
        *matchers,
        Stage(
            "deposit_matches",
            stack_matches,
            tuple(matcher.name for matcher in matchers),
        ),
        Stage(
            "deposit_reconciliation",
            give_verdicts,
            (
                "bank_feeds_consolidate",
                "card_gateway_deposits",
                "open_deposits",
                "deposit_matches",
            ),
            columns=RECONCILIATION_COLUMNS,
            options=date_options,
        ),
        Stage(
            "matched_transactions",
            expand_matches,
            (
                "deposit_reconciliation",
                "deposit_matches",
                "remittances",
                "payments",
                "lab_orders",
                "reference_sheets",
            ),
            columns=TRANSACTION_COLUMNS,
            layout=by_date("deposit_date"),
        ),
        Stage(
            "reconciliation_monthly_summary",
            summarize_months,
            ("deposit_reconciliation", "reference_sheets"),
        ),
    )


def deposit_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = feeds.FIRST_OPEN_DAY,
) -> DataFrame:
    """Run all matchers and return each deposit's match source, bank-to-book variance and match status.

    Rerunning with the same ``output_dir`` builds only the stages that are missing or stale.
    """
    return build_stage(
        spark,
        data_dir,
        output_dir,
        build_reconciliation_stages(first_day),
        "deposit_reconciliation",
    )


def matched_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = feeds.FIRST_OPEN_DAY,
) -> DataFrame:
    """List the transactions for each matched deposit, with their order and revenue recognition date.

    In-network revenue is recognized on order completion, all other revenue on the later of completion and deposit.
    """
    return build_stage(
        spark,
        data_dir,
        output_dir,
        build_reconciliation_stages(first_day),
        "matched_transactions",
    )


def reconciliation_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = feeds.FIRST_OPEN_DAY,
) -> DataFrame:
    """Report unmatched deposit counts and total bank-to-book variance by month."""
    stages = build_reconciliation_stages(first_day)
    return build_stage(
        spark, data_dir, output_dir, stages, "reconciliation_monthly_summary"
    )
