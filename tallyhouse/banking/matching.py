"""Match bank deposits to posted payments and insurer batches, with one matcher per payment channel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.batches import claim_batches
from tallyhouse.banking.feeds import FIRST_OPEN_DAY, card_deposits, open_deposits
from tallyhouse.functions.expressions import (
    inline_structs,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.numbers import money, sum_where
from tallyhouse.functions.text import (
    after_dash,
    before,
    empty_to_null,
    last_digits,
    strip_leading_zeros,
)
from tallyhouse.laboratory.cash import MONEY_IN, NET_CASH, exclude_voided_payments
from tallyhouse.operators.cascade import MatchStep, match_cascade
from tallyhouse.operators.joins import (
    Tolerance,
    anti_join,
    tolerance_join,
    skew_aware_join,
)
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_tables

# Two amounts match if their absolute difference is less than this value.
AMOUNT_TOLERANCE = 5

# Payment methods that each matcher sums into the receipt amount.
CASCADE_METHODS = ("chck", "et", "ref")
WIRE_METHODS = MONEY_IN
BULK_METHODS = ("chck",)
CARD_DIRECTIONS = {"cc": "Payment", "ref": "Refund"}

# A card payment split across two invoices has a suffix that is not part of the processor's charge ID.
CHARGE_ID = "replace(transaction_id, ' TANDEM', '')"


def posted_totals(payments: DataFrame, methods: Sequence[str] = NET_CASH) -> DataFrame:
    """Sum non-voided payments by transaction ID, one column per payment method. A check may pay many invoices."""
    totals = {
        method: sum_where("amount", f"pay_method = {literal(method)}")
        for method in methods
    }
    return (
        exclude_voided_payments(payments, methods)
        .filter("transaction_id != ''")
        .groupBy("transaction_id")
        .agg(*named_columns(**totals))
    )


def select_receipts(totals: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Filter :func:`posted_totals` output to transactions with any of ``methods`` and sum those amounts."""
    amount = money(" + ".join(f"coalesce({method}, 0)" for method in methods))
    return totals.dropna(how="all", subset=methods).select(
        "transaction_id", *named_columns(receipt_amount=amount)
    )


def match_remittances(deposits: DataFrame, batches: DataFrame) -> DataFrame:
    """Match deposits to insurer batches, trying each trace number format that banks use."""
    trace = strip_leading_zeros("recon_key")
    net_tolerance = Tolerance(
        "deposit_amount", "batch_paid - adjustments", AMOUNT_TOLERANCE
    )
    gross_tolerance = Tolerance("deposit_amount", "batch_paid", AMOUNT_TOLERANCE)
    within_30_days = _paid_within(30)
    within_60_days = _paid_within(60)
    steps = (
        MatchStep(
            trace, strip_leading_zeros("trace_number"), (net_tolerance, within_30_days)
        ),
        MatchStep(
            last_digits("recon_key"),
            last_digits("trace_number"),
            (net_tolerance, within_60_days),
        ),
        MatchStep(
            trace,
            strip_leading_zeros("replace(trace_number, ' ', '')"),
            (gross_tolerance, within_30_days),
        ),
        MatchStep(trace, after_dash("trace_number"), (gross_tolerance, within_30_days)),
        MatchStep(
            trace, "substring(trace_number, 1, 16)", (gross_tolerance, within_30_days)
        ),
        MatchStep(
            trace, "substring(trace_number, 1, 8)", (gross_tolerance, within_30_days)
        ),
    )
    nonzero_deposits = deposits.filter("deposit_amount != 0").select(
        "line_id", "deposit_date", "deposit_amount", "recon_key"
    )
    return match_cascade(nonzero_deposits, batches, "line_id", steps).select(
        "line_id",
        "batch_id",
        "match_step",
        "deposit_amount",
        "batch_paid",
        "adjustments",
    )


def match_payments(deposits: DataFrame, totals: DataFrame) -> DataFrame:
    """Match deposits to posted checks or transfers by account and check number, full number, then last digits."""
    posted_account = last_digits(before("transaction_id", "'-'"), 10)
    posted_check_key = _account_check_key(
        posted_account, last_digits(after_dash("transaction_id"))
    )
    bank_number = strip_leading_zeros("recon_key")
    posted_number = strip_leading_zeros("transaction_id")
    # Short numbers can collide, so amounts must also match. Long numbers skip that check by using 0 on both sides.
    short_number_tolerance = Tolerance(
        f"if(length({bank_number}) < 8, deposit_amount, 0)",
        f"if(length({posted_number}) < 8, receipt_amount, 0)",
        AMOUNT_TOLERANCE,
    )
    amount_tolerance = Tolerance("deposit_amount", "receipt_amount", AMOUNT_TOLERANCE)
    steps = (
        MatchStep(
            _account_check_key(strip_leading_zeros("account_no"), bank_number),
            f"if(contains(transaction_id, '-'), {posted_check_key}, NULL)",
        ),
        MatchStep(bank_number, posted_number, (short_number_tolerance,)),
        MatchStep(
            last_digits("recon_key"), last_digits("transaction_id"), (amount_tolerance,)
        ),
    )
    candidate_deposits = deposits.select(
        "line_id", "deposit_amount", "account_no", "recon_key"
    )
    return match_cascade(
        candidate_deposits, select_receipts(totals, CASCADE_METHODS), "line_id", steps
    ).select(
        "line_id", "transaction_id", "match_step", "deposit_amount", "receipt_amount"
    )


def match_cards(
    deposits: DataFrame, totals: DataFrame, first_day: date = FIRST_OPEN_DAY
) -> DataFrame:
    """Match card deposits to posted card payments or refunds on charge ID and direction."""
    unpivot_expr = inline_structs(
        struct_of(direction=literal(direction), receipt_amount=method)
        for method, direction in CARD_DIRECTIONS.items()
    )
    posted = totals.selectExpr("transaction_id", unpivot_expr).filter(
        "receipt_amount IS NOT NULL"
    )
    matched = skew_aware_join(
        deposits.filter(f"deposit_date >= {literal(first_day)} AND recon_key != ''"),
        posted.selectExpr("*", f"{CHARGE_ID} AS recon_key"),
        ["recon_key", "direction"],
    )
    return matched.select(
        "line_id",
        "transaction_id",
        "direction",
        "deposit_amount",
        "fee",
        "receipt_amount",
    )


def match_wires(deposits: DataFrame, totals: DataFrame) -> DataFrame:
    """Match deposits to payments posted with the bank reference as their transaction ID."""
    matched = skew_aware_join(
        deposits.selectExpr(
            "*", f"{strip_leading_zeros('bank_ref')} AS wire_number"
        ).filter("wire_number != ''"),
        select_receipts(totals, WIRE_METHODS).selectExpr(
            "*", f"{strip_leading_zeros('transaction_id')} AS wire_number"
        ),
        ["wire_number"],
    )
    return matched.select(
        "line_id", "transaction_id", "deposit_date", "deposit_amount", "receipt_amount"
    )


def match_bulk_checks(
    deposits: DataFrame, batches: DataFrame, totals: DataFrame
) -> DataFrame:
    """Match each check in a bulk deposit to insurer batches, falling back to posted checks."""

    def with_match_columns(
        df: DataFrame, number_col: str, amount_col: str
    ) -> DataFrame:
        return df.select(
            "*",
            *named_columns(
                check_number=strip_leading_zeros(after_dash(number_col)),
                matched_amount=amount_col,
            ),
        )

    check_keys = ["line_id", "check_number"]
    exploded = deposits.selectExpr(
        "line_id",
        "deposit_date",
        "explode(array_distinct(check_numbers)) AS check_number",
    )
    checks = exploded.filter("check_number != ''")
    batch_matches = tolerance_join(
        checks,
        with_match_columns(batches, "trace_number", "batch_paid"),
        ["check_number"],
        [_paid_within(30)],
    )
    payment_matches = skew_aware_join(
        anti_join(checks, batch_matches, check_keys),
        with_match_columns(
            select_receipts(totals, BULK_METHODS), "transaction_id", "receipt_amount"
        ),
        ["check_number"],
    )
    return union_by_name([batch_matches, payment_matches]).select(
        *check_keys, "batch_id", "transaction_id", "matched_amount"
    )


def match_by_hand(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Join bank lines to their manually assigned batches."""
    assignments = (
        lines.selectExpr("line_id", "manual_batch_id AS batch_id").dropna().distinct()
    )
    return skew_aware_join(assignments, batches, ["batch_id"]).select(
        "line_id", "batch_id", "batch_paid", "adjustments"
    )


def remittance_match_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match deposits to insurer batches using six progressively looser trace number comparisons.

    Amounts must match within 5 and dates within 30 days (60 in the second step). For each deposit, only the
    batches from the first matching step are returned.
    """
    lines, remittances = read_tables(spark, data_dir, "bank_lines", "remittances")
    matches = match_remittances(open_deposits(lines), claim_batches(remittances))
    return Store(spark, output_dir).write("remittance_match_cascade", matches)


def payment_match_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match deposits to posted checks and electronic payments using three transaction ID formats."""
    lines, payments = read_tables(spark, data_dir, "bank_lines", "payments")
    matches = match_payments(
        open_deposits(lines), posted_totals(payments, CASCADE_METHODS)
    )
    return Store(spark, output_dir).write("payment_match_cascade", matches)


def card_payment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match posted card payments and refunds to the processor's paid-out lines."""
    lines, payments = read_tables(spark, data_dir, "bank_lines", "payments")
    matches = match_cards(
        card_deposits(lines), posted_totals(payments, list(CARD_DIRECTIONS))
    )
    return Store(spark, output_dir).write("card_payment_match", matches)


def wire_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming wires to posted payments by bank reference, regardless of amount."""
    lines, payments = read_tables(spark, data_dir, "bank_lines", "payments")
    matches = match_wires(open_deposits(lines), posted_totals(payments, WIRE_METHODS))
    return Store(spark, output_dir).write("wire_match", matches)


def bulk_deposit_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode a collection service's bulk deposits into checks and match each to a batch or payment."""
    lines, remittances, payments = read_tables(
        spark, data_dir, "bank_lines", "remittances", "payments"
    )
    matches = match_bulk_checks(
        open_deposits(lines),
        claim_batches(remittances),
        posted_totals(payments, BULK_METHODS),
    )
    return Store(spark, output_dir).write("bulk_deposit_match", matches)


def _paid_within(days: int) -> Tolerance:
    return Tolerance("unix_date(deposit_date)", "unix_date(date_paid)", days)


def _account_check_key(account: str, check: str) -> str:
    """Build a composite join key from an account and a check number; null if either is null or empty."""
    return f"concat(length({account}), ':', {empty_to_null(account)}, {empty_to_null(check)})"
