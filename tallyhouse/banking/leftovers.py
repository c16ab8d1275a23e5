"""Fallback matchers for deposits with missing trace numbers, same-amount checks or multiple match candidates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.batches import compute_batch_totals
from tallyhouse.banking.feeds import deduplicate_lines
from tallyhouse.banking.matching import AMOUNT_TOLERANCE
from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.numbers import money
from tallyhouse.functions.text import empty_to_null, last_digits
from tallyhouse.laboratory.cash import exclude_voided_payments
from tallyhouse.operators.greedy import pair_closest
from tallyhouse.operators.joins import Tolerance, tolerance_join, with_group_aggregates
from tallyhouse.operators.pairing import pair_in_order
from tallyhouse.sources.tables import read_tables


def match_by_amount(
    lines: DataFrame, remittances: DataFrame, first_day: date
) -> DataFrame:
    """Match electronic credits with no trace number to all batches of equal net amount paid within five days."""
    is_untraced_credit = f"""
        type_code = '165' AND coalesce(recon_key, '') = '' AND amount != 0
        AND deposit_date >= {literal(first_day)}"""
    deposits = deduplicate_lines(lines, is_untraced_credit).select(
        "line_id",
        "deposit_date",
        *named_columns(deposit_amount="amount", net=money("amount")),
    )
    batches = compute_batch_totals(remittances).select(
        "batch_id", "date_paid", *named_columns(net=money("all_paid - adjustments"))
    )
    pairs = tolerance_join(
        deposits,
        batches,
        ["net"],
        [Tolerance("unix_date(deposit_date)", "unix_date(date_paid)", 5)],
    )
    pairs = pairs.selectExpr(
        "line_id",
        "batch_id",
        "deposit_amount",
        "datediff(deposit_date, date_paid) AS day_gap",
    )
    return with_group_aggregates(pairs, ["line_id"], candidates="count(*)")


def match_checks(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair posted checks with lockbox lines of the same date and amount, in ID order."""
    posted_checks = exclude_voided_payments(payments, ["chck"]).selectExpr(
        "payment_id", "date(paid_at) AS check_date", "amount"
    )
    lockbox_lines = deduplicate_lines(lines, "feed = 'lockbox'").selectExpr(
        "line_id", "deposit_date AS check_date", "amount"
    )
    pairs = pair_in_order(
        posted_checks, lockbox_lines, ["check_date", "amount"], "payment_id", "line_id"
    )
    return pairs.selectExpr(
        "payment_id", "line_id", "check_date", "amount", "int(occurrence) AS occurrence"
    )


def match_one_to_one(lines: DataFrame, remittances: DataFrame) -> DataFrame:
    """Greedily match deposits to batches one-to-one on the trace number's last digits, closest pairs first."""
    nonzero_lines = deduplicate_lines(lines, "feed != 'gateway' AND amount != 0")
    deposits = _select_match_candidates(
        nonzero_lines, "line_id", "recon_key", "amount", "deposit_date"
    )
    batches = _select_match_candidates(
        compute_batch_totals(remittances),
        "batch_id",
        "trace_number",
        "net",
        "date_paid",
    )
    pairs = pair_closest(
        deposits, batches, amount_limit=100 * AMOUNT_TOLERANCE, day_limit=60
    )
    return pairs.select(
        *named_columns(
            line_id="left_id", batch_id="right_id", amount_gap=money("amount_gap / 100")
        ),
        "day_gap",
    )


def amount_only_match(
    spark: SparkSession, data_dir: str, first_day: date = date(2017, 1, 1)
) -> DataFrame:
    """Return candidate insurer batches for deposits with no trace number, with a candidate count per deposit."""
    return match_by_amount(
        *read_tables(spark, data_dir, "bank_lines", "remittances"), first_day
    )


def pair_equal_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the n-th posted check with the n-th lockbox line for each date and amount."""
    return match_checks(*read_tables(spark, data_dir, "payments", "bank_lines"))


def one_to_one_deposit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deposits to batches one-to-one, preferring the smallest difference in amount, then in days."""
    return match_one_to_one(*read_tables(spark, data_dir, "bank_lines", "remittances"))


def _select_match_candidates(
    df: DataFrame, id_col: str, trace_col: str, amount_col: str, date_col: str
) -> DataFrame:
    return df.select(
        *named_columns(
            id=id_col,
            key=empty_to_null(last_digits(trace_col)),
            amount=f"cast({amount_col} * 100 AS decimal(28, 0))",
            day=f"unix_date({date_col})",
        )
    )
