"""Transform the four raw bank feeds into deposits."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import (
    decode,
    first_matching_label,
    literal,
    named_columns,
)
from tallyhouse.functions.numbers import money, money_total
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.plans.layouts import by_date
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table

# The date on which the lockbox and direct feeds replaced uploaded statements.
FEED_CUTOVER = date(2016, 1, 1)
# Earlier deposits belong to closed periods and are not matched again.
FIRST_OPEN_DAY = date(2018, 1, 1)
# Bank type codes for debits: checks paid, outgoing wires, returned items, fees and other debits.
DEBIT_CODES = ("475", "495", "555", "661", "699")

# The direct feed's day boundary uses a fixed UTC-8 offset, ignoring daylight saving time.
DEPOSIT_DATE = "date(if(feed = 'bank', posted_at - INTERVAL 8 HOURS, posted_at))"

# Memo substring that identifies an internal transfer.
_INTERNAL_TRANSFER_MARKER = "'TRSF TO'"


def deduplicate_lines(lines: DataFrame, where: str = "true") -> DataFrame:
    """Add ``deposit_date``, filter by ``where``, and deduplicate on ``line_id``.

    Input that already has ``deposit_date`` is assumed to be deduplicated and is only filtered.
    """
    if "deposit_date" in lines.columns:
        return lines.filter(where)
    return (
        lines.selectExpr("*", f"{DEPOSIT_DATE} AS deposit_date")
        .filter(where)
        .dropDuplicates(["line_id"])
    )


def deposit_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate all lines for reconciliation, like :func:`deduplicate_lines`.

    The memo is reduced to the internal transfer marker, which is the only part that reconciliation needs.
    """
    normalized = lines.withColumn(
        "memo",
        expr(
            f"if(contains(memo, {_INTERNAL_TRANSFER_MARKER}), {_INTERNAL_TRANSFER_MARKER}, NULL)"
        ),
    )
    # Rows with the same id are identical. Using distinct() avoids the sort needed to pick the first row per id.
    deduplicated = normalized.drop(
        "postings", "related_count", "hand_tag", "loaded_at"
    ).distinct()
    return deduplicated.selectExpr("*", f"{DEPOSIT_DATE} AS deposit_date")


def open_deposits(lines: DataFrame, first_day: date = FIRST_OPEN_DAY) -> DataFrame:
    """Return the deposits eligible for matching, with all candidate join keys."""
    return deduplicate_lines(
        lines, f"feed != 'gateway' AND deposit_date >= {literal(first_day)}"
    ).selectExpr(
        "line_id",
        "deposit_date",
        "amount AS deposit_amount",
        "account_no",
        "recon_key",
        "bank_ref",
        "check_numbers",
        "transfer_id",
    )


def consolidate_feeds(lines: DataFrame, cutover: date = FEED_CUTOVER) -> DataFrame:
    """Combine three feeds into one deposit table, using each for the period when it was the system of record."""
    cutover_literal = literal(cutover)
    is_system_of_record = f"""
        CASE WHEN feed IN ('lockbox', 'bank') THEN deposit_date >= {cutover_literal}
             WHEN feed = 'upload' AND deposit_date < {cutover_literal} THEN account_no != '2'
             WHEN feed = 'upload' AND deposit_date > {cutover_literal} THEN account_no = '2' OR caption = 'Check Refund'
        END"""
    # Daily lockbox totals, sweeps and internal transfers would double-count amounts from other lines.
    is_double_counted = f"feed = 'bank' AND (type_code IN ('115', '275') OR contains(memo, {_INTERNAL_TRANSFER_MARKER}))"
    return deduplicate_lines(lines, is_system_of_record).selectExpr(
        "line_id",
        "feed",
        "deposit_date",
        "account_no",
        "if(feed = 'lockbox', '115', type_code) AS type_code",
        "recon_key",
        f"if({is_double_counted}, 0, amount) AS deposit_amount",
    )


def get_card_transactions(lines: DataFrame) -> DataFrame:
    """Return the card processor's deduplicated charges, refunds and adjustments, with an ``is_paid_out`` flag."""
    transactions = deduplicate_lines(
        lines, "feed = 'gateway' AND type_code != 'transfer'"
    )
    return with_match_flag(
        transactions, lines.filter("feed = 'bank'"), ["transfer_id"], "is_paid_out"
    )


def card_deposits(
    lines: DataFrame, payout_corrections: Mapping[int, int] | None = None
) -> DataFrame:
    """Return card transactions whose payout reached the bank, aggregating refunds by payout, charge and day.

    ``payout_corrections`` maps incorrect payout ids in either feed to the correct ids.
    """
    if payout_corrections:
        corrected_id = (
            f"coalesce({decode('transfer_id', payout_corrections)}, transfer_id)"
        )
        lines = lines.withColumn("transfer_id", expr(corrected_id))
    group_cols = named_columns(
        direction=decode(
            "type_code", {"charge": "Payment", "refund": "Refund"}, otherwise="Other"
        ),
        single_line="if(type_code = 'refund', NULL, line_id)",
    )
    return (
        get_card_transactions(lines)
        .filter("is_paid_out")
        .groupBy("transfer_id", "recon_key", "deposit_date", *group_cols)
        .agg(
            *named_columns(
                line_id="min(line_id)",
                deposit_amount=money_total("amount"),
                fee=money_total("fee"),
            )
        )
        .select(
            "line_id",
            "transfer_id",
            "recon_key",
            "deposit_date",
            "direction",
            "deposit_amount",
            "fee",
        )
    )


def reconcile_lockbox_totals(lines: DataFrame) -> DataFrame:
    """Compare the lockbox checks for each deposit date with the daily totals reported by the direct feed."""
    is_check = "feed = 'lockbox'"
    checks_and_totals = deduplicate_lines(
        lines, f"{is_check} OR (feed = 'bank' AND type_code = '115')"
    )
    daily_totals = checks_and_totals.groupBy("deposit_date").agg(
        *named_columns(
            checks=f"count_if({is_check})",
            check_total=money_total("amount", where=is_check),
            bank_lines=f"count_if(NOT {is_check})",
            bank_total=money_total("amount", where=f"NOT {is_check}"),
        )
    )
    verdict_expr = first_matching_label(
        {
            "no_bank_total": "bank_lines = 0",
            "no_checks": "checks = 0",
            "agrees": "check_total = bank_total",
        },
        otherwise="differs",
    )
    return daily_totals.select(
        "*",
        *named_columns(
            difference=money("bank_total - check_total"), verdict=verdict_expr
        ),
    )


def bank_feeds_consolidate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = FEED_CUTOVER,
) -> DataFrame:
    """Consolidate the statement, lockbox and direct feeds into one deposit table without double counting."""
    deposits = consolidate_feeds(read_table(spark, data_dir, "bank_lines"), cutover)
    return Store(spark, output_dir).write(
        "bank_feeds_consolidate", deposits, by_date("deposit_date")
    )


def card_gateway_deposits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    payout_corrections: Mapping[int, int] | None = None,
) -> DataFrame:
    """Break down the card processor's deposited payouts into their underlying charges and refunds."""
    deposits = card_deposits(
        read_table(spark, data_dir, "bank_lines"), payout_corrections
    )
    return Store(spark, output_dir).write("card_gateway_deposits", deposits)


def lockbox_day_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that the daily lockbox totals zeroed out in the deposit table are covered by individual checks.

    Requires the direct feed to report one total per lockbox day. Days without one are labelled ``no_bank_total``.
    """
    return reconcile_lockbox_totals(read_table(spark, data_dir, "bank_lines"))
