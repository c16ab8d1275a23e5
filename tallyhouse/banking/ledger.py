"""Double-entry bookings for card transactions, from initial posting through bank settlement."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.feeds import get_card_transactions
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.expressions import array_of, case, named_columns, struct_of
from tallyhouse.functions.numbers import ratio, snap_to_zero, total
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table

RECEIVABLE, CLEARING, PROCESSOR, IN_TRANSIT, BANK, FEES = range(1, 7)

_FEE = "double(coalesce(fee, 0))"
_FEE_SHARE = ratio(_FEE, "related_count")

# Fee adjustment added to a posting's amount, depending on its ledger; null if no rule matches the posting.
_FEE_EFFECT = case(
    [
        ("coalesce(related_count, 0) <= 0", "NULL"),
        (f"posting.ledger = {RECEIVABLE}", "0D"),
        (
            f"posting.ledger = {CLEARING} AND posting.entry_type = 'Reconciliation'",
            _FEE_SHARE,
        ),
        (
            f"posting.ledger = {CLEARING} AND posting.entry_type = 'Automatic'",
            f"-{_FEE}",
        ),
        (f"posting.ledger = {PROCESSOR}", f"-{_FEE_SHARE}"),
    ]
)


def build_ledger_bookings(lines: DataFrame) -> DataFrame:
    """Return one row per booking. Its value is the exact ``amount`` plus the floating-point ``fee_effect``."""

    def build_booking(ledger: int, amount: str, when: str = "true") -> str:
        return struct_of(
            ledger=str(ledger), amount=amount, fee_effect=f"if({when}, 0D, NULL)"
        )

    posting_struct = struct_of(
        ledger="posting.ledger", amount="posting.amount", fee_effect=_FEE_EFFECT
    )
    settlement_array = array_of(
        [
            build_booking(FEES, "fee"),
            build_booking(PROCESSOR, "-amount"),
            build_booking(IN_TRANSIT, "amount"),
            build_booking(IN_TRANSIT, "-amount", when="is_paid_out"),
            build_booking(BANK, "amount", when="is_paid_out"),
        ]
    )
    bookings_expr = f"concat(coalesce(transform(postings, posting -> {posting_struct}), array()), {settlement_array})"
    bookings = get_card_transactions(lines).selectExpr(
        "line_id", "posted_at", f"inline({bookings_expr})"
    )
    return bookings.filter("fee_effect IS NOT NULL")


def find_unbooked_postings(lines: DataFrame) -> DataFrame:
    """Return the postings that match no booking rule, for review by an accountant."""
    postings = get_card_transactions(lines).selectExpr(
        "line_id", "fee", "related_count", "explode(postings) AS posting"
    )
    reason_expr = "if(related_count > 0, 'no rule for this ledger and entry type', 'no related transaction')"
    return postings.filter(f"{_FEE_EFFECT} IS NULL").selectExpr(
        "line_id", "posting.*", f"{reason_expr} AS reason"
    )


def ledger_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum card bookings by month and ledger, and store the postings that could not be booked."""
    lines = read_table(spark, data_dir, "bank_lines")
    Store(spark, output_dir).write("unbooked_postings", find_unbooked_postings(lines))
    balance_expr = snap_to_zero(f"double({total('amount')}) + sum(fee_effect)", 0.001)
    grouped_bookings = build_ledger_bookings(lines).groupBy(
        *named_columns(posted_month=month_start("posted_at")), "ledger"
    )
    return grouped_bookings.agg(
        *named_columns(bookings="count(*)", balance=balance_expr)
    )
