"""Parse free-text bank memos into trace numbers, company IDs and revenue classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking import rulebook
from tallyhouse.banking.feeds import DEBIT_CODES, deduplicate_lines
from tallyhouse.banking.traces import TraceRule, extract_traces
from tallyhouse.functions.expressions import literal, named_columns, one_of
from tallyhouse.functions.text import after, before
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import read_table

_IS_CREDIT = f"{one_of('type_code', DEBIT_CODES)} IS NOT TRUE"
_COMPANY_ID = before(after("memo", "'CO ID:'"), "' '")
_DIRECTION = "if(contains(caption, 'Refund'), 'Refund', 'Payment')"


def parse_statement(lines: DataFrame, rules: Sequence[TraceRule]) -> DataFrame:
    """Derive the trace number, company ID and revenue class for statement and direct-feed credits with a memo."""
    credits = deduplicate_lines(
        lines,
        f"feed IN ('upload', 'bank') AND {_IS_CREDIT} AND NOT contains(memo, 'BANKCARD')",
    )
    return extract_traces(credits, rules).select(
        "line_id",
        "trace",
        *named_columns(
            company_id=f"coalesce({_COMPANY_ID}, 'No COID')",
            revenue_class="coalesce(hand_tag, 'revenue')",
            direction=_DIRECTION,
        ),
    )


def parse_all_feeds(lines: DataFrame, rules: Sequence[TraceRule]) -> DataFrame:
    """Return credits from all three bank feeds with their trace number, matching rule and detailed classification."""
    is_card_settlement = (
        f"memo LIKE ANY ({', '.join(map(literal, rulebook.CARD_SETTLEMENTS))})"
    )
    is_lockbox_total = "startswith(caption, 'Lockbox Deposit Credit')"
    is_not_summary_line = f"({is_card_settlement} OR {is_lockbox_total}) IS NOT TRUE"
    credits = deduplicate_lines(
        lines, f"feed != 'gateway' AND {_IS_CREDIT} AND {is_not_summary_line}"
    )
    is_not_revenue = (
        f"type_code IS NULL AND {_memo_contains_any(rulebook.NON_REVENUE_PHRASES)}"
    )
    return extract_traces(credits, rules).select(
        "line_id",
        "feed",
        "deposit_date",
        "rule_no",
        "trace",
        *named_columns(
            company_id=f"coalesce({_COMPANY_ID}, if(feed = 'lockbox', account_no, NULL), 'No COID')",
            revenue_class=f"coalesce(hand_tag, if({is_not_revenue}, 'non_revenue', 'revenue'))",
            direction=_DIRECTION,
            has_known_variance=_memo_contains_any(rulebook.KNOWN_VARIANCE_SENDERS),
        ),
    )


def bank_statement_parse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[TraceRule] = rulebook.STANDARD_RULES,
) -> DataFrame:
    """Extract the trace number and company ID from each credit's memo, and classify the line."""
    parsed = parse_statement(read_table(spark, data_dir, "bank_lines"), rules)
    return Store(spark, output_dir).write("bank_statement_parse", parsed)


def bank_trace_full_rulebook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[TraceRule] = rulebook.FULL_RULEBOOK,
) -> DataFrame:
    """Extract trace numbers using the rules for all known senders, and record which rule matched each line."""
    parsed = parse_all_feeds(read_table(spark, data_dir, "bank_lines"), rules)
    return Store(spark, output_dir).write("bank_trace_full_rulebook", parsed)


def _memo_contains_any(phrases: Sequence[str]) -> str:
    predicate = " OR ".join(f"contains(memo, {literal(phrase)})" for phrase in phrases)
    return f"coalesce({predicate}, false)"
