"""Metrics model for raw bank activity: lines from all feeds, their ledger entries and their bulk checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.feeds import deduplicate_lines
from tallyhouse.functions.dates import period_start
from tallyhouse.metrics.filters import Filter
from tallyhouse.metrics.measures import count_of, distinct_count_of, ratio_of, sum_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.metrics.views import Cardinality, Join, View
from tallyhouse.sources.tables import read_table

LINES = View(
    "lines",
    primary_key=("line_id",),
    dimensions={
        **{
            name: name
            for name in (
                "feed",
                "type_code",
                "account_no",
                "caption",
                "hand_tag",
                "deposit_date",
            )
        },
        **{
            f"deposit_{grain}": period_start("deposit_date", grain)
            for grain in ("week", "month", "quarter", "year")
        },
    },
    measures={
        "line_count": count_of(),
        "line_amount": sum_of("amount"),
        "fees": sum_of("fee"),
        "payouts": distinct_count_of("transfer_id"),
        "active_days": distinct_count_of("deposit_date"),
    },
)
LEDGER_ENTRIES = View(
    "ledger_entries",
    primary_key=("line_id", "entry_no"),
    dimensions={"ledger": "entry.ledger", "entry_type": "entry.entry_type"},
    measures={
        "entry_count": count_of().drilling_to("entry"),
        "entry_amount": sum_of("entry.amount").drilling_to("entry"),
    },
    field_sets={
        "entry": ("line_id", "entry_no", "deposit_date", "ledger", "entry_type")
    },
)
BULK_CHECKS = View(
    "bulk_checks",
    primary_key=("line_id", "check_number"),
    measures={"check_count": count_of()},
)

BANK_ACTIVITY = Model(
    LINES,
    joins=(
        Join("lines", LEDGER_ENTRIES, {"line_id": "line_id"}, Cardinality.ONE_TO_MANY),
        Join("lines", BULK_CHECKS, {"line_id": "line_id"}, Cardinality.ONE_TO_MANY),
    ),
    derived={"amount_per_day": ratio_of("line_amount", "active_days", "usd")},
)


def build_activity_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the model's three tables from bank lines that may contain duplicates."""
    entries = deduplicate_lines(lines, "array_size(postings) > 0").selectExpr(
        "line_id", "posexplode(postings) AS (entry_no, entry)"
    )
    checks = lines.selectExpr(
        "line_id", "explode(check_numbers) AS check_number"
    ).filter("check_number != ''")
    return {
        "lines": deduplicate_lines(lines),
        "ledger_entries": entries,
        "bulk_checks": checks.distinct(),
    }


def bank_activity_report(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("deposit_month", "feed", "type_code"),
    measures: Sequence[str] = (
        "line_count",
        "line_amount",
        "fees",
        "entry_count",
        "entry_amount",
        "check_count",
    ),
    filters: Mapping[str, Filter | None] | None = None,
    sort: Sequence[str] = (),
    limit: int | None = None,
    subtotals: bool = False,
    pivot: Pivot | None = None,
) -> DataFrame:
    """Query bank lines, ledger entries and bulk checks. Defaults to monthly totals by feed and type code."""
    tables = build_activity_tables(read_table(spark, data_dir, "bank_lines"))
    return BANK_ACTIVITY.query(
        tables, dimensions, measures, filters, sort, limit, subtotals, pivot
    )
