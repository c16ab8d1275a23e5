"""Totals and duplicate resolution for insurer remittance batches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import first_matching_label, named_columns
from tallyhouse.functions.numbers import money, money_total
from tallyhouse.laboratory.cash import exclude_duplicate_batches
from tallyhouse.operators.chains import find_roots
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import read_table


def compute_batch_totals(remittances: DataFrame) -> DataFrame:
    """Aggregate to one row per non-duplicate batch. ``paid`` sums its claim lines and ``all_paid`` sums all lines."""
    batches = (
        exclude_duplicate_batches(remittances)
        .groupBy("batch_id")
        .agg(
            *named_columns(
                trace_number="min(trace_number)",
                date_paid="min(date_paid)",
                claim_lines="count(order_id)",
                order_count="count(DISTINCT order_id)",
                paid=money_total("paid", where="order_id IS NOT NULL"),
                all_paid=money_total("paid"),
                adjustments=money_total("adjustment"),
                main_adjustment="if(max(adjustment) = 0, min(adjustment), max(adjustment))",
            )
        )
    )
    return batches.select("*", *named_columns(net=money("paid - adjustments")))


def claim_batches(remittances: DataFrame) -> DataFrame:
    """Return batches with at least one claim line, which are the candidates for deposit matching."""
    batches = compute_batch_totals(remittances).filter("claim_lines > 0")
    return batches.selectExpr(
        "batch_id", "trace_number", "date_paid", "paid AS batch_paid", "adjustments"
    )


def resolve_duplicate_batches(remittances: DataFrame) -> DataFrame:
    """Follow ``duplicate_of_batch_id`` from each duplicate batch to its root batch, and compare their totals."""
    batches = truncate_lineage(
        remittances.groupBy("batch_id").agg(
            *named_columns(
                parent="min(duplicate_of_batch_id)", total=money_total("paid")
            )
        )
    )
    duplicates = batches.filter("parent IS NOT NULL")
    with_roots = duplicates.join(
        find_roots(duplicates, "batch_id", "parent"), "batch_id"
    )
    verdict_expr = first_matching_label(
        {
            "cycle": "root IS NULL",
            "missing": "root_total IS NULL",
            "same": "root_total = total",
        },
        otherwise="differs",
    )
    return lookup(
        with_roots,
        batches.selectExpr("batch_id AS root", "total AS root_total"),
        ["root"],
    ).select(
        "batch_id",
        *named_columns(root_batch_id="root", depth="int(depth)", verdict=verdict_expr)
    )


def remittance_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, gross and net of adjustments, for each insurer batch with a nonzero paid amount."""
    return (
        compute_batch_totals(read_table(spark, data_dir, "remittances"))
        .filter("paid != 0")
        .select(
            "batch_id",
            "trace_number",
            "date_paid",
            "claim_lines",
            "order_count",
            "paid",
            "adjustments",
            "net",
            "main_adjustment",
        )
    )


def duplicate_batch_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch flagged as a duplicate with its root batch, to check that dropping it loses no payments."""
    return resolve_duplicate_batches(read_table(spark, data_dir, "remittances"))
