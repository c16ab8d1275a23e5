"""Ingest incoming bank files, recording every line as accepted or rejected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.functions.expressions import (
    inline_structs,
    first_matching_label,
    named_columns,
    struct_of,
    within,
)
from tallyhouse.functions.numbers import money_total, total
from tallyhouse.operators.joins import with_match_flag
from tallyhouse.plans.layouts import by_label
from tallyhouse.plans.store import Store
from tallyhouse.sources.files import csv_options, write_csv
from tallyhouse.sources.schemas import get_schema
from tallyhouse.streaming.batches import Batch, process_micro_batches

LOADED_LINES = "bank_file_lines"


def get_file_schema() -> StructType:
    """Return the bank file schema: ``bank_lines`` without its array columns, which CSV does not support."""
    return StructType(
        [
            field
            for field in get_schema("bank_lines")
            if not isinstance(field.dataType, ArrayType)
        ]
    )


def write_bank_files(lines: DataFrame, path: str) -> None:
    """Write bank lines in their delivery format: CSV with headers, partitioned by feed."""
    write_csv(
        lines.selectExpr(*get_file_schema().names, "feed AS delivery"),
        path,
        folders=["delivery"],
    )


def validate_lines(lines: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Label incoming lines with an ``outcome``: accepted, or a rejection reason (no_amount, repeat or unreadable).

    Identical lines are collapsed and counted in ``line_count``. Every occurrence of a previously loaded line
    is labelled ``repeat``.
    """
    columns = [*get_file_schema().names, "raw_line"]
    line_counts = lines.groupBy(*columns).agg(*named_columns(copies="count(*)"))
    is_malformed = (
        "(raw_line IS NOT NULL OR line_id IS NULL OR feed IS NULL OR posted_at IS NULL)"
    )
    outcome_expr = first_matching_label(
        {"unreadable": is_malformed, "no_amount": "amount IS NULL"},
        otherwise="accepted",
    )
    duplicate_count = (
        f"CASE WHEN {is_malformed} THEN 0 WHEN is_known THEN copies ELSE copies - 1 END"
    )
    outcome_rows_expr = inline_structs(
        [
            struct_of(outcome=outcome_expr, line_count=f"copies - {duplicate_count}"),
            struct_of(outcome="'repeat'", line_count=duplicate_count),
        ]
    )
    flagged = with_match_flag(line_counts, existing_ids, ["line_id"], "is_known")
    return flagged.selectExpr(*columns, outcome_rows_expr).filter("line_count > 0")


def read_accepted_lines(store: Store) -> DataFrame:
    """Read the accepted, deduplicated lines from all loads so far."""
    return store.read(LOADED_LINES, ["accepted"]).select(*get_file_schema().names)


def read_rejected_lines(store: Store) -> DataFrame:
    """Read the rejected lines, with the rejection reason in ``outcome``."""
    return store.read(LOADED_LINES, store.partitions(LOADED_LINES) - {"accepted"})


def load_bank_files(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str | None = None,
    line_ending: str = "\n",
) -> DataFrame:
    """Load the bank files that have arrived since the last run, and summarize all lines loaded so far.

    Accepted and rejected lines are written to separate partitions in a single commit, so they always reconcile.
    """
    store = Store(spark, output_dir)

    def process_batch(batch: Batch) -> None:
        batch.append(
            LOADED_LINES,
            validate_lines(batch.rows, _read_duplicate_candidates(store, batch.rows)),
            by_label("outcome"),
        )

    reader = spark.readStream.schema(
        get_file_schema().add("raw_line", "string")
    ).options(
        **csv_options(line_ending, unreadable_column="raw_line"),
        recursiveFileLookup=True,
    )
    process_micro_batches(reader.csv(incoming_dir), store, LOADED_LINES, process_batch)
    return (
        store.read(LOADED_LINES)
        .groupBy("feed", "outcome")
        .agg(
            *named_columns(
                line_count="sum(line_count)",
                amount_total=money_total("amount * line_count"),
                memo_chars=total("length(memo) * line_count"),
                empty_keys=total("line_count", where="recon_key = ''"),
            )
        )
    )


def _read_duplicate_candidates(store: Store, lines: DataFrame) -> DataFrame:
    """Read stored lines that ``lines`` may duplicate. Duplicates share ``posted_at``, so older files are skipped."""
    if store.latest(LOADED_LINES) is None:
        return lines.filter("false")
    min_posted_at, max_posted_at = lines.selectExpr(
        "min(posted_at)", "max(posted_at)"
    ).first()
    return store.read(LOADED_LINES, ["accepted", "no_amount"]).filter(
        within("posted_at", min_posted_at, max_posted_at)
    )
