"""Immutable snapshots of the finance tables, so that audited and closed periods never change."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import in_date_range
from tallyhouse.functions.expressions import literal, named_columns
from tallyhouse.functions.numbers import money_total
from tallyhouse.laboratory.cash import exclude_duplicate_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.stacking import union_by_name, union_with_label
from tallyhouse.plans.snapshots import Snapshots
from tallyhouse.sources.tables import Tables, read_tables

# Maps each finance table to the column summed for its audit control total.
CONTROL_TOTALS = {
    "lab_orders": "total_charges",
    "payments": "amount",
    "remittances": "paid",
    "reference_sheets": "amount",
}
# The time that accounting takes to close a period.
CLOSING_DAYS = timedelta(3)


def filter_as_of(df: DataFrame, arrival_col: str, as_of: date) -> DataFrame:
    """Return the rows whose ``arrival_col`` timestamp falls on or before ``as_of``."""
    return df.filter(in_date_range(arrival_col, last=as_of))


def get_finance_tables_as_of(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Return the finance tables as of the end of the given day, excluding duplicate batches."""
    return {
        "lab_orders": filter_as_of(tables["lab_orders"], "created_at", as_of),
        "payments": filter_as_of(tables["payments"], "loaded_at", as_of),
        "remittances": filter_as_of(
            exclude_duplicate_batches(tables["remittances"]), "recorded_at", as_of
        ),
        "reference_sheets": tables["reference_sheets"],
    }


def union_at_cutover(
    frozen: DataFrame, live: DataFrame, timestamp_col: str, cutover: date
) -> DataFrame:
    """Union frozen rows before the cutover with live rows on or after it, labelled by ``origin``."""
    is_open_period = in_date_range(timestamp_col, first=cutover)
    return union_with_label(
        {
            "frozen": frozen.filter(f"NOT {is_open_period}"),
            "live": live.filter(is_open_period),
        },
        "origin",
    )


def freeze_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Sequence[date] = (date(2018, 6, 30), date(2018, 12, 31)),
) -> DataFrame:
    """Snapshot the finance tables as of each date for audit, and return their row counts and control totals.

    A completed snapshot is never overwritten. To run any finance job on it, pass
    ``Snapshots(spark, output_dir).data_dir(as_of)`` as the job's ``data_dir``.
    """
    live_tables = Tables(spark, data_dir)
    snapshots = Snapshots(spark, output_dir)
    snapshot_dirs = {
        as_of: snapshots.freeze(as_of, get_finance_tables_as_of(live_tables, as_of))
        for as_of in dates
    }
    return union_by_name(
        snapshot.agg(
            *named_columns(
                as_of=literal(as_of),
                table_name=literal(name),
                row_count="count(*)",
                amount_total=money_total(amount_col),
            )
        )
        for as_of, snapshot_dir in snapshot_dirs.items()
        for (name, amount_col), snapshot in zip(
            CONTROL_TOTALS.items(), read_tables(spark, snapshot_dir, *CONTROL_TOTALS)
        )
    )


def frozen_history_cutover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutover: date = date(2018, 1, 1),
    frozen_as_of: date | None = None,
) -> DataFrame:
    """List payments, reading closed periods from a snapshot so that late-arriving postings never restate them.

    The snapshot is created once, from rows loaded by ``frozen_as_of`` (default: three days after the cutover).
    """
    payments, orders = read_tables(spark, data_dir, "payments", "lab_orders")
    as_of = frozen_as_of or cutover + CLOSING_DAYS
    snapshots = Snapshots(spark, output_dir, name="closed_books")
    frozen_tables = Tables(
        spark,
        snapshots.freeze(
            as_of, {"payments": filter_as_of(payments, "loaded_at", as_of)}
        ),
    )
    order_counts = orders.groupBy("invoice_id").agg(
        *named_columns(order_count="count(*)")
    )
    history = union_at_cutover(frozen_tables["payments"], payments, "paid_at", cutover)
    return lookup(history, order_counts, ["invoice_id"]).selectExpr(
        "payment_id",
        "origin",
        "date(paid_at) AS paid_date",
        "amount",
        "coalesce(order_count, 0) AS order_count",
    )
