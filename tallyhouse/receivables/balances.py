"""Open balances per order, computed from stages that are bucketed for joins and key lookups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.numbers import money, snap_to_zero
from tallyhouse.plans.keys import KeyedLayout
from tallyhouse.plans.stages import Stage, build_stage, build_stages
from tallyhouse.plans.store import Store
from tallyhouse.receivables.order_cash import cash_per_order
from tallyhouse.revenue.booked import posted_entries
from tallyhouse.session import get_shuffle_task_count

ORDERS = "orders_by_key"
ENTRIES = "booked_entries_by_key"
CASH = "order_cash_by_key"

# Total cash received for an order. Requires a join to the cash stage.
TOTAL_RECEIVED = "coalesce(patient_paid + physician_paid + insurer_paid, 0)"


def order_headers(orders: DataFrame) -> DataFrame:
    """Return the orders without their array columns."""
    return orders.drop("estimates", "booked", "vendor_bills")


def bucketed_stages(store: Store, buckets: int | None = None) -> dict[str, Stage]:
    """Define the order, booked entry and cash stages, all bucketed identically by ``order_id``.

    ``buckets`` defaults to the stored bucket count, or to the shuffle task count if nothing is stored yet.
    """
    latest_commit = store.latest(ENTRIES)
    buckets = buckets or (
        latest_commit.keys["buckets"]
        if latest_commit
        else get_shuffle_task_count(store.spark)
    )

    def build_layout(*lookup_keys: str) -> KeyedLayout:
        return KeyedLayout("order_id", ("order_id", *lookup_keys), buckets)

    stages = (
        Stage(ORDERS, order_headers, ("lab_orders",), layout=build_layout("barcode")),
        Stage(
            ENTRIES, posted_entries, ("lab_orders",), layout=build_layout("rec_date")
        ),
        Stage(
            CASH,
            cash_per_order,
            ("lab_orders", "payments", "remittances"),
            layout=build_layout(),
        ),
    )
    return {stage.name: stage for stage in stages}


def build_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    buckets: int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Refresh the :func:`bucketed_stages` and return the orders, entries and cash tables."""
    store = Store(spark, output_dir)
    stages = bucketed_stages(store, buckets)
    tables = build_stages(spark, data_dir, store.root.path, stages.values(), *stages)
    return tables[ORDERS], tables[ENTRIES], tables[CASH]


def open_balances(orders: DataFrame, entries: DataFrame, cash: DataFrame) -> DataFrame:
    """Compute each order's booked revenue, cash and open balance. Identically bucketed inputs are not shuffled."""
    booked_totals = entries.groupBy("order_id").agg(
        *named_columns(
            entries="count(*)",
            revenue="sum(revenue)",
            first_rec_date="min(rec_date)",
            last_rec_date="max(rec_date)",
        )
    )
    joined = orders.join(booked_totals.hint("merge"), "order_id", "left").join(
        cash.hint("merge"), "order_id", "left"
    )
    return joined.select(
        "order_id",
        "barcode",
        *named_columns(
            entry_count="coalesce(entries, 0)",
            booked_revenue=money("coalesce(revenue, 0)"),
            first_rec_date="first_rec_date",
            last_rec_date="last_rec_date",
            cash=snap_to_zero(TOTAL_RECEIVED),
            open_balance=snap_to_zero(f"coalesce(revenue, 0) - {TOTAL_RECEIVED}"),
        ),
    )


def order_receivables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return each order's open balance: booked revenue minus patient, clinic and insurer payments.

    ``buckets`` sets the bucket count, which determines the parallelism of downstream joins on ``order_id``.
    """
    return open_balances(*build_bucketed_tables(spark, data_dir, output_dir, buckets))


def booked_entry_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_ids: Sequence[int] | None = None,
    rec_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Look up booked entries by order ID or recognition date without a full table scan.

    The stage is shared with ``order_receivables``. If both keys are given, an entry must match both.
    """
    store = Store(spark, output_dir)
    stage = bucketed_stages(store)[ENTRIES]
    entries = build_stage(spark, data_dir, store.root.path, [stage], stage.name)
    for key, values in (("order_id", order_ids), ("rec_date", rec_dates)):
        entries = (
            entries if values is None else stage.layout.lookup(entries, key, values)
        )
    return entries
