"""Maintain a single file of all remittance lines and cash payments, in sync with the billing system.

The file is partitioned by arrival month, and a merge rewrites only the partitions with changed records.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import named_columns, one_of
from tallyhouse.laboratory.cash import NET_CASH
from tallyhouse.operators.merging import count_actions, merge_rows
from tallyhouse.operators.ranking import last_per_key
from tallyhouse.operators.stacking import union_with_label
from tallyhouse.plans.incremental import upsert
from tallyhouse.plans.layouts import by_date
from tallyhouse.plans.store import Store
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import read_tables

PAYMENT_FILE = "payment_file"
RECORD_COLUMNS = ("record_type", "record_id", "amount", "reference")

_KEY = ["record_type", "record_id"]
_PARTITION_LAYOUT = by_date("arrived_on")
_ARRIVED_ON = "coalesce(date(arrived_at), DATE'1970-01-01') AS arrived_on"

_log = logging.getLogger(__name__)


def build_payment_records(remittances: DataFrame, payments: DataFrame) -> DataFrame:
    """Union remittances and cash payments into a common schema with ``is_withdrawn`` and ``is_refund`` flags."""
    records_by_type = {
        "remittance": remittances.select(
            *named_columns(
                record_id="remittance_id",
                amount="paid",
                reference="trace_number",
                arrived_at="recorded_at",
                is_withdrawn="duplicate_of_batch_id IS NOT NULL",
                is_refund="false",
            )
        ),
        "payment": payments.filter(one_of("pay_method", NET_CASH)).select(
            *named_columns(
                record_id="payment_id",
                amount="amount",
                reference="transaction_id",
                arrived_at="loaded_at",
                is_withdrawn="pay_method != 'ref' AND voided_by_payment_id IS NOT NULL",
                is_refund="pay_method = 'ref'",
            )
        ),
    }
    return union_with_label(records_by_type, "record_type")


def import_payment_file(store: Store, records: DataFrame) -> None:
    """Initialize the payment file from existing records. Imported refunds are assumed to lack their reference."""
    imported = records.selectExpr(
        *RECORD_COLUMNS,
        _ARRIVED_ON,
        "is_refund AS lacks_reference",
        "'kept' AS merge_action",
        "0 AS version",
    )
    store.write(PAYMENT_FILE, imported, _PARTITION_LAYOUT)


def merge_payment_file(store: Store, records: DataFrame) -> dict[str, int]:
    """Merge the current records into the payment file in a single commit, and return row counts per action.

    Inserts new records, deletes duplicates and voids, and updates the reference on existing refunds. If nothing
    has changed, the merge is a no-op.
    """
    if store.latest(PAYMENT_FILE) is None:
        import_payment_file(store, records.filter("false"))
    stored = store.read(PAYMENT_FILE).drop("merge_action", "version")
    merged = merge_rows(
        stored,
        records.selectExpr("*", _ARRIVED_ON, "false AS lacks_reference"),
        _KEY,
        delete_when="source.is_withdrawn",
        update_when="source.is_refund AND (stored.lacks_reference OR NOT stored.reference <=> source.reference)",
        updates={"reference": "source.reference", "lacks_reference": "false"},
    )
    next_version = store.latest(PAYMENT_FILE).number + 1
    changes = truncate_lineage(
        merged.filter("action != 'kept'").selectExpr("*", f"{next_version} AS version")
    )
    counts = count_actions(changes)
    counts["kept"] = stored.count() - counts["deleted"] - counts["updated"]
    _log.info("merge into %s: %s", PAYMENT_FILE, counts)
    if counts["kept"] < sum(counts.values()):
        changes = changes.withColumnRenamed("action", "merge_action")
        upsert(
            store,
            PAYMENT_FILE,
            changes,
            _PARTITION_LAYOUT,
            _get_current_records,
            notes=counts,
        )
    return counts


def update_payment_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the billing system's records into the payment file, and return its contents.

    ``merge_action`` is the action applied to each record by the latest merge that made changes. That merge's row
    counts per action are recorded in the commit notes.
    """
    store = Store(spark, output_dir)
    merge_payment_file(
        store,
        build_payment_records(*read_tables(spark, data_dir, "remittances", "payments")),
    )
    action_expr = f"if(version = {store.latest(PAYMENT_FILE).number}, merge_action, 'kept') AS merge_action"
    return store.read(PAYMENT_FILE).selectExpr(*RECORD_COLUMNS, action_expr)


def _get_current_records(rows: DataFrame) -> DataFrame:
    return last_per_key(rows, _KEY, ["version"]).filter("merge_action != 'deleted'")
