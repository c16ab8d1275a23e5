"""Streaming reconciliation of card payments against the payment processor's charges."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.banking.matching import CHARGE_ID
from tallyhouse.functions.dates import explode_days
from tallyhouse.functions.expressions import named_columns
from tallyhouse.laboratory.cash import exclude_voided_payments
from tallyhouse.operators.joins import semi_join, lookup
from tallyhouse.operators.ranking import last_per_key
from tallyhouse.operators.stacking import union_by_name
from tallyhouse.plans.layouts import by_day
from tallyhouse.plans.store import Store
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.streaming.batches import (
    Batch,
    read_incoming_stream,
    process_micro_batches,
)

CARD_CHARGES = "card_charges"
CARD_MATCHES = "card_matches"

# The processor posts a charge at most this many days after the payment.
SETTLEMENT_DAYS = 7

_PAYMENT_COLUMNS = ("payment_id", "charge_id", "paid_on")
_CHARGE_COLUMNS = ("line_id", "charge_id", "posted_on")
_BY_PAYMENT_DAY = by_day("paid_on", "charge_id", "payment_id")
_BY_POSTING_DAY = by_day("posted_on", "charge_id", "line_id")


def union_payments_and_charges(payments: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Union card payments and processor charges into one schema so a single stream can process both."""
    card_payments = exclude_voided_payments(payments, ["cc"]).select(
        "payment_id", *named_columns(charge_id=CHARGE_ID, paid_on="date(paid_at)")
    )
    charges = bank_lines.filter(
        "feed = 'gateway' AND type_code = 'charge' AND recon_key != ''"
    ).selectExpr("line_id", "recon_key AS charge_id", "date(posted_at) AS posted_on")
    return union_by_name([card_payments, charges])


def match_charges(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Left join payments to charges, pre-aggregated by charge ID and payment date to avoid join fan-out."""
    charge_counts = (
        _explode_payment_dates(charges.distinct())
        .groupBy("charge_id", "paid_on")
        .agg(*named_columns(line_id="min(line_id)", charge_count="count(*)"))
    )
    return lookup(
        payments, charge_counts.hint("merge"), ["charge_id", "paid_on"]
    ).selectExpr(
        *_PAYMENT_COLUMNS,
        "if(line_id IS NULL, 'open', 'matched') AS match_status",
        "line_id",
        "coalesce(charge_count, 0) AS charge_count",
    )


def reconcile_batch(batch: Batch) -> None:
    """Match new payments and rematch existing ones that have new charges, rewriting only the affected partitions."""
    store = batch.store
    new_charges = batch.rows.filter("line_id IS NOT NULL").select(*_CHARGE_COLUMNS)
    batch.append(CARD_CHARGES, new_charges, _BY_POSTING_DAY)
    if not batch.is_pending(CARD_MATCHES):
        return
    payments_to_match = batch.rows.filter("payment_id IS NOT NULL").select(
        *_PAYMENT_COLUMNS
    )
    if store.latest(CARD_MATCHES):
        exploded_charges = _explode_payment_dates(new_charges)
        existing_payments = store.read(
            CARD_MATCHES, _BY_PAYMENT_DAY.partitions_of(exploded_charges)
        ).select(*_PAYMENT_COLUMNS)
        payments_to_match = payments_to_match.union(
            semi_join(existing_payments, exploded_charges, ["charge_id", "paid_on"])
        )
    payments_to_match = truncate_lineage(payments_to_match.distinct())

    settlement_dates = payments_to_match.selectExpr(
        f"{explode_days('paid_on', f'date_add(paid_on, {SETTLEMENT_DAYS})')} AS posted_on"
    )
    charges = semi_join(
        store.read(CARD_CHARGES, _BY_POSTING_DAY.partitions_of(settlement_dates)),
        payments_to_match,
        ["charge_id"],
    )
    batch.upsert(
        CARD_MATCHES,
        truncate_lineage(match_charges(payments_to_match, charges)),
        _BY_PAYMENT_DAY,
        _latest_matches,
    )


def follow_card_matches(
    spark: SparkSession,
    incoming_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream ``payments`` and ``bank_lines`` from ``incoming_dir`` and mark each card payment as matched or open.

    Either the payment or its charge may arrive first, with no limit on lateness.
    """
    store = Store(spark, output_dir)
    stream = union_payments_and_charges(
        read_incoming_stream(spark, incoming_dir, "payments"),
        read_incoming_stream(spark, incoming_dir, "bank_lines"),
    )
    process_micro_batches(stream, store, CARD_MATCHES, reconcile_batch, every)
    return store.read(CARD_MATCHES).drop("charge_id", "paid_on")


def _explode_payment_dates(charges: DataFrame) -> DataFrame:
    """Explode each charge into one row per candidate payment date (``paid_on``) in the settlement window."""
    return charges.selectExpr(
        "*",
        f"{explode_days(f'date_sub(posted_on, {SETTLEMENT_DAYS})', 'posted_on')} AS paid_on",
    )


def _latest_matches(matches: DataFrame) -> DataFrame:
    """Return the latest match per payment. Charges are append-only, so the latest has the highest ``charge_count``."""
    return last_per_key(matches, ["payment_id"], ["charge_count"])
