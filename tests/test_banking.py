"""Tests for bank feeds, matching and ingestion, using hand-computed cases."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse import banking
from tallyhouse.banking import ingest, ledger
from tallyhouse.banking.batches import claim_batches
from tallyhouse.banking.feeds import card_deposits, consolidate_feeds, open_deposits
from tallyhouse.banking.matching import match_payments, match_remittances, posted_totals
from tallyhouse.banking.reconciliation import build_reconciliation_stages
from tallyhouse.plans.stages import refresh
from tallyhouse.plans.store import Store
from tallyhouse.sources.tables import Tables, read_table
from tests.building import table
from tests.comparing import collect_sorted_rows


def make_bank_line(line_id: int, **overrides) -> dict:
    return {
        "line_id": line_id,
        "feed": "lockbox",
        "posted_at": "2018-06-01",
        "amount": 100,
    } | overrides


def make_remittance_batch(batch_id: int, trace_number: str, **overrides) -> dict:
    return {
        "batch_id": batch_id,
        "trace_number": trace_number,
        "order_id": 1,
        "paid": 100,
        "date_paid": "2018-06-01",
    } | overrides


def test_each_trace_number_format_matches_at_expected_step(spark):
    key_pairs = [
        ("0011", "011"),
        ("700000022", "800000022"),
        ("33", "0 3 3"),
        ("44", "X-44"),
        ("5555555555555555", "555555555555555590"),
        ("66666666", "666666667"),
        ("000", "000"),
    ]
    lines = table(
        spark,
        "bank_lines",
        [make_bank_line(n, recon_key=key) for n, (key, _) in enumerate(key_pairs, 1)],
    )
    remittances = table(
        spark,
        "remittances",
        [make_remittance_batch(n, trace) for n, (_, trace) in enumerate(key_pairs, 1)],
    )
    matches = match_remittances(open_deposits(lines), claim_batches(remittances))
    assert collect_sorted_rows(matches.select("line_id", "batch_id", "match_step")) == [
        (n, n, n) for n in range(1, 7)
    ]


def test_amount_and_date_tolerances_are_exclusive(spark):
    remittances = table(
        spark,
        "remittances",
        [
            make_remittance_batch(1, "1", paid="104.99"),
            make_remittance_batch(2, "2", paid=105),
            make_remittance_batch(3, "3", paid=150, adjustment=50),
            make_remittance_batch(4, "4", date_paid="2018-06-30"),
            make_remittance_batch(5, "5", date_paid="2018-07-01"),
            make_remittance_batch(6, "6", date_paid="2018-04-03"),
            make_remittance_batch(7, "7", date_paid="2018-04-02"),
        ],
    )
    lines = table(
        spark, "bank_lines", [make_bank_line(n, recon_key=str(n)) for n in range(1, 8)]
    )
    matches = match_remittances(open_deposits(lines), claim_batches(remittances))
    assert collect_sorted_rows(matches.select("line_id", "match_step")) == [
        (1, 1),
        (3, 1),
        (4, 1),
        (5, 2),
        (6, 2),
    ]


def test_only_short_check_numbers_require_matching_amount(spark):
    lines = table(
        spark,
        "bank_lines",
        [
            make_bank_line(1, account_no="0012", recon_key="34"),
            make_bank_line(2, account_no="1", recon_key="234"),
            make_bank_line(3, recon_key="1234567"),
            make_bank_line(4, recon_key="87654321"),
        ],
    )
    payments = table(
        spark,
        "payments",
        [
            {"pay_method": "chck", "transaction_id": key, "amount": 9}
            for key in ("12-0034", "1234567", "87654321")
        ],
    )
    matches = match_payments(open_deposits(lines), posted_totals(payments))
    assert collect_sorted_rows(matches.select("line_id", "match_step")) == [
        (1, 1),
        (4, 2),
    ]


def test_direct_feed_deposit_date_uses_fixed_eight_hour_offset(spark):
    timestamps = ("2016-01-01 07:59:59", "2016-01-01 08:00:00", "2018-07-02 07:30:00")
    lines = table(
        spark,
        "bank_lines",
        [
            make_bank_line(n, feed="bank", posted_at=ts)
            for n, ts in enumerate(timestamps)
        ],
    )
    assert [
        str(day)
        for (day,) in collect_sorted_rows(
            consolidate_feeds(lines).select("deposit_date")
        )
    ] == ["2016-01-01", "2018-07-01"]


def test_card_deposits_include_charges_for_corrected_payout_id(spark):
    lines = table(
        spark,
        "bank_lines",
        [
            make_bank_line(1, feed="gateway", type_code="charge", transfer_id=7),
            make_bank_line(2, feed="bank", transfer_id=8),
        ],
    )
    assert card_deposits(lines).count() == 0
    assert collect_sorted_rows(
        card_deposits(lines, {8: 7}).select("line_id", "transfer_id")
    ) == [(1, 7)]


def test_every_posting_is_either_booked_or_reported(spark):
    postings = [
        {"ledger": 1, "amount": 5},
        {"ledger": 2, "entry_type": "Manual"},
        {"ledger": 3, "amount": 5},
    ]
    card_charge = {
        "feed": "gateway",
        "type_code": "charge",
        "fee": 3,
        "postings": postings,
    }
    lines = table(
        spark,
        "bank_lines",
        [
            make_bank_line(1, related_count=2, **card_charge),
            make_bank_line(2, related_count=0, **card_charge),
        ],
    )
    assert collect_sorted_rows(
        ledger.find_unbooked_postings(lines).select("line_id", "ledger")
    ) == [(1, 2), (2, 1), (2, 2), (2, 3)]
    bookings = (
        ledger.build_ledger_bookings(lines)
        .filter("amount = 5")
        .select("ledger", "fee_effect")
    )
    assert collect_sorted_rows(bookings) == [(1, 0.0), (3, -1.5)]


def test_reconciliation_resumes_and_transactions_sum_to_recorded_totals(
    spark, hostile_dir, store
):
    def interrupt_build(*inputs, **options):
        raise InterruptedError

    stages = build_reconciliation_stages()
    failing_stages = [
        (
            replace(stage, build=interrupt_build)
            if stage.name == "deposit_reconciliation"
            else stage
        )
        for stage in stages
    ]
    with pytest.raises(InterruptedError):
        refresh(failing_stages, Tables(spark, hostile_dir), store)
    resumed = refresh(stages, Tables(spark, hostile_dir), store)
    assert {name for name, stage in resumed.items() if stage.rebuilt} == {
        "deposit_reconciliation",
        "matched_transactions",
        "reconciliation_monthly_summary",
    }
    recorded_totals = (
        resumed["deposit_reconciliation"]
        .rows.filter("match_count > 0")
        .selectExpr("line_id", "double(recorded)")
    )
    transaction_totals = (
        resumed["matched_transactions"].rows.groupBy("line_id").sum("amount")
    )
    assert dict(collect_sorted_rows(transaction_totals)) == pytest.approx(
        dict(collect_sorted_rows(recorded_totals)), abs=1e-6
    )


def test_bank_files_round_trip_and_load_idempotently(
    spark, hostile_dir, store, tmp_path
):
    lines = read_table(spark, hostile_dir, "bank_lines")
    incoming_dir = tmp_path / "incoming"
    ingest.write_bank_files(lines, str(incoming_dir / "monday"))
    first_report = collect_sorted_rows(
        banking.load_bank_files(spark, str(incoming_dir), store.root.path)
    )
    valid_lines = (
        lines.select(*ingest.get_file_schema().names)
        .distinct()
        .filter("amount IS NOT NULL")
    )
    assert collect_sorted_rows(
        ingest.read_accepted_lines(store)
    ) == collect_sorted_rows(valid_lines)
    assert sum(row[2] for row in first_report) == lines.count()
    partition_dirs = {
        path.name for path in (incoming_dir / "monday").glob("delivery=*")
    }
    assert partition_dirs == {
        f"delivery={feed}" for (feed,) in collect_sorted_rows(lines.select("feed"))
    }
    assert (
        collect_sorted_rows(
            banking.load_bank_files(spark, str(incoming_dir), store.root.path)
        )
        == first_report
    )

    ingest.write_bank_files(lines, str(incoming_dir / "sent_again"))
    report = collect_sorted_rows(
        banking.load_bank_files(spark, str(incoming_dir), store.root.path)
    )
    assert [row for row in report if row[1] != "repeat"] == [
        row for row in first_report if row[1] != "repeat"
    ]
    assert sum(row[2] for row in report) == 2 * lines.count()


def test_malformed_lines_are_quarantined_with_raw_text(
    spark, store: Store, tmp_path: Path
):
    header = ",".join(ingest.get_file_schema().names)
    valid_line = "1,bank,2018-06-01T00:00:00,,,5.00" + "," * 10
    # The malformed lines are synthetic test data.
    malformed_lines = [valid_line.replace("5.00", "five"), "2,bank"]
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "day.csv").write_text(
        "\n".join([header, valid_line, *malformed_lines]) + "\n"
    )
    banking.load_bank_files(spark, str(tmp_path / "incoming"), store.root.path)
    assert collect_sorted_rows(
        ingest.read_accepted_lines(store).select("line_id", "amount")
    ) == [(1, Decimal(5))]
    assert collect_sorted_rows(
        ingest.read_rejected_lines(store).select("outcome", "raw_line")
    ) == [("unreadable", text) for text in malformed_lines]
