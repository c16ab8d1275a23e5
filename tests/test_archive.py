"""Tests for frozen snapshots and payment file merges."""

from datetime import date

from tallyhouse import archive, banking
from tallyhouse.archive.payment_file import (
    PAYMENT_FILE,
    import_payment_file,
    merge_payment_file,
    build_payment_records,
)
from tallyhouse.plans.snapshots import Snapshots
from tests.building import table, write_tables
from tests.comparing import collect_sorted_rows


def make_payment(payment_id: int, **overrides) -> dict:
    return {
        "payment_id": payment_id,
        "pay_method": "cc",
        "amount": 5,
        "paid_at": "2017-12-31",
        "loaded_at": "2018-01-01",
    } | overrides


def test_other_jobs_can_run_on_a_snapshot(spark, tmp_path):
    lines = [
        {
            "batch_id": 1,
            "order_id": 1,
            "paid": 5,
            "recorded_at": "2018-06-30 23:59:59.999999",
        },
        {"batch_id": 2, "order_id": 1, "paid": 5, "recorded_at": "2018-07-01"},
    ]
    snapshot_date = date(2018, 6, 30)
    output_dir = str(tmp_path / "output")
    archive.freeze_snapshot(
        spark,
        write_tables(tmp_path / "data", remittances=lines),
        output_dir,
        [snapshot_date],
    )
    totals = banking.remittance_batch_totals(
        spark, Snapshots(spark, output_dir).data_dir(snapshot_date)
    )
    assert collect_sorted_rows(totals.select("batch_id")) == [(1,)]


def test_later_edits_never_restate_a_closed_period(spark, tmp_path):
    def run_cutover(amount: int) -> list[tuple]:
        payments = [
            make_payment(1, amount=amount),
            make_payment(2, amount=amount, paid_at="2018-01-01"),
            make_payment(3, loaded_at="2018-01-05"),
        ]
        history = archive.frozen_history_cutover(
            spark,
            write_tables(tmp_path / "data", payments=payments),
            str(tmp_path / "output"),
        )
        return collect_sorted_rows(history.select("payment_id", "origin", "amount"))

    assert run_cutover(5) == [(1, "frozen", 5), (2, "live", 5)]
    assert run_cutover(9) == [(1, "frozen", 5), (2, "live", 9)]


def test_merge_reports_action_counts_and_is_idempotent(spark, store):
    def make_records(*payments: dict):
        return build_payment_records(
            table(spark, "remittances", []), table(spark, "payments", list(payments))
        )

    import_payment_file(
        store,
        make_records(
            make_payment(1), make_payment(2), make_payment(3, pay_method="ref")
        ),
    )
    source_df = make_records(
        make_payment(1),
        make_payment(2, voided_by_payment_id=8),
        make_payment(3, pay_method="ref", transaction_id="r"),
        make_payment(4),
        make_payment(5, voided_by_payment_id=9),
        make_payment(6, pay_method="comp"),
    )
    assert merge_payment_file(store, source_df) == {
        "inserted": 1,
        "deleted": 1,
        "updated": 1,
        "kept": 1,
    }
    merged_version = store.latest(PAYMENT_FILE)
    assert merge_payment_file(store, source_df) == {
        "inserted": 0,
        "deleted": 0,
        "updated": 0,
        "kept": 3,
    }
    assert store.latest(PAYMENT_FILE) == merged_version
    assert collect_sorted_rows(
        store.read(PAYMENT_FILE).select("record_id", "reference", "merge_action")
    ) == [
        (1, None, "kept"),
        (3, "r", "updated"),
        (4, None, "inserted"),
    ]


def test_first_merge_creates_payment_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        payments=[make_payment(1)],
        remittances=[{"remittance_id": 1, "trace_number": "t"}],
    )
    assert collect_sorted_rows(archive.update_payment_file(spark, data_dir)) == [
        ("payment", 1, 5, None, "inserted"),
        ("remittance", 1, None, "t", "inserted"),
    ]


def test_merge_rewrites_only_changed_month_partitions(spark, store, tmp_path):
    def run_merge(*payments: dict) -> tuple[list[tuple], set[str]]:
        result = archive.update_payment_file(
            spark, write_tables(tmp_path, payments=list(payments)), store.root.path
        )
        return collect_sorted_rows(result.select("record_id", "merge_action")), set(
            result.inputFiles()
        )

    january, february, march = (
        make_payment(month, loaded_at=f"2018-0{month}-09") for month in (1, 2, 3)
    )
    _, files_before = run_merge(january, february)
    actions, files_after = run_merge(
        january, february | {"voided_by_payment_id": 9}, march
    )
    assert actions == [(1, "kept"), (3, "inserted")]
    assert ["=2018-01-01" in file for file in files_after & files_before] == [
        True
    ] and len(files_after) == 2
