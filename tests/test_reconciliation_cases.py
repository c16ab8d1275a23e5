"""Hand-calculated test cases for bank matching and reconciled cash reports. All reference numbers are synthetic."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tallyhouse import banking
from tests.building import write_tables
from tests.comparing import collect_sorted_rows


def lines(*rows: dict) -> list[dict]:
    defaults = {"feed": "bank", "posted_at": "2019-03-01 12:00", "amount": 100}
    return [
        {"line_id": line_id, **defaults, **row}
        for line_id, row in enumerate(rows, start=1)
    ] * 2


def make_payments(*rows: tuple) -> list[dict]:
    columns = ("transaction_id", "pay_method", "amount", "voided_by_payment_id")
    return [
        {"payment_id": n, "paid_at": "2019-04-01", **dict(zip(columns, row))}
        for n, row in enumerate(rows, start=1)
    ]


def test_wire_match_ignores_leading_zeros_and_skips_all_zero_references(
    spark, tmp_path
):
    wires = lines(
        {"bank_ref": "007A"},
        {"bank_ref": "7a"},
        {"bank_ref": "000"},
        {"bank_ref": "7A", "feed": "gateway"},
        {"bank_ref": "7A", "posted_at": "2018-01-01 07:59"},
        {"bank_ref": "7A", "posted_at": "2018-01-01 08:00"},
    )
    payments = make_payments(
        ("7A", "et", 1),
        ("7A", "cc", 2),
        ("7A", "ref", -4),
        ("7A", "et", 8, 1),
        ("07A", "chck", 16),
        ("0", "et", 1),
    )
    matches_df = banking.wire_match(
        spark, write_tables(tmp_path, bank_lines=wires, payments=payments)
    )
    assert collect_sorted_rows(
        matches_df.select("line_id", "transaction_id", "receipt_amount")
    ) == [
        (1, "07A", 16),
        (1, "7A", 3),
        (6, "07A", 16),
        (6, "7A", 3),
    ]


def test_card_match_requires_same_direction_and_deposited_payout(spark, tmp_path):
    charge = {
        "feed": "gateway",
        "recon_key": "ch_1",
        "transfer_id": 5,
        "type_code": "charge",
        "fee": 3,
    }
    refund = charge | {"type_code": "refund", "amount": -10, "fee": None}
    bank_lines = lines(
        charge,
        refund,
        refund,
        charge | {"transfer_id": 6},
        charge | {"recon_key": "CH_1"},
        {"transfer_id": 5},
    )
    payments = make_payments(
        ("ch_1", "cc", 60),
        ("ch_1 TANDEM", "cc", 43),
        ("ch_1", "ref", -20),
        ("ch_1", "chck", 1),
    )
    assert collect_sorted_rows(
        banking.card_payment_match(
            spark, write_tables(tmp_path, bank_lines=bank_lines, payments=payments)
        )
    ) == [
        (1, "ch_1", "Payment", 100, 3, 60),
        (1, "ch_1 TANDEM", "Payment", 100, 3, 43),
        (2, "ch_1", "Refund", -20, 0, -20),
    ]


def test_bulk_check_matches_batch_under_30_days_apart_or_falls_back_to_payment(
    spark, tmp_path
):
    batches = [
        {
            "batch_id": 1,
            "order_id": 1,
            "trace_number": "9-011",
            "date_paid": "2019-01-31",
            "paid": 5,
        },
        {
            "batch_id": 2,
            "order_id": 1,
            "trace_number": "12",
            "date_paid": "2019-01-30",
            "paid": 6,
        },
        {"batch_id": 3, "trace_number": "13", "date_paid": "2019-03-01", "paid": 7},
    ]
    data_dir = write_tables(
        tmp_path,
        bank_lines=lines({"check_numbers": ["11", "11", "12", "13", "014", "", None]}),
        remittances=batches,
        payments=make_payments(
            ("8-11", "chck", 1),
            ("8-0012", "chck", 2),
            ("13", "et", 3),
            ("014", "chck", 4),
            ("8-0", "chck", 5),
        ),
    )
    assert collect_sorted_rows(banking.bulk_deposit_match(spark, data_dir)) == [
        (1, "11", 1, None, 5),
        (1, "12", None, "8-0012", 2),
    ]


def test_lockbox_day_control_assigns_each_verdict(spark, tmp_path):
    def make_check(day: int, amount: float) -> dict:
        return {
            "feed": "lockbox",
            "posted_at": f"2019-03-0{day} 23:00",
            "amount": amount,
        }

    def make_daily_total(day: int, amount: float) -> dict:
        return {
            "type_code": "115",
            "posted_at": f"2019-03-0{day + 1} 07:59",
            "amount": amount,
        }

    bank_lines = lines(
        make_check(1, 60),
        make_check(1, 40),
        make_daily_total(1, 100),
        {"type_code": "165"},
        make_check(2, 50),
        make_daily_total(2, 50.01),
        make_check(3, 7),
        make_daily_total(4, 9),
    )
    control_df = banking.lockbox_day_control(
        spark, write_tables(tmp_path, bank_lines=bank_lines)
    )
    assert collect_sorted_rows(
        control_df.selectExpr("day(deposit_date)", "difference", "verdict")
    ) == [
        (1, 0, "agrees"),
        (2, Decimal("0.01"), "differs"),
        (3, -7, "no_bank_total"),
        (4, 9, "no_checks"),
    ]


@pytest.fixture(scope="module")
def reconciled(spark, tmp_path_factory):
    """Return a function that runs a job on five deposits of 100, reusing stage outputs across jobs.

    The first two each match a batch of 98. The next two are both manually assigned to batch 3. The last is unmatched.
    """
    claim_lines = [
        (1, 1, 30),
        (1, 1, 30),
        (1, 2, 8),
        (1, 3, 30),
        (2, 2, 98),
        (3, 99, 50),
        (4, 1, 11),
    ]
    base_order = {"bill_type": "in", "claim_status": "paid", "payer_id": 1}
    data_dir = write_tables(
        tmp_path_factory.mktemp("bank"),
        bank_lines=lines(
            {"recon_key": "T1"},
            {"recon_key": "T2"},
            {"manual_batch_id": 3},
            {"manual_batch_id": 3},
            {},
        ),
        remittances=[
            {
                "remittance_id": n,
                "batch_id": batch_id,
                "trace_number": f"T{batch_id}",
                "order_id": order_id,
                "paid": paid,
            }
            | {"date_paid": "2019-03-01" if batch_id < 4 else None}
            for n, (batch_id, order_id, paid) in enumerate(claim_lines)
        ],
        payments=make_payments(
            ("x", "chck", 5), ("x", "comp", 5), ("x", "cc", 0), ("x", "cc", 5, 1)
        ),
        lab_orders=[
            base_order | {"order_id": 1, "completed_at": "2019-01-30"},
            base_order | {"order_id": 2, "completed_at": "2019-01-29"},
            base_order | {"order_id": 3, "completed_at": "2019-03-11", "payer_id": 2},
        ],
    )
    output_dir = str(tmp_path_factory.mktemp("reconciled"))
    return lambda job, **options: job(spark, data_dir, output_dir, **options)


def test_deposit_and_variance_are_counted_once_per_group(reconciled):
    measures = [
        "deposits",
        "deposit_total",
        "variance_total",
        "order_count",
        "cash",
        "cash_30",
        "yield_30",
        "yield_45",
    ]
    assert collect_sorted_rows(
        reconciled(banking.cash_explore, dimensions=["payer_id"], measures=measures)
    ) == [
        (None, 3, 300, 200, 0, 100, 0, None, None),
        (1, 2, 200, 4, 2, 166, 60, 30, 83),
        (2, 1, 100, 2, 1, 30, 30, 30, None),
    ]


def test_weekly_yield_is_null_until_entire_week_matures(reconciled):
    run_weekly_report = partial(
        reconciled,
        banking.cash_explore,
        dimensions=["completed_week"],
        measures=["yield_30"],
    )
    assert collect_sorted_rows(run_weekly_report())[1:] == [
        (date(2019, 1, 28), 30),
        (date(2019, 3, 11), None),
    ]
    assert collect_sorted_rows(run_weekly_report(today=date(2019, 4, 16)))[-1] == (
        date(2019, 3, 11),
        30,
    )


def test_receipt_exceptions_list_receipts_with_zero_or_multiple_deposits(reconciled):
    assert collect_sorted_rows(reconciled(banking.receipt_exceptions)) == [
        ("batch", 3, date(2019, 3, 1), 50, 2, 3, "claimed_again", 45),
        ("batch", 4, None, 11, 0, None, "unbanked", None),
        ("payment", 1, date(2019, 4, 1), 5, 0, None, "unbanked", 14),
    ]
