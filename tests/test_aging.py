"""Tests for receivables aging: payments settle an order's oldest revenue first, and open items are reported by age."""

from datetime import date, timedelta

import pytest

from tallyhouse import receivables
from tallyhouse.metrics.pivoting import Pivot
from tallyhouse.receivables.aging import AGING
from tests.building import make_booked_entries, make_claim, write_tables
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows

TODAY = date(2019, 4, 15)


def days_ago(days: int | None) -> date | None:
    return None if days is None else TODAY - timedelta(days)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> tuple[str, str]:
    """Return the input and output directories. Each input order has (revenue, age) entries and a paid amount."""
    ledgers = {
        1: ([(100, 200), (50, 91), (40, 90)], 120),
        2: ([(30, 31), (30, 30), (-10, 30), (-25, 1)], 0),
        3: ([(10, 5)], 25),
        4: ([(10, None), (7, -1)], -4),
        5: ([(10, None), (10, 400)], 20),
        6: ([], 8),
        7: ([(10, None), (10, 366), (None, 3)], 10),
    }
    orders = [
        make_claim(
            order_id,
            booked=make_booked_entries(
                *(("inn_payer", revenue, days_ago(age)) for revenue, age in entries)
            ),
        )
        for order_id, (entries, _) in ledgers.items()
    ]
    payments = [
        {"invoice_id": n, "pay_method": "cc", "amount": paid}
        for n, (_, paid) in ledgers.items()
        if paid
    ]
    base_dir = tmp_path_factory.mktemp("aging")
    return write_tables(base_dir / "data", lab_orders=orders, payments=payments), str(
        base_dir / "output"
    )


def test_oldest_revenue_is_settled_first_without_shuffle(spark, folders, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = receivables.open_receivable_items(spark, *folders)
    assert "Exchange" not in get_physical_plan(items)
    assert collect_sorted_rows(
        items.select("order_id", "kind", "age_days", "open_amount")
    ) == [
        (1, "revenue", 90, 40),
        (1, "revenue", 91, 30),
        (2, "revenue", 30, 20),
        (2, "revenue", 31, 5),
        (3, "credit", None, -15),
        (4, "refund", None, 4),
        (4, "revenue", None, 10),
        (4, "revenue", -1, 7),
        (6, "credit", None, -8),
        (7, "revenue", 366, 10),
    ]


def test_order_is_counted_once_per_age_band_and_once_in_total(spark, folders):
    report = receivables.receivables_aging(spark, *folders, dimensions=["age_band"])
    assert_same_rows(
        collect_sorted_rows(report),
        [
            (
                0,
                None,
                6,
                103.0,
                40.0,
                40 / 105,
                (40 * 90 + 30 * 91 + 20 * 30 + 5 * 31 + 10 * 366) / 105,
            ),
            (1, "credit", 2, -23.0, 0.0, None, None),
            (1, "future", 1, 7.0, 0.0, None, None),
            (1, "0_30", 1, 20.0, 0.0, 0.0, 30.0),
            (1, "31_60", 1, 5.0, 0.0, 0.0, 31.0),
            (1, "61_90", 1, 40.0, 0.0, 0.0, 90.0),
            (1, "91_180", 1, 30.0, 30.0, 1.0, 91.0),
            (1, "over_365", 1, 10.0, 10.0, 1.0, 366.0),
            (1, "undated", 1, 14.0, 0.0, None, None),
        ],
    )


def test_report_pivots_age_bands_and_drills_down_to_overdue_items(spark, folders):
    pivot = Pivot("age_band", ("0_30", "91_180"), ("balance",))
    report = receivables.receivables_aging(
        spark, *folders, ["product"], ["balance"], pivot=pivot
    ).filter("depth = 1")
    assert collect_sorted_rows(
        report.select("balance", "balance_0_30", "balance_91_180")
    ) == [(103, 20, 30)]
    overdue_items = AGING.drill(
        {"open_items": receivables.open_receivable_items(spark, *folders)},
        report,
        ["overdue"],
    )
    assert collect_sorted_rows(overdue_items) == [
        ("carrier", "overdue", 1, "revenue", days_ago(91), 30),
        ("carrier", "overdue", 7, "revenue", days_ago(366), 10),
    ]


def test_open_items_sum_to_order_balance(spark, hostile_dir, store):
    items = receivables.open_receivable_items(spark, hostile_dir, store.root.path)
    balances = receivables.order_receivables(
        spark, hostile_dir, store.root.path
    ).filter("open_balance != 0")
    totals = collect_sorted_rows(items.groupBy("order_id").sum("open_amount"))
    assert_same_rows(
        totals, collect_sorted_rows(balances.select("order_id", "open_balance"))
    )
    assert totals
