"""Tests for shuffle-free bucketed joins, multi-key lookups and date partition pruning on stored tables."""

import re
from datetime import date
from pathlib import Path

import pytest

from tallyhouse import receivables, revenue
from tallyhouse.functions.grains import build_date_grains
from tallyhouse.metrics.filters import between, equal_to
from tallyhouse.metrics.measures import count_of
from tallyhouse.metrics.model import Model
from tallyhouse.metrics.views import View
from tallyhouse.plans.keys import KeyedLayout, with_z_order
from tallyhouse.plans.layouts import by_date
from tallyhouse.plans.store import Store
from tallyhouse.receivables.balances import CASH, ENTRIES
from tests.building import write_tables
from tests.comparing import collect_plan_metric, get_physical_plan, collect_sorted_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_entry(day: str | None, amount: int | None) -> dict:
    return {"revenue_type": "self_pay", "rec_date": day, "revenue": amount}


@pytest.fixture(scope="module")
def ledger(spark):
    """Return a DataFrame with uncorrelated order_id, day and code columns."""
    return spark.range(100_000).selectExpr(
        "id div 4 AS order_id",
        "if(id % 100 = 0, NULL, date_add(DATE'2017-01-01', int(pmod(xxhash64(id), 730)))) AS day",
        "concat('BC', pmod(xxhash64(id, 1), 50000)) AS code",
    )


def test_z_order_interleaves_key_ranks(spark):
    grid_df = spark.range(16).selectExpr(
        "pow(1000, id % 4) AS x", "chr(97 + id div 4) AS y"
    )
    ordered_df = (
        with_z_order(grid_df, ["x", "y"], "z")
        .orderBy("z")
        .selectExpr("concat(y, int(log10(x)) div 3)")
    )
    assert (
        " ".join(cell for (cell,) in ordered_df.collect())
        == "a0 a1 b0 b1 a2 a3 b2 b3 c0 c1 d0 d1 c2 c3 d2 d3"
    )


@pytest.mark.parametrize(
    "joins", [{"join_key": "order_id", "buckets": 4}, {}], ids=["bucketed", "plain"]
)
def test_lookup_by_any_declared_key_finds_all_matches_and_skips_most_rows(
    ledger, store, joins
):
    layout = KeyedLayout(lookup_keys=("order_id", "day", "code"), **joins)
    stored_df = store.write("ledger", ledger, layout)
    assert stored_df.dtypes == ledger.dtypes and stored_df.count() == 100_000
    for key, values in {
        "order_id": [7, 20_000],
        "day": [date(2018, 3, 9)],
        "code": ["BC77", "BC4711"],
    }.items():
        matches_df = layout.lookup(stored_df, key, values)
        assert (
            sum(collect_plan_metric(matches_df, "Scan parquet", "numOutputRows"))
            < 100_000 / 3
        )
        assert (
            collect_sorted_rows(matches_df)
            == collect_sorted_rows(ledger.filter(ledger[key].isin(values)))
            != []
        )
    assert (
        sum(
            collect_plan_metric(
                layout.lookup(stored_df, "code", ["BC77x"]),
                "Scan parquet",
                "numOutputRows",
            )
        )
        < 2000
    )
    with pytest.raises(ValueError, match="unknown lookup key"):
        layout.lookup(stored_df, "amount", [1])


def test_balances_count_cash_once_and_avoid_shuffle_across_sessions(
    spark, store, tmp_path, configure
):
    orders = [
        {
            "order_id": 1,
            "barcode": "same",
            "invoice_id": 5,
            "booked": [make_entry("2019-02-01", 40)] * 2 + [None],
        },
        {
            "order_id": 2,
            "barcode": "same",
            "invoice_id": 5,
            "booked": [make_entry("2019-01-01", 9), make_entry(None, None)],
        },
        {"order_id": 3},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        lab_orders=orders,
        payments=[{"payment_id": 1, "invoice_id": 5, "pay_method": "cc", "amount": 30}],
        remittances=[{"order_id": 1, "paid": 5}],
    )
    configure(NO_BROADCASTS)
    january = date(2019, 1, 1)
    february = date(2019, 2, 1)
    for num_buckets in (3, 2):
        balances_df = receivables.order_receivables(
            spark, data_dir, store.root.path, num_buckets
        )
        assert "Exchange" not in get_physical_plan(
            balances_df
        ) and f"{num_buckets} out of {num_buckets}" in get_physical_plan(balances_df)
        assert collect_sorted_rows(balances_df) == [
            (1, "same", 2, 80, february, february, 20, 60),
            (2, "same", 2, 9, january, january, 15, -6),
            (3, None, 0, 0, None, None, 0, 0),
        ]
    entries_df = receivables.booked_entry_lookup(
        spark, data_dir, store.root.path, rec_dates=[february]
    )
    assert (
        collect_sorted_rows(entries_df.select("order_id", "entry_no"))
        == [(1, 0), (1, 1)]
        and store.latest(ENTRIES).number == 2
    )

    new_session_store = Store(spark.newSession(), store.root.path)
    joined_df = new_session_store.read(ENTRIES).join(
        new_session_store.read(CASH).hint("merge"), "order_id"
    )
    assert joined_df.count() == 4 and "Exchange" not in get_physical_plan(joined_df)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_keyed_layout_supports_empty_tables_and_special_characters_in_path(
    spark, ledger, tmp_path
):
    store = Store(spark, str(tmp_path / "it's 100% new"))
    layout = KeyedLayout("order_id", ("day", "code"), 2)
    assert store.write("ledger", ledger.limit(0), layout).count() == 0
    assert store.write("ledger", ledger.limit(9), layout).count() == 9
    with pytest.raises(ValueError, match="number of buckets"):
        KeyedLayout("order_id")


@pytest.mark.parametrize(
    ("filters", "months"),
    [
        ({"day": between(date(2017, 12, 31), date(2018, 2, 1))}, 3),
        ({"fiscal_quarter": equal_to("2017-Q4"), "day_of_month": equal_to("31")}, 2),
        ({"week": equal_to("2018-01-29")}, 2),
        ({"is_due": equal_to(True)}, 24),
    ],
)
def test_filter_on_any_date_grain_prunes_month_partitions(
    ledger, store, filters, months
):
    dimensions = {
        **build_date_grains("day"),
        "day": "day",
        "is_due": "day > DATE'2018-12-01' OR order_id = 9",
    }
    model = Model(View("ledger", ("code",), dimensions, {"rows": count_of()}))
    store.write(
        "ledger",
        ledger.filter("day IS NOT NULL").coalesce(1),
        by_date("day", is_clustered=True),
    )
    pruned_df, unpruned_df = (
        model.query(
            {"ledger": store.read("ledger", with_months=with_months)},
            [],
            ["rows"],
            filters,
        )
        for with_months in (True, False)
    )
    assert collect_plan_metric(pruned_df, "Scan parquet", "numFiles") == [months]
    assert pruned_df.collect() == unpruned_df.collect() != [(0,)]


def test_date_range_and_calendar_filter_prune_partitions_in_every_stage(
    spark, store, tmp_path, configure
):
    days = ("2018-11-29", "2018-12-31", "2019-01-30", "2019-02-01")
    order = {
        "bill_type": "cc",
        "order_status": "completed",
        "item_amount": 100,
        "invoice_id": 1,
        "clinic_id": 1,
    }
    bank_line = {"feed": "lockbox", "amount": 7}
    data_dir = write_tables(
        tmp_path / "data",
        lab_orders=[
            order
            | {
                "order_id": n,
                "completed_at": day,
                "booked": [
                    make_entry(day, 10),
                    make_entry(day, 10),
                    make_entry(None, 99),
                ],
            }
            for n, day in enumerate(days)
        ],
        bank_lines=[
            bank_line | {"line_id": n, "posted_at": day} for n, day in enumerate(days)
        ]
        * 2,
        reference_sheets=[
            {"sheet": "business_day", "start_date": day}
            for day in ("2019-01-29", "2019-01-30", "2019-01-30", None)
        ],
    )
    configure(NO_BROADCASTS)
    result_df = revenue.finance_period_summary(
        spark,
        data_dir,
        store.root.path,
        ranges={"turn": (date(2018, 12, 31), date(2019, 1, 1))},
        calendar_filters={"month_ends": {"is_month_end": equal_to(True)}},
    )
    # Corrupt the partitions that should be pruned, so the query fails if it reads them.
    pruned_files = [
        file
        for file in Path(store.root.path).rglob("*.parquet")
        if re.search("=(2018-11|2019-02)", str(file))
    ]
    for file in pruned_files:
        file.write_bytes(b"not Parquet")
    assert len(pruned_files) >= 6
    assert collect_sorted_rows(result_df) == [
        ("month_ends", date(2019, 1, 30), 95, 1, 20, 1, 7),
        ("turn", date(2018, 12, 31), 95, 1, 20, 1, 7),
        ("turn", date(2019, 1, 1), 0, 0, 0, 0, 0),
    ]
