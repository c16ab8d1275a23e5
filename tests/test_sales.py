"""Tests for opportunities, subscriptions and bookings, using hand-calculated expected results."""

from datetime import date

from tallyhouse import sales
from tallyhouse.metrics.filters import between
from tallyhouse.sales.bookings import allocate_to_end_customers
from tallyhouse.sales.opportunities import (
    build_field_history,
    compare_forecast_to_outcome,
)
from tallyhouse.sales.subscriptions import BillingMonth, classify_subscribers
from tallyhouse.sources.tables import read_table
from tests.building import table, write_tables
from tests.comparing import get_physical_plan, collect_sorted_rows

OPPORTUNITY = {
    "opportunity_id": 1,
    "created_at": "2019-01-01",
    "is_deleted": False,
    "stage": "Closed Won",
    "amount": 30,
    "close_date": "2019-03-31",
}


def make_change(
    change_id: int,
    day: int,
    field_name: str,
    old_value: str | None,
    new_value: str | None,
) -> dict:
    return {
        "change_id": change_id,
        "opportunity_id": 1,
        "changed_at": f"2019-01-{day:02d}",
        "is_deleted": False,
        "field_name": field_name,
        "old_value": old_value,
        "new_value": new_value,
    }


def make_subscription(
    name: str, user_id: int | None, created_at: str, ended_at: str | None = None
) -> dict:
    return {
        "subscription_id": name,
        "user_id": user_id,
        "env": "PROD",
        "plan_code": "monthly",
        "created_at": created_at,
        "ended_at": ended_at,
        "devices": [{"joined_at": created_at}],
    }


def test_field_history_starts_from_old_values_and_ignores_malformed_values(spark):
    changes = table(
        spark,
        "opportunity_changes",
        [
            make_change(1, 3, "amount", "10", "20"),
            make_change(2, 3, "amount", "20", "25"),
            make_change(3, 5, "amount", "25", "TBD"),
            make_change(4, 6, "amount", "TBD", "12,500"),
            make_change(5, 20, "stage", "Prospect", "Closed Won"),
        ],
    )
    history = build_field_history(
        table(spark, "opportunities", [OPPORTUNITY]), changes, today=date(2019, 1, 9)
    )
    assert collect_sorted_rows(
        history.selectExpr("day(start_date)", "day(end_date)", "stage", "amount")
    ) == [
        (1, 2, "Prospect", 10),
        (3, 4, "Prospect", 25),
        (5, 9, "Prospect", 25),
    ]


def test_fiscal_offset_shifts_quarter(spark):
    opportunities = table(spark, "opportunities", [OPPORTUNITY])
    day = date(2019, 1, 9)
    history = build_field_history(
        opportunities, table(spark, "opportunity_changes", []), day
    )
    quarters = [
        collect_sorted_rows(
            compare_forecast_to_outcome(history, opportunities, day, offset)
        )[0][:2]
        for offset in (0, 3)
    ]
    assert quarters == [(2019, 1), (2018, 4)]


def test_snapshot_for_date_range_matches_filtered_full_snapshot(spark, hostile_dir):
    range_snapshot = sales.opportunity_daily_snapshot(
        spark, hostile_dir, first_day=date(2018, 10, 31), last_day=date(2018, 11, 2)
    )
    full_snapshot = sales.opportunity_daily_snapshot(spark, hostile_dir)
    assert (
        collect_sorted_rows(range_snapshot)
        == collect_sorted_rows(
            full_snapshot.filter("snapshot_date BETWEEN '2018-10-31' AND '2018-11-02'")
        )
        != []
    )


def test_subscription_gap_counts_as_cancellation_only_beyond_14_days(spark):
    subscriptions = table(
        spark,
        "subscriptions",
        [
            make_subscription("a1", 1, "2018-06-01", "2019-03-01"),
            make_subscription("a2", 1, "2019-03-15"),
            make_subscription("b1", 2, "2018-06-01", "2019-03-01"),
            make_subscription("b2", 2, "2019-03-16"),
            make_subscription("nobody", None, "2018-06-01"),
        ],
    )
    states = classify_subscribers(subscriptions, BillingMonth.before(date(2019, 4, 15)))
    assert collect_sorted_rows(states.select("subscription_id", "billing_state")) == [
        ("a2", "resubscribed"),
        ("b1", "canceled"),
        ("b2", "new"),
    ]


def test_rerun_overwrites_only_its_billing_month(spark, tmp_path, store):
    def run_billing(today: date, *subscription_ids: str) -> None:
        rows = [
            make_subscription(subscription_id, 1, "2018-06-01")
            for subscription_id in subscription_ids
        ]
        sales.subscription_billing_states(
            spark,
            write_tables(tmp_path / "data", subscriptions=rows),
            store.root.path,
            today,
        )

    run_billing(date(2019, 1, 31), "december")
    run_billing(date(2019, 2, 1), "wrong", "also wrong")
    run_billing(date(2019, 2, 9), "january")
    stored = store.read("subscription_billing_states").select(
        "billing_month", "subscription_id"
    )
    assert collect_sorted_rows(stored) == [
        (date(2018, 12, 1), "december"),
        (date(2019, 1, 1), "january"),
    ]


def test_reseller_shipment_is_allocated_by_installed_units(spark):
    units = [
        {"serial": serial, "end_customer": end_customer}
        for serial, end_customer in zip("11234", ("shop", "shop", "shop", "shop", ""))
    ]
    order = {
        "transaction_id": 1,
        "transaction_type": "Sales Order",
        "sku": "A",
        "item_count": -8,
        "gross_amount": -800,
    }
    shipment = {
        "erp_line_id": 2,
        "transaction_id": 2,
        "transaction_type": "Item Fulfillment",
        "created_from_id": 1,
        "sku": "A",
        "tran_status": "Shipped",
        "gl_account": "finished_goods",
        "channel": "Reseller",
        "customer_code": "reseller",
        "item_count": -4,
        "units": units,
    }
    bookings = allocate_to_end_customers(table(spark, "erp_lines", [order, shipment]))
    assert collect_sorted_rows(
        bookings.select("end_customer", "quantity", "booked_amount")
    ) == [("reseller", 1.0, 100.0), ("shop", 3.0, 300.0)]


def test_allocation_scans_source_table_at_most_four_times(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(
            allocate_to_end_customers(read_table(spark, sample_dir, "erp_lines"))
        ).count("FileScan")
        <= 4
    )


def test_bookings_by_customer_counts_split_shipment_for_each_end_customer(
    spark, tmp_path
):
    shipment = {
        "transaction_type": "Item Fulfillment",
        "tran_status": "Shipped",
        "gl_account": "finished_goods",
        "channel": "Pro",
        "tran_date": "2019-02-01",
        "customer_code": "seller",
        "sku": "A000012",
        "pack_size": 2,
        "item_count": -4,
    }
    units = [
        {"serial": str(n), "end_customer": name}
        for n, name in enumerate(("end", "end", "end", ""))
    ]
    lines = [
        {
            "transaction_id": 1,
            "transaction_type": "Sales Order",
            "sku": "A000012",
            "item_count": -1,
            "gross_amount": -10,
        },
        *[shipment | {"transaction_id": 2, "created_from_id": 1, "units": units}] * 2,
        shipment | {"transaction_id": 2, "sku": "without units"},
        shipment | {"transaction_id": 3, "units": [{"serial": "9"}]},
    ]
    totals = sales.bookings_by_customer(spark, write_tables(tmp_path, erp_lines=lines))
    assert collect_sorted_rows(totals) == [
        ("1Q19", "seller", "A000002", None, 1, 4, 8, 0, 1),
        ("1Q19", "seller", "A000002", "end", 1, 6, 12, 60, 0),
        ("1Q19", "seller", "A000002", "seller", 1, 2, 4, 20, 0),
    ]


def test_snapshot_explore_uses_historical_values_and_counts_distinct_opportunities(
    spark, tmp_path
):
    changes = [
        make_change(1, 31, "amount", "10", "20"),
        make_change(2, 31, "amount", "20", "25") | {"changed_at": "2019-02-01"},
    ]
    data_dir = write_tables(
        tmp_path, opportunities=[OPPORTUNITY], opportunity_changes=changes
    )

    def run_explore(**options) -> list[tuple]:
        measures = ["opportunity_count", "snapshot_amount", "current_amount"]
        options = {
            "breakdowns": {"created": "created_fiscal_quarter"},
            "dimensions": ["snapshot_date"],
            **options,
        }
        result = sales.opportunity_snapshot_explore(
            spark, data_dir, measures=measures, today=date(2019, 2, 9), **options
        )
        return [row[1:] for row in collect_sorted_rows(result)]

    assert run_explore() == [
        ("2018-Q4", date(2019, 1, 31), 1, 20, 30),
        ("2018-Q4", date(2019, 2, 9), 1, 25, 30),
    ]
    assert run_explore(month_ends=False, breakdowns={"close": "close_quarter"}) == [
        ("2019-Q1", date(2019, 2, 9), 1, 25, 30)
    ]
    date_filter = {"snapshot_date": between(date(2019, 1, 30), date(2019, 2, 1))}
    assert run_explore(dimensions=[], filters=date_filter) == [("2018-Q4", 1, 55, 30)]


def test_upcoming_period_is_current_month(spark, hostile_dir):
    for today, last_day in (
        (date(2020, 2, 1), 29),
        (date(2019, 1, 31), 31),
        (date(2019, 12, 15), 31),
    ):
        assert BillingMonth.before(today).upcoming == BillingMonth(
            today.replace(day=1), today.replace(day=last_day)
        )
    base = sales.subscription_base(spark, hostile_dir, with_upcoming_period=True)
    assert base.first()[-3:] == (date(2019, 3, 31), date(2019, 4, 1), date(2019, 4, 30))
