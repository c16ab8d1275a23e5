"""Tests for the recurring revenue bridge between consecutive snapshots."""

from datetime import date

import pytest

from tallyhouse.sales import recurring_revenue_bridge
from tests.building import write_tables
from tests.comparing import collect_plan_metric, collect_sorted_rows

DECEMBER = date(2018, 12, 31)
JANUARY = date(2019, 1, 31)
FEBRUARY = date(2019, 2, 28)
TODAY = date(2019, 3, 10)


def make_subscription(
    user_id: int,
    price_dollars: int,
    created_at: str,
    ended_at: str | None = None,
    **overrides
) -> dict:
    fields = {
        "user_id": user_id,
        "price_cents": 100 * price_dollars,
        "created_at": created_at,
        "ended_at": ended_at,
    }
    return {"env": "PROD", "plan_code": "annual"} | fields | overrides


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    upgrade = [
        make_subscription(1, 100, "2018-12-31", "2019-01-20"),
        make_subscription(1, 10, "2019-01-20", plan_code="monthly"),
    ]
    reactivation = [
        make_subscription(2, 50, "2018-12-01", "2019-01-31"),
        make_subscription(2, 60, "2019-03-10"),
    ]
    contraction = [
        make_subscription(3, 20, "2019-01-05"),
        make_subscription(3, 20, "2019-01-05", "2019-02-01"),
    ]
    first_paid_between_snapshots = [
        make_subscription(4, 9, "2018-12-02", "2018-12-20"),
        make_subscription(4, 7, "2019-02-02"),
    ]
    excluded = [
        make_subscription(5, 1, "2018-11-01", **overrides)
        for overrides in (
            {"plan_code": "free"},
            {"env": "STAGE"},
            {"price_cents": None},
            {"sub_status": "Canceled"},
            {"ended_at": "2018-10-01"},
        )
    ]
    rows = (
        upgrade + reactivation + contraction + first_paid_between_snapshots + excluded
    )
    return write_tables(tmp_path_factory.mktemp("recurring"), subscriptions=rows)


def test_movements_reconcile_opening_to_closing_revenue(spark, data_dir):
    bridge_df = recurring_revenue_bridge(spark, data_dir, today=TODAY)
    assert collect_sorted_rows(bridge_df.filter("cohort IS NULL").drop("cohort")) == [
        (DECEMBER, 0, 2, 0, 150, 0, 0, 0, 0, 150, None, None),
        (JANUARY, 2, 2, 150, 40, 0, -50, 20, 0, 160, 100 / 150, 120 / 150),
        (FEBRUARY, 2, 3, 160, 0, 7, 0, 0, -20, 147, 140 / 160, 140 / 160),
        (TODAY, 3, 4, 147, 0, 60, 0, 0, 0, 207, 1, 1),
    ]
    cohorts_df = bridge_df.filter(bridge_df.period_end == TODAY).select(
        "cohort", "closing_revenue"
    )
    assert collect_sorted_rows(cohorts_df) == [
        (None, 207),
        (date(2018, 10, 1), 187),
        (date(2019, 1, 1), 20),
    ]


def test_generates_only_requested_snapshots_and_still_detects_reactivations(
    spark, data_dir
):
    bridge_df = recurring_revenue_bridge(spark, data_dir, [TODAY, JANUARY])
    totals_df = bridge_df.filter("cohort IS NULL").select(
        "period_end", "opening_revenue", "new", "reactivated", "contracted"
    )
    assert collect_sorted_rows(totals_df) == [(TODAY, 160, 0, 67, -20)]
    # Two of the eight paid subscriptions are active on both snapshot dates.
    assert collect_plan_metric(bridge_df, "Generate", "numOutputRows")[-1] == 10


def test_bridge_is_empty_without_subscriptions(spark, tmp_path):
    assert recurring_revenue_bridge(spark, write_tables(tmp_path)).isEmpty()
