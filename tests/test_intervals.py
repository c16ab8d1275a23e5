"""Tests for range joins: the join operator, models with validity ranges and the sales funnel's stage flow."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from tallyhouse import metrics, sales
from tallyhouse.metrics.filters import equal_to
from tallyhouse.metrics.views import Cardinality, Join, ValidityRange
from tallyhouse.operators.intervals import join_dates_in_periods
from tallyhouse.sales.funnel import CALENDAR, build_funnel_model, build_funnel_tables
from tallyhouse.sources.tables import read_table
from tests.building import make_df, write_tables
from tests.comparing import (
    sort_rows,
    collect_plan_metric,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("keep_missed", [False, True])
def test_range_join_matches_exactly_the_dates_within_each_period(
    spark, keys, keep_missed
):
    rng = Random(3)
    days = [
        None,
        date.min,
        date.max,
        *(date(2019, 1, 1) + timedelta(n) for n in range(40)),
    ]
    periods = [
        (n, rng.choice((None, 1, 2, 3)), rng.choice(days), rng.choice(days))
        for n in range(400)
    ]
    dates = [(rng.choice((None, 1, 1, 2)), rng.choice(days)) for _ in range(40)]
    expected = []
    for period_id, key, start, end in periods:
        candidate_dates = {
            day
            for date_key, day in dates
            if day and (not keys or key and key == date_key)
        }
        matched_dates = [
            day
            for day in candidate_dates
            if start and start <= day <= (end or date.max)
        ]
        expected += [(period_id, day) for day in matched_dates or [None] * keep_missed]

    periods_df = make_df(
        spark, "n int, key int, start_date date, end_date date", periods
    )
    dates_df = make_df(spark, "key int, day date", dates)
    assert collect_sorted_rows(
        join_dates_in_periods(
            periods_df, dates_df, keys, "day", keep_missed=keep_missed
        ).select("n", "day")
    ) == sort_rows(expected)
    assert (
        join_dates_in_periods(
            periods_df, dates_df.limit(0), keys, "day", keep_missed=keep_missed
        ).count()
        == 400 * keep_missed
    )


def test_single_date_query_generates_rows_only_for_that_date(spark, sample_dir):
    history_df = sales.opportunity_history(spark, sample_dir)
    today = date(2018, 6, 30)
    tables = build_funnel_tables(
        read_table(spark, sample_dir, "opportunities"), history_df
    )
    result = build_funnel_model(today).query(tables, ["stage"], ["snapshot_amount"])
    active_count = history_df.filter(
        f"DATE'{today}' BETWEEN start_date AND end_date"
    ).count()
    assert (
        collect_plan_metric(result, "Generate", "numOutputRows")
        == [active_count]
        != [0]
    )
    assert "NestedLoop" not in get_physical_plan(result)


def test_claims_match_each_overlapping_contract_without_double_counting_totals(
    spark, tmp_path
):
    service_dates = ("2018-01-01", "2018-06-30", "2018-07-01", "2017-12-31", None)
    claim = {"payer_id": 1, "product": "exome", "bill_type": "in", "total_charges": 100}
    contract_periods = [
        ("2018-01-01", "2018-07-01"),
        ("2018-01-01", "2018-07-01"),
        ("2018-06-30", None),
        (None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        lab_orders=[
            claim | {"order_id": n, "service_date": day}
            for n, day in enumerate(service_dates)
        ],
        remittances=[
            {"remittance_id": n, "order_id": n // 2, "paid": 2**n} for n in range(4)
        ],
        reference_sheets=[
            {
                "sheet": "contract",
                "payer_id": 1,
                "product": "exome",
                "start_date": start,
                "end_date": end,
            }
            for start, end in contract_periods
        ],
    )
    assert collect_sorted_rows(
        metrics.payer_contract_yield(spark, data_dir, ["contract_start"])
    ) == [
        (0, None, 2, 5, 500, 15, Decimal("0.03")),
        (1, None, 0, 2, 200, 0, 0),
        (1, date(2018, 1, 1), 1, 2, 200, 15, Decimal("0.075")),
        (1, date(2018, 6, 30), 1, 2, 200, 12, Decimal("0.06")),
    ]
    filtered_df = metrics.payer_contract_yield(
        spark, data_dir, [], {"contract_end": equal_to(date(2018, 7, 1))}
    )
    assert collect_sorted_rows(filtered_df) == [(0, 1, 2, 200, 15, Decimal("0.075"))]


def test_join_requires_keys_or_validity_range_on_either_side():
    with pytest.raises(ValueError, match="keys or a validity range"):
        Join("history", CALENDAR, {}, Cardinality.MANY_TO_ONE)
    with pytest.raises(ValueError, match="not a side"):
        Join(
            "history",
            CALENDAR,
            {},
            Cardinality.MANY_TO_ONE,
            ValidityRange("opportunities", "snapshot_date"),
        )


def test_stage_flow_compares_only_values_as_of_snapshot_dates(spark, tmp_path):
    changes = [
        (1, "2019-01-31 23:59", "amount", "10", "20"),
        (1, "2019-02-01", "stage", "Prospect", "Qualify"),
        (1, "2019-02-27", "stage", "Qualify", "Proposal"),
        (1, "2019-02-28", "close_date", "2019-05-01", "2019-06-01"),
        (1, "2019-03-05", "amount", "20", "5"),
        (1, "2019-03-06", "close_date", "2019-06-01", "2019-04-01"),
    ]
    fields = ("opportunity_id", "changed_at", "field_name", "old_value", "new_value")
    data_dir = write_tables(
        tmp_path,
        opportunities=[
            {"opportunity_id": 1, "created_at": "2019-01-15", "is_deleted": False},
            {"opportunity_id": 2, "created_at": "2019-03-10", "is_deleted": False},
        ],
        opportunity_changes=[
            dict(zip(fields, change), change_id=n, is_deleted=False)
            for n, change in enumerate(changes)
        ],
    )
    january_end = date(2019, 1, 31)
    february_end = date(2019, 2, 28)
    today = date(2019, 3, 10)
    assert collect_sorted_rows(
        sales.opportunity_stage_flow(spark, data_dir, today=today)
    ) == [
        (january_end, True, None, "Prospect", 1, 0, 20, 20, 0, 0, 0),
        (february_end, False, "Prospect", "Proposal", 1, 20, 20, 0, 0, 1, 0),
        (today, False, "Proposal", "Proposal", 1, 20, 5, 0, -15, 0, 1),
        (today, True, None, None, 1, 0, 0, 0, 0, 0, 0),
    ]
    custom_dates_df = sales.opportunity_stage_flow(
        spark, data_dir, snapshot_dates=[date(2019, 3, 5), date(2019, 1, 15)]
    )
    assert collect_sorted_rows(custom_dates_df) == [
        (date(2019, 3, 5), False, "Prospect", "Proposal", 1, 10, 5, 0, -5, 1, 0)
    ]
    assert (
        collect_sorted_rows(
            sales.opportunity_stage_flow(spark, data_dir, today=date(2018, 1, 1))
        )
        == []
    )
