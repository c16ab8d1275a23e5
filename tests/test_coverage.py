"""Tests for splitting overlapping periods into disjoint segments, contract coverage timelines and HAVING filters."""

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest

from tallyhouse.cli import build_parser
from tallyhouse.metrics import contract_coverage
from tallyhouse.metrics.coverage import COVERAGE, CoverageTables
from tallyhouse.metrics.filters import between
from tallyhouse.metrics.measures import RunningTotal, ShareOfTotal
from tallyhouse.operators.periods import segment_periods
from tests.building import make_claim, make_df, write_tables
from tests.comparing import sort_rows, collect_plan_metric, collect_sorted_rows


def march(day: int | None) -> date | None:
    return day and date(2018, 3, day)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write duplicate, adjacent, overlapping, disjoint and inverted contract periods, with claims on their boundaries."""
    contract_periods = [
        (2, 5),
        (2, 5),
        (5, 10),
        (8, 12),
        (15, 20),
        (25, 22),
        (None, None),
    ]
    service_days = (1, 2, 7, 8, 12, 14, 20, 31, None)
    return write_tables(
        tmp_path_factory.mktemp("coverage"),
        reference_sheets=[
            {
                "sheet": "contract",
                "payer_id": 1,
                "product": "carrier",
                "start_date": march(start),
                "end_date": march(end),
            }
            for start, end in contract_periods
        ],
        lab_orders=[
            *(
                make_claim(n, service_date=march(day))
                for n, day in enumerate(service_days)
            ),
            make_claim(20, service_date=march(12), bill_type="cc"),
            make_claim(21, service_date=march(12), payer_id=2),
        ],
        remittances=[
            {"remittance_id": n, "order_id": n // 2, "paid": n} for n in range(10)
        ],
    )


def test_segments_match_brute_force_daily_aggregation(spark):
    rng = Random(5)
    days = [date(2019, 1, 1) + timedelta(n) for n in range(31)]
    endpoints = [None, None, *days[:-1]]
    periods = [
        (
            rng.randrange(20),
            rng.choice(endpoints),
            rng.choice(endpoints),
            rng.randrange(3),
        )
        for _ in range(120)
    ]

    def aggregate_active_periods(key: int, day: date) -> tuple[int, int]:
        active_values = [
            n
            for period_key, start, end, n in periods
            if period_key == key and start and start <= day <= (end or date.max)
        ]
        return len(active_values), sum(active_values)

    expected = []
    for key in range(20):
        for aggregates, segment_days in groupby(
            days, lambda day: aggregate_active_periods(key, day)
        ):
            start, *_, end = list(segment_days) * 2
            if aggregates[0] or start > days[0]:
                expected.append(
                    (key, start, None if end == days[-1] else end, *aggregates)
                )
    periods_df = make_df(
        spark, "key int, start_date date, end_date date, n int", periods
    )
    assert collect_sorted_rows(
        segment_periods(periods_df, ["key"], total="n")
    ) == sort_rows(expected)


def test_each_claim_since_first_contract_maps_to_one_segment(spark, data_dir):
    assert collect_sorted_rows(
        contract_coverage(spark, data_dir).drop("payer_id", "product")
    ) == [
        (march(2), march(7), "covered", 2, 2000, 14),
        (march(8), march(9), "overlap", 1, 1000, 13),
        (march(10), march(11), "covered", 0, 0, 0),
        (march(12), march(14), "gap", 2, 2000, 17),
        (march(15), march(19), "covered", 0, 0, 0),
        (march(20), None, "lapsed", 2, 2000, 0),
    ]


def test_all_views_reuse_one_date_scan(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = CoverageTables(spark, sample_dir)
    scan_row_counts = collect_plan_metric(
        contract_coverage(spark, sample_dir), "Scan parquet", "numOutputRows"
    )
    # lab_orders is scanned three times: for dates, for charges and for the join to remittance lines.
    assert [
        scan_row_counts.count(tables[name].count())
        for name in ("lab_orders", "remittances")
    ] == [3, 1]


def test_having_filters_groups_without_affecting_totals(spark, data_dir):
    args = build_parser().parse_args(
        [
            "contract_coverage",
            "--data-dir",
            data_dir,
            "--having",
            '{"paid": {"first": 14, "last": 17}}',
        ]
    )
    result = contract_coverage(
        spark,
        data_dir,
        ["coverage"],
        ["stretch_count"],
        having=args.having,
        subtotals=True,
    )
    assert collect_sorted_rows(result) == [
        (0, None, 6),
        (1, "covered", 3),
        (1, "gap", 1),
    ]


def test_having_applies_before_limit_and_running_total_but_after_share_of_total(
    spark, data_dir
):
    model = COVERAGE.extend(
        derived={"so_far": RunningTotal(("paid",)), "share": ShareOfTotal(("paid",))}
    )
    tables = CoverageTables(spark, data_dir)
    having = {"paid": between(last=14)}
    result = model.query(
        tables,
        ["coverage"],
        ["so_far", "share"],
        sort=["-paid"],
        limit=2,
        having=having,
    )
    assert result.collect() == [("covered", 14, 14 / 44), ("overlap", 27, 13 / 44)]
    with pytest.raises(ValueError, match="unknown measure to filter"):
        model.query(tables, ["coverage"], ["paid"], having={"so_far": between(1)})
