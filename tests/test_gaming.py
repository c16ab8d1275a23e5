"""Tests for the full player-day table, approximate counts and gaming report options."""

from datetime import date

import pytest

from tallyhouse import gaming
from tallyhouse.definitions import get_definition_sql
from tests.building import write_tables
from tests.comparing import sort_rows, query_tables, collect_sorted_rows


@pytest.fixture(scope="module")
def cube_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("cube"))


@pytest.mark.parametrize("data", ["large_sample_dir", "hostile_dir"])
@pytest.mark.parametrize(
    ("subject", "keys"), [("unique_bettors", 3), ("rolling_active_players", 2)]
)
def test_approx_counts_are_within_tolerance_and_group_keys_match(
    spark, request, data, subject, keys
):
    data_dir = request.getfixturevalue(data)
    approx_rows = collect_sorted_rows(
        getattr(gaming, f"approx_{subject}")(spark, data_dir)
    )
    exact_rows = sort_rows(
        query_tables(data_dir, get_definition_sql(f"exact_{subject}")).fetchall()
    )
    assert [row[:keys] for row in approx_rows] == [row[:keys] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for approx_count, exact_count in zip(approx_row[keys:], exact_row[keys:]):
            assert abs(approx_count - exact_count) <= 0.03 * exact_count


@pytest.fixture(scope="module")
def small_casino(tmp_path_factory) -> str:
    player = {
        "player_id": 1,
        "site": "ca_north",
        "currency": "CAD",
        "is_internal": False,
        "signup_at": "2018-12-01",
    }
    wagers = [
        {
            "wager_id": n,
            "player_id": 1,
            "game_code": "g",
            "played_at": day,
            "loaded_at": day,
            "stake": 100 * n,
            "payout": 0,
        }
        for n, day in enumerate(("2018-12-31", "2019-01-01", "2019-01-02"), start=1)
    ]
    logins = [
        {"entry_id": n, "player_id": 1, "kind": "LOGIN", "occurred_at": day}
        for n, day in enumerate(
            ("2018-12-23", "2018-12-30", "2019-01-06", "2019-01-07")
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("casino"),
        players=[player],
        wagers=wagers,
        player_events=logins,
    )


def test_kpi_is_selected_by_name_and_converted_at_given_exchange_rate(
    spark, small_casino
):
    weekly_df = gaming.switchable_kpi(
        spark, small_casino, kpis=["arpu", "hold_rate"], rates={"CAD": 2}
    )
    assert collect_sorted_rows(weekly_df.select("kpi", "kpi_value")) == [
        ("arpu", 300.0),
        ("hold_rate", 1.0),
    ]
    assert collect_sorted_rows(
        gaming.market_kpi_report(spark, small_casino, rates={}).select("handle")
    ) == [(100.0,), (500.0,)]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (gaming.switchable_kpi, {"kpis": ["stake; DROP"]}),
        (gaming.period_over_period, {"row_grain": "year"}),
        (gaming.period_over_period, {"column_grain": "weekday"}),
        (gaming.time_grains, {"grains": ["century"]}),
        (gaming.drill_to_rows, {"field_set": "secrets"}),
    ],
)
def test_rejects_option_values_outside_allowlist(spark, small_casino, job, options):
    with pytest.raises(ValueError, match="choose from"):
        job(spark, small_casino, **options)


def test_non_default_grains_pivot_to_one_column_per_observed_period(
    spark, small_casino
):
    report_df = gaming.period_over_period(
        spark, small_casino, row_grain="month", column_grain="quarter"
    )
    assert report_df.columns[2:6] == [
        "month_no",
        "month_name",
        "ggr_2018_Q4",
        "ggr_2019_Q1",
    ]
    assert [row[2:] for row in collect_sorted_rows(report_df)] == [
        (1, "January", None, 500, 0, 1),
        (12, "December", 100, None, 1, 0),
    ]


def test_day_in_overlapping_ranges_counts_in_both(spark, small_casino):
    date_ranges = (date(2018, 12, 31), date(2019, 1, 1)), (
        date(2019, 1, 1),
        date(2019, 1, 5),
    )
    comparison_df = gaming.promotion_period_comparison(
        spark, small_casino, *date_ranges
    )
    assert collect_sorted_rows(
        comparison_df.select("day_no", "pre_handle", "promo_handle")
    ) == [(0, 100, 200), (1, 200, 300)]


def test_next_bonus_is_computed_without_rounding_error(spark, small_casino):
    assert (
        gaming.player_bonus_budget(spark, small_casino, target_level=0.145)
        .first()
        .next_bonus
        == 87
    )


def test_comparison_date_is_configurable(spark, small_casino):
    daily_df = gaming.daily_active_players(
        spark, small_casino, comparison_date=date(2019, 1, 1)
    )
    assert collect_sorted_rows(
        daily_df.filter("is_comparison_date").select("row_key", "days_live")
    ) == [("ca_north|2019-01-01", 32)]


def test_late_wagers_are_processed_only_within_lookback_window(spark, tmp_path, store):
    def run_refresh(days: list[int], lookback_days: int) -> list[tuple]:
        wagers = [
            {"wager_id": n, "player_id": 1, "played_at": f"2019-01-0{day}", "stake": 1}
            for n, day in enumerate(days)
        ]
        stored_df = gaming.refresh_wager_days(
            spark,
            write_tables(tmp_path / "data", wagers=wagers * 2),
            store.root.path,
            lookback_days,
        )
        return collect_sorted_rows(
            stored_df.selectExpr("day(report_date)", "wager_count", "written_by")
        )

    assert run_refresh([1, 3], 1) == [(1, 1, 1), (3, 1, 1)]
    assert run_refresh([1, 3, 1, 2], 1) == [(1, 1, 1), (2, 1, 2), (3, 1, 2)]
    assert run_refresh([1, 3, 1, 2], 2) == [(1, 2, 3), (2, 1, 3), (3, 1, 3)]
