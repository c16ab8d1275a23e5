"""Tests for the gaming reports, with hand-calculated expected results."""

from datetime import date

from tallyhouse import gaming
from tests.building import write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_player(player_id: int, **overrides) -> dict:
    defaults = {
        "site": "us_east",
        "currency": "USD",
        "is_internal": False,
        "signup_at": "2019-01-10",
    }
    return {"player_id": player_id, **defaults, **overrides}


def make_entries(*rows: dict) -> list[dict]:
    return [
        {"entry_id": entry_id, "player_id": 1, "occurred_at": "2019-02-01"} | row
        for entry_id, row in enumerate(rows)
    ]


def make_wagers(*rows: tuple) -> list[dict]:
    fields = ("player_id", "played_at", "game_type", "stake", "payout")
    return [
        {"wager_id": wager_id, "game_code": "g", **dict(zip(fields, row))}
        for wager_id, row in enumerate(rows)
    ]


def test_kpi_report_counts_inactive_players_and_keeps_groups_without_activity(
    spark, tmp_path
):
    players = [
        make_player(1),
        make_player(2, signup_at="2018-12-05"),
        make_player(3, site="ca_north", signup_at="2018-12-05"),
    ]
    data_dir = write_tables(
        tmp_path, players=players, wagers=make_wagers((1, "2019-02-01", "SLOT", 10, 4))
    )
    report_df = gaming.player_kpi_report(
        spark, data_dir, None, ["year", "market"], ["distinct_players", "ggr"]
    )
    assert collect_sorted_rows(report_df) == [
        ("2018", "Canada", 1, 0),
        ("2018", "US", 1, 0),
        ("2019", "Canada", 1, 0),
        ("2019", "US", 2, 6),
    ]


def test_cohort_report_includes_inactive_months_crossovers_and_usd_amounts(
    spark, tmp_path
):
    wagers = make_wagers(
        (1, "2019-01-20", "SPORTS", 30, 10),
        (1, "2019-03-02", "SLOT", 10, 16),
        (2, "2019-01-05", "SPORTS", 999, 0),
        (2, "2019-01-25", "TABLE", 8, 0),
    )
    data_dir = write_tables(
        tmp_path,
        players=[
            make_player(1),
            make_player(2, currency="CAD"),
            make_player(3, signup_at="2019-03-02"),
        ],
        wagers=wagers * 2,
    )
    report_df = gaming.player_cohort_report(
        spark, data_dir, rates={"CAD": 2}, today=date(2019, 3, 15)
    )
    cohort = date(2019, 1, 1), "Sportsbook", "Cross-Over"
    assert_same_rows(
        collect_sorted_rows(report_df),
        [
            (None, None, "Other", date(2019, 3, 1), 1, 0, 0, 0, 0.0, 0.0),
            (*cohort, date(2019, 1, 1), 2, 2, 1, 1, 24.0, 24.0),
            (*cohort, date(2019, 2, 1), 2, 0, 0, 0, 0.0, 24.0),
            (*cohort, date(2019, 3, 1), 2, 1, 1, 1, -6.0, 18.0),
        ],
    )
