"""Tests for the nightly refresh of the player-day table."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import gaming
from tallyhouse.functions.dates import merge_date_ranges
from tallyhouse.gaming.nightly import build_run_report
from tallyhouse.plans.store import Store
from tests.building import write_tables
from tests.comparing import collect_sorted_rows

PLAYER = {
    "site": "s",
    "currency": "USD",
    "time_zone": "America/Chicago",
    "is_internal": False,
}


def april(day: int) -> date:
    return date(2019, 4, day)


def make_wager(wager_id: int, played: str, loaded: str, **overrides) -> dict:
    timestamps = {"played_at": f"2019-04-{played}", "loaded_at": f"2019-04-{loaded}"}
    return {
        "wager_id": wager_id,
        "player_id": 1,
        "game_code": "g",
        "stake": 10,
        **timestamps,
        **overrides,
    }


def list_table_files(store: Store, table_name: str) -> set[Path]:
    return set(map(Path, store.read(table_name).inputFiles()))


def days_of(files: set[Path]) -> set[int]:
    return {int(file.parent.name[-2:]) for file in files}


def test_merges_consecutive_dates_into_ranges():
    days = list(map(april, (9, 2, 3, 6)))
    assert merge_date_ranges(days) == [
        (april(2), april(3)),
        (april(6), april(6)),
        (april(9), april(9)),
    ]
    assert merge_date_ranges(days, margin=1) == [(april(1), april(10))]


def test_run_report_counts_newly_inactive_days_and_site_changes_on_inactive_days(
    spark, store, tmp_path
):
    players = [
        PLAYER | {"player_id": n, "signup_at": "2019-04-15 12:00"} for n in (1, 2, 3)
    ]
    wagers = [make_wager(1, "15 12:00", "15 13:00")]
    gaming.refresh_player_days(
        spark, write_tables(tmp_path, players=players, wagers=wagers), store.root.path
    )
    players[1] |= {"site": "t"}
    gaming.refresh_player_days(
        spark, write_tables(tmp_path, players=players), store.root.path
    )
    report_df = build_run_report(store, 2).select(
        "report_date", "site", "added_rows", "changed_rows", "stored_rows", "ggr"
    )
    assert collect_sorted_rows(report_df) == [
        (april(14), "t", 0, 1, 1, 0),
        (april(15), "s", 0, 1, 2, 0),
        (april(15), "t", 0, 1, 1, 0),
    ]
