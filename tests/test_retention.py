"""Tests for exact distinct bettor counts computed from stored bitmaps."""

from datetime import date

import pytest

from tallyhouse import gaming
from tallyhouse.definitions import get_definition_sql
from tallyhouse.gaming.bettors import (
    BITMAPS_TABLE,
    REGISTRY_TABLE,
    build_daily_bitmaps,
    build_bettor_registry,
)
from tallyhouse.gaming.retention import (
    compute_lifecycle_counts,
    compute_period_overlaps,
    compute_trailing_counts,
)
from tests.building import inject_commit_failure, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2019, month, 1) for month in (1, 2, 3))


def make_player(player_id: int, **overrides) -> dict:
    return {"player_id": player_id, "site": "a", "is_internal": False} | overrides


def make_wager(player_id: int, played_at: str, loaded_at: str = "04-01") -> dict:
    timestamps = {"played_at": f"2019-{played_at}", "loaded_at": f"2019-{loaded_at}"}
    return {"player_id": player_id, "game_code": "g", "stake": 1, **timestamps}


def collect_daily_counts(bitmaps_df) -> list[tuple]:
    return collect_sorted_rows(
        bitmaps_df.selectExpr(
            "site", "right(string(report_date), 5)", "bitmap_count(bitmap)"
        )
    )


def test_retention_uses_local_dates_and_handles_extreme_player_ids(
    spark, store, tmp_path
):
    min_id, max_id = -(2**63), 2**63 - 1
    site_by_player = {min_id: "a", 0: "a", max_id: "a", 2**15: "b"}
    bets = [
        (min_id, "01-05"),
        (min_id, "01-05"),
        (min_id, "03-05"),
        (0, "02-01 04:59"),
        (max_id, "03-31"),
    ]
    bets += [(2**15, "01-09"), (2**15, "02-09"), (77, "02-05")]
    wagers = [
        {
            "player_id": player_id,
            "played_at": f"2019-{played_at}",
            "game_code": "g",
            "stake": 1,
        }
        for player_id, played_at in bets
    ]
    wagers += [
        wagers[0] | {"played_at": "2019-02-05"} | overrides
        for overrides in ({"stake": 0}, {"bet_status": 1})
    ]
    players = [
        {
            "player_id": player_id,
            "site": site,
            "is_internal": False,
            "time_zone": "America/New_York",
        }
        for player_id, site in site_by_player.items()
    ]
    data_dir = write_tables(tmp_path, players=players, wagers=wagers)

    result_df = gaming.bettor_retention(spark, data_dir, store.root.path, ["month"])
    assert collect_sorted_rows(
        result_df.filter("first_period < second_period").drop("grain")
    ) == [
        (None, JANUARY, FEBRUARY, 3, 1, 1, 2, 0, 3, 1 / 3),
        (None, JANUARY, MARCH, 3, 2, 1, 2, 1, 4, 1 / 3),
        (None, FEBRUARY, MARCH, 1, 2, 0, 1, 2, 3, 0),
        ("a", JANUARY, MARCH, 2, 2, 1, 1, 1, 3, 0.5),
        ("b", JANUARY, FEBRUARY, 1, 1, 1, 0, 0, 1, 1),
    ]
    date_ranges = (date(2019, 1, 9), date(2019, 1, 31)), (
        date(2019, 1, 31),
        date(2019, 3, 4),
    )
    assert collect_sorted_rows(
        gaming.bettor_range_comparison(spark, data_dir, store.root.path, *date_ranges)
    ) == [
        (None, 1, 3, 1, 0, 2, 3, 1),
        ("a", 1, 2, 1, 0, 1, 2, 1),
        ("b", 0, 1, 0, 0, 1, 1, None),
    ]
    assert store.latest(BITMAPS_TABLE).number == 1
    with pytest.raises(ValueError, match="unknown grain"):
        compute_period_overlaps(store.read(BITMAPS_TABLE), ["fortnight"])


def test_sparse_ids_are_packed_densely_and_counted_across_bitmap_blocks(spark):
    ids_df = spark.range(70_000).selectExpr("id", "xxhash64(id) AS player_id")
    players_df = ids_df.selectExpr(
        "player_id", "'s' AS site", "'UTC' AS time_zone", "false AS is_internal"
    )
    months_sql = (
        "explode(array(if(id % 2 = 0, 1, NULL), if(id % 3 = 0, 2, NULL))) AS month"
    )
    bets_df = ids_df.selectExpr(
        "player_id", months_sql, "'g' AS game_code", "2 AS bet_status", "1 AS stake"
    ).dropna()
    wagers_df = bets_df.selectExpr(
        "*", "make_timestamp_ntz(2019, month, 9, 0, 0, 0) AS played_at"
    )
    bitmaps_df = build_daily_bitmaps(
        build_bettor_registry(players_df, wagers_df), wagers_df
    )
    assert (
        bitmaps_df.count() == 2 * 2
    ), "on each of two days, the 46,667 who ever bet need two blocks"
    overlap_df = compute_period_overlaps(bitmaps_df, ["month"]).filter(
        "site = 's' AND first_period < second_period"
    )
    assert overlap_df.first()[4:10] == (35_000, 23_334, 11_667, 23_333, 11_667, 46_667)
    assert collect_sorted_rows(
        compute_lifecycle_counts(bitmaps_df, ["month"], date(2019, 2, 9))
        .filter("site = 's'")
        .drop("grain", "site")
    ) == [
        (JANUARY, 35_000, 35_000, 0, 0, 0),
        (FEBRUARY, 23_334, 11_667, 11_667, 0, 23_333),
    ]
    trailing_df = compute_trailing_counts(bitmaps_df, [31, 32], MARCH).filter(
        "site = 's' AND report_date = '2019-02-09'"
    )
    assert trailing_df.first()[2:] == (23_334, 46_667)


def test_late_wagers_are_merged_incrementally_even_after_failed_commit(
    spark, store, tmp_path
):
    players, wagers = [make_player(1), make_player(5), make_player(9)], [
        make_wager(5, "01-05"),
        make_wager(9, "02-05"),
        make_wager(9, "03-05"),
    ]
    gaming.refresh_bettor_bitmaps(
        spark, write_tables(tmp_path, players=players, wagers=wagers), store.root.path
    )

    # Zero the stakes of already ingested wagers so that reprocessing them would change the result.
    wagers = [wager | {"stake": 0} for wager in wagers] + [
        make_wager(1, "02-05", "04-02"),
        make_wager(9, "02-05", "04-02"),
    ] * 2
    data_dir = write_tables(tmp_path, players=players, wagers=wagers)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, BITMAPS_TABLE, after_commit=False)
        gaming.refresh_bettor_bitmaps(spark, data_dir, store.root.path)
    for _ in range(2):
        bitmaps_df = gaming.refresh_bettor_bitmaps(spark, data_dir, store.root.path)

    assert collect_daily_counts(bitmaps_df) == [
        ("a", "01-05", 1),
        ("a", "02-05", 2),
        ("a", "03-05", 1),
    ]
    assert (
        store.latest(BITMAPS_TABLE).number,
        store.latest(BITMAPS_TABLE).added_partitions,
    ) == (2, {str(FEBRUARY)})
    assert collect_sorted_rows(
        store.read(REGISTRY_TABLE).select("player_id", "number")
    ) == [(1, 3), (5, 1), (9, 2)]


def test_player_updates_apply_to_historical_wagers(spark, store, tmp_path):
    def refresh_and_count(players: list[dict], wagers: list[dict]) -> list[tuple]:
        data_dir = write_tables(tmp_path, players=players, wagers=wagers)
        return collect_daily_counts(
            gaming.refresh_bettor_bitmaps(spark, data_dir, store.root.path)
        )

    wagers = [
        make_wager(1, "01-05"),
        make_wager(1, "03-05"),
        make_wager(2, "03-01 01:00"),
    ]
    wagers += [make_wager(3, "03-05"), make_wager(4, "03-06"), make_wager(5, "03-07")]
    assert refresh_and_count(
        [
            make_player(1),
            make_player(2, time_zone="America/Lima"),
            make_player(3),
            make_player(4),
        ],
        wagers,
    ) == [("a", "01-05", 1), ("a", "02-28", 1), ("a", "03-05", 2), ("a", "03-06", 1)]
    updated_players = [
        make_player(1),
        make_player(2),
        make_player(3, site="b"),
        make_player(4, is_internal=True),
        make_player(5),
    ]
    expected = [
        ("a", "01-05", 1),
        ("a", "03-01", 1),
        ("a", "03-05", 1),
        ("a", "03-07", 1),
        ("b", "03-05", 1),
    ]
    assert refresh_and_count(updated_players, wagers) == expected
    assert store.latest(BITMAPS_TABLE).added_partitions == {str(MARCH)}
    assert refresh_and_count(updated_players, wagers[1:]) == expected[1:]


def test_incremental_bitmap_counts_match_full_recompute(
    spark, hostile_dir, hostile_rows, store, tmp_path
):
    load_times = sorted(wager["loaded_at"] for wager in hostile_rows["wagers"])
    early_wagers = [
        wager
        for wager in hostile_rows["wagers"]
        if wager["loaded_at"] <= load_times[len(load_times) // 2]
    ]
    players = hostile_rows["players"]
    stale_values = {"time_zone": "America/Denver", "is_internal": False}
    stale_players = players[::3] + [player | stale_values for player in players[1::3]]
    gaming.refresh_bettor_bitmaps(spark, write_tables(tmp_path), store.root.path)
    gaming.refresh_bettor_bitmaps(
        spark,
        write_tables(tmp_path, players=stale_players, wagers=early_wagers),
        store.root.path,
    )
    result_df = gaming.rolling_bettors(spark, hostile_dir, store.root.path)
    assert (
        assert_matches_sql(
            result_df, hostile_dir, get_definition_sql("rolling_bettors")
        )
        > 0
    )


def test_bettor_lifecycle_transitions_and_rolling_window_expiry(spark, store, tmp_path):
    wagers = [
        make_wager(1, "01-31"),
        make_wager(1, "02-01"),
        make_wager(2, "01-01"),
        make_wager(2, "03-31"),
        make_wager(3, "03-01"),
        make_wager(3, "04-16"),
    ]
    data_dir = write_tables(
        tmp_path,
        players=[make_player(1), make_player(2), make_player(3)],
        wagers=wagers,
    )
    lifecycle_df = gaming.bettor_lifecycle(
        spark, data_dir, store.root.path, ["month"]
    ).filter("site = 'a'")
    assert collect_sorted_rows(
        lifecycle_df.select(
            "period", "bettors", "new_bettors", "retained", "reactivated", "lapsed"
        )
    ) == [
        (JANUARY, 2, 2, 0, 0, 0),
        (FEBRUARY, 1, 0, 1, 0, 1),
        (MARCH, 2, 1, 0, 1, 1),
        (date(2019, 4, 1), 0, 0, 0, 0, 2),
    ]
    rolling_df = gaming.rolling_bettors(
        spark, data_dir, store.root.path, [1, 2], today=FEBRUARY
    ).filter("site = 'a'")
    assert [
        (str(day)[5:], *metrics) for _, day, *metrics in collect_sorted_rows(rolling_df)
    ] == [
        ("01-01", 1, 1, 1),
        ("01-02", 0, 1, 0),
        ("01-31", 1, 1, 1),
        ("02-01", 1, 1, 1),
    ]
    with pytest.raises(ValueError, match="at least one day"):
        compute_trailing_counts(store.read(BITMAPS_TABLE), [0], MARCH)
