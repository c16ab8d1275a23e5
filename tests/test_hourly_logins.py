"""Tests for the hourly logins stream: watermarking, state eviction and late-arriving data."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.definitions import get_definition_sql
from tallyhouse.streaming import follow_hourly_logins
from tallyhouse.streaming.logins import HOURLY_LOGINS, LATE_LOGINS
from tests.building import inject_commit_failure, write_file, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows


def make_login(entry_id: int, day_and_time: str) -> dict:
    return {
        "entry_id": entry_id,
        "player_id": 1,
        "kind": "LOGIN",
        "occurred_at": f"2019-03-{day_and_time}",
    }


def test_hourly_window_is_finalized_and_evicted_one_day_after_window_end(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", players=[{"player_id": 1, "site": "s", "is_internal": False}]
    )
    events_dir = tmp_path / "incoming" / "player_events"

    def ingest_batch(name: str, *events: dict) -> list[tuple]:
        write_file(events_dir / f"{name}.parquet", "player_events", list(events))
        result = follow_hourly_logins(
            spark, data_dir, str(events_dir.parent), store.root.path
        )
        return [
            (login_date.day, *values)
            for _, login_date, *values in collect_sorted_rows(result)
        ]

    first_login = make_login(1, "10 09:59:59") | {"ended_at": "2019-03-10 10:00:01"}
    assert ingest_batch(
        "a",
        first_login,
        first_login,
        make_login(2, "10 10:00"),
        make_login(3, "11 10:00"),
    ) == [(10, 9, 1, 1, 0), (10, 10, 1, 0, 0), (11, 10, 1, 0, 0)]
    late_login = make_login(4, "10 09:00") | {"ended_at": "2019-03-10 08:55"}
    expected = [(10, 9, 2, -4, 1), (10, 10, 2, 0, 0), (11, 10, 2, 0, 0)]
    assert (
        ingest_batch(
            "b",
            first_login,
            late_login,
            late_login,
            make_login(5, "10 10:00"),
            make_login(6, "11 10:59:59.999999"),
        )
        == expected
    )
    expected[1] = (10, 10, 3, 0, 0)
    assert (
        ingest_batch(
            "c",
            late_login,
            make_login(3, "11 10:00"),
            make_login(2, "10 10:00"),
            make_login(7, "10 10:00"),
        )
        == expected
    )

    assert collect_sorted_rows(store.read(LATE_LOGINS).select("entry_id")) == [(4,)]
    checkpoint_dir = (store.root / HOURLY_LOGINS / "progress").path
    state_row_counts = [
        spark.read.format("statestore")
        .load(checkpoint_dir, operatorId=operator_id)
        .count()
        for operator_id in (0, 1)
    ]
    assert state_row_counts == [2, 5]


def test_logins_are_counted_exactly_once_despite_overlapping_batches_and_failures(
    spark, hostile_dir, hostile_rows, store, tmp_path
):
    def run_stream():
        return follow_hourly_logins(spark, hostile_dir, str(tmp_path), store.root.path)

    (tmp_path / "player_events").mkdir()
    assert run_stream().count() == 0
    events = hostile_rows["player_events"]
    write_file(
        tmp_path / "player_events" / "first.parquet", "player_events", events[:450]
    )
    run_stream()
    write_file(
        tmp_path / "player_events" / "overlapping.parquet",
        "player_events",
        events[300:],
    )
    for table, after_commit in ((LATE_LOGINS, False), (HOURLY_LOGINS, True)):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_commit_failure(patch, table, after_commit)
            run_stream()
    result = run_stream()
    assert (
        assert_matches_sql(
            result.drop("late_sessions"),
            hostile_dir,
            get_definition_sql("hourly_logins"),
        )
        > 0
    )
    assert (
        store.read(LATE_LOGINS).count()
        == result.selectExpr("sum(late_sessions)").first()[0]
        > 0
    )
