"""Tests for deduplicating wagers and account entries in tables too large for a single task."""

from pyspark.sql import DataFrame

from tallyhouse import gaming
from tallyhouse.definitions import get_definition_sql
from tallyhouse.gaming import activity
from tests.building import table
from tests.comparing import assert_matches_sql, collect_sorted_rows


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [
        size
        for _, size in collect_sorted_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]


def test_wager_deduplication_limits_partition_size(spark, hostile_dir, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_PER_TASK", 100)
    wagers = table(
        spark, "wagers", [{"wager_id": n % 2000, "game_code": "g"} for n in range(3000)]
    )
    sizes = get_partition_sizes(activity.deduplicate_wagers(wagers))
    assert sum(sizes) == 2000 and max(sizes) <= 100
    assert (
        assert_matches_sql(
            gaming.switchable_kpi(spark, hostile_dir),
            hostile_dir,
            get_definition_sql("switchable_kpi"),
        )
        > 0
    )


def test_entry_deduplication_limits_partition_size(spark, hostile_dir, monkeypatch):
    monkeypatch.setattr(activity, "ROWS_PER_TASK", 100)
    events = table(
        spark,
        "player_events",
        [{"entry_id": n % 2000, "kind": "LOGIN"} for n in range(3000)],
    )
    sizes = get_partition_sizes(activity.distinct_entries(events, ["LOGIN"]))
    assert sum(sizes) == 2000 and max(sizes) <= 100
    counts = gaming.daily_active_players(spark, hostile_dir)
    assert (
        assert_matches_sql(
            counts, hostile_dir, get_definition_sql("daily_active_players")
        )
        > 0
    )
