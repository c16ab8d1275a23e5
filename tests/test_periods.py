"""Tests for effective dates, change histories, period merging, fallback matching and row merges."""

from datetime import date
from tallyhouse.operators.fallback import Fallback, match_history_with_fallback
from tallyhouse.operators.merging import merge_rows
from tallyhouse.operators.periods import (
    as_of_join,
    with_covering_window_start,
    daily_totals,
    with_end_dates,
    merge_periods,
)
from tallyhouse.operators.stacking import outer_join_as_structs
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def jan(day: int) -> date:
    return date(2019, 1, day)


def test_window_includes_start_date_and_excludes_end_date(spark):
    windows_df = make_df(
        spark,
        "key int, start_date date, end_date date",
        [
            (1, jan(2), jan(6)),
            (1, jan(2), jan(3)),
            (1, jan(4), jan(5)),
            (1, None, None),
            (1, jan(9), None),
        ],
    )
    df = make_df(
        spark,
        "key int, day date",
        [(1, None), *((1, jan(day)) for day in (1, 2, 4, 5, 6, 30))],
    )
    result_df = with_covering_window_start(df, windows_df, ["key"], "day", "since")
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        None,
        None,
        jan(2),
        jan(4),
        jan(2),
        None,
        jan(9),
    ]


def test_end_date_is_capped_by_next_change_max_days_or_last_day(spark):
    changes_df = make_df(
        spark, "key int, day date", [(1, jan(day)) for day in (1, 3, 18, 25)]
    )
    periods_df = with_end_dates(changes_df, "key", "day", last_day=jan(20), max_days=5)
    assert collect_sorted_rows(periods_df) == [
        (1, jan(1), jan(2)),
        (1, jan(3), jan(8)),
        (1, jan(18), jan(20)),
    ]


def test_as_of_join_applies_same_day_changes_and_null_updates(spark):
    changes_df = make_df(
        spark,
        "key int, day date, level int",
        [(1, jan(2), 7), (1, jan(4), None), (1, jan(6), 8)],
    )
    df = make_df(
        spark,
        "key int, day date",
        [*((1, jan(day)) for day in (1, 2, 3, 5, 9, 10)), (2, jan(9))],
    )
    joined_df = as_of_join(df, changes_df, "key", "day", "level", max_days=3)
    assert [row[2] for row in collect_sorted_rows(joined_df)] == [
        None,
        7,
        7,
        None,
        8,
        None,
        None,
    ]


def test_daily_totals_skip_days_without_active_periods(spark):
    periods_df = make_df(
        spark,
        "key string, start_date date, end_date date, value int",
        [
            (None, jan(1), jan(2), 5),
            (None, jan(2), jan(2), 1),
            (None, jan(5), jan(5), None),
        ],
    )
    totals_df = daily_totals(periods_df, ["key"], "day", total="value")
    assert collect_sorted_rows(totals_df) == [
        (jan(1), None, 5),
        (jan(2), None, 6),
        (jan(5), None, 0),
    ]


def test_merge_periods_handles_nested_periods_and_splits_at_gap_threshold(spark):
    periods_df = make_df(
        spark,
        "key int, start_date date, end_date date",
        [
            (1, jan(1), jan(10)),
            (1, jan(2), jan(3)),
            (1, jan(12), jan(12)),
            (1, jan(15), None),
            (1, jan(30), jan(30)),
        ],
    )
    assert collect_sorted_rows(merge_periods(periods_df, "key", gap_days=3)) == [
        (1, jan(1), jan(12), 3),
        (1, jan(15), None, 2),
    ]


def test_fallback_requires_min_support_and_never_matches_null_keys(spark):
    history_df = make_df(
        spark,
        "month int, a string, b string, n int",
        [
            (1, "x", "p", 4),
            (1, "x", "q", 3),
            (1, "x", None, 9),
            (1, "y", "p", 3),
            (2, "x", "q", 50),
        ],
    )
    targets_df = make_df(
        spark,
        "month int, a string, b string",
        [(1, "x", "p"), (1, "x", "q"), (1, "x", None), (1, "y", "p")],
    )
    result_df = match_history_with_fallback(
        targets_df,
        history_df,
        ["month"],
        Fallback((("a", "b"), ("a",)), min_support=4),
        "orders",
        orders="n",
    )
    assert collect_sorted_rows(result_df) == [
        (1, "x", None, 2, 16),
        (1, "x", "p", 1, 4),
        (1, "x", "q", 2, 16),
        (1, "y", "p", None, None),
    ]


def test_merge_assigns_one_action_per_row(spark):
    target_df = make_df(
        spark,
        "id int, value string",
        [(1, "same"), (2, "old"), (3, "void"), (4, "only stored")],
    )
    source_df = make_df(
        spark,
        "id int, value string",
        [(1, "same"), (2, "new"), (3, "void"), (5, None), (6, "void")],
    )
    merged_df = merge_rows(
        target_df,
        source_df,
        ["id"],
        "source.value = 'void'",
        "source.value != stored.value",
        {"value": "source.value"},
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "same", "kept"),
        (2, "new", "updated"),
        (3, "void", "deleted"),
        (4, "only stored", "kept"),
        (5, None, "inserted"),
    ]


def test_outer_join_as_structs_keeps_unmatched_rows_from_both_sides(spark):
    input_dfs = {
        "a": make_df(spark, "id int, x int", [(1, 10), (2, 20)]),
        "b": make_df(spark, "id int, y int", [(2, 5), (3, 6)]),
    }
    assert collect_sorted_rows(
        outer_join_as_structs(input_dfs, ["id"]).select("id", "a.x", "b.y")
    ) == [(1, 10, None), (2, 20, 5), (3, None, 6)]
