"""Tests for watermark-based incremental reads and change detection against stored snapshots."""

from datetime import datetime

from tallyhouse.plans.changes import (
    get_incremental_batch,
    symmetric_difference,
    write_if_changed,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows


def test_incremental_batch_returns_new_rows_unless_row_count_through_watermark_changes(
    spark,
):
    def read_batch(watermark, *days: int):
        source_df = make_df(
            spark,
            "day int, loaded_at timestamp_ntz",
            [(day, f"2019-04-{day:02}") for day in days],
        )
        return get_incremental_batch(
            source_df, "loaded_at", watermark, until=datetime(2019, 4, 10)
        )

    initial = read_batch(None, 1, 3, 30)
    assert initial.rows is None and initial.mark["through"] == "2019-04-03 00:00:00"
    assert collect_sorted_rows(
        read_batch(initial.mark, 1, 3, 4, 30).rows.select("day")
    ) == [(4,), (30,)]
    assert (
        read_batch(initial.mark, 1, 3, 30).mark
        == initial.mark
        != read_batch(initial.mark, 1, 3, 29, 30).mark
    )
    assert (
        read_batch(initial.mark, 1, 3, 3, 30).rows is None
        and read_batch(initial.mark, 3, 30).rows is None
    )
    assert collect_sorted_rows(
        read_batch(read_batch(None).mark, 1).rows.select("day")
    ) == [(1,)]


def test_snapshot_is_written_only_on_change_and_diff_returns_old_and_new_rows(
    spark, store
):
    before = [(1, 7, None), (2, None, None), (3, 0, 0)]
    after = [(1, None, 7), (2, None, None), (3, 0, 0)]
    snapshots = (
        make_df(spark, "id int, a int, b int", rows)
        for rows in (before, before[::-1], after)
    )
    assert [write_if_changed(store, "copy", df) for df in snapshots] == [1, 1, 2]
    assert collect_sorted_rows(
        symmetric_difference(store.read("copy", version=1), store.read("copy"))
    ) == [(1, None, 7), (1, 7, None)]
