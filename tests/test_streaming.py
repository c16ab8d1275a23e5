"""Tests that streaming results match batch results regardless of arrival order or failure point."""

from datetime import datetime
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import streaming
from tallyhouse.definitions import get_definition_sql
from tallyhouse.plans.layouts import by_label
from tallyhouse.plans.store import Store
from tallyhouse.streaming.batches import Batch
from tests.building import inject_commit_failure, write_file, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows

# Target table -> (streaming job, source tables, whether the job also needs the players table).
STREAMS = {
    "player_day_counters": (streaming.follow_player_counters, ["player_events"], True),
    "daily_revenue": (streaming.follow_daily_revenue, ["wagers"], True),
    "opportunity_state": (
        streaming.follow_opportunity_state,
        ["opportunity_changes"],
        False,
    ),
    "card_matches": (streaming.follow_card_matches, ["payments", "bank_lines"], False),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_rows_duplicates_and_restarts(
    spark, hostile_dir, hostile_rows, store, tmp_path, name
):
    job, tables, needs_players = STREAMS[name]
    incoming_dir = tmp_path / "incoming"
    run_stream = partial(
        job,
        spark,
        *([hostile_dir] if needs_players else []),
        str(incoming_dir),
        store.root.path,
    )

    def write_input_files(label: str, row_slice: slice) -> None:
        for table in tables:
            rows = Random(4).sample(hostile_rows[table], len(hostile_rows[table]))
            write_file(
                incoming_dir / table / f"{label}.parquet", table, rows[row_slice]
            )

    write_input_files("first", slice(0, 450))
    run_stream()
    write_input_files("overlapping", slice(300, None))
    for after_commit in (False, True):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_commit_failure(patch, name, after_commit)
            run_stream()
    result = run_stream()
    assert assert_matches_sql(result, hostile_dir, get_definition_sql(name)) > 0
    if name == "daily_revenue":
        assert (
            store.read("late_wagers").count()
            == result.selectExpr("sum(late_count)").first()[0]
            > 0
        )


def test_batch_rewrites_only_affected_partitions_and_idle_stream_returns_empty_table(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        players=[
            {"player_id": 1, "site": "s", "currency": "USD", "is_internal": False}
        ],
    )
    (tmp_path / "incoming" / "wagers").mkdir(parents=True)
    run_stream = partial(
        streaming.follow_daily_revenue,
        spark,
        data_dir,
        str(tmp_path / "incoming"),
        store.root.path,
    )
    assert run_stream().count() == 0

    def write_wager(wager_id: int, played_day: int, loaded_day: int) -> None:
        wager = {"wager_id": wager_id, "player_id": 1, "game_code": "g", "stake": 10}
        timestamps = {
            "played_at": f"2019-01-0{played_day}",
            "loaded_at": f"2019-01-0{loaded_day} 23:59",
        }
        write_file(
            tmp_path / "incoming" / "wagers" / f"{wager_id}.parquet",
            "wagers",
            [wager | timestamps],
        )

    write_wager(1, played_day=1, loaded_day=2)
    write_wager(2, played_day=2, loaded_day=2)
    first_day_files = [
        path for path in run_stream().inputFiles() if "2019-01-01" in path
    ]
    write_wager(3, played_day=2, loaded_day=4)
    result = run_stream()
    assert (
        [path for path in result.inputFiles() if "2019-01-01" in path]
        == first_day_files
        != []
    )
    assert collect_sorted_rows(
        result.selectExpr("day(report_date)", "ggr", "late_amount")
    ) == [(1, 10, 0), (2, 10, 10)]


def make_stream_rows(row_ids: range) -> dict[str, list[dict]]:
    """Build rows for each streaming source table, assigning 50 consecutive IDs to each day of January."""
    event_times = {
        row_id: datetime(2019, 1, 1 + row_id // 50 % 31, 12) for row_id in row_ids
    }
    row_factories = {
        "player_events": lambda n, ts: {
            "entry_id": n,
            "player_id": n % 50,
            "kind": "LOGIN",
            "occurred_at": ts,
        },
        "wagers": lambda n, ts: {
            "wager_id": n,
            "player_id": n % 50,
            "game_code": "g",
            "stake": 1,
            "played_at": ts,
            "loaded_at": ts,
        },
        "opportunity_changes": lambda n, ts: {
            "change_id": n,
            "opportunity_id": n % 1550,
            "field_name": "stage",
            "new_value": str(n),
            "changed_at": ts,
            "is_deleted": False,
        },
        "payments": lambda n, ts: {
            "payment_id": n,
            "pay_method": "cc",
            "transaction_id": f"ch_{n}",
            "paid_at": ts,
        },
        "bank_lines": lambda n, ts: {
            "line_id": n,
            "feed": "gateway",
            "type_code": "charge",
            "recon_key": f"ch_{n % 1550}",
            "posted_at": ts,
        },
    }
    return {
        table: [make_row(*item) for item in event_times.items()]
        for table, make_row in row_factories.items()
    }


@pytest.mark.parametrize(
    ("name", "most_read", "most_written"),
    [
        ("player_day_counters", 100, 70),
        ("daily_revenue", 51, 21),
        ("opportunity_state", 0, 20),
        ("card_matches", 870, 90),
    ],
)
def test_small_batch_has_bounded_reads_and_writes_on_large_state(
    spark, store, tmp_path, monkeypatch, name, most_read, most_written
):
    job, tables, needs_players = STREAMS[name]
    players = [
        {"player_id": n, "site": "s", "currency": "USD", "is_internal": False}
        for n in range(50)
    ]
    data_dirs = (
        [write_tables(tmp_path / "data", players=players)] if needs_players else []
    )

    def ingest_batch(row_ids: range) -> None:
        for table in tables:
            write_file(
                tmp_path / "in" / table / f"{row_ids.start}.parquet",
                table,
                make_stream_rows(row_ids)[table],
            )
        job(spark, *data_dirs, str(tmp_path / "in"), store.root.path)

    ingest_batch(range(1550))
    original_read = Store.read
    original_add = Store.add
    reads = []
    writes = []
    monkeypatch.setattr(
        Store, "read", lambda *args: reads.append(original_read(*args)) or reads[-1]
    )
    monkeypatch.setattr(
        Store,
        "add",
        lambda *args, **kwargs: original_add(*args, **kwargs)
        or writes.append(store.last_added(args[1])),
    )
    ingest_batch(range(2300, 2320))
    *batch_reads, result = reads
    assert sum(df.count() for df in batch_reads) <= most_read
    assert 0 < sum(df.count() for df in writes) <= most_written < result.count()


def test_appended_changes_are_compacted_once_they_outnumber_state_rows(
    spark, store, tmp_path
):
    stored_counts = []
    for batch_id in range(4):
        changes = [
            row | {"opportunity_id": row["change_id"] % 3}
            for row in make_stream_rows(range(3 * batch_id, 3 * batch_id + 3))[
                "opportunity_changes"
            ]
        ]
        write_file(
            tmp_path / "opportunity_changes" / f"{batch_id}.parquet",
            "opportunity_changes",
            changes,
        )
        state = streaming.follow_opportunity_state(
            spark, str(tmp_path), store.root.path
        )
        assert collect_sorted_rows(state.select("opportunity_id", "change_id")) == [
            (n, 3 * batch_id + n) for n in range(3)
        ]
        stored_counts.append(store.read("opportunity_state").count())
    assert stored_counts == [3, 6, 3, 6]


def test_checkpoint_loss_raises_instead_of_skipping_batches(spark, store):
    df = spark.sql("SELECT 1 AS id, 'x' AS label")
    Batch(df, 5, store).append("table", df, by_label("label"))
    assert [Batch(df, batch_id, store).is_pending("table") for batch_id in (5, 6)] == [
        False,
        True,
    ]
    with pytest.raises(RuntimeError, match="ahead"):
        Batch(df, 0, store).is_pending("table")
