"""Tests for table storage and refresh strategies."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from tallyhouse.plans.expiry import get_or_build
from tallyhouse.plans.incremental import refresh_recent_partitions, upsert
from tallyhouse.plans.layouts import by_bucket, by_date, by_day
from tallyhouse.plans.snapshots import Snapshots
from tallyhouse.plans.stages import Stage, Trigger, refresh, upstream
from tallyhouse.plans.store import Store
from tallyhouse.revenue import revenue_fact
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.tables import Tables
from tests.building import make_df, write_file, write_tables
from tests.comparing import get_physical_plan, collect_sorted_rows

STAGES = (
    Stage(
        "both",
        lambda regions_df, nations_df: regions_df.union(nations_df),
        ("region_names", "nation_names"),
    ),
    Stage(
        "region_names",
        lambda df: df.selectExpr("r_name AS name"),
        ("region",),
        columns="name string",
    ),
    Stage("nation_names", lambda df: df.selectExpr("n_name AS name"), ("nation",)),
)


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    return spark.range(0, 4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS id"
    )


def days(spark, value: str, *days_of_month: int):
    return make_df(
        spark,
        "day date, value string",
        [(date(2019, 1, day), value) for day in days_of_month],
    )


def rebuilt(stages, sources, store) -> set[str]:
    return {
        name
        for name, result in refresh(stages, sources, store).items()
        if result.rebuilt
    }


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data", region=[{"r_name": "north"}], nation=[{"n_name": "one"}]
    )


def test_failed_write_preserves_previous_version(spark, store):
    first_version_df = store.write("table", spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        store.write("table", make_failing_df(spark))
    assert collect_sorted_rows(store.read("table")) == [(0,), (1,)]
    store.write("table", spark.range(1))
    assert (
        collect_sorted_rows(store.read("table")),
        collect_sorted_rows(first_version_df),
    ) == ([(0,)], [(0,), (1,)])
    assert any(
        folder in first_version_df.inputFiles()[0]
        for folder in store.unused_folders("table")
    )


def test_read_fails_for_missing_table_but_not_empty_table(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("table")
    stored_df = store.write("table", days(spark, "x"), by_date("day"))
    assert (stored_df.columns, stored_df.count()) == (["day", "value"], 0)


def test_append_rejects_mismatched_layout_or_schema(spark, store):
    store.add("table", days(spark, "x", 1), by_bucket("value", 4))
    with pytest.raises(ValueError, match="partitioned by"):
        store.add("table", days(spark, "x", 1), by_bucket("value", 8))
    with pytest.raises(SchemaError):
        store.add("table", days(spark, "x", 1).drop("day"), by_bucket("value", 4))


def test_refresh_overwrites_only_recent_partitions(spark, store):
    layout, requested_starts = by_day("day"), []
    refresh_recent_partitions(
        store,
        "table",
        lambda start: requested_starts.append(start) or days(spark, "old", 1, 3, 4),
        layout,
    )
    original_files = store.read("table", ["2019-01-01"]).inputFiles()
    refresh_recent_partitions(
        store,
        "table",
        lambda start: requested_starts.append(start) or days(spark, "new", 1, 2, 4, 5),
        layout,
    )
    assert requested_starts == [None, date(2019, 1, 3)]
    assert [
        (day.day, value) for day, value in collect_sorted_rows(store.read("table"))
    ] == [(1, "old"), (4, "new"), (5, "new")]
    assert store.read("table", ["2019-01-01"]).inputFiles() == original_files
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        store.read("table").filter("day = DATE'2019-01-04'")
    )


@pytest.mark.parametrize(("job", "column"), [(revenue_fact, "rec_date")])
def test_date_filters_prune_month_partitions(spark, sample_dir, store, job, column):
    stored_df = job(spark, sample_dir, store.root.path)
    start_date = date(2018, 6, 5)
    end_date = date(2018, 6, 20)
    dates = [day for (day,) in collect_sorted_rows(stored_df.select(column))]
    # Corrupt the partitions that should be pruned, so the query fails if it reads them.
    for file in Path(store.root.path, job.__name__).rglob("*.parquet"):
        if "=2018-06-01" not in file.parent.name:
            file.write_bytes(b"not Parquet")
    assert (
        stored_df.filter(f"{column} = DATE'{start_date}'").count()
        == dates.count(start_date)
        > 0
    )
    assert store.read_days(job.__name__, column, start_date, end_date).count() == sum(
        start_date <= day <= end_date for day in dates
    )


def test_date_layouts_prune_partitions_and_preserve_null_dates(spark, store):
    df = days(spark, "x", 1, 2, 3, 31).union(
        make_df(spark, "day date, value string", [(None, "x"), ("2019-02-01", "x")])
    )
    for name, layout, expected_partitions in (
        ("days", by_day("day"), 2),
        ("months", by_date("day"), 1),
    ):
        assert collect_sorted_rows(
            store.write(name, df, layout)
        ) == collect_sorted_rows(df)
        pruned_df = store.read_days(name, "day", date(2019, 1, 2), date(2019, 1, 3))
        assert (
            pruned_df.count(),
            len({Path(file).parent for file in pruned_df.inputFiles()}),
        ) == (2, expected_partitions)
    assert store.write("undated", df.filter("day IS NULL"), by_date("day")).count() == 1


def test_unpartitioned_table_allows_any_column_name(spark, store):
    df = make_df(spark, "`odd.name` int, write string", [(1, "x")])
    store.write("table", df)
    assert store.read("table").collect() == df.collect()


def test_upsert_reads_and_writes_only_affected_partitions(spark, store):
    layout, seen_rows = by_day("day"), []
    upsert(store, "table", days(spark, "a", 1, 2), layout, lambda df: df)
    affected_partitions = upsert(
        store,
        "table",
        days(spark, "b", 2),
        layout,
        lambda df: seen_rows.extend(collect_sorted_rows(df)) or df,
    )
    assert affected_partitions == {"2019-01-02"}
    assert [value for _, value in seen_rows] == ["a", "b"]
    assert store.read("table").count() == 3


def test_compaction_rewrites_appends_once_and_preserves_rows_and_metadata(spark, store):
    layout, compacted_files = by_date("day"), set()
    for first_batch in (1, 6):
        for batch in range(first_batch, first_batch + 5):
            store.compact("table", layout, max_additions=4)
            store.add("table", days(spark, "x", batch), layout, notes={"batch": batch})
        rows_before = collect_sorted_rows(store.read("table"))
        store.compact("table", layout, max_additions=4)
        assert (
            collect_sorted_rows(store.read("table")),
            store.latest("table").notes,
        ) == (rows_before, {"batch": batch})
        assert compacted_files < set(store.read("table").inputFiles())
        compacted_files = set(store.read("table").inputFiles())
    assert (len(store.latest("table").folders), store.latest("table").number) == (2, 12)


def test_rebuilds_only_stages_downstream_of_changed_source(
    spark, store, data_dir, tmp_path
):
    assert rebuilt(STAGES, Tables(spark, data_dir), store) == {
        "both",
        "region_names",
        "nation_names",
    }
    assert (
        rebuilt(STAGES, Tables(spark, data_dir), Store(spark, store.root.path)) == set()
    )
    write_file(tmp_path / "data" / "nation.parquet", "nation", [{"n_name": "another"}])
    assert rebuilt(STAGES, Tables(spark, data_dir), store) == {"both", "nation_names"}
    assert collect_sorted_rows(store.read("both")) == [("another",), ("north",)]


def test_rerun_resumes_from_failed_stage(spark, store, data_dir):
    failing_stages = (
        replace(STAGES[0], build=lambda *inputs: make_failing_df(spark)),
        *STAGES[1:],
    )
    with pytest.raises(PySparkException, match="stopped"):
        refresh(failing_stages, Tables(spark, data_dir), store)
    assert rebuilt(STAGES, Tables(spark, data_dir), store) == {"both"}


def test_option_change_rebuilds_stage(spark, store, data_dir):
    def make_stages(limit: int):
        return [
            Stage(
                "some",
                lambda df, limit: df.limit(limit),
                ("region",),
                options={"limit": limit},
            )
        ]

    assert [
        rebuilt(make_stages(limit), Tables(spark, data_dir), store)
        for limit in (1, 1, 2)
    ] == [{"some"}, set(), {"some"}]


def test_version_bump_rebuilds_stage_and_downstream_stages(spark, store, data_dir):
    updated_stages = (
        *STAGES[:2],
        replace(
            STAGES[2],
            build=lambda df: df.selectExpr("upper(n_name) AS name"),
            version=2,
        ),
    )
    rebuilt_per_run = [
        rebuilt(stages, Tables(spark, data_dir), store)
        for stages in (STAGES, updated_stages, updated_stages)
    ]
    assert rebuilt_per_run[1:] == [{"both", "nation_names"}, set()]
    assert collect_sorted_rows(store.read("both")) == [("ONE",), ("north",)]


def test_stages_with_shared_trigger_rebuild_only_when_trigger_value_changes(
    spark, store
):
    shared_trigger = Trigger("numbers", "count(*)")
    stages = [
        Stage(name, lambda df: df, ("numbers",), trigger=shared_trigger)
        for name in "ab"
    ]
    input_dfs = (spark.range(0, 3), spark.range(5, 8), spark.range(5, 9))
    assert [rebuilt(stages, {"numbers": df}, store) for df in input_dfs] == [
        {"a", "b"},
        set(),
        {"a", "b"},
    ]


def test_stage_with_schema_mismatch_is_not_stored(spark, store, data_dir):
    with pytest.raises(SchemaError, match="stage region_names"):
        refresh(
            [replace(STAGES[1], columns="name int")], Tables(spark, data_dir), store
        )
    assert store.latest("region_names") is None


def test_upstream_returns_only_target_and_its_dependencies():
    assert [stage.name for stage in upstream(STAGES, "nation_names")] == [
        "nation_names"
    ]
    assert len(upstream(STAGES, "both")) == 3


def test_cache_hit_does_not_reset_ttl(spark, store):
    start = datetime(2019, 1, 1)

    def rebuilds_at(minute: int) -> bool:
        now = start + timedelta(minutes=minute)
        return get_or_build(
            store, "table", lambda _: spark.range(1), timedelta(hours=1), lambda: now
        ).rebuilt

    assert [rebuilds_at(minute) for minute in (0, 59, 60, 119, 120)] == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_snapshot_is_atomic_and_immutable(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    day = date(2019, 1, 1)
    with pytest.raises(PySparkException, match="stopped"):
        snapshots.freeze(day, {"a": spark.range(9), "b": make_failing_df(spark)})
    assert snapshots.dates() == []
    with pytest.raises(FileNotFoundError):
        snapshots.data_dir(day)
    snapshot_dir = snapshots.freeze(day, {"a": spark.range(2), "b": spark.range(1)})
    assert snapshots.freeze(day, {"a": spark.range(7)}) == snapshot_dir
    assert (
        snapshots.dates(),
        spark.read.parquet(f"{snapshot_dir}/a.parquet").count(),
    ) == ([day], 2)
