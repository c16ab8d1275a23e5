"""Tests for source tables, file I/O and scratch directories."""

from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.sources.files import read_csv, read_documents, write_csv
from tallyhouse.sources.folders import Location, truncate_lineage, new_scratch_dir
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.tables import Tables, read_table
from tests.building import make_df, write_file, write_tables
from tests.comparing import sort_rows, collect_sorted_rows


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"r_regionkey": ["1"], "extra": [1]}), tmp_path / "region.parquet"
    )
    with pytest.raises(
        SchemaError, match="r_regionkey is string, not int; r_name is missing"
    ):
        read_table(spark, str(tmp_path), "region")


def test_read_table_casts_numeric_width_mismatch_but_rejects_scale_mismatch(
    spark, tmp_path
):
    path = Path(
        write_tables(tmp_path, wagers=[{"wager_id": 1, "points": 2, "stake": 3}]),
        "wagers.parquet",
    )
    original = pq.read_table(path)
    declared_dtypes = read_table(spark, str(tmp_path), "wagers").dtypes

    def rewrite_with_types(**types: pa.DataType) -> None:
        pq.write_table(
            original.cast(
                pa.schema((f.name, types.get(f.name, f.type)) for f in original.schema)
            ),
            path,
        )

    rewrite_with_types(
        wager_id=pa.int32(), points=pa.int64(), stake=pa.decimal128(30, 2)
    )
    wagers = read_table(spark, str(tmp_path), "wagers")
    assert (
        wagers.dtypes,
        collect_sorted_rows(wagers.select("wager_id", "points", "stake")),
    ) == (declared_dtypes, [(1, 2, 3)])
    rewrite_with_types(stake=pa.decimal128(18, 4))
    with pytest.raises(SchemaError, match="stake"):
        read_table(spark, str(tmp_path), "wagers")


def test_utc_adjusted_timestamps_are_read_as_utc(spark, tmp_path):
    path = Path(write_tables(tmp_path, orders=[{"o_orderkey": 1}]), "orders.parquet")
    utc_timestamps = pa.array(
        [datetime(2019, 1, 1, 3, tzinfo=UTC)], pa.timestamp("us", "UTC")
    )
    pq.write_table(
        pq.read_table(path)
        .drop_columns("o_orderdate")
        .append_column("o_orderdate", utc_timestamps),
        path,
    )
    assert read_table(spark, str(tmp_path), "orders").first().o_orderdate == datetime(
        2019, 1, 1, 3
    )


def test_table_version_changes_only_when_files_change(spark, tmp_path):
    write_file(
        tmp_path / "region.parquet" / "a.parquet", "region", [{"r_regionkey": 1}]
    )
    tables = Tables(spark, str(tmp_path))
    initial_version = tables.version("region")
    assert tables.version("region") == initial_version
    write_file(tmp_path / "region.parquet" / "b.parquet", "region", [])
    assert tables.version("region") != initial_version


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic strings chosen to exercise CSV edge cases.
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "007",
        "\\N",
        "null",
        "é😀",
        "\ufeff",
        "'",
        "\x00",
    ]
    values = [
        None,
        *("".join(parts) for parts in product(fragments, repeat=3)),
        "x" * 100_000,
    ]
    rows = [(value, index, value) for index, value in enumerate(values)]
    write_csv(make_df(spark, "a string, n int, b string", rows), str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "csv"), "a string, n int, b string")
    ) == sort_rows(rows)


@pytest.mark.parametrize(
    "content", ["b,a\n1,2\n", "a,b\n1,two\n"], ids=["swapped_header", "wrong_type"]
)
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "upload.csv").write_text(content)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_malformed_documents_are_quarantined(spark, tmp_path):
    # The truncated document is synthetic test data.
    for name, content in {
        "a": '{\n "name": "\\u00e9"\n}',
        "copy": '{\n "name": "\\u00e9"\n}',
        "b": '{"name": "x',
    }.items():
        (tmp_path / f"{name}.json").write_text(content)
    documents = read_documents(spark, str(tmp_path), "name string", separator=None)
    assert (
        collect_sorted_rows(documents.parsed),
        collect_sorted_rows(documents.unreadable),
    ) == ([("é",)], [('{"name": "x',)])


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    marker = Location(spark, str(tmp_path)) / "marker.json"
    marker.publish_json({"é": 1})
    with pytest.raises(FileExistsError):
        marker.publish_json({"é": 2})
    assert marker.read_json() == {"é": 1}


def test_truncate_lineage_writes_to_checkpoint_dir(spark):
    files = truncate_lineage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master: str):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert "tallyhouse-" in new_scratch_dir(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_stub_session("yarn"))
