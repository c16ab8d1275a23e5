"""Tests for the catalog CSV exports, which are read back without Spark."""

import csv
from pathlib import Path

from tallyhouse import catalog
from tests.comparing import collect_sorted_rows


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_exports_dimensions_and_quarantines_malformed_models(
    spark, hostile_dir, tmp_path
):
    dimensions = collect_sorted_rows(
        catalog.catalog_dimensions_export(spark, hostile_dir, str(tmp_path))
    )
    exported_rows = [
        tuple(row.values()) for row in read_csv_rows(tmp_path / "dimensions")
    ]
    assert sorted(exported_rows) == sorted(
        tuple(name or "" for name in row) for row in dimensions
    )
    assert any(
        row["payload"].startswith("[")
        for row in read_csv_rows(tmp_path / "unreadable_models")
    )


def test_favorites_export_is_partitioned_by_content_kind(spark, hostile_dir, tmp_path):
    favorites = collect_sorted_rows(
        catalog.favorites_export(spark, hostile_dir, str(tmp_path))
    )
    exported_rows = [
        (
            row["email"],
            partition_dir.name.removeprefix("content_kind="),
            row["content_name"],
        )
        for partition_dir in (tmp_path / "favorites").glob("content_kind=*")
        for row in read_csv_rows(partition_dir)
    ]
    assert (
        sorted(exported_rows)
        == [
            (email, kind, name) for email, kind, names, _ in favorites for name in names
        ]
        != []
    )
    assert (
        len({row["sheet"] for row in read_csv_rows(tmp_path / "unreadable_favorites")})
        == 3
    )
