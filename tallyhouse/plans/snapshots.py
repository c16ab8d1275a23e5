"""Immutable, dated snapshots of source tables."""

from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import map_concurrently
from tallyhouse.sources.folders import Location, new_scratch_dir
from tallyhouse.sources.tables import Tables

_MARKER_FILE = "snapshot.json"


class Snapshots:
    """A named series of snapshots, with one directory per snapshot date."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str = "snapshots"
    ):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_dir(spark)) / name

    def freeze(self, as_of: date, tables: Mapping[str, DataFrame]) -> str:
        """Snapshot the tables, unless a snapshot already exists for that date, and return its :meth:`data_dir`.

        Each attempt writes to its own directory. The commit marker that makes it visible is published only
        after all tables are written.
        """
        marker = self.root / str(as_of) / _MARKER_FILE
        if not marker.exists():
            attempt_id = uuid4().hex
            snapshot = Tables(self.spark, (self.root / str(as_of) / attempt_id).path)
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(snapshot.path(name)),
                tables,
            )
            marker.publish_json({"folder": attempt_id, "tables": list(tables)})
        return self.data_dir(as_of)

    def dates(self) -> list[date]:
        """Return the dates of the committed snapshots."""
        return [
            date.fromisoformat(day)
            for day in self.root.names()
            if (self.root / day / _MARKER_FILE).exists()
        ]

    def data_dir(self, as_of: date) -> str:
        """Return the snapshot's directory, which any job can read in place of the live tables."""
        marker = self.root / str(as_of) / _MARKER_FILE
        if not marker.exists():
            raise FileNotFoundError(
                f"no finished snapshot as of {as_of} under {self.root.path}"
            )
        return (self.root / str(as_of) / marker.read_json()["folder"]).path
