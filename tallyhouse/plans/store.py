"""Versioned Parquet table storage for job outputs.

Overwriting Parquet in place corrupts the table if a job fails mid-write. Instead, every write goes to a new
folder, and a small commit file, published last, lists the folders that make up the table::

    <table>/data/write=<id>/[<partition>=<value>/]*.parquet
    <table>/commits/<number>.json

Readers use the latest commit. Files are never overwritten or deleted. Each table supports one writer at a time.
"""

import logging
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import named_columns, within
from tallyhouse.plans.keys import KeyedLayout
from tallyhouse.plans.layouts import Layout, by_date, month_partition_column
from tallyhouse.sources.folders import Location, new_scratch_dir
from tallyhouse.sources.schemas import check_schema

Notes = Mapping[str, Any]

_MERGED_WRITE_PREFIX = "write=merged-"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. ``notes`` holds state that the writer saves for its next run."""

    number: int
    write_id: str
    schema: dict
    partitioning: str | None
    folders: list[str]
    notes: dict
    keys: dict | None = None

    @property
    def added_folders(self) -> list[str]:
        """The folders added by this commit."""
        return [folder for folder in self.folders if folder.startswith(self.write_id)]

    @property
    def added_partitions(self) -> set[str]:
        """The partition values written by this commit."""
        return set(map(_parse_partition_value, self.added_folders))


class Store:
    """Versioned tables under a root folder, which defaults to a new scratch directory on the cluster."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_dir(spark))

    def latest(self, name: str) -> Commit | None:
        """Return the table's latest commit, or ``None`` if it has no commits."""

        def is_missing(number: int) -> bool:
            return not self._commit_file(name, number).exists()

        # Commit numbers are contiguous, so an exponential search finds the latest in O(log n) existence checks.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self.version(name, number) if number else None

    def version(self, name: str, number: int) -> Commit:
        """Return the commit for the given version number. Versions start at 1."""
        return Commit(**self._commit_file(name, number).read_json())

    def partitions(self, name: str) -> set[str]:
        """Return the partition values in the table's current version."""
        commit = self.latest(name)
        return (
            set(map(_parse_partition_value, commit.folders))
            if commit and commit.partitioning
            else set()
        )

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        version: int | None = None,
        with_months: bool = False,
    ) -> DataFrame:
        """Read the latest or a given ``version`` of the table, optionally limited to ``partitions``.

        ``with_months`` adds the column that :mod:`tallyhouse.plans.pruning` uses to prune month partitions.
        """
        commit = self._required(name, version)
        selected_folders = [
            f
            for f in commit.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self._rows(name, commit, selected_folders, with_months)

    def read_days(
        self, name: str, column: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read an inclusive date range from a table partitioned by ``column``, listing only matching partitions."""
        partitioning = self._required(name).partitioning or ""
        if column not in partitioning:
            raise ValueError(f"{name} is not stored by {column}")
        first_partition = (
            start_date if partitioning == column else start_date.replace(day=1)
        )
        partitions = {
            value
            for value in self.partitions(name)
            if str(first_partition) <= value <= str(end_date)
        }
        return self.read(name, partitions).filter(within(column, start_date, end_date))

    def last_added(self, name: str, version: int | None = None) -> DataFrame:
        """Read the rows added by the latest commit, or by the given ``version``."""
        commit = self._required(name, version)
        return self._rows(name, commit, commit.added_folders)

    def write(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout | KeyedLayout | None = None,
        notes: Notes | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored table."""
        commit = self._commit(name, self.latest(name), [], rows, layout, notes)
        return self._rows(name, commit, commit.folders)

    def add(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        replacing: Collection[str] = (),
        notes: Notes | None = None,
    ) -> None:
        """Drop the partitions in ``replacing`` and append ``rows`` in one commit. Other files are untouched."""
        previous = self.latest(name)
        retained_folders = []
        if previous is not None:
            if previous.partitioning != layout.expression:
                raise ValueError(
                    f"{name} is partitioned by {previous.partitioning}, not {layout.expression}"
                )
            check_schema(
                rows.schema,
                StructType.fromJson(previous.schema),
                f"the addition to {name}",
            )
            retained_folders = [
                folder
                for folder in previous.folders
                if _parse_partition_value(folder) not in replacing
            ]
        self._commit(name, previous, retained_folders, rows, layout, notes)

    def compact(self, name: str, layout: Layout, max_additions: int = 64) -> None:
        """Compact uncompacted writes when their count exceeds ``max_additions``. Rows are rewritten at most once."""
        commit = self.latest(name)
        folders = commit.folders if commit else []
        uncompacted = [
            folder for folder in folders if not folder.startswith(_MERGED_WRITE_PREFIX)
        ]
        if len(set(map(_parse_write_folder, uncompacted))) > max_additions:
            compacted = [
                folder for folder in folders if folder.startswith(_MERGED_WRITE_PREFIX)
            ]
            self._commit(
                name,
                commit,
                compacted,
                self._rows(name, commit, uncompacted),
                layout,
                commit.notes,
                _MERGED_WRITE_PREFIX,
            )

    def unused_folders(self, name: str) -> list[str]:
        """List write folders that the current version does not reference, for the operator's retention job."""
        commit = self.latest(name)
        referenced_folders = (
            set(map(_parse_write_folder, commit.folders)) if commit else set()
        )
        data_dir = self.root / name / "data"
        return [
            (data_dir / folder).path
            for folder in data_dir.names()
            if folder not in referenced_folders
        ]

    def _commit(
        self,
        name: str,
        previous: Commit | None,
        retained_folders: list[str],
        rows: DataFrame,
        layout: Layout | KeyedLayout | None,
        notes: Notes | None,
        prefix: str = "write=",
    ) -> Commit:
        write_id = f"{prefix}{uuid4()}"
        target = self.root / name / "data" / write_id
        new_folders = [write_id]
        if layout is None:
            rows.write.parquet(target.path)
        elif isinstance(layout, KeyedLayout):
            layout.write(rows, target.full_path)
        else:
            layout.arrange(rows).write.partitionBy(layout.partition).parquet(
                target.path
            )
            new_folders = [f"{write_id}/{folder}" for folder in target.names()]
        commit = Commit(
            number=previous.number + 1 if previous else 1,
            write_id=write_id,
            schema=rows.schema.jsonValue(),
            partitioning=layout.expression if isinstance(layout, Layout) else None,
            folders=retained_folders + new_folders,
            notes=dict(notes or {}),
            keys=asdict(layout) if isinstance(layout, KeyedLayout) else None,
        )
        self._commit_file(name, commit.number).publish_json(asdict(commit))
        _log.info("published version %d of %s/%s", commit.number, self.root.path, name)
        return commit

    def _commit_file(self, name: str, number: int) -> Location:
        return self.root / name / "commits" / f"{number:010d}.json"

    def _required(self, name: str, version: int | None = None) -> Commit:
        commit = self.version(name, version) if version else self.latest(name)
        if commit is None:
            raise FileNotFoundError(
                f"no table {name} has been written under {self.root.path}"
            )
        return commit

    def _rows(
        self, name: str, commit: Commit, folders: list[str], with_months: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        data_dir = self.root / name / "data"
        if commit.keys:
            return KeyedLayout(**commit.keys).read(
                self.spark, (data_dir / commit.write_id).full_path, schema
            )
        reader = self.spark.read.schema(schema)
        if folders and commit.partitioning:
            reader = reader.option("basePath", data_dir.path)
        df = reader.parquet(*((data_dir / folder).path for folder in folders))
        if not commit.partitioning:
            return df
        # This predicate is always true, but lets Spark infer a partition filter from a filter on one date or key.
        for partition_column in set(df.columns) - {*schema.names, "write"}:
            df = df.filter(f"{partition_column} <=> {commit.partitioning}")
        date_columns = (
            column
            for column in schema.names
            if by_date(column).expression == commit.partitioning
        )
        month_exprs = {
            month_partition_column(column): f"date({by_date(column).partition})"
            for column in date_columns
            if with_months and folders
        }
        return df.select(*schema.names, *named_columns(**month_exprs))


def _parse_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
