"""Path utilities for the cluster's shared file system: HDFS, an object store or a mounted volume."""

import json
from functools import cache, cached_property
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def full_path(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_bytes(self, offset: int = 0, length: int | None = None) -> bytes:
        """Read a small file, or a byte range of a large one, into memory."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            stream.seek(offset)
            return bytes(
                stream.readAllBytes() if length is None else stream.readNBytes(length)
            )
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def publish_json(self, content: Any) -> None:
        """Serialize ``content`` as JSON and write it with :meth:`publish`."""
        self.publish(json.dumps(content).encode())

    def publish(self, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(f"another writer published {self.path} first")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def new_scratch_dir(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave that setting out. It then gets a temporary folder that goes away with
    the process.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = Path(_get_process_temp_dir().name).as_posix()
    return f"{base_dir.rstrip('/')}/tallyhouse-{uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a scratch directory as Parquet and reading it back."""
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@cache
def _get_process_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
