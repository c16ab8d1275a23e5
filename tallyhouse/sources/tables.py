"""Readers for the Parquet source tables."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import literal
from tallyhouse.session import map_concurrently
from tallyhouse.sources.schemas import check_schema, get_schema


class Tables:
    """A catalog of source tables, each stored as ``<name>.parquet``. Schemas are validated on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def path(self, name: str) -> str:
        """Return the path of the table's file or directory."""
        return f"{self.data_dir}/{name}.parquet"

    def version(self, name: str) -> str:
        """Fingerprint the table from its file paths, sizes and modification times, without reading any rows."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(name))
        )
        file_count, digest = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{file_count}:{digest}"

    def _open(self, name: str) -> DataFrame:
        expected_schema = get_schema(name)
        df = self.spark.read.parquet(self.path(name))
        if df.schema == expected_schema:
            return df
        check_schema(df.schema, expected_schema, f"table {name}", exact=False)
        # Read UTC-adjusted timestamps as timestamp_ntz. Casting would shift them to the session time zone.
        source_ddl = ", ".join(
            f"{column} {dtype}"
            for column, dtype in df.select(*expected_schema.names).dtypes
        )
        ntz_ddl = re.sub(r"\btimestamp\b", "timestamp_ntz", source_ddl)
        return (
            self.spark.read.schema(ntz_ddl).parquet(self.path(name)).to(expected_schema)
        )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, listing files and validating schemas concurrently."""
    return map_concurrently(spark, Tables(spark, data_dir).__getitem__, names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table and validate its schema."""
    return Tables(spark, data_dir)[name]


def get_reference_sheet(sheets: DataFrame, name: str, *columns: str) -> DataFrame:
    """Select columns from one manually maintained sheet in the ``reference_sheets`` table."""
    return sheets.filter(f"sheet = {literal(name)}").selectExpr(*columns)
