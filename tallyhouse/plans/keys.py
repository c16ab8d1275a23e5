"""Table layouts for joins on one key and point lookups on several.

Tables with the same number of Spark buckets can be joined and grouped on their key without a shuffle. Within a bucket,
rows are Z-ordered by the lookup keys, so each row group spans a narrow range of every key and min/max statistics let
a lookup skip most row groups. Bloom filters skip most of the rest.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, rand
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import (
    Value,
    array_of,
    count_below,
    literal,
    named_columns,
    one_of,
)
from tallyhouse.parameters import resolve_choice
from tallyhouse.session import get_shuffle_task_count
from tallyhouse.sources.folders import truncate_lineage

_Z_ORDER = "_z_order"

# Each key's values are split into up to 2 ** 8 quantile ranges, estimated from a sample of this size.
_RANGE_BITS = 8
_SAMPLE_ROWS = 8192

# Target number of row groups per file, subject to these bounds on rows per row group.
_ROW_GROUPS_PER_FILE = 64
_ROW_GROUP_ROW_BOUNDS = (32, 1 << 20)


@dataclass(frozen=True)
class KeyedLayout:
    """A key-based layout for tables that are written in full. Tables joined together need the same ``buckets``.

    One task reads a whole bucket, so ``join_key`` must not be skewed. Without one, files are range-partitioned.
    """

    join_key: str | None = None
    lookup_keys: Sequence[str] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if (
            bool(self.join_key) != (self.buckets > 0)
            or not 0 < len(self._clustering) <= 63 // _RANGE_BITS
        ):
            raise ValueError(
                "give a join key with its number of buckets, or up to seven lookup keys, or both"
            )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory at the absolute ``path``, with one file per bucket."""
        spark = df.sparkSession
        sort_col = self._clustering[0]
        num_files = self.buckets or get_shuffle_task_count(spark)
        options = {}
        if self.lookup_keys:
            df = truncate_lineage(df)
            options = self._index_options(df.count() // num_files)
        if len(self._clustering) > 1:
            df = with_z_order(df, self._clustering, _Z_ORDER)
            sort_col = _Z_ORDER
        if not self.join_key:
            df.repartitionByRange(num_files, sort_col).sortWithinPartitions(
                sort_col
            ).write.options(**options).parquet(path)
            return
        writer = (
            df.repartition(num_files, self.join_key)
            .write.bucketBy(num_files, self.join_key)
            .sortBy(sort_col)
        )
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path, **options)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the output of :meth:`write` in any session. Spark only gets bucketing metadata from a catalog table."""
        if not self.join_key:
            return spark.read.schema(schema).parquet(path)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""
                CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({self.join_key}) INTO {self.buckets} BUCKETS LOCATION {literal(path)}"""
            )
            return spark.table(table_name)

    def lookup(self, df: DataFrame, key: str, values: Sequence[Value]) -> DataFrame:
        """Return rows whose ``key`` is in ``values``. Undeclared keys are rejected, as they would need a full scan."""
        resolve_choice(
            "lookup key",
            key,
            dict.fromkeys(filter(None, (self.join_key, *self.lookup_keys))),
        )
        return df.filter(one_of(key, values))

    @property
    def _clustering(self) -> list[str]:
        return list(self.lookup_keys or filter(None, [self.join_key]))

    def _index_options(self, rows_per_file: int) -> dict[str, int | bool]:
        min_rows, max_rows = _ROW_GROUP_ROW_BOUNDS
        rows_per_group = min(
            max(rows_per_file // _ROW_GROUPS_PER_FILE, min_rows), max_rows
        )
        options = {"parquet.block.row.count.limit": rows_per_group}
        for key in self.lookup_keys:
            options[f"parquet.bloom.filter.enabled#{key}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{key}"] = rows_per_group
        return options


def with_z_order(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add a Z-order value by interleaving the bits of each key's range id.

    Ranges are quantiles, so keys of any sortable type and distribution have equal weight. Nulls go in the first range.
    """
    sample_df = df.select(*keys).orderBy(rand(seed=0)).limit(_SAMPLE_ROWS)
    range_ids = {}
    for key, values in zip(
        keys,
        sample_df.selectExpr(
            *(f"sort_array(collect_list({key}))" for key in keys)
        ).first(),
    ):
        boundaries = (
            values[(len(values) * i - 1) >> _RANGE_BITS]
            for i in range(1, 1 << _RANGE_BITS)
        )
        range_ids[f"_range_{len(range_ids)}"] = (
            count_below(array_of(map(literal, boundaries)), key) if values else "0"
        )
    bits = (
        f"shiftleft(bigint(getbit({range_col}, {bit})), {bit * len(keys) + key_index})"
        for key_index, range_col in enumerate(range_ids)
        for bit in range(_RANGE_BITS)
    )
    return (
        df.select("*", *named_columns(**range_ids))
        .withColumn(output_col, expr(" | ".join(bits)))
        .drop(*range_ids)
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
    table_name = f"tallyhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
