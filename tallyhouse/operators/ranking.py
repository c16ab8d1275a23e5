"""First, last and top-N rows per group, and running totals, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.joins import lookup

_NUM_SALTS = 256


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order`` columns. Each task shuffles only one row per key."""
    return _extreme_row(rows, keys, order, "min")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order`` columns."""
    return _extreme_row(rows, keys, order, "max")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per key by an ``ORDER BY`` clause, numbered from 1 in ``rank_col``.

    Up to the window group limit threshold, Spark limits each group in every task before the shuffle. Above it,
    groups are salted and limited per salt first.
    """

    def rank_and_limit(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order})"
        return candidates.withColumn(rank_col, expr(rank_expr)).filter(
            f"{rank_col} <= {limit}"
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows, [*keys, f"pmod(xxhash64({', '.join(rows.columns)}), {_NUM_SALTS})"]
        )
    return rank_and_limit(rows, keys)


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    name: str,
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, sorted by ``order``, which must have no ties.

    Without ``blocks``, one task processes all rows of a key, which suits groups bounded by a number of days. Otherwise
    pass ``blocks``: coarse-to-fine expressions that are non-decreasing in ``order``. Sums are then computed within
    the finest blocks, and each block is offset by the total of the preceding blocks. Keys must not be null.
    """
    block_columns = {f"_block_{level}": block for level, block in enumerate(blocks)}
    blocked_df = rows.select("*", *named_columns(**block_columns))
    return _running_total_in_blocks(
        blocked_df, list(keys), list(block_columns), order, value, name
    ).drop(*block_columns)


def number_by_id(
    rows: DataFrame, keys: Sequence[str], id_column: str, name: str
) -> DataFrame:
    """Add a 1-based row number per key, ordered by a unique 64-bit id.

    The id's bits form three levels of blocks, so no task sorts more than 2**22 entries of one key,
    regardless of group size or id distribution.
    """
    blocks = [f"shiftright(bigint({id_column}), {bits})" for bits in (42, 21)]
    return running_total(rows, keys, id_column, "1", name, blocks)


def _extreme_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [
        *order,
        *(name for name in rows.columns if name not in keys and name not in order),
    ]
    aggregated_df = rows.groupBy(*keys).agg(
        *named_columns(_row=f"{agg_func}(struct({', '.join(fields)}))")
    )
    return aggregated_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def _running_total_in_blocks(
    rows: DataFrame,
    keys: list[str],
    blocks: list[str],
    order: str,
    value: str,
    name: str,
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys + blocks)} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    local_sums = rows.selectExpr("*", f"sum({value}) OVER ({window}) AS {name}")
    if not blocks:
        return local_sums
    block_totals = rows.groupBy(*keys, *blocks).agg(
        *named_columns(_block_total=f"sum({value})")
    )
    block_totals = _running_total_in_blocks(
        block_totals, keys, blocks[:-1], blocks[-1], "_block_total", "_through_block"
    )
    offsets = block_totals.selectExpr(
        *keys, *blocks, "_through_block - _block_total AS _lift"
    ).filter("_lift != 0")
    joined_df = lookup(local_sums, offsets, keys + blocks)
    return joined_df.withColumn(name, expr(f"{name} + coalesce(_lift, 0)")).drop(
        "_lift"
    )
