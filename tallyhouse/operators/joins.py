"""Skew-aware joins that let Spark split hot keys across tasks.

None of these joins forces a broadcast. Spark broadcasts a side whose size is below the broadcast threshold, and
shuffles otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import all_of, named_columns

# Grid cell width for tolerance joins, as a multiple of the tolerance. Wider cells replicate fewer rows
# across cell boundaries, but compare more non-matching rows.
_CELL_WIDTH = 8


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on the shared ``keys`` and the ``where`` condition, allowing Spark to split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come
    directly from the join's own shuffle and nothing downstream relies on its partitioning. A side that was just
    aggregated by the same keys violates this, so the hot key ends up in a single task. Adding a hash of
    the keys to the join condition gives the join a partitioning that no adjacent operator shares.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"join keys must have the same type on both sides to hash alike: {', '.join(mismatched_keys)}"
        )
    key_hash = f"hash({', '.join(keys)})"
    renamed = {key: f"_right_{key}" for key in keys}
    left = left.selectExpr("*", f"{key_hash} AS _left_hash")
    right = right.select(
        *named_columns(
            **{renamed.get(name, name): name for name in right.columns},
            _right_hash=key_hash,
        )
    )
    equality_op = "<=>" if nulls_match else "="
    condition = all_of(
        [
            "_left_hash = _right_hash",
            *(f"{key} {equality_op} {renamed[key]}" for key in keys),
            where,
        ]
    )
    return left.join(right, expr(condition), how).drop(
        "_left_hash", "_right_hash", *renamed.values()
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``; unmatched rows get nulls.

    Only the left side of a left outer join can be split for skew, so ``lookup_df`` must have few rows per key.
    """
    return skew_aware_join(rows, lookup_df, keys, "left", nulls_match=nulls_match)


def semi_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df``. Null keys never match."""
    return skew_aware_join(rows, lookup_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup_df``. Unlike ``NOT IN``, nulls never exclude rows."""
    return skew_aware_join(rows, lookup_df.select(*keys).distinct(), keys, "left_anti")


def with_match_flag(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a non-null boolean column that indicates whether the row's key exists in ``lookup_df``."""
    flagged_keys = lookup_df.select(*keys).distinct().selectExpr("*", f"true AS {flag}")
    return lookup(rows, flagged_keys, keys).withColumn(
        flag, expr(f"{flag} IS NOT NULL")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window function, this avoids moving a whole group to one task."""
    return lookup(rows, rows.groupBy(*keys).agg(*named_columns(**aggregates)), keys)


@dataclass(frozen=True)
class Tolerance:
    """A join condition on two numeric expressions: ``abs(left - right) < limit``.

    The limit is a positive constant, or an expression over the join keys.
    """

    left: str
    right: str
    limit: int | str


def tolerance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Sequence[Tolerance],
) -> DataFrame:
    """Inner join rows that have equal keys and satisfy all tolerances.

    Each tolerance adds a grid cell to the join keys, and each right row is replicated to every cell within its
    tolerance. Rows that share a hot key are therefore compared only with nearby rows, avoiding a Cartesian product.
    """
    return _grid_join(left, right, keys, tolerances, "inner")


def tolerance_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Sequence[Tolerance],
) -> DataFrame:
    """Return the left rows that would have a match in :func:`tolerance_join`, without producing pairs."""
    value_exprs = {
        f"_number_{index}": tolerance.right
        for index, tolerance in enumerate(tolerances)
    }
    right_values = right.select(*keys, *named_columns(**value_exprs)).distinct()
    aliased_tolerances = [
        replace(tolerance, right=alias)
        for tolerance, alias in zip(tolerances, value_exprs)
    ]
    return _grid_join(left, right_values, keys, aliased_tolerances, "left_semi")


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Sequence[Tolerance],
    how: str,
) -> DataFrame:
    cell_columns = [f"_cell_{index}" for index in range(len(tolerances))]
    for cell_column, tolerance in zip(cell_columns, tolerances):
        left_cell, min_cell, max_cell = (
            f"floor(double({value}) / ({_CELL_WIDTH} * {tolerance.limit}))"
            for value in (
                tolerance.left,
                f"({tolerance.right}) - {tolerance.limit}",
                f"({tolerance.right}) + {tolerance.limit}",
            )
        )
        left = left.selectExpr("*", f"{left_cell} AS {cell_column}")
        right = right.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS {cell_column}"
        )
    within_tolerance = all_of(
        f"abs(({tolerance.left}) - ({tolerance.right})) < {tolerance.limit}"
        for tolerance in tolerances
    )
    # Force a sort-merge join: Spark's size estimates ignore rows added by generators, so a broadcast may be unsafe.
    return skew_aware_join(
        left, right.hint("merge"), [*keys, *cell_columns], how, within_tolerance
    ).drop(*cell_columns)
