"""Aggregate by grouping sets to compute multiple grains, subtotals and totals in one pass."""

from collections import Counter
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.functions.expressions import (
    decode,
    explode_values,
    named_columns,
    one_of,
)

# Bitmask of the grouping sets that a row belongs to. If this column is absent, rows belong to all sets.
GROUPING_SET_MASK = "_sets"
# Index of the single grouping set that an exploded row belongs to.
GROUPING_SET_ID = "_set"

MAX_GROUPING_SETS = 63


def group_by_sets(
    rows: DataFrame,
    sets: Sequence[Sequence[str]],
    dedup_keys: Sequence[str] = (),
    /,
    **aggregates: str,
) -> DataFrame:
    """Aggregate by each grouping set.

    Columns outside a set are null, and ``GROUPING_SET_MASK`` distinguishes these from nulls in the data. Rows that
    already have a ``GROUPING_SET_MASK`` contribute only to those sets. If ``dedup_keys`` is given, rows are
    deduplicated on those columns within each group.
    """
    if not 0 < len(sets) <= MAX_GROUPING_SETS:
        raise ValueError(
            f"there must be from 1 to {MAX_GROUPING_SETS} ways of grouping"
        )
    columns = list(dict.fromkeys(chain(*sets)))
    if GROUPING_SET_MASK in rows.columns or dedup_keys:
        masked_columns = {
            name: expr(f"if({is_grouped_by(name, sets)}, {name}, NULL)")
            for name in columns
        }
        rows = explode_grouping_sets(rows, len(sets)).withColumns(masked_columns)
        rows = (
            rows.dropDuplicates([GROUPING_SET_ID, *columns, *dedup_keys])
            if dedup_keys
            else rows
        )
        return (
            rows.groupBy(GROUPING_SET_ID, *columns)
            .agg(
                *named_columns(
                    **{GROUPING_SET_MASK: f"shiftleft(1L, {GROUPING_SET_ID})"},
                    **aggregates,
                )
            )
            .drop(GROUPING_SET_ID)
        )

    # grouping_id() sets a bit for each column excluded from the set. Duplicate sets are computed only once.
    grouping_ids = [
        sum(
            1 << bit
            for bit, name in enumerate(reversed(columns))
            if name not in grouping_set
        )
        for grouping_set in sets
    ]
    masks = Counter()
    for index, grouping_id in enumerate(grouping_ids):
        masks[grouping_id] += 1 << index
    if len(masks) == 1:
        return rows.groupBy(*columns).agg(
            *named_columns(**{GROUPING_SET_MASK: f"{masks.total()}L"}, **aggregates)
        )
    grouped = rows.groupingSets(
        list(dict(zip(grouping_ids, map(list, sets))).values()), *columns
    )
    return grouped.agg(
        *named_columns(
            **{GROUPING_SET_MASK: f"bigint({decode('grouping_id()', masks)})"},
            **aggregates,
        )
    )


def explode_grouping_sets(rows: DataFrame, num_sets: int) -> DataFrame:
    """Explode each row into one row per grouping set it belongs to, identified by ``GROUPING_SET_ID``."""
    if num_sets == 1:
        return rows.drop(GROUPING_SET_MASK).withColumn(GROUPING_SET_ID, lit(0))
    exploded = rows.selectExpr(
        "*", f"{explode_values(range(num_sets))} AS {GROUPING_SET_ID}"
    )
    return (
        exploded.filter(f"getbit({GROUPING_SET_MASK}, {GROUPING_SET_ID}) = 1").drop(
            GROUPING_SET_MASK
        )
        if GROUPING_SET_MASK in rows.columns
        else exploded
    )


def is_grouped_by(column: str, sets: Sequence[Sequence[str]]) -> str:
    """Return a SQL predicate that is true if the row's grouping set (``GROUPING_SET_ID``) includes ``column``."""
    return one_of(
        GROUPING_SET_ID,
        (index for index, grouping_set in enumerate(sets) if column in grouping_set),
    )
