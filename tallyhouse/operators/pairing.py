"""Pair otherwise identical rows by their position in ID order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.ranking import number_by_id
from tallyhouse.operators.stacking import union_by_name


def pair_in_order(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Pair the n-th left ID with the n-th right ID within each key, returning n as ``occurrence``.

    IDs must be unique 64-bit integers. Rows with a null key and extra rows on the longer side are dropped.
    """
    combined = union_by_name(
        [
            left.selectExpr(*keys, "true AS _is_left", f"{left_id} AS _id"),
            right.selectExpr(*keys, "false AS _is_left", f"{right_id} AS _id"),
        ]
    )
    numbered = number_by_id(
        combined.dropna(subset=list(keys)), [*keys, "_is_left"], "_id", "occurrence"
    )
    id_exprs = {
        left_id: "max(_id) FILTER (WHERE _is_left)",
        right_id: "max(_id) FILTER (WHERE NOT _is_left)",
    }
    return (
        numbered.groupBy(*keys, "occurrence")
        .agg(*named_columns(**id_exprs))
        .dropna(subset=list(id_exprs))
    )
