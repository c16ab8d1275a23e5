"""Allocate amounts across the members of a group."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.expressions import named_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import lookup, skew_aware_join
from tallyhouse.operators.stacking import union_by_name


def split_evenly(
    amounts: DataFrame, members: DataFrame, key: str, amount: str
) -> DataFrame:
    """Split each row's ``amount`` evenly into one row per member of its key. Rows with no members are kept unsplit."""
    with_counts = lookup(
        amounts, members.groupBy(key).agg(*named_columns(_members="count(*)")), [key]
    )
    allocated = skew_aware_join(with_counts, members, [key]).withColumn(
        amount, expr(ratio(amount, "_members"))
    )
    return union_by_name([allocated, with_counts.filter("_members IS NULL")]).drop(
        "_members"
    )


def split_by_weight(
    amounts: DataFrame,
    members: DataFrame,
    all_members: DataFrame,
    key: str,
    amount: str,
    weight: str,
) -> DataFrame:
    """Split each row's ``amount`` into one row per member of its key, in proportion to the member's ``weight``.

    Weights are normalized by the key's total in ``all_members``, of which ``members`` may be a subset. A null weight
    or a zero total allocates 0.
    """
    with_totals = lookup(
        amounts,
        all_members.groupBy(key).agg(*named_columns(_total=f"sum({weight})")),
        [key],
    )
    allocation_expr = f"coalesce({ratio(f'double({amount}) * {weight}', '_total')}, 0)"
    return (
        skew_aware_join(members, with_totals, [key])
        .withColumn(amount, expr(allocation_expr))
        .drop("_total")
    )
