"""Salt skewed join keys where adaptive query execution cannot split them, such as in stateful streaming."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import Value, decode, named_columns

# Keys are split into buckets of at most 1 / SALT_BUCKETS of all rows, so there are fewer than SALT_BUCKETS hot keys.
SALT_BUCKETS = 256


def find_hot_keys(df: DataFrame, key: str) -> dict[Value, int]:
    """Map each key with more than ``1 / SALT_BUCKETS`` of the rows to the number of salt buckets it needs."""
    non_null_df = df.filter(f"{key} IS NOT NULL")
    total_rows = max(non_null_df.count(), 1)
    salt_counts = non_null_df.groupBy(key).agg(
        *named_columns(
            parts=f"least(count(*), (count(*) * {SALT_BUCKETS} - 1) div {total_rows} + 1)"
        )
    )
    return dict(salt_counts.filter("parts > 1").collect())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[Value, int],
    row_id: str,
) -> DataFrame:
    """Inner join on ``key``, spreading the rows of each hot key over its salt buckets by a hash of ``row_id``.

    Only lookup rows with a hot key are replicated. ``hot_keys`` never affects results, so it may come from other data.
    """
    num_salts_expr = decode(key, hot_keys, otherwise=1)
    salted_df = df.selectExpr("*", f"pmod(hash({row_id}), {num_salts_expr}) AS _part")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS _part"
    )
    return salted_df.join(replicated_df, [key, "_part"]).drop("_part")
