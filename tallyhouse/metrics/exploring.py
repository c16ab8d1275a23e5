"""Report exploration helpers: filter value suggestions and drill-through to detail rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import (
    inline_structs,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.functions.text import ascii_lower
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import top_per_key
from tallyhouse.sources.folders import truncate_lineage


def suggest_values(
    df: DataFrame, dimensions: Mapping[str, str], count: str = "order_count"
) -> DataFrame:
    """Return the non-empty values of each dimension, deduplicated ignoring ASCII case."""
    values_df = df.selectExpr(
        inline_structs(
            struct_of(field_name=literal(name), spelling=f"string({sql})")
            for name, sql in dimensions.items()
        )
    )
    counts_df = (
        values_df.filter("spelling != ''")
        .groupBy("field_name", "spelling")
        .agg(*named_columns(uses="count(*)"))
    )
    return counts_df.groupBy(
        "field_name", *named_columns(match_key=ascii_lower("spelling"))
    ).agg(
        *named_columns(
            suggestion="min(struct(-uses, spelling)).spelling",
            spellings="count(*)",
            **{count: "sum(uses)"},
        )
    )


def drill(
    df: DataFrame, cell_keys: Sequence[str], id_col: str, amount_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per cell by ``amount_col``, with ``row_no`` and the full ``cell_total``.

    The input may contain duplicate rows for an ``id_col`` value; that column also breaks ties. A first pass salts
    each cell into buckets and computes each bucket's sum and maximum. At least ``count`` rows are at or above the
    ``count``-th largest maximum, so only rows that meet that threshold need to be ranked.
    """
    bucket_stats_df = (
        df.select(*cell_keys, id_col, amount_col)
        .distinct()
        .groupBy(
            *cell_keys, *named_columns(_slice=f"pmod(xxhash64({id_col}), {4 * count})")
        )
        .agg(*named_columns(_largest=f"max({amount_col})", _total=f"sum({amount_col})"))
    )
    cell_stats_df = bucket_stats_df.groupBy(*cell_keys).agg(
        *named_columns(
            _floor=f"try_element_at(sort_array(collect_list(_largest), false), {count})",
            cell_total="sum(_total)",
        )
    )
    # Materialize the cell stats so Spark knows how small they are before deciding whether to shuffle the input.
    candidates_df = skew_aware_join(
        df,
        truncate_lineage(cell_stats_df),
        cell_keys,
        where=f"_floor IS NULL OR {amount_col} >= _floor",
        nulls_match=True,
    )
    ranked_df = top_per_key(
        candidates_df.dropDuplicates([id_col]),
        cell_keys,
        f"{amount_col} DESC, {id_col}",
        count,
        "row_no",
    )
    return ranked_df.drop("_floor")
