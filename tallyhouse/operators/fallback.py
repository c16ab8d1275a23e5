"""Estimate from historical data, using the most specific level with enough support."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import (
    all_of,
    inline_structs,
    named_columns,
    struct_of,
)
from tallyhouse.operators.joins import lookup


@dataclass(frozen=True)
class Fallback:
    """A fallback hierarchy: field sets to match history on, most specific first, and the minimum support per level."""

    levels: tuple[tuple[str, ...], ...]
    min_support: int = 1

    @property
    def fields(self) -> list[str]:
        """The distinct fields used across all levels."""
        return list(dict.fromkeys(field for level in self.levels for field in level))


def match_history_with_fallback(
    targets: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    fallback: Fallback,
    support: str,
    **sums: str,
) -> DataFrame:
    """Return each distinct target with the ``sums`` of its history at the first level with enough support.

    A history row matches a target if the ``keys`` and the level's fields are equal; nulls never match.
    ``support`` names the sum that must reach ``fallback.min_support``. ``match_level`` is 1-based. If no level
    qualifies, ``match_level`` and the sums are null.

    All levels are aggregated in one shuffle and looked up in one join.
    """
    segment_keys = [*keys, "_level", *(f"_match_{field}" for field in fallback.fields)]
    totals = (
        _explode_levels(history.dropna(subset=list(keys)), fallback)
        .filter("_is_known")
        .groupBy(*segment_keys)
        .agg(*named_columns(**{name: f"sum({value})" for name, value in sums.items()}))
        .filter(f"{support} >= {fallback.min_support}")
    )
    candidates = lookup(
        _explode_levels(targets, fallback),
        totals.hint("merge"),
        segment_keys,
        nulls_match=True,
    )
    eligible_level = f"if({support} IS NULL, NULL, _level)"
    return candidates.groupBy(*targets.columns).agg(
        *named_columns(
            match_level=f"min({eligible_level})",
            **{name: f"min_by({name}, {eligible_level})" for name in sums},
        )
    )


def _explode_levels(df: DataFrame, fallback: Fallback) -> DataFrame:
    """Explode each row into one row per level, adding ``_match_<field>`` copies that are null for unused fields."""
    return df.selectExpr(
        "*",
        inline_structs(
            struct_of(
                _level=str(level_number),
                _is_known=all_of(f"{field} IS NOT NULL" for field in level),
                **{
                    f"_match_{field}": field if field in level else "NULL"
                    for field in fallback.fields
                },
            )
            for level_number, level in enumerate(fallback.levels, start=1)
        ),
    )
