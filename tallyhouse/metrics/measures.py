"""Measure definitions: named aggregates and the measures derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from tallyhouse.functions.numbers import ratio, sum_where


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate over the rows of one view, with a display format name or mask.

    ``empty`` is the default for a null aggregate, and ``absent`` fills pivot cells that have no rows. For
    drill-through, ``where`` selects the contributing rows and ``details`` names the view's field set to display.
    """

    aggregate: str
    format: str = "decimal"
    empty: str = "NULL"
    absent: str = "NULL"
    where: str | None = None
    details: str | None = None

    def drilling_to(self, field_set: str) -> "Measure":
        """Return a copy of this measure that drills through to ``field_set``."""
        return replace(self, details=field_set)


@dataclass(frozen=True)
class DerivedMeasure:
    """A SQL expression over the measures in ``needs``, evaluated after aggregation.

    If ``along`` is set, the ``{window}`` placeholder expands to a window specification ordered by that dimension.
    Use a time dimension, so that the window size is bounded by the number of calendar periods. When a query groups
    by a dimension in ``only_if``, the value is null unless that dimension's condition is true.
    """

    expression: str
    needs: tuple[str, ...]
    format: str = "decimal"
    along: str | None = None
    only_if: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ShareOfTotal:
    """A row's share of a measure's sum over all result rows, computed before any limit is applied."""

    needs: tuple[str]
    format: str = "percent"


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of a measure over a sorted result, or the row number if no measure is given."""

    needs: tuple[str] | tuple[()] = ()
    format: str = "whole"


AnyMeasure = Measure | DerivedMeasure | ShareOfTotal | RunningTotal


def count_of(where: str | None = None) -> Measure:
    """Define a row count, optionally restricted to rows that match ``where``."""
    return Measure(
        f"count_if({where})" if where else "count(*)",
        "whole",
        empty="0",
        absent="0",
        where=where,
    )


def distinct_count_of(expression: str, where: str | None = None) -> Measure:
    """Define a count of distinct non-null values."""
    value_expr = f"if({where}, {expression}, NULL)" if where else expression
    return Measure(
        f"count(DISTINCT {value_expr})",
        "whole",
        empty="0",
        absent="0",
        where=f"({value_expr}) IS NOT NULL",
    )


def sum_of(expression: str, where: str | None = None, format: str = "usd") -> Measure:
    """Define a sum that defaults to 0 when there are no values."""
    return Measure(sum_where(expression, where), format, empty="0", where=where)


def average_of(expression: str, format: str = "usd") -> Measure:
    """Define the mean of the non-null values."""
    return Measure(ratio(f"sum({expression})", f"count({expression})"), format)


def ratio_of(
    numerator: str, denominator: str, format: str = "decimal"
) -> DerivedMeasure:
    """Define the ratio of two measures, which is null when the denominator is zero."""
    return DerivedMeasure(
        ratio(numerator, denominator), (numerator, denominator), format
    )


def running_total_of(measure: str, along: str, format: str = "usd") -> DerivedMeasure:
    """Define a cumulative sum ordered by a time dimension and partitioned by the other dimensions."""
    return DerivedMeasure(
        f"sum({measure}) OVER ({{window}})", (measure,), format, along
    )
