"""Period-over-period comparisons."""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import (
    inline_structs,
    literal,
    named_columns,
    struct_of,
    within,
)
from tallyhouse.metrics.measures import Measure

DateRange = tuple[date, date]


def pivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    periods: Sequence[str],
    measures: Mapping[str, Measure],
    column_name: str = "{measure}_{period}",
) -> DataFrame:
    """Pivot on ``period``, returning one row per key and one column per measure and value in ``periods``.

    Measures are aggregated by key and period before pivoting, so the cost of a distinct count does not
    grow with the number of periods.
    """
    aggregated_df = df.groupBy(*keys, *named_columns(_period=period)).agg(
        *named_columns(
            **{name: measure.aggregate for name, measure in measures.items()}
        )
    )
    pivot_exprs = {
        re.sub(r"\W", "_", column_name.format(measure=name, period=value)): (
            f"coalesce(max({name}) FILTER (WHERE _period = {literal(value)}), {measure.empty})"
        )
        for name, measure in measures.items()
        for value in periods
    }
    return (
        aggregated_df.groupBy(*keys)
        .agg(*named_columns(_cells="count(*)", **pivot_exprs))
        .drop("_cells")
    )


def align_ranges(
    df: DataFrame, date_col: str, ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Return the rows in each date range, with the range name as ``period`` and a zero-based ``day_no`` offset.

    A row that falls in overlapping ranges is returned once per range.
    """
    range_offsets = inline_structs(
        struct_of(
            period=literal(name),
            day_no=f"if({within(date_col, start, end)}, datediff({date_col}, {literal(start)}), NULL)",
        )
        for name, (start, end) in ranges.items()
    )
    return df.selectExpr("*", range_offsets).filter("day_no IS NOT NULL")
