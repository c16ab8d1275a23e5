"""Range join between dates and periods, without a cross join or exploding periods into every calendar day.

Each key's distinct dates are collected into a sorted array, whose size is bounded by the number of calendar days. Two
binary searches find the slice that each period covers, so it is exploded only for dates present in the input. The
range join then reduces to an equi-join on date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import count_below, named_columns
from tallyhouse.operators.joins import skew_aware_join


def join_dates_in_periods(
    periods: DataFrame,
    dates: DataFrame,
    keys: Sequence[str],
    date_column: str,
    start: str = "start_date",
    end: str = "end_date",
    keep_missed: bool = False,
) -> DataFrame:
    """Explode each period into one row per distinct date of its key in ``dates``, from ``start`` to ``end`` inclusive.

    A null ``end`` is open-ended. A null ``start``, key or date never matches, nor does a period that ends before
    it starts. With ``keep_missed``, unmatched periods are kept with a null ``date_column``. If ``keys`` is empty,
    the periods are not shuffled.
    """
    if date_column in periods.columns:
        raise ValueError(f"the periods already have a column {date_column}")
    dates_by_key = dates.groupBy(*keys).agg(
        *named_columns(_days=f"sort_array(collect_set({date_column}))")
    )
    if keys:
        with_dates = skew_aware_join(
            periods, dates_by_key, keys, "left" if keep_missed else "inner"
        )
    else:
        with_dates = periods.withColumn("_days", dates_by_key.scalar())
    with_bounds = with_dates.select(
        "*",
        *named_columns(
            _before=f"if({start} IS NULL, size(_days), {count_below('_days', start)})",
            _through=f"if({end} IS NULL, size(_days), {count_below('_days', end, or_equal=True)})",
        ),
    )
    covered_dates = "slice(_days, _before + 1, greatest(_through - _before, 0))"
    return with_bounds.selectExpr(
        *periods.columns,
        f"{'explode_outer' if keep_missed else 'explode'}({covered_dates}) AS {date_column}",
    )
