"""Operators on date ranges.

Each operator first reduces its input to one row per key and day, so the size of a key's window partition or
collected array is bounded by the number of days, not by the number of rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import explode_days
from tallyhouse.functions.expressions import (
    inline_structs,
    literal,
    named_columns,
    struct_of,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.stacking import sum_by_key, union_by_name

_MAX_DATE = literal(date.max)


def with_covering_window_start(
    df: DataFrame, windows: DataFrame, keys: Sequence[str], day: str, output_col: str
) -> DataFrame:
    """Add the latest ``start_date`` among the key's windows that contain ``day``, or null if there is none.

    ``start_date`` is inclusive and ``end_date`` is exclusive; a null ``end_date`` means open-ended. Duplicate or
    overlapping windows never cause join fan-out.
    """
    longest_windows = (
        windows.filter("start_date IS NOT NULL")
        .groupBy(*keys, "start_date")
        .agg(*named_columns(end_date=f"max(coalesce(end_date, {_MAX_DATE}))"))
    )
    windows_by_key = longest_windows.groupBy(*keys).agg(
        *named_columns(_windows="collect_list(struct(start_date, end_date))")
    )
    covering_expr = (
        f"filter(_windows, w -> w.start_date <= {day} AND {day} < w.end_date)"
    )
    return lookup(df, windows_by_key, keys).selectExpr(
        *df.columns, f"array_max({covering_expr}.start_date) AS {output_col}"
    )


def with_end_dates(
    changes: DataFrame, key: str, day: str, last_day: date, max_days: int | None = None
) -> DataFrame:
    """Add an inclusive ``end_date`` to each change. Expects one change per key and day.

    A change is effective until the day before the next one, capped at ``last_day`` and at ``max_days``
    after its own date. Changes after ``last_day`` are dropped.
    """
    upper_bounds = [
        f"date_sub(lead({day}) OVER (PARTITION BY {key} ORDER BY {day}), 1)",
        literal(last_day),
    ]
    if max_days is not None:
        upper_bounds.append(f"date_add({day}, {max_days})")
    return changes.filter(f"{day} <= {literal(last_day)}").selectExpr(
        "*", f"least({', '.join(upper_bounds)}) AS end_date"
    )


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, day: str, value_col: str, max_days: int
) -> DataFrame:
    """Add ``value_col`` from the key's latest change on, or up to ``max_days`` before, the row's date.

    Both inputs must have one row per key and day. They are unioned, sorted and forward-filled, which avoids
    a range join.
    """
    timeline = union_by_name(
        [
            df,
            changes.selectExpr(
                key, day, f"{struct_of(day=day, value=value_col)} AS _change"
            ),
        ]
    )
    window = (
        f"PARTITION BY {key} ORDER BY {day}, _change IS NULL ROWS UNBOUNDED PRECEDING"
    )
    filled_df = timeline.selectExpr(
        "*", f"last(_change) IGNORE NULLS OVER ({window}) AS _held"
    )
    value_expr = f"if(datediff({day}, _held.day) <= {max_days}, _held.value, NULL)"
    return filled_df.filter("_change IS NULL").selectExpr(
        *df.columns, f"{value_expr} AS {value_col}"
    )


def segment_periods(
    periods: DataFrame, keys: Sequence[str], **values: str
) -> DataFrame:
    """Split each key's timeline into segments wherever the active period count (``in_force``) or a total changes.

    Segments begin at the key's first period. Periods and segments run from ``start_date`` through ``end_date``, or
    are open-ended if that is null. A sweep line avoids exploding periods into days or self-joining them: each period
    adds its ``values`` at its start and subtracts them after its end, and segments hold running sums of these deltas.
    """
    measures = {
        "in_force": "1",
        **{name: f"coalesce({value}, 0)" for name, value in values.items()},
    }
    deltas = periods.filter(
        f"start_date <= coalesce(end_date, {_MAX_DATE})"
    ).selectExpr(
        *keys,
        inline_structs(
            [
                struct_of(_from="start_date", **measures),
                struct_of(
                    _from="date_add(end_date, 1)",
                    **{name: f"-{value}" for name, value in measures.items()},
                ),
            ]
        ),
    )
    net_deltas = sum_by_key(deltas.filter("_from IS NOT NULL"), [*keys, "_from"])
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _from)"
    return net_deltas.filter(
        " OR ".join(f"{name} != 0" for name in measures)
    ).selectExpr(
        *keys,
        "_from AS start_date",
        f"date_sub(lead(_from) {window}, 1) AS end_date",
        *(f"sum({name}) {window} AS {name}" for name in measures),
    )


def daily_totals(
    periods: DataFrame, keys: Sequence[str], day: str, **values: str
) -> DataFrame:
    """Sum ``values`` per key and day over the active periods (``start_date`` through ``end_date``).

    Only the segments from :func:`segment_periods` are exploded into days.
    """
    active_segments = segment_periods(
        periods.filter("end_date IS NOT NULL"), keys, **values
    ).filter("in_force > 0")
    return active_segments.selectExpr(
        f"{explode_days('start_date', 'end_date')} AS {day}", *keys, *values
    )


def merge_periods(periods: DataFrame, key: str, gap_days: int) -> DataFrame:
    """Transitively merge a key's periods that overlap or are fewer than ``gap_days`` apart (gaps and islands).

    Input and merged periods run from ``start_date`` to ``end_date``, which is null if they are open-ended.
    ``members`` is the number of input periods in each merged period.
    """
    periods_by_start = periods.groupBy(key, "start_date").agg(
        *named_columns(
            end_date=f"max(coalesce(end_date, {_MAX_DATE}))", members="count(*)"
        )
    )
    window = f"PARTITION BY {key} ORDER BY start_date"
    prev_max_end = f"max(end_date) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = periods_by_start.selectExpr(
        "*", f"if(datediff(start_date, {prev_max_end}) < {gap_days}, 0, 1) AS is_break"
    )
    numbered_df = flagged_df.selectExpr("*", f"sum(is_break) OVER ({window}) AS spell")
    merged_df = numbered_df.groupBy(key, "spell").agg(
        *named_columns(
            start_date="min(start_date)",
            end_date="max(end_date)",
            members="sum(members)",
        )
    )
    return merged_df.selectExpr(
        key, "start_date", f"nullif(end_date, {_MAX_DATE}) AS end_date", "members"
    )
