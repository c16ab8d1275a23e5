"""Exact bettor counts and retention for any period, computed from the bitmaps in :mod:`tallyhouse.gaming.bettors`.

A period's bettors are the union of its daily bitmaps, and the overlap of two periods is their intersection. Both are
computed per block, so no task holds an entire site. Each player belongs to one site, so counts are additive across sites.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.defaults import EXTRACT_DATE
from tallyhouse.functions.dates import explode_days, period_start
from tallyhouse.functions.expressions import (
    inline_structs,
    decode,
    literal,
    named_columns,
    struct_of,
    within,
)
from tallyhouse.functions.numbers import ratio, total
from tallyhouse.gaming.bettors import (
    BITMAPS_TABLE,
    refresh_bettor_bitmaps,
    update_bitmaps,
)
from tallyhouse.operators.stacking import sum_by_key, union_by_name, union_with_label
from tallyhouse.parameters import resolve_choices
from tallyhouse.plans.store import Store
from tallyhouse.session import get_shuffle_task_count
from tallyhouse.sources.folders import truncate_lineage
from tallyhouse.sources.tables import Tables

# Maximum number of days in a period of each grain.
_MAX_DAYS_BY_GRAIN = {"week": 7, "month": 31, "quarter": 92, "year": 366}
_PERIOD_PAIR_KEY = ("grain", "site", "first_period", "second_period")
_ONE_DAY = timedelta(1)


def compute_period_overlaps(bitmaps: DataFrame, grains: Sequence[str]) -> DataFrame:
    """For every pair of active periods per grain and site, count the bettors in each period and in both."""
    periods = truncate_lineage(_aggregate_by_period(bitmaps, grains))
    block_counts = _with_all_sites_rollup(
        periods.selectExpr("grain", "site", "period", "bitmap_count(bitmap) AS bettors")
    )
    pair_counts = _build_period_pairs(
        sum_by_key(block_counts, ["grain", "site", "period"]),
        ["grain", "site"],
        "bettors",
    )
    # Set the partition count explicitly: bitmaps compress well, so their size understates the cost of comparing pairs.
    repartitioned = periods.repartition(
        get_shuffle_task_count(bitmaps.sparkSession), "grain", "site", "block"
    )
    pair_bitmaps = _build_period_pairs(
        repartitioned, ["grain", "site", "block"], "bitmap"
    ).selectExpr(
        *_PERIOD_PAIR_KEY,
        "block",
        "explode(array(first_bitmap, second_bitmap)) AS bitmap",
    )
    overlap_counts = pair_bitmaps.groupBy(*_PERIOD_PAIR_KEY, "block").agg(
        *named_columns(retained="bitmap_count(bitmap_and_agg(bitmap))")
    )
    return _with_retention_metrics(
        sum_by_key(
            union_by_name(
                [pair_counts, _with_all_sites_rollup(overlap_counts.drop("block"))]
            ),
            _PERIOD_PAIR_KEY,
        )
    )


def compute_range_overlap(
    first_bitmaps: DataFrame, second_bitmaps: DataFrame
) -> DataFrame:
    """Compute retention metrics per site between two sets of daily bitmaps, whose dates may overlap."""
    grouped = union_with_label(
        {"first": first_bitmaps, "second": second_bitmaps}, "side"
    ).groupBy("site", "block", "side")
    block_counts = (
        grouped.agg(*named_columns(bitmap="bitmap_or_agg(bitmap)"))
        .groupBy("site", "block")
        .agg(
            *named_columns(
                first_bettors=total("bitmap_count(bitmap)", where="side = 'first'"),
                second_bettors=total("bitmap_count(bitmap)", where="side = 'second'"),
                retained="if(count(*) = 2, bitmap_count(bitmap_and_agg(bitmap)), 0)",
            )
        )
    )
    return _with_retention_metrics(
        sum_by_key(_with_all_sites_rollup(block_counts.drop("block")), ["site"])
    )


def compute_lifecycle_counts(
    bitmaps: DataFrame, grains: Sequence[str], today: date
) -> DataFrame:
    """Count each period's new and reactivated bettors, and those retained or lapsed from the previous period.

    A single window pass computes the cumulative union of each block's bitmaps. Bettors first added by a period are new.
    """
    window_spec = "PARTITION BY grain, site, block ORDER BY period"
    periods = _aggregate_by_period(
        bitmaps.filter(within("report_date", None, today)), grains
    ).selectExpr(
        "*",
        f"trunc(date_add(period, {decode('grain', _MAX_DAYS_BY_GRAIN)}), grain) AS next_period",
    )
    block_counts = periods.select(
        "grain",
        "site",
        "block",
        "period",
        "next_period",
        *named_columns(
            bettors="bitmap_count(bitmap)",
            so_far=f"bitmap_count(bitmap_or_agg(bitmap) OVER ({window_spec} ROWS UNBOUNDED PRECEDING))",
            retained=f"""if(lag(next_period) OVER ({window_spec}) = period,
            bitmap_count(bitmap_and_agg(bitmap) OVER ({window_spec} ROWS 1 PRECEDING)), 0)""",
        ),
    ).selectExpr("*", f"so_far - lag(so_far, 1, 0) OVER ({window_spec}) AS new_bettors")
    period_counts = block_counts.selectExpr(
        "grain",
        "site",
        inline_structs(
            [
                struct_of(
                    period="period",
                    bettors="bettors",
                    new_bettors="new_bettors",
                    retained="retained",
                    before="0L",
                ),
                struct_of(
                    period="next_period",
                    bettors="0L",
                    new_bettors="0L",
                    retained="0L",
                    before="bettors",
                ),
            ]
        ),
    )
    totals = sum_by_key(
        _with_all_sites_rollup(period_counts.filter(within("period", None, today))),
        ["grain", "site", "period"],
    )
    transition_columns = named_columns(
        reactivated="bettors - new_bettors - retained", lapsed="before - retained"
    )
    return totals.select("*", *transition_columns).drop("before")


def compute_trailing_counts(
    bitmaps: DataFrame, windows: Sequence[int], today: date
) -> DataFrame:
    """Count distinct bettors in each trailing ``n``-day window as ``bettors_<n>``, per site and day through ``today``.

    Days with no bettors in the longest window are omitted. Bitmaps per block are bounded by the number of calendar days.
    """
    if min(windows, default=0) < 1:
        raise ValueError("there must be a window, and each must have at least one day")
    window_end_dates = explode_days(
        "report_date",
        f"least(date_add(report_date, {max(windows) - 1}), {literal(today)})",
    )
    date_spine = bitmaps.selectExpr(
        "site", "block", f"{window_end_dates} AS report_date"
    ).distinct()
    window_template = "PARTITION BY site, block ORDER BY report_date RANGE {} PRECEDING"
    count_exprs = {
        f"bettors_{n}": f"bitmap_count(bitmap_or_agg(bitmap) OVER ({window_template.format(n - 1)}))"
        for n in windows
    }
    daily_bitmaps = union_by_name([bitmaps, date_spine]).repartition(
        get_shuffle_task_count(bitmaps.sparkSession), "site", "block"
    )
    block_counts = daily_bitmaps.select(
        "site", "report_date", *named_columns(is_asked="bitmap IS NULL", **count_exprs)
    ).filter("is_asked")
    return sum_by_key(
        _with_all_sites_rollup(block_counts.drop("is_asked")), ["site", "report_date"]
    )


def bettor_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grains: Sequence[str] = ("week", "month", "quarter"),
) -> DataFrame:
    """Report exact counts of bettors retained, lost and gained between any two weeks, months or quarters.

    Rows with a null site are totals across all sites. Use ``bettor_range_comparison`` for arbitrary date ranges.
    """
    return compute_period_overlaps(
        refresh_bettor_bitmaps(spark, data_dir, output_dir), grains
    )


def bettor_range_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: tuple[date, date] = (date.min, EXTRACT_DATE - 30 * _ONE_DAY),
    second: tuple[date, date] = (EXTRACT_DATE - 29 * _ONE_DAY, date.max),
) -> DataFrame:
    """Compare bettors between two local date ranges, by default the last 30 days and all earlier days.

    Only the stored bitmaps within these ranges are read.
    """
    store = Store(spark, output_dir)
    update_bitmaps(store, Tables(spark, data_dir))
    return compute_range_overlap(
        *(
            store.read_days(BITMAPS_TABLE, "report_date", *date_range)
            for date_range in (first, second)
        )
    )


def bettor_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grains: Sequence[str] = ("week", "month", "quarter"),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Report exact counts of new, retained, reactivated and lapsed bettors per period.

    Rows with a null site are totals across all sites. In the period containing ``today``, bettors from the previous
    period who have not bet yet count as lapsed.
    """
    return compute_lifecycle_counts(
        refresh_bettor_bitmaps(spark, data_dir, output_dir), grains, today
    )


def rolling_bettors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Sequence[int] = (1, 7, 30),
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Report exact distinct bettor counts per day over trailing windows, by default of 1, 7 and 30 days.

    ``stickiness`` is the shortest window's count divided by the longest's. Rows with a null site are totals across all sites.
    """
    counts = compute_trailing_counts(
        refresh_bettor_bitmaps(spark, data_dir, output_dir), windows, today
    )
    return counts.select(
        "*",
        *named_columns(
            stickiness=ratio(f"bettors_{min(windows)}", f"bettors_{max(windows)}")
        ),
    )


def _aggregate_by_period(bitmaps: DataFrame, grains: Sequence[str]) -> DataFrame:
    period_starts = resolve_choices(
        "grain",
        grains,
        {grain: period_start("report_date", grain) for grain in _MAX_DAYS_BY_GRAIN},
    )
    exploded = bitmaps.selectExpr(
        "*",
        inline_structs(
            struct_of(grain=literal(name), period=start)
            for name, start in period_starts.items()
        ),
    )
    return exploded.groupBy("grain", "site", "block", "period").agg(
        *named_columns(bitmap="bitmap_or_agg(bitmap)")
    )


def _with_all_sites_rollup(df: DataFrame) -> DataFrame:
    return df.withColumn("site", expr("explode(array(site, NULL))"))


def _build_period_pairs(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Pair each period with itself and every later period per key. The number of calendar periods bounds the array size."""
    period_arrays = df.groupBy(*keys).agg(
        *named_columns(
            listed=f"sort_array(collect_list(struct(period, {value_column})))"
        )
    )
    pairs = period_arrays.selectExpr(
        *keys, "listed", "explode(sequence(1, size(listed))) AS place"
    ).selectExpr(
        *keys,
        "element_at(listed, place) AS first",
        "explode(slice(listed, place, size(listed))) AS second",
    )
    fields = {
        f"{side}_{name}": f"{side}.{name}"
        for name in ("period", value_column)
        for side in ("first", "second")
    }
    return pairs.select(*keys, *named_columns(**fields))


def _with_retention_metrics(counts: DataFrame) -> DataFrame:
    return counts.select(
        "*",
        *named_columns(
            lost="first_bettors - retained",
            gained="second_bettors - retained",
            total_bettors="first_bettors + second_bettors - retained",
            retention_rate=ratio("retained", "first_bettors"),
        ),
    )
