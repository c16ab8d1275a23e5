"""Date helpers for TIMESTAMP_NTZ values in UTC. All are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from tallyhouse.defaults import FISCAL_MONTH_OFFSET
from tallyhouse.functions.expressions import case, literal, within


def period_start(timestamp: str, period: str) -> str:
    """Truncate to the first day of the week (Monday), month, quarter or year."""
    return f"trunc(date({timestamp}), {literal(period)})"


def month_start(timestamp: str) -> str:
    """Truncate to the first day of the month."""
    return period_start(timestamp, "month")


def week_start(timestamp: str) -> str:
    """Truncate to the Monday of the week."""
    return period_start(timestamp, "week")


def in_date_range(
    timestamp: str, first: date | None = None, last: date | None = None
) -> str:
    """Check whether a timestamp falls on the dates ``first`` through ``last``. Supports predicate pushdown."""
    return within(
        timestamp,
        first and datetime.combine(first, time.min),
        last and datetime.combine(last, time.max),
    )


def merge_date_ranges(
    dates: Iterable[date], margin: int = 0
) -> list[tuple[date, date]]:
    """Pad each date by ``margin`` days on both sides and merge consecutive dates into inclusive ranges."""
    padded_dates = {
        day + timedelta(offset)
        for day in dates
        for offset in range(-margin, margin + 1)
    }
    starts, ends = (
        sorted(day for day in padded_dates if day + timedelta(step) not in padded_dates)
        for step in (-1, 1)
    )
    return list(zip(starts, ends))


def in_date_ranges(timestamp: str, date_ranges: Iterable[tuple[date, date]]) -> str:
    """Check whether :func:`in_date_range` holds for any of the ranges. False if there are none."""
    return (
        "("
        + (
            " OR ".join(
                in_date_range(timestamp, *date_range) for date_range in date_ranges
            )
            or "false"
        )
        + ")"
    )


def days_between(start: str, end: str) -> str:
    """Return the number of calendar days between two dates or timestamps."""
    return f"datediff(date({end}), date({start}))"


def months_between(start: str, end: str) -> str:
    """Return the number of calendar months between two dates or timestamps, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return f"bigint({timestamp} - TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def minutes_between(start: str, end: str) -> str:
    """Return the number of minutes between two timestamps after truncating both to the minute."""
    return f"(floor({epoch_seconds(end)} / 60) - floor({epoch_seconds(start)} / 60))"


def local_date(timestamp: str, zone_column: str, known_zones: Iterable[str]) -> str:
    """Return the local date in the time zone given by ``zone_column``. Null or unknown zones fall back to UTC.

    Each known zone gets its own CASE branch: Spark resolves a literal time zone once, but resolves a
    column value for every row, which takes six times as long.
    """
    instant = f"timestamp_seconds({epoch_seconds(timestamp)})"
    zone_literals = map(literal, known_zones)
    local_timestamp = case(
        (
            (f"{zone_column} = {zone}", f"from_utc_timestamp({instant}, {zone})")
            for zone in zone_literals
        ),
        instant,
    )
    return f"date_from_unix_date(int(floor(unix_seconds({local_timestamp}) / 86400)))"


def explode_days(first: str, last: str) -> str:
    """Generate one row per date from ``first`` through ``last``. An empty range produces no rows."""
    return f"explode(if({first} <= {last}, sequence({first}, {last}), NULL))"


def explode_months(first: str, last: str) -> str:
    """Generate one row with the start date of each month that overlaps the range."""
    months = f"sequence({month_start(first)}, {month_start(last)}, INTERVAL 1 MONTH)"
    return f"explode(if({first} <= {last}, {months}, NULL))"


def fiscal_year(timestamp: str, month_offset: int = FISCAL_MONTH_OFFSET) -> str:
    """Return the fiscal year, identified by the calendar year in which it starts."""
    return f"year(add_months(date({timestamp}), {-month_offset}))"


def fiscal_quarter(timestamp: str, month_offset: int = FISCAL_MONTH_OFFSET) -> str:
    """Return the quarter of the fiscal year (1-4)."""
    return f"quarter(add_months(date({timestamp}), {-month_offset}))"


def fiscal_month(timestamp: str, month_offset: int = FISCAL_MONTH_OFFSET) -> str:
    """Return the month of the fiscal year (1-12)."""
    return f"month(add_months(date({timestamp}), {-month_offset}))"
