"""Expressions that bucket a timestamp by calendar and fiscal time grains."""

from dataclasses import dataclass

from tallyhouse.defaults import FISCAL_MONTH_OFFSET
from tallyhouse.functions.dates import (
    fiscal_month,
    fiscal_quarter,
    fiscal_year,
    period_start,
)
from tallyhouse.functions.expressions import OrderedLabel, literal

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


@dataclass(frozen=True)
class Grain(OrderedLabel):
    """A time grain, with a unique integer sort key and a display label for each bucket."""

    within_day: bool = False


def build_time_grains(
    timestamp: str, fiscal_month_offset: int = FISCAL_MONTH_OFFSET
) -> dict[str, Grain]:
    """Build all grains of a timestamp expression, keyed by name. For dates, exclude the ``within_day`` grains."""
    date_expr = f"date({timestamp})"
    hour = f"hour({timestamp})"
    minute = f"minute({timestamp})"
    epoch_hours = f"(bigint(unix_date({date_expr})) * 24 + {hour})"
    quarter_hour = f"({minute} DIV 15 * 15)"
    hour_label = f"concat(string({date_expr}), ' ', {_zero_pad(hour)})"
    fiscal_year_expr = fiscal_year(timestamp, fiscal_month_offset)
    fiscal_quarter_expr = fiscal_quarter(timestamp, fiscal_month_offset)
    week, month, quarter = (
        period_start(timestamp, period) for period in ("week", "month", "quarter")
    )
    return {
        "minute": _intraday_grain(
            f"{epoch_hours} * 60 + {minute}",
            f"concat({hour_label}, ':', {_zero_pad(minute)})",
        ),
        "minute15": _intraday_grain(
            f"{epoch_hours} * 60 + {quarter_hour}",
            f"concat({hour_label}, ':', {_zero_pad(quarter_hour)})",
        ),
        "hour": _intraday_grain(epoch_hours, hour_label),
        "time_of_day": _intraday_grain(
            f"{hour} * 60 + {minute}",
            f"concat({_zero_pad(hour)}, ':', {_zero_pad(minute)})",
        ),
        "hour_of_day": _intraday_grain(hour, f"string({hour})"),
        "date": Grain(f"unix_date({date_expr})", f"string({date_expr})"),
        "week": Grain(f"unix_date({week})", f"string({week})"),
        "month": Grain(f"unix_date({month})", f"substring(string({month}), 1, 7)"),
        "quarter": Grain(
            f"unix_date({quarter})",
            _quarter_label(f"year({date_expr})", f"quarter({date_expr})"),
        ),
        "year": _numeric_grain(f"year({date_expr})"),
        "day_of_week": _named_grain(f"weekday({date_expr}) + 1", WEEKDAYS),
        "day_of_month": _numeric_grain(f"day({date_expr})"),
        "day_of_year": _numeric_grain(f"dayofyear({date_expr})"),
        "week_of_year": _numeric_grain(f"weekofyear({date_expr})"),
        "month_of_year": _numeric_grain(f"month({date_expr})"),
        "month_name": _named_grain(f"month({date_expr})", MONTHS),
        "quarter_of_year": _numeric_grain(f"quarter({date_expr})"),
        "fiscal_month_of_year": _numeric_grain(
            fiscal_month(timestamp, fiscal_month_offset)
        ),
        "fiscal_quarter_of_year": _numeric_grain(fiscal_quarter_expr),
        "fiscal_quarter": Grain(
            f"{fiscal_year_expr} * 4 + {fiscal_quarter_expr}",
            _quarter_label(fiscal_year_expr, fiscal_quarter_expr),
        ),
        "fiscal_year": _numeric_grain(fiscal_year_expr),
    }


def build_date_grains(date_expr: str, prefix: str = "") -> dict[str, Grain]:
    """Build the calendar and fiscal grains of a date as dimensions whose names start with ``prefix``."""
    return {
        prefix + name: grain
        for name, grain in build_time_grains(date_expr).items()
        if not grain.within_day
    }


def _intraday_grain(order: str, label: str) -> Grain:
    return Grain(order, label, within_day=True)


def _numeric_grain(expression: str) -> Grain:
    return Grain(expression, f"string({expression})")


def _named_grain(index: str, labels: tuple[str, ...]) -> Grain:
    return Grain(index, f"elt({index}, {', '.join(map(literal, labels))})")


def _zero_pad(expression: str) -> str:
    return f"lpad(string({expression}), 2, '0')"


def _quarter_label(year: str, quarter: str) -> str:
    return f"concat(string({year}), '-Q', string({quarter}))"
