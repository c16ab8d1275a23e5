"""Number formatting using named formats or spreadsheet-style masks such as ``$0.0,"K"``."""

import re
from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal

_DECIMALS = {places: "." * bool(places) + "0" * places for places in range(5)}

# Maps each format name to its mask.
FORMATS = {
    "whole": "#,##0",
    "decimal": "#,##0.00",
    "usd": "$#,##0.00",
    "usd_whole": "$#,##0",
    "percent": "0.0%",
    "id": "0",
    **{f"decimal_{places}": f"#,##0{zeros}" for places, zeros in _DECIMALS.items()},
    **{f"usd_{places}": f"$#,##0{zeros}" for places, zeros in _DECIMALS.items()},
    **{f"percent_{places}": f"0{zeros}%" for places, zeros in _DECIMALS.items()},
}

_QUOTED = re.compile(r'"([^"]*)"|\\(.)')
_TEXT = r'(?:"[^"]*"|\\.|[^"\\#,.\w])*'
_MASK = re.compile(rf"({_TEXT})([#0,]*[#0](?:\.(0*#*))?)(,*)({_TEXT})")


def format_number_sql(expression: str, format: str) -> str:
    """Build SQL that formats a number as a string. Halves round away from zero, and a rounded zero has no sign.

    In a mask, ``0`` is a required digit and ``#`` an optional one. A comma between digits is a thousands separator,
    and each trailing comma divides by 1,000. ``%`` multiplies by 100 unless it is quoted or backslash-escaped.
    Letters must always be quoted or escaped. Input that is null or not a finite number yields null.
    """
    mask_match = _MASK.fullmatch(FORMATS.get(format, format))
    if not mask_match:
        raise ValueError(
            f"unknown format {format!r}; give a mask, or choose from: {', '.join(sorted(FORMATS))}"
        )
    prefix, digits, decimals, scaling_commas, suffix = mask_match.groups("")
    exponent = 2 * ("%" in _QUOTED.sub("", prefix + suffix)) - 3 * len(scaling_commas)
    rounded = (
        f"round(try_cast({expression} AS decimal(38, 12)), {len(decimals) + exponent})"
    )
    formatted = f"format_number(abs({rounded}) * {literal(Decimal(10) ** exponent)}, {literal(digits)})"
    prefix, suffix = (literal(_QUOTED.sub(r"\1\2", text)) for text in (prefix, suffix))
    return f"concat(if({rounded} < 0, '-', ''), {prefix}, {formatted}, {suffix})"


def format_measures(df: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Format measure columns as strings using their ``format`` metadata, optionally limited to those in ``only``."""
    return df.selectExpr(
        *(
            (
                f"{format_number_sql(f'`{field.name}`', field.metadata['format'])} AS `{field.name}`"
                if "format" in field.metadata and (only is None or field.name in only)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
