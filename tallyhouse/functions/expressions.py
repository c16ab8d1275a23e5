"""Builders for SQL literals, conditions and aliased columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | bool | int | float | Decimal | date | datetime | None

# Escape the dollar sign to prevent Spark's ${...} variable substitution inside a value.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


@dataclass(frozen=True)
class OrderedLabel:
    """A ``label`` expression and its numeric sort key. Labels and sort keys map one-to-one."""

    order: str
    label: str


def literal(value: Value) -> str:
    """Render a Python value as a SQL literal. Datetimes become TIMESTAMP_NTZ values in UTC."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value}')"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            naive_utc = (
                value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
            )
            return f"TIMESTAMP_NTZ'{naive_utc}'"
        case date():
            return f"DATE'{value}'"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
    raise TypeError(f"cannot write a {type(value).__name__} as a SQL literal")


def one_of(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate. False if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. True if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def within(expression: str, first: Value = None, last: Value = None) -> str:
    """Build an inclusive range predicate. A bound of ``None`` leaves that side unbounded."""
    bounds = ((">=", first), ("<=", last))
    return all_of(
        f"{expression} {operator} {literal(bound)}"
        for operator, bound in bounds
        if bound is not None
    )


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, result)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def first_matching_label(
    conditions: Mapping[Value, str], otherwise: Value = None
) -> str:
    """Return the first label whose condition is true. Useful for tiers, buckets and ordered categories."""
    return case(
        ((condition, literal(label)) for label, condition in conditions.items()),
        literal(otherwise),
    )


def ordered_category(
    conditions: Mapping[Value, str], otherwise: Value = None
) -> OrderedLabel:
    """Pair :func:`first_matching_label` with a sort key that follows the labels' declaration order."""
    default_order = None if otherwise is None else len(conditions)
    return OrderedLabel(
        first_matching_label(dict(enumerate(conditions.values())), default_order),
        first_matching_label(conditions, otherwise),
    )


def decode(
    expression: str, mapping: Mapping[Value, Value], otherwise: Value = None
) -> str:
    """Map codes to values using a small lookup mapping."""
    branches = (
        (f"{expression} = {literal(code)}", literal(value))
        for code, value in mapping.items()
    )
    return case(branches, literal(otherwise))


def struct_of(**fields: str) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(expressions)})"


def count_below(sorted_array: str, value: str, or_equal: bool = False) -> str:
    """Count the elements below ``value`` in an ascending array using binary search. Returns 0 for a null value."""
    bit_positions = f"sequence(length(bin(size({sorted_array}))) - 1, 0)"
    candidate_count = "_count + shiftleft(1, _bit)"
    is_below = f"get({sorted_array}, {candidate_count} - 1) {'<=' if or_equal else '<'} {value}"
    return f"aggregate({bit_positions}, 0, (_count, _bit) -> if({is_below}, {candidate_count}, _count))"


def explode_values(values: Iterable[Value]) -> str:
    """Explode a small list of literals into one row per value."""
    return f"explode({array_of(map(literal, values))})"


def inline_structs(structs: Iterable[str]) -> str:
    """Generate one row per struct, with the struct's fields as columns."""
    return f"inline({array_of(structs)})"


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, using each keyword as the alias."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
