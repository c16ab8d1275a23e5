"""Query filters. Each filter maps a dimension's SQL expression to a predicate that rejects nulls."""

from collections.abc import Callable

from tallyhouse.functions.expressions import Value, one_of, within
from tallyhouse.functions.text import is_word, contains_ignore_case

Filter = Callable[[str], str]


def equal_to(*values: Value) -> Filter:
    """Match any of the given values exactly."""
    return lambda dimension: one_of(dimension, values)


def other_than(*values: Value) -> Filter:
    """Match any non-null value except the given ones."""
    return (
        lambda dimension: f"{dimension} IS NOT NULL AND NOT {one_of(dimension, values)}"
    )


def equal_to_ignore_case(*values: str) -> Filter:
    """Match any of the given strings, ignoring ASCII case."""
    return lambda dimension: is_word(dimension, *values)


def containing(substring: str) -> Filter:
    """Match strings that contain ``substring``, ignoring ASCII case."""
    return lambda dimension: contains_ignore_case(dimension, substring)


def between(first: Value = None, last: Value = None) -> Filter:
    """Match values from ``first`` to ``last`` inclusive. Either bound may be omitted."""
    return (
        lambda dimension: f"{dimension} IS NOT NULL AND {within(dimension, first, last)}"
    )
