"""String expressions for normalizing and matching identifiers and free text."""

import re
from string import ascii_lowercase, ascii_uppercase

from tallyhouse.functions.expressions import literal


def empty_to_null(text: str) -> str:
    """Replace empty strings with null."""
    return f"nullif({text}, '')"


def strip_leading_zeros(text: str) -> str:
    """Remove leading zeros from an identifier."""
    return f"trim(LEADING '0' FROM {text})"


def last_digits(text: str, count: int = 8) -> str:
    """Return the last ``count`` characters without leading zeros, to match IDs that a bank truncated or padded."""
    return strip_leading_zeros(f"substring({text}, -{count})")


def after_dash(text: str) -> str:
    """Return the substring after the first dash, or the whole string if there is none."""
    return f"substring({text}, instr({text}, '-') + 1)"


def after(text: str, delimiter: str) -> str:
    """Return the substring after the first occurrence of the ``delimiter`` expression, or null if not found."""
    return f"if(contains({text}, {delimiter}), substring({text}, instr({text}, {delimiter}) + length({delimiter})), NULL)"


def before(text: str, delimiter: str) -> str:
    """Return the substring before the first ``delimiter`` (a SQL expression), or the whole string if not found."""
    return f"substring_index({text}, {delimiter}, 1)"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def is_word(text: str, *words: str) -> str:
    """Check whether the text equals any of the words, ignoring ASCII case."""
    return (
        fully_matches(text, "(?i)" + "|".join(map(re.escape, words)))
        if words
        else "false"
    )


def contains_ignore_case(text: str, substring: str) -> str:
    """Check whether the text contains the substring, ignoring ASCII case."""
    return f"({text} RLIKE {literal('(?i)' + re.escape(substring))})"


def fully_matches(text: str, pattern: str) -> str:
    """Check whether the entire text, including any trailing newline, matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    """Cast text that matches the pattern. Other formats return null, even if a plain cast would accept them."""
    return f"if({fully_matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"
