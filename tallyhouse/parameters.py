"""Runtime parameter validation."""

from collections.abc import Iterable, Mapping
from typing import TypeVar

T = TypeVar("T")


def resolve_choice(kind: str, name: str, choices: Mapping[str, T]) -> T:
    """Look up ``name`` in ``choices``, or raise a ``ValueError`` that lists the valid names."""
    if name not in choices:
        raise ValueError(
            f"unknown {kind} {name!r}; choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]


def resolve_choices(
    kind: str, names: Iterable[str], choices: Mapping[str, T]
) -> dict[str, T]:
    """Apply :func:`resolve_choice` to each name, preserving input order."""
    return {name: resolve_choice(kind, name, choices) for name in names}
