"""Cached results with a time to live (TTL)."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tallyhouse.plans.store import Store

Clock = Callable[[], datetime]


@dataclass(frozen=True)
class CacheResult:
    """The cached rows, their build time, and whether this request rebuilt them."""

    rows: DataFrame
    built_at: datetime
    rebuilt: bool


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def get_or_build(
    store: Store,
    name: str,
    build: Callable[[datetime], DataFrame],
    ttl: timedelta,
    clock: Clock = utc_now,
) -> CacheResult:
    """Return the cached result if its age is below ``ttl``; otherwise store and return ``build(now)``.

    A cache hit does not reset the TTL.
    """
    now = clock()
    latest_version = store.latest(name)
    if latest_version is not None and "built_at" in latest_version.notes:
        built_at = datetime.fromisoformat(latest_version.notes["built_at"])
        if now - built_at < ttl:
            return CacheResult(store.read(name), built_at, rebuilt=False)
    return CacheResult(
        store.write(name, build(now), notes={"built_at": now.isoformat()}),
        now,
        rebuilt=True,
    )
