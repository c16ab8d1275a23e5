"""Incremental table updates. Each is one atomic commit, so an interrupted run never leaves a partial update."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import within
from tallyhouse.plans.layouts import Layout
from tallyhouse.plans.store import Notes, Store


def refresh_recent_partitions(
    store: Store,
    name: str,
    build: Callable[[date | None], DataFrame],
    layout: Layout,
    days_to_redo: int = 1,
) -> None:
    """Rebuild a table's daily partitions, starting ``days_to_redo`` days before the latest one.

    ``build`` receives the start date so that it can limit its reads, or ``None`` for a full build.
    Earlier partitions are neither read nor written.
    """
    if days_to_redo < 0:
        raise ValueError(f"days_to_redo must not be negative: {days_to_redo}")
    partition_dates = [date.fromisoformat(day) for day in store.partitions(name)]
    start_date = (
        max(partition_dates) - timedelta(days_to_redo) if partition_dates else None
    )
    df = build(start_date).filter(within(layout.partition, start_date))
    store.add(
        name,
        df,
        layout,
        replacing={str(day) for day in partition_dates if day >= start_date},
    )


def upsert(
    store: Store,
    name: str,
    changes: DataFrame,
    layout: Layout,
    merge: Callable[[DataFrame], DataFrame],
    notes: Notes | None = None,
) -> set[str]:
    """Merge changes into the affected partitions, and return those partitions.

    ``merge`` receives the union of the changes and those partitions' existing rows, and returns the rows to
    write. ``changes`` is evaluated twice, so it should be materialized or cheap to compute.
    """
    affected_partitions = layout.partitions_of(changes)
    if store.latest(name) is not None:
        changes = changes.unionByName(store.read(name, affected_partitions))
    store.add(name, merge(changes), layout, replacing=affected_partitions, notes=notes)
    return affected_partitions
