"""Jobs defined as a DAG of materialized stages that are rebuilt only when stale."""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.keys import KeyedLayout
from tallyhouse.plans.layouts import Layout
from tallyhouse.plans.store import Store
from tallyhouse.sources.schemas import conform_to_schema
from tallyhouse.sources.tables import Tables

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trigger:
    """A value that triggers a rebuild when it changes. Stages may share one; it is evaluated once per refresh.

    The value is a SQL ``aggregate`` over a source table or a stage. It defaults to the table's version,
    which changes whenever its files do.
    """

    table: str
    aggregate: str | None = None


@dataclass(frozen=True)
class Stage:
    """A table materialized from ``build(*inputs, **options)`` and validated against the ``columns`` schema, if set.

    Without a ``trigger``, it is rebuilt when any input has a new version. Changing the options, layout or ``version``
    always forces a rebuild. Bump ``version`` whenever a change to ``build`` affects its output.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    columns: str | None = None
    layout: Layout | KeyedLayout | None = None
    trigger: Trigger | None = None
    options: Mapping[str, Any] = field(default_factory=dict)
    version: int = 1

    @property
    def triggers(self) -> tuple[Trigger, ...]:
        """The explicit trigger if set, otherwise one version trigger per input."""
        return (self.trigger,) if self.trigger else tuple(map(Trigger, self.inputs))


@dataclass(frozen=True)
class RefreshResult:
    """The result of refreshing a stage: its stored rows, its trigger values, and whether it was rebuilt."""

    rows: DataFrame
    trigger_values: list
    rebuilt: bool


def refresh(
    stages: Iterable[Stage], sources: Tables | Mapping[str, DataFrame], store: Store
) -> dict[str, RefreshResult]:
    """Refresh stages in dependency order, running independent stages concurrently.

    Each stage is committed atomically with its trigger values, so any process can resume an interrupted run from
    the unfinished stages, and a failed build leaves the previous version readable. Sources may
    be plain DataFrames if every trigger on them has an aggregate.
    """
    stages_by_name = {stage.name: stage for stage in stages}
    dependencies: dict[str | Trigger, tuple] = {
        name: (*s.inputs, *s.triggers) for name, s in stages_by_name.items()
    }
    dependencies |= {
        trigger: (trigger.table,)
        for stage in stages_by_name.values()
        for trigger in stage.triggers
    }
    nodes = list(TopologicalSorter(dependencies).static_order())
    futures: dict[str | Trigger, Future] = {}

    def wait_for_table(table: str) -> DataFrame:
        result = futures[table].result()
        return result.rows if table in stages_by_name else result

    def evaluate_trigger(trigger: Trigger) -> Any:
        if trigger.aggregate:
            return (
                wait_for_table(trigger.table).selectExpr(trigger.aggregate).first()[0]
            )
        if trigger.table not in stages_by_name:
            return sources.version(trigger.table)
        futures[trigger.table].result()
        return store.latest(trigger.table).write_id

    def run_node(node: str | Trigger) -> Any:
        if isinstance(node, Trigger):
            return evaluate_trigger(node)
        if node not in stages_by_name:
            return sources[node]
        stage = stages_by_name[node]
        trigger_values = [futures[trigger].result() for trigger in stage.triggers]
        return _refresh_stage(
            stage,
            [wait_for_table(table) for table in stage.inputs],
            trigger_values,
            store,
        )

    with ThreadPoolExecutor(max_workers=len(nodes) or 1) as pool:
        for node in nodes:
            futures[node] = pool.submit(
                inheritable_thread_target(store.spark)(run_node), node
            )
    return {name: futures[name].result() for name in stages_by_name}


def build_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stages: Iterable[Stage],
    target: str,
) -> DataFrame:
    """Refresh the target stage and its dependencies, and return its materialized DataFrame."""
    return build_stages(spark, data_dir, output_dir, stages, target)[target]


def build_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    stages: Iterable[Stage],
    *targets: str,
) -> dict[str, DataFrame]:
    """Refresh the target stages and their dependencies, and return the materialized DataFrames by stage name."""
    results = refresh(
        upstream(stages, *targets), Tables(spark, data_dir), Store(spark, output_dir)
    )
    return {name: result.rows for name, result in results.items()}


def upstream(stages: Iterable[Stage], *targets: str) -> list[Stage]:
    """Return the target stages and their transitive dependencies, through both inputs and triggers."""
    stages_by_name = {stage.name: stage for stage in stages}
    required: dict[str, Stage] = {}
    pending = [stages_by_name[target] for target in targets]
    while pending:
        stage = pending.pop()
        required[stage.name] = stage
        tables = {*stage.inputs, *(trigger.table for trigger in stage.triggers)}
        pending += [
            stages_by_name[table]
            for table in sorted(tables)
            if table in stages_by_name and table not in required
        ]
    return list(required.values())


def _refresh_stage(
    stage: Stage, inputs: list[DataFrame], trigger_values: list, store: Store
) -> RefreshResult:
    signature = {
        "triggers": trigger_values,
        "options": dict(stage.options),
        "columns": stage.columns,
        "version": stage.version,
    }
    metadata = json.loads(json.dumps(signature | {"layout": stage.layout}, default=str))
    latest_version = store.latest(stage.name)
    if latest_version is not None and latest_version.notes == metadata:
        _log.info("stage %s is up to date", stage.name)
        return RefreshResult(store.read(stage.name), trigger_values, rebuilt=False)
    _log.info("building stage %s", stage.name)
    df = stage.build(*inputs, **stage.options)
    if stage.columns:
        df = conform_to_schema(df, stage.columns, f"stage {stage.name}")
    return RefreshResult(
        store.write(stage.name, df, stage.layout, metadata),
        trigger_values,
        rebuilt=True,
    )
