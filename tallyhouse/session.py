"""Spark session defaults and helpers for configuration, parallelism and concurrent actions."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, so very wide reports are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    options = dict(SETTINGS)
    if local_cores is not None:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        }
    return (
        SparkSession.builder.appName("tallyhouse")
        .config(map=options | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for actions inside the block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost Spark cannot estimate from its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    return (
        min(shuffle_partitions, sc.defaultParallelism)
        if is_local_mode(spark)
        else shuffle_partitions
    )


def get_task_count_for_rows(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return the task count needed to stay within ``rows_per_task``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(row_count / (rows_per_task * cores)))


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Collection[T]
) -> list[R]:
    """Run a Spark action concurrently over a small collection, one thread per item, in the caller's job group."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
