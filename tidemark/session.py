"""Spark session setup for the CLI, and task sizing for any session passed to the library."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_FIXED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share many stages; the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Series compress to a few bytes a row, so a megabyte is already a lot of work for one core.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Omit the stage ID from generated class names so identical stages are compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Config key and default for the maximum stored or shuffled bytes of series data per task.
TASK_BYTES_KEY = "spark.tidemark.taskBytes"
_DEFAULT_TASK_BYTES = "8m"
_MAX_TASK_SIZE_RATIO = 64

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` take precedence, and cluster config overrides defaults."""
    builder = SparkSession.builder.appName("tidemark")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_FIXED_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the task count for a stage that is compute-heavy relative to its shuffle size."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        configured_partitions, tasks_per_core * spark.sparkContext.defaultParallelism
    )


def _get_conf_bytes(spark: SparkSession, key: str, *default: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key, *default))


def get_task_bytes(spark: SparkSession) -> int:
    """Return the session's `TASK_BYTES_KEY` setting in bytes."""
    return _get_conf_bytes(spark, TASK_BYTES_KEY, _DEFAULT_TASK_BYTES)


def estimate_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate a partition count from stored size, for stages that Spark won't coalesce."""
    task_bytes = get_task_bytes(spark)
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_useful_partitions = input_bytes * _MAX_TASK_SIZE_RATIO // task_bytes + 1
    return max(
        2 * input_bytes // task_bytes, min(configured_partitions, max_useful_partitions)
    )


def limit_task_size(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Cap task size so that larger inputs produce more tasks. This is a no-op for small inputs.

    Series data expands about 20x in a sort, so a task of Spark's default size needs gigabytes of
    memory. Spark reads these session settings at execution time, so they stay set after the call.
    Task size is only ever reduced; set `TASK_BYTES_KEY` beforehand to allow larger tasks.
    """
    task_bytes = get_task_bytes(spark)
    if input_bytes is not None and input_bytes <= task_bytes:
        return
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        # Keep Spark's default ratio, so that small files are still packed into one task.
        "spark.sql.files.openCostInBytes": task_bytes // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        # Up to this threshold, a single join task sorts all rows of a skewed key.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * task_bytes,
    }
    for key, max_bytes in size_limits.items():
        if _get_conf_bytes(spark, key) > max_bytes:
            spark.conf.set(key, str(max_bytes))
    # AQE coalesces small shuffle partitions, but can't split the partitions of a window.
    required_partitions = 2 * (input_bytes or 0) // task_bytes
    configured_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if required_partitions > int(configured_partitions):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, str(required_partitions))


@contextmanager
def shuffle_partitions(spark: SparkSession, at_least: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count. Streams started in this context keep it."""
    key = "spark.sql.shuffle.partitions"
    configured_partitions = spark.conf.get(key)
    if at_least <= int(configured_partitions):
        yield
        return
    spark.conf.set(key, str(at_least))
    try:
        yield
    finally:
        spark.conf.set(key, configured_partitions)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in threads so their Spark jobs overlap, and return their results.

    Waits for all steps to finish, even if one fails. No two steps may write to the same table.
    """
    # Wrap each step separately so every thread gets its own copy of the caller's local properties.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
