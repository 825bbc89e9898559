"""Repartition scans of Parquet files whose row groups are too large for one task.

Spark assigns a whole row group to one task regardless of `session.limit_task_size`, so a downstream
sort or aggregation has to buffer all of it. A shuffle with few partitions avoids this: it streams
each row straight to its partition's file, so the scan task buffers nothing.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tidemark.session import get_task_bytes
from tidemark.sources import files

# Approximate on-disk size of one series row.
_STORED_ROW_BYTES = 8
_CHUNKS_PER_TASK = 256


class RepartitionPlan(NamedTuple):
    """Target partition count (`tasks`, or 0 to skip repartitioning) and chunk size (`run_rows`)."""

    tasks: int = 0
    run_rows: int = 0


def plan_repartition(scan: DataFrame) -> RepartitionPlan:
    """Build a plan for `spread`. It is a no-op unless it would more than halve the largest task.

    Task size is limited both by row count, since series compress well, and by stored bytes, since
    one row may hold a model or a whole series. Rows are counted only if a file exceeds the task
    size limit, and without reading any columns.
    """
    spark = scan.sparkSession
    task_bytes = get_task_bytes(spark)
    scan_bytes = files.get_scan_bytes(scan)
    if (
        scan_bytes <= task_bytes
        or scan.filter(f"_metadata.file_size > {task_bytes}").isEmpty()
    ):
        return RepartitionPlan()
    partition_counts = scan.groupBy(spark_partition_id()).count()
    max_partition_rows, total_rows = partition_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    # With more partitions than this, the shuffle itself would buffer the row group in memory.
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_tasks = min(
        math.ceil(max(total_rows * _STORED_ROW_BYTES, scan_bytes) / task_bytes),
        total_rows,
        bypass_threshold,
    )
    if max_partition_rows * num_tasks <= 2 * total_rows:
        return RepartitionPlan()
    return RepartitionPlan(
        num_tasks, math.ceil(total_rows / num_tasks / _CHUNKS_PER_TASK)
    )


def spread(scan: DataFrame, plan: RepartitionPlan) -> DataFrame:
    """Repartition a scan in chunks of consecutive rows, according to `plan`.

    Rows are partitioned by their position in the file, which avoids key skew and is deterministic
    on retry without the sort that a round-robin `repartition` needs. The file size serves as a
    cheap file identifier.
    """
    if not plan.tasks:
        return scan
    chunk_hash = F.hash(
        "_metadata.file_size", expr(f"_metadata.row_index div {plan.run_rows}")
    )
    return (
        scan.withColumn("_run", chunk_hash).repartition(plan.tasks, "_run").drop("_run")
    )
