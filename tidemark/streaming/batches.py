"""File stream sources and helpers that apply each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import TABLES
from tidemark.session import limit_task_size, shuffle_partitions
from tidemark.sources import scratch
from tidemark.sources.landing import get_format_options, load_lines

# Dates at most this many days apart are merged into one range, to span weekends and holidays.
_MAX_MERGED_GAP_DAYS = 7


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as "5 minutes".

    Without an interval, the stream processes all available data and stops, which suits a daily
    cron job.
    """

    checkpoint: str
    interval: str | None = None


def read_file_stream(
    spark: SparkSession, directory: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream files recursively from a directory, using the table's declared schema.

    Each micro-batch takes all available files, so files that land together are processed together.
    """
    limit_task_size(spark)
    reader = spark.readStream.option("recursiveFileLookup", True)
    if table_name == "landed_observations":
        return load_lines(reader, directory, file_format)
    typed_reader = reader.schema(TABLES[table_name].columns).options(
        **get_format_options(file_format)
    )
    return typed_reader.load(directory, file_format)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    schedule: StreamConfig,
    state_partitions: int = 1,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch(batch_df, label)` for each micro-batch.

    Spark replays an interrupted batch on restart. The label is stable across replays and unique
    across streams, so `process_batch` can use it as an idempotency key to skip committed writes.

    Stateful queries use at least `state_partitions` partitions. Spark fixes that count when the
    query first starts.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch.short_lived(batch_df.sparkSession):
            process_batch(batch_df, f"stream-{query_id}-{batch_id}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    with shuffle_partitions(stream_df.sparkSession, at_least=state_partitions):
        return (
            stream_df.writeStream.foreachBatch(handle_batch)
            .option("checkpointLocation", schedule.checkpoint)
            .trigger(**trigger)
            .start()
        )


def build_date_range_filter(df: DataFrame) -> Column:
    """Build a filter of date ranges covering the dates in `df`, for Parquet predicate pushdown.

    Only distinct dates are collected to the driver, so there is at most one row per calendar day.
    """
    ranges: list[list[int]] = []
    for (day,) in sorted(df.select(unix_date("obs_date")).distinct().collect()):
        if ranges and day - ranges[-1][1] <= _MAX_MERGED_GAP_DAYS:
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    range_template = (
        "obs_date between date_from_unix_date({}) and date_from_unix_date({})"
    )
    return expr(
        " or ".join(range_template.format(*bounds) for bounds in ranges) or "false"
    )
