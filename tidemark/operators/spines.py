"""Gapless integer series and date spines to join against."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tidemark.functions.dates import (
    add_periods,
    count_period_boundaries,
    datetime_literal,
)
from tidemark.session import get_task_count

CHUNK_ROWS = 250_000


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return the integers from 1 to `upper_bound` inclusive, as `generated_number`."""
    if upper_bound < 1:
        raise ValueError(f"upper_bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def repeat_rows(
    df: DataFrame,
    keys: Sequence[str],
    num_copies: Column,
    index_column: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Repeat each row `num_copies` times, numbering the copies from 0 in `index_column`.

    Copies are generated in chunks that are first repartitioned by `keys` and chunk offset, so one
    row can expand to billions without creating a huge array or a straggler task.
    """
    last_index = col("_times") - 1
    return (
        df.withColumn("_times", num_copies.cast("bigint"))
        .filter(last_index >= 0)
        .withColumn("_first", explode(sequence(lit(0), last_index, lit(chunk_rows))))
        .repartition(get_task_count(df.sparkSession), *keys, "_first")
        .withColumn(
            index_column,
            explode(
                sequence("_first", least(col("_first") + (chunk_rows - 1), last_index))
            ),
        )
        .drop("_times", "_first")
    )


def date_spine_per_key(
    ranges_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    units: Sequence[str],
) -> DataFrame:
    """Build a date spine per key and unit, from `start_col` up to but excluding `end_col`'s period.

    Adds `date_part`, `period_no` (zero-based) and `period_start`, which is always computed as an
    offset from `start_col`.
    """
    period_counts = [
        struct(
            lit(unit).alias("date_part"),
            count_period_boundaries(start_col, end_col, unit).alias("_n"),
        )
        for unit in units
    ]
    per_unit_df = ranges_df.select("*", inline(array(*period_counts)))
    periods_df = repeat_rows(per_unit_df, keys, col("_n"), "period_no")
    period_starts = [
        when(col("date_part") == unit, add_periods(start_col, unit, col("period_no")))
        for unit in units
    ]
    return periods_df.withColumn("period_start", coalesce(*period_starts)).drop("_n")


def date_spine(spark: SparkSession, unit: str, start: date, end: date) -> DataFrame:
    """Return the periods from `start` up to but excluding the period of `end`, as `date_<unit>`."""
    range_df = spark.range(1).withColumns(
        {"start": datetime_literal(start), "end": datetime_literal(end)}
    )
    periods_df = date_spine_per_key(range_df, [], "start", "end", [unit])
    return periods_df.select(col("period_start").alias(f"date_{unit}"))
