"""Aggregate checks on a table or each of its `groups`. All use map-side partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tidemark.functions.dates import add_periods, datetime_literal, utc_now


def _count_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.groupBy(*columns).agg(count("*").alias("n_rows"))


def unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns`, with `n_rows`. Nulls are treated as equal."""
    return _count_by(rows, columns).filter(col("n_rows") > 1)


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with `n_rows`."""
    return unique_combination(rows.filter(col(column).isNotNull()), [column])


def accepted_values(rows: DataFrame, column: str, accepted: Sequence[Any]) -> DataFrame:
    """Return the values that are not in `accepted`, with `n_rows`."""
    return _count_by(rows.filter(~col(column).isin(*accepted)), [column])


def not_accepted_values(
    rows: DataFrame, column: str, forbidden: Sequence[Any]
) -> DataFrame:
    """Return the distinct `forbidden` values found in `column`."""
    return rows.filter(col(column).isin(*forbidden)).select(column).distinct()


def at_least_one(rows: DataFrame, column: str, groups: Sequence[str] = ()) -> DataFrame:
    """Return the groups with no non-null value, with `n_rows`. An empty ungrouped table fails."""
    counts = rows.groupBy(*groups).agg(
        count("*").alias("n_rows"), count(column).alias("_n")
    )
    return counts.filter(col("_n") == 0).drop("_n")


def not_constant(rows: DataFrame, column: str, groups: Sequence[str] = ()) -> DataFrame:
    """Return the groups with exactly one distinct non-null value, reported as `constant_value`."""
    min_max = rows.groupBy(*groups).agg(
        F.min(column).alias("constant_value"), F.max(column).alias("_greatest")
    )
    return min_max.filter(col("constant_value") == col("_greatest")).drop("_greatest")


def not_null_proportion(
    rows: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1.0,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the groups whose proportion of non-null values is outside the inclusive bounds."""
    proportions = rows.groupBy(*groups).agg(
        count("*").alias("n_rows"),
        try_divide(count(column), count("*")).alias("not_null_proportion"),
    )
    return proportions.filter(~col("not_null_proportion").between(at_least, at_most))


def recency(
    rows: DataFrame,
    column: str,
    unit: str,
    max_age: int,
    as_of: date | None = None,
    ignore_time: bool = False,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose `most_recent` is before `threshold`: `as_of` (or now) minus `max_age`."""
    most_recent = F.max(column)
    threshold = add_periods(datetime_literal(as_of or utc_now()), unit, -max_age)
    if ignore_time:
        most_recent = most_recent.cast("date")
        threshold = threshold.cast("date")
    return (
        rows.groupBy(*groups)
        .agg(most_recent.alias("most_recent"), threshold.alias("threshold"))
        .filter(col("most_recent") < col("threshold"))
    )
