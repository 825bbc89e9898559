"""Arithmetic expressions that handle nulls, division by zero and rounding."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, isnan, lit, nanvl, try_divide, when

from tidemark.functions.columns import ColumnOrName, as_column

_FLOAT32_MAX = 3.4e38


def zero_if_null(column: ColumnOrName) -> Column:
    return coalesce(column, lit(0))


def null_if_nan(column: ColumnOrName) -> Column:
    """Convert NaN to null, since Spark sorts NaN above every number and includes it in counts."""
    return when(~isnan(column), as_column(column))


def safe_add(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Sum the columns, treating nulls as 0."""
    return reduce(operator.add, map(zero_if_null, (first, *others)))


def safe_subtract(first: ColumnOrName, *others: ColumnOrName) -> Column:
    """Subtract the other columns from the first, treating nulls as 0."""
    return reduce(operator.sub, map(zero_if_null, (first, *others)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def positive_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(as_column(denominator) > 0, safe_divide(numerator, denominator))


def width_bucket(
    column: ColumnOrName, low: float, high: float, num_buckets: int
) -> Column:
    """Return the 1-based index of a value's equal-width bucket; lower bounds are inclusive.

    Values below `low` map to 0, and values at or above `high` map to `num_buckets + 1`.
    """
    if num_buckets < 1 or not low < high:
        raise ValueError("width_bucket needs low < high and at least one bucket")
    return F.width_bucket(column, lit(low), lit(high), num_buckets).cast("int")


def round_half_away(column: ColumnOrName, places: int) -> Column:
    """Round half away from zero in double precision. Values too large to scale are unchanged."""
    value = as_column(column)
    scaled = F.abs(value) * 10.0**places + 0.5
    magnitude = nanvl((scaled - scaled % 1) / 10.0**places, F.abs(value))
    return when(value < 0, 0.0 - magnitude).otherwise(magnitude)


def round_as_decimal(column: ColumnOrName, places: int) -> Column:
    """Round via a decimal with at least six places, to remove floating-point error first."""
    decimal = as_column(column).try_cast(f"decimal(37, {max(places, 6)})")
    return coalesce(F.round(decimal, places).cast("double"), column)


def precise_mean(column: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Compute a group or window mean to full double precision, exact for identical values.

    A plain average accumulates rounding error, which is amplified when it is subtracted from
    nearly equal values and divided by their tiny standard deviation. Averaging the high-order
    and low-order bits separately avoids this error.
    """
    value = as_column(column).cast("double")
    high_bits = when(F.abs(value) < _FLOAT32_MAX, value.cast("float")).otherwise(value)
    partial_means = [avg(high_bits), avg(value - high_bits)]
    return operator.add(
        *(mean if window is None else mean.over(window) for mean in partial_means)
    )
