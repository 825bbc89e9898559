"""Data quality checks that compare each row with the adjacent row in sort order.

Duplicates are first collapsed into one row with a count, so that they cannot skew a window
partition. Violating rows are expanded again afterwards.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from tidemark.functions.dates import add_periods
from tidemark.operators.ordered import apply_bounded_window
from tidemark.operators.spines import repeat_rows

# Required comparison between a range's end and the next range's start, for each `gaps` setting.
_GAP_OPERATORS = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def _expand_violating_rows(
    deduplicated: DataFrame,
    value_column: str,
    adjacent_column: str,
    is_violation: Column,
) -> DataFrame:
    """Expand violations: of k duplicates, one uses `adjacent_column` and k - 1 their own value."""
    pairings = array(
        struct(col(adjacent_column).alias("_seen"), lit(1).cast("bigint").alias("_n")),
        struct(col(value_column).alias("_seen"), (col("_copies") - 1).alias("_n")),
    )
    paired = deduplicated.select("*", inline(pairings)).withColumn(
        adjacent_column, col("_seen")
    )
    violations = paired.filter(is_violation).drop("_copies", "_seen")
    return repeat_rows(violations, violations.columns, col("_n"), "_copy").drop(
        "_n", "_copy"
    )


def sequential_values(
    df: DataFrame,
    column: str,
    step: float = 1,
    unit: str | None = None,
    groups: Sequence[str] = (),
    previous_column: str = "previous_value",
) -> DataFrame:
    """Return rows whose value is not the previous value plus `step` (in `unit`, if given)."""

    def add_previous_value(
        input_df: DataFrame, partition_by: list[str], order_by: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return input_df.withColumn(previous_column, lag(column).over(window))

    non_null_rows = df.filter(col(column).isNotNull())
    deduplicated = non_null_rows.groupBy(*groups, column).agg(
        count("*").alias("_copies")
    )
    with_previous = apply_bounded_window(
        deduplicated, groups, [column], add_previous_value, behind=1
    )
    expected = (
        add_periods(previous_column, unit, step)
        if unit
        else col(previous_column) + step
    )
    return _expand_violating_rows(
        with_previous, column, previous_column, col(column) != expected
    )


def exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    groups: Sequence[str] = (),
    gaps: str = "allowed",
    allow_zero_length: bool = False,
    next_column: str = "next_lower",
) -> DataFrame:
    """Return ranges with null or inverted bounds, or that violate `gaps` against the next range.

    Ranges are sorted by their bounds, nulls last, and only adjacent ranges are compared.
    """
    if gaps not in _GAP_OPERATORS:
        raise ValueError(f"gaps must be one of {list(_GAP_OPERATORS)}, not {gaps!r}")

    def add_next_lower(
        input_df: DataFrame, partition_by: list[str], order_by: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return input_df.withColumn(next_column, lead(lower).over(window))

    deduplicated = df.groupBy(*groups, lower, upper).agg(count("*").alias("_copies"))
    with_next = apply_bounded_window(
        deduplicated, groups, [lower, upper], add_next_lower, ahead=1
    )
    start, end = col(lower), col(upper)
    has_valid_bounds = coalesce(
        start <= end if allow_zero_length else start < end, lit(False)
    )
    satisfies_gap_rule = coalesce(
        _GAP_OPERATORS[gaps](end, col(next_column)), lit(True)
    )
    return _expand_violating_rows(
        with_next, lower, next_column, ~(has_valid_bounds & satisfies_gap_rule)
    )
