"""Row-level data quality checks.

Each check returns a condition that is true for failing rows. `df.where(condition)` selects them,
with the filter pushed down to the scan, and any number of conditions can be counted in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tidemark.functions.columns import ColumnOrSql, as_condition


def is_null(column: str) -> Column:
    return col(column).isNull()


def is_negative(column: str) -> Column:
    return col(column) < 0


def violates_rule(rule: ColumnOrSql) -> Column:
    """Flag rows where a custom rule, which may reference multiple columns, is false."""
    return ~as_condition(rule)


def is_empty(column: str, trim: bool = True) -> Column:
    """Flag empty strings, trimming spaces by default. Tabs and line breaks are not trimmed."""
    return (F.trim(column) if trim else col(column)) == ""


def is_out_of_range(
    column: str, low: Any = None, high: Any = None, inclusive: bool = True
) -> Column:
    """Flag values outside the bounds. Each bound is optional and may be another column."""
    value, out_of_range = col(column), lit(False)
    if low is not None:
        out_of_range |= (value < low) if inclusive else (value <= low)
    if high is not None:
        out_of_range |= (value > high) if inclusive else (value >= high)
    return out_of_range


def find_invalid_values(
    df: DataFrame, id_columns: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Check several columns in one scan, returning `column_name` and `bad_value` per violation."""
    violations, any_invalid = [], lit(False)
    for name, is_invalid in conditions.items():
        violation = struct(lit(name).alias("column_name"), col(name).alias("bad_value"))
        violations.append(when(is_invalid, violation))
        any_invalid |= is_invalid
    return df.filter(any_invalid).select(
        *id_columns, inline(array_compact(array(*violations)))
    )
