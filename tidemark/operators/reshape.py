"""Helpers to select, clean, pivot and unpivot columns without listing each one explicitly."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, when
from pyspark.sql.types import StringType

from tidemark.functions.columns import (
    ColumnOrName,
    as_column,
    named,
    only,
    exclude_names,
)
from tidemark.functions.text import slug


def star_select(
    rows: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns not in `exclude` (case-insensitive), adding `prefix` and `suffix`."""
    selected_cols = exclude_names(rows.columns, exclude)
    return rows.select(
        [named(name).alias(f"{prefix}{name}{suffix}") for name in selected_cols]
    )


def blank_to_null(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty strings with null in the given string columns (default: all). Does not trim."""
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    target_cols = string_cols if columns is None else only(string_cols, columns)
    return rows.withColumns(
        {name: nullif(named(name), lit("")) for name in target_cols}
    )


def unpivot(
    rows: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to long format every column that is not in `keep` (the identifiers) or `remove`.

    Rows with null values are retained. The result is empty if there are no columns to unpivot.
    """
    id_cols = [named(name) for name in only(rows.columns, keep)]
    value_cols = exclude_names(rows.columns, [*keep, *remove])
    if not value_cols:
        placeholder_cols = lit("").alias(field_name), lit(None).cast(cast_to).alias(
            value_name
        )
        return rows.select(*id_cols, *placeholder_cols).limit(0)
    cast_df = rows.withColumns({name: named(name).cast(cast_to) for name in value_cols})
    return cast_df.unpivot(
        id_cols, [named(name) for name in value_cols], field_name, value_name
    )


def build_pivot_columns(
    column: ColumnOrName,
    values: Sequence[Any],
    agg_fn: Callable[[Column], Column] = F.sum,
    compare_fn: Callable[[Column, Any], Column] = operator.eq,
    then_value: Any = 1,
    else_value: Any = 0,
    prefix: str = "",
    suffix: str = "",
    safe_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value, for use in `groupBy(...).agg(...)`.

    Unlike `GroupedData.pivot`, an empty cell aggregates `else_value` instead of being null, the
    columns can be combined with other aggregates, and any comparison is supported. With
    `safe_names`, column names are normalized by `slug` so they never need quoting.
    """
    format_name = slug if safe_names else str
    return [
        agg_fn(
            when(compare_fn(as_column(column), value), then_value).otherwise(else_value)
        ).alias(format_name(f"{prefix}{value}{suffix}"))
        for value in values
    ]


def group_by_leading(rows: DataFrame, count: int) -> GroupedData:
    """Group by the first `count` columns."""
    if not 0 < count <= len(rows.columns):
        raise ValueError(f"count must lie from 1 to {len(rows.columns)}, not {count}")
    return rows.groupBy([named(name) for name in rows.columns[:count]])
