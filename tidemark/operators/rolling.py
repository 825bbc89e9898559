"""Rolling statistics and forward fill over sequences of any length.

Window lengths are in rows, not days. A window of n covers the current row and up to n - 1 preceding
rows. Nulls count toward the window length but are excluded from the statistics. All standard
deviations are sample standard deviations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    last,
    max_by,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tidemark.functions.arithmetic import precise_mean, zero_if_null
from tidemark.operators import ordered
from tidemark.operators.ordered import BLOCK_COL, POSITION_COL

# Spark re-aggregates a sliding frame for every row, so tiling is cheaper above this length.
_MAX_SLIDING_FRAME_ROWS = 32


class RollingFeature(NamedTuple):
    """Specification of a rolling statistic on one column. Use the factory functions below."""

    statistic: str
    column: str | None
    length: int


def momentum(column: str, length: int) -> RollingFeature:
    """Define the difference between the current value and the value `length` rows earlier."""
    return RollingFeature("momentum", column, length)


def mean(column: str, length: int) -> RollingFeature:
    """Define a rolling mean."""
    return RollingFeature("mean", column, length)


def volatility(column: str, length: int) -> RollingFeature:
    """Define a rolling standard deviation of first differences."""
    return RollingFeature("volatility", column, length)


def zscore(column: str, length: int) -> RollingFeature:
    """Define a rolling z-score, which is null if all values in the window are equal."""
    return RollingFeature("zscore", column, length)


def warmed_up(length: int) -> RollingFeature:
    """Define a flag that is true when at least `length` rows precede the current row."""
    return RollingFeature("warmed_up", None, length)


def add_rolling_features(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    features: Mapping[str, RollingFeature],
    block_rows: int = ordered.BLOCK_ROWS,
) -> DataFrame:
    """Add one column per feature. Rows must be unique on `keys` and `order_col`."""
    if any(feature.length < 1 for feature in features.values()):
        raise ValueError("A rolling feature needs a length of at least one row")
    return ordered.apply_bounded_window(
        df,
        keys,
        [order_col],
        lambda input_df, partition_cols, ordering: _add_features(
            input_df, partition_cols, ordering, features
        ),
        behind=max(feature.length for feature in features.values()),
        block_rows=block_rows,
    )


def _add_features(
    df: DataFrame,
    partition_cols: list[str],
    ordering: Column,
    features: Mapping[str, RollingFeature],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(ordering)

    def diff(column: str, length: int) -> Column:
        return col(column) - lag(column, length).over(window)

    offset_cols = {"_row": row_number().over(window)}
    by_length: dict[int, dict[str, RollingFeature]] = {}
    for name, feature in features.items():
        if feature.statistic == "warmed_up":
            offset_cols[name] = offset_cols["_row"] > feature.length
        elif feature.statistic == "momentum":
            offset_cols[name] = diff(feature.column, feature.length)
        else:
            if feature.statistic == "volatility":
                offset_cols[f"_change_{feature.column}"] = diff(feature.column, 1)
                feature = feature._replace(column=f"_change_{feature.column}")
            by_length.setdefault(feature.length, {})[name] = feature

    result_df = df.withColumns(offset_cols)
    for lengths in _group_by_shared_sort(by_length):
        columns = {
            n: list(dict.fromkeys(f.column for f in by_length[n].values()))
            for n in lengths
        }
        if lengths[0] > _MAX_SLIDING_FRAME_ROWS:
            result_df = _add_tile_summaries(result_df, partition_cols, columns)
        result_df = result_df.withColumns(
            {
                name: _select_statistic(
                    feature, *_rolling_mean_and_stddev(feature.column, length, window)
                )
                for length in lengths
                for name, feature in by_length[length].items()
            }
        )
    return result_df.select(*df.columns, *features)


def _group_by_shared_sort(lengths: Iterable[int]) -> list[list[int]]:
    """Group window lengths whose tiles nest, longest first. Sliding frames each get their own group."""
    groups: list[list[int]] = []
    for length in sorted(lengths):
        for group in groups:
            if group[0] > _MAX_SLIDING_FRAME_ROWS and length % group[0] == 0:
                group.insert(0, length)
                break
        else:
            groups.append([length])
    return groups


def _rolling_mean_and_stddev(
    column: str, length: int, window: WindowSpec
) -> tuple[Column, Column]:
    """Return the rolling mean and standard deviation. Long windows require `_add_tile_summaries`."""
    if length > _MAX_SLIDING_FRAME_ROWS:
        return _merged(f"_head_{length}_{column}", f"_tail_{length}_{column}")
    frame = window.rowsBetween(1 - length, 0)
    return precise_mean(column, frame), stddev_samp(column).over(frame)


def _select_statistic(
    feature: RollingFeature, average: Column, stddev: Column
) -> Column:
    if feature.statistic == "zscore":
        return try_divide(col(feature.column) - average, stddev)
    return average if feature.statistic == "mean" else stddev


def _add_tile_summaries(
    df: DataFrame, partition_cols: list[str], columns: Mapping[int, list[str]]
) -> DataFrame:
    """Add partial aggregates for long windows: `_head_<length>_<column>`, `_tail_<length>_<column>`.

    The sequence is split into tiles of the window length. Each window is then a prefix (head) of
    the current tile plus a suffix (tail) of the previous tile. Both are running aggregates, so the
    cost per row is independent of the window length. Nothing is subtracted from a running total,
    so outliers leave no rounding error once outside the window, and constant values have a standard
    deviation of exactly zero.

    `columns` maps each window length to its columns, and each length must divide the previous one.
    The tiles then nest, so all lengths share one descending and one ascending sort.
    """
    tile_cols, reverse_cols = (
        [f"_{name}_{length}" for length in columns] for name in ("tile", "back")
    )
    cross_tile_window = Window.partitionBy(*partition_cols).orderBy(*tile_cols, "_row")
    tile_indices = {}
    suffix_summaries = {}
    window_summaries = {}
    for depth, (length, column_names) in enumerate(columns.items(), 1):
        tile_index = expr(f"(_row - 1) div {length}")
        tile_indices |= {f"_tile_{length}": tile_index, f"_back_{length}": -tile_index}
        suffix_frame = (
            Window.partitionBy(*partition_cols, *reverse_cols[:depth])
            .orderBy(*reverse_cols[depth:], desc("_row"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_frame = (
            Window.partitionBy(*partition_cols, *tile_cols[:depth])
            .orderBy(*tile_cols[depth:], "_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        for column in column_names:
            base_name = f"{length}_{column}"
            suffix_summaries[f"_later_{base_name}"] = _summarize_frame(
                column, suffix_frame
            )
            window_summaries[f"_tail_{base_name}"] = lag(
                f"_later_{base_name}", length
            ).over(cross_tile_window)
            window_summaries[f"_head_{base_name}"] = _summarize_frame(
                column, prefix_frame
            )
    return (
        df.withColumns(tile_indices)
        .withColumns(suffix_summaries)
        .withColumns(window_summaries)
    )


def _summarize_frame(column: str, frame: WindowSpec) -> Column:
    """Return a struct of a frame's count, mean and population variance; all 0 if it has no values."""
    return struct(
        count(column).over(frame).cast("double").alias("n"),
        zero_if_null(precise_mean(column, frame)).alias("mean"),
        zero_if_null(var_pop(column).over(frame)).alias("variance"),
    )


def _merged(head: str, tail: str) -> tuple[Column, Column]:
    """Merge two summaries into a mean and standard deviation (Chan, Golub and LeVeque, 1983)."""
    tail_n, tail_mean, tail_variance = (
        f"ifnull({tail}.{f}, 0)" for f in ("n", "mean", "variance")
    )
    n = f"({head}.n + {tail_n})"
    delta = f"({tail_mean} - {head}.mean)"
    mean_shift = f"({delta} * try_divide({tail_n}, {n}))"
    sum_squares = f"{head}.n * ({head}.variance + {delta} * {mean_shift}) + {tail_n} * {tail_variance}"
    return expr(f"{head}.mean + {mean_shift}"), expr(
        f"sqrt(try_divide({sum_squares}, {n} - 1))"
    )


def _last_non_null(partition_cols: Sequence[str], order_col: str) -> Column:
    frame = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last("_known", ignorenulls=True).over(frame)


def _forward_fill_blocks(df: DataFrame, row_count: int, block_rows: int) -> DataFrame:
    """Forward-fill `_known` over a numbered table, recursing to carry values between blocks."""
    blocks_df = df.withColumn(BLOCK_COL, ordered.block_index(block_rows))
    filled = _last_non_null([BLOCK_COL], POSITION_COL)
    if row_count > block_rows:
        last_known = max_by(
            "_known", when(col("_known").isNotNull(), col(POSITION_COL))
        )
        block_ends_df = (
            blocks_df.groupBy(BLOCK_COL).agg(last_known).toDF(POSITION_COL, "_known")
        )
        filled_ends_df = _forward_fill_blocks(
            block_ends_df, math.ceil(row_count / block_rows), block_rows
        )
        carry_df = filled_ends_df.select(col(POSITION_COL) + 1, "_known").toDF(
            BLOCK_COL, "_inherited"
        )
        blocks_df = blocks_df.join(carry_df, BLOCK_COL, "left")
        filled = coalesce(filled, "_inherited")
    return blocks_df.withColumn("_known", filled)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    column: str,
    filled_col: str = "filled_value",
    source_col: str = "filled_from",
    block_rows: int = ordered.BLOCK_ROWS,
) -> DataFrame:
    """Forward-fill `column` per key into `filled_col`, with no limit on the gap length.

    `source_col` records the `order_col` value of the row that supplied each value.
    """
    known = col("_known")
    marked_df = df.withColumn(
        "_known", when(isnotnull(column), struct(*keys, order_col, column))
    )
    if ordered.has_daily_grain(df, [order_col]):
        filled_df = marked_df.withColumn("_known", _last_non_null(keys, order_col))
    else:
        filled_df = _forward_fill_blocks(
            *ordered.number_rows(marked_df, [*keys, order_col]), block_rows
        )
        for key in keys:
            filled_df = filled_df.withColumn(
                "_known", when(known[key].eqNullSafe(col(key)), known)
            )
    return filled_df.select(
        *df.columns, known[column].alias(filled_col), known[order_col].alias(source_col)
    )
