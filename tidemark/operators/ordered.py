"""Row numbering and window computations for sequences that may be too large for one task.

A window sends all rows of a key to a single task. That is safe at daily grain, where the number of
dates bounds the partition size. Other sequences are numbered with a distributed sort and split
into fixed-size blocks, regardless of key skew, gaps or bursts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    shiftright,
)
from pyspark.sql.types import DateType

from tidemark.functions.columns import ColumnOrName
from tidemark.sources.scratch import materialize

POSITION_COL = "_position"
BLOCK_COL = "_block"
BLOCK_ROWS = 16_384

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int


def number_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> NumberedRows:
    """Add `POSITION_COL`, a consecutive zero-based row number in global sort order.

    The sorted rows are materialized because re-running the sort would sample different partition
    boundaries. Only one count per partition is collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        POSITION_COL, monotonically_increasing_id()
    )
    materialized_df = materialize(sorted_df, "numbered")
    partition_id = shiftright(POSITION_COL, _ROW_BITS).cast("int")
    sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    position = offset + col(POSITION_COL) % 2**_ROW_BITS
    return NumberedRows(materialized_df.withColumn(POSITION_COL, position), offsets[-1])


def block_index(block_rows: int, offset: int = 0) -> Column:
    """Return the block index of the row `offset` positions after the current row."""
    return expr(f"({POSITION_COL} + {offset}) div {block_rows}")


def has_daily_grain(df: DataFrame, order_cols: Sequence[str]) -> bool:
    """Return whether `order_cols` is a single date column, which bounds a sequence unique on it."""
    return len(order_cols) == 1 and isinstance(
        df.schema[order_cols[0]].dataType, DateType
    )


def apply_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    window_fn: Callable[[DataFrame, list[str], Column], DataFrame],
    *,
    behind: int = 0,
    ahead: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply per-key window logic that reads at most `behind` preceding and `ahead` following rows.

    Rows must be unique on `keys` and `order_cols`; nulls sort last.
    `window_fn(df, partition_cols, ordering)` adds its columns using windows with that partitioning
    and ordering. Boundary rows are replicated into neighbouring blocks, so the result is the same
    as with a single window per key.
    """
    ordering = [asc_nulls_last(name) for name in order_cols]
    if has_daily_grain(df, order_cols):
        return window_fn(df, list(keys), ordering[0])
    target_blocks = sequence(
        block_index(block_rows, -ahead), block_index(block_rows, behind)
    )
    blocks_df = number_rows(df, [*keys, *ordering]).rows.withColumn(
        BLOCK_COL, explode(target_blocks)
    )
    result_df = window_fn(blocks_df, [*keys, BLOCK_COL], col(POSITION_COL))
    return result_df.filter(col(BLOCK_COL) == block_index(block_rows)).drop(
        BLOCK_COL, POSITION_COL
    )
