"""Top-N selection and deduplication per key.

Spark applies a `row_number` limit of up to 1000 both before and after the shuffle, so each input
partition shuffles only its local top rows per key, however skewed the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from tidemark.functions.columns import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per key, ranked from 1. Duplicate rows get distinct ranks."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key, including any null values. Null keys form their own group."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
