"""Column profiling: exact top values, and cheap approximate statistics from mergeable sketches.

Each input partition produces one fixed-size sketch per group, regardless of group size. A million
partitions would still produce too many for one task, so sketches are merged in two stages.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tidemark.functions.columns import ColumnOrSql, as_condition
from tidemark.operators import ordered

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# Maximum number of sketches per group passed to the final merge.
_MERGE_FAN_IN = 512


def get_column_values(
    spark: SparkSession,
    table: DataFrame | str,
    column: str,
    where: ColumnOrSql | None = None,
    max_records: int | None = None,
    default: Sequence[Any] | None = None,
    measure: Column | None = None,
    descending: bool = True,
) -> DataFrame:
    """Return a column's distinct values with their `measure` (default: row count) and `value_rank`.

    Ties are broken by ascending value. If the named table doesn't exist or no rows match `where`,
    the `default` values are returned instead, in the given order and with a null measure.
    """
    table_missing = isinstance(table, str) and not spark.catalog.tableExists(table)
    if default is None or not table_missing:
        df = (spark.table(table) if isinstance(table, str) else table).filter(
            as_condition(where)
        )
    if default is not None and (table_missing or df.isEmpty()):
        ranked_df = spark.range(1).select(
            posexplode(lit(list(default))).alias(ordered.POSITION_COL, column),
            lit(None).cast("bigint").alias("measure"),
        )
    else:
        aggregated_df = df.groupBy(column).agg(
            (count("*") if measure is None else measure).alias("measure")
        )
        order_by = [
            desc("measure") if descending else asc("measure"),
            asc_nulls_last(column),
        ]
        ranked_df = _rank_top_n(aggregated_df, order_by, max_records)
    return ranked_df.select(
        column, "measure", (col(ordered.POSITION_COL) + 1).alias("value_rank")
    )


def _rank_top_n(df: DataFrame, order_by: list[Column], n: int | None) -> DataFrame:
    """Number the top `n` rows in one task, or all rows with a distributed sort if `n` is None."""
    if n is None:
        return ordered.number_rows(df, order_by).rows
    top_df = df.orderBy(order_by).limit(n).coalesce(1).sortWithinPartitions(order_by)
    return top_df.withColumn(ordered.POSITION_COL, monotonically_increasing_id())


def _group_for_partial_merge(df: DataFrame, groups: Sequence[str]) -> GroupedData:
    return df.groupBy(*groups, (spark_partition_id() % _MERGE_FAN_IN).alias("_share"))


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return the values found in at least `share` of the rows, with `approx_rows` and `total_rows`.

    Counts are accurate to within `error` times the total row count. Values with a frequency below
    `share - error` are never returned.
    """
    if not 0 < error < share <= 1:
        raise ValueError("frequent_values needs 0 < error < share <= 1")
    # The sketch's error is at most 3.5 / max_tracked of all rows; this keeps it below error / 2.
    max_tracked = math.ceil(8 / error)
    k = math.ceil(1 / (share - error))
    sketch = call_function("approx_top_k_accumulate", col(column), lit(max_tracked))
    partial_aggs = [sketch.alias("_sketch"), count("*").alias("_n")]
    sketches_df = _group_for_partial_merge(df, []).agg(*partial_aggs).drop("_share")
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {k})"
    )
    # At most `_MERGE_FAN_IN` sketches remain. Spark's combine fails on an empty partition, so
    # move them all to a single partition and add an empty sketch.
    return (
        sketches_df.union(df.limit(0).agg(*partial_aggs))
        .repartition(1)
        .agg(expr(top_k_sql).alias("_leaders"), F.sum("_n").alias("total_rows"))
        .select(inline("_leaders").alias(column, "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= (share - error / 2) * col("total_rows"))
    )


def approx_distinct(
    df: DataFrame,
    groups: Sequence[str],
    column_sets: Mapping[str, Sequence[str]],
    exact_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Estimate the distinct count of each column set per group, skipping tuples containing a null.

    `exact_counts` maps output names to conditions whose matching rows are counted in the same pass.
    """
    partial_aggs, final_aggs = [], []
    for name, condition in (exact_counts or {}).items():
        partial_aggs.append(count_if(condition).alias(name))
        final_aggs.append(F.sum(name).alias(name))
    for name, columns in column_sets.items():
        all_not_null = reduce(operator.and_, map(isnotnull, columns))
        row_hash = when(all_not_null, xxhash64(*columns))
        partial_aggs.append(hll_sketch_agg(row_hash, _DISTINCT_SKETCH_BITS).alias(name))
        final_aggs.append(hll_sketch_estimate(hll_union_agg(name)).alias(name))
    return (
        _group_for_partial_merge(df, groups)
        .agg(*partial_aggs)
        .groupBy(*groups)
        .agg(*final_aggs)
    )


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the non-null count `n_values` and approximate quantiles of `column` for each group.

    Each quantile is an observed value. Groups with only nulls are omitted.
    """
    # A KLL sketch of this size stays within a third of `rank_error` with 99% confidence.
    sketch_size = math.ceil(9 / rank_error)
    sketch = kll_sketch_agg_double(col(column).cast("double"), sketch_size)
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("_sketch", sketch_size), lit(list(quantiles.values()))
    )
    return (
        _group_for_partial_merge(df.filter(isnotnull(column)), groups)
        .agg(sketch.alias("_sketch"), count("*").alias("_n"))
        .groupBy(*groups)
        .agg(
            F.sum("_n").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
