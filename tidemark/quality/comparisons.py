"""Data quality checks that compare two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, nullif, when
from pyspark.sql.types import DecimalType, FractionalType

from tidemark.functions.arithmetic import round_as_decimal, zero_if_null
from tidemark.functions.columns import (
    ColumnOrSql,
    as_condition,
    named,
    only,
    exclude_names,
)
from tidemark.operators.joins import lookup_join
from tidemark.sources.scratch import materialize


def relationships_where(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
    child_condition: ColumnOrSql | None = None,
    parent_condition: ColumnOrSql | None = None,
) -> DataFrame:
    """Return child rows whose non-null foreign key has no parent, after filtering both sides.

    Only distinct keys are joined. The few orphaned keys are materialized so that Spark knows their
    size and can usually broadcast them instead of shuffling the child table.
    """
    parent_keys = parent_df.filter(as_condition(parent_condition)).select(
        col(parent_column).alias(column)
    )
    filtered_children = child_df.filter(
        as_condition(child_condition) & col(column).isNotNull()
    )
    orphaned_keys = (
        filtered_children.select(column)
        .distinct()
        .join(parent_keys.distinct(), column, "left_anti")
    )
    return lookup_join(
        filtered_children,
        materialize(orphaned_keys, "orphaned-keys"),
        [column],
        "left_semi",
    )


def _count_both_sides(a: DataFrame, b: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute `count_a` and `count_b` per group in one shuffle; null if a side lacks the group."""
    keys = [named(name) for name in groups]
    combined = a.select(*keys, lit(True).alias("_in_a")).union(
        b.select(*keys, lit(False))
    )
    counts = [count_if(col("_in_a")), count_if(~col("_in_a"))]
    if groups:
        counts = [nullif(count, lit(0)) for count in counts]
    return combined.groupBy(keys).agg(
        counts[0].alias("count_a"), counts[1].alias("count_b")
    )


def _compare_row_counts(
    a: DataFrame, b: DataFrame, groups: Sequence[str], missing_as_zero: bool
) -> DataFrame:
    counts = _count_both_sides(a, b, groups)
    return counts.fillna(0, ["count_a", "count_b"]) if missing_as_zero else counts


def equal_rowcount(
    a: DataFrame,
    b: DataFrame,
    groups: Sequence[str] = (),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return both row counts for each group, with their `diff_count` and a `failed` flag.

    A group missing from one side passes unless `missing_as_zero` is set.
    """
    difference = F.abs(col("count_a") - col("count_b"))
    return _compare_row_counts(a, b, groups, missing_as_zero).withColumns(
        {"diff_count": difference, "failed": zero_if_null(difference) > 0}
    )


def fewer_rows_than(
    a: DataFrame,
    b: DataFrame,
    groups: Sequence[str] = (),
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return both row counts for each group, with a `row_count_delta` of 0 if `a` has fewer rows.

    Otherwise the delta is the number of excess rows, or 1 if the counts are equal. A group missing
    from one side passes unless `missing_as_zero` is set.
    """
    excess = col("count_a") - col("count_b")
    delta = when(excess >= 0, greatest(excess, lit(1))).otherwise(0)
    return _compare_row_counts(a, b, groups, missing_as_zero).withColumn(
        "row_count_delta", delta
    )


def get_failure_count(result: DataFrame, column: str) -> int:
    """Return the failure count of a row-count check: the sum of the differences in `column`."""
    return result.agg(zero_if_null(F.sum(column))).first()[0]


def cardinality_equality(
    a: DataFrame,
    column: str,
    b: DataFrame,
    b_column: str,
    sides: tuple[str, str] = ("a", "b"),
) -> DataFrame:
    """Return the (value, `n_rows`) pairs that appear on only one `side`."""
    counts = _count_both_sides(a, b.select(col(b_column).alias(column)), [column])
    aliased_counts = [col("count_a").alias(sides[0]), col("count_b").alias(sides[1])]
    return (
        counts.filter(~col("count_a").eqNullSafe(col("count_b")))
        .unpivot(column, aliased_counts, "side", "n_rows")
        .filter(col("n_rows").isNotNull())
    )


def _normalize_for_comparison(
    df: DataFrame, columns: Sequence[str], precision: int | None
) -> DataFrame:
    projected = df.select([named(name).alias(name) for name in columns])
    if not precision:
        return projected
    rounded_columns = {}
    for field in projected.schema:
        if isinstance(field.dataType, FractionalType):
            round_fn = (
                F.round if isinstance(field.dataType, DecimalType) else round_as_decimal
            )
            rounded_columns[field.name] = round_fn(named(field.name), precision)
    return projected.withColumns(rounded_columns)


def equality(
    a: DataFrame,
    b: DataFrame,
    compare: Sequence[str] = (),
    exclude: Sequence[str] = (),
    precision: int | None = None,
) -> DataFrame:
    """Return the distinct rows found in only one table; `which_diff` is `a_minus_b` or `b_minus_a`.

    With a non-zero `precision`, fractional columns are first rounded to that many decimal places.
    """
    if compare and exclude:
        raise ValueError(
            "Give either columns to compare or columns to exclude, not both"
        )
    columns = list(compare) or exclude_names(a.columns, exclude)
    b_columns = exclude_names(b.columns, exclude)
    if not compare and not len(columns) == len(b_columns) == len(
        only(b_columns, columns)
    ):
        raise ValueError(
            f"The tables' columns differ, {columns} against {b_columns}; name some"
        )

    counts = _count_both_sides(
        *(_normalize_for_comparison(df, columns, precision) for df in (a, b)), columns
    )
    which_diff = when(isnull("count_b"), "a_minus_b").when(
        isnull("count_a"), "b_minus_a"
    )
    return counts.filter(which_diff.isNotNull()).select(
        which_diff.alias("which_diff"), *map(named, columns)
    )
