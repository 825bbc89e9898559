"""Tests that estimates stay within their error bounds on sample tables and beyond sketch capacity."""

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when
from tidemark.operators import profiling


def test_approx_quantiles_are_accurate_beyond_sketch_capacity(spark):
    df = spark.range(2_000_003).selectExpr("id * 7919 % 2000003 as value")
    count, p01, p70 = profiling.approx_quantiles(
        df, [], "value", {"a": 0.01, "b": 0.7}
    ).first()
    assert [p01, p70] == pytest.approx([0.01 * count, 0.7 * count], abs=0.001 * count)


def _assert_frequent_items(frequent_items, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert {row[0] for row in frequent_items} >= {
        value for value in exact_counts if exact_counts[value] >= 0.01 * total
    }
    for value, estimate, total_rows in frequent_items:
        assert total_rows == total and exact_counts[value] >= 0.009 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    frequent_value = (
        when(bucket < 3333, -1).when(bucket < 3433, -2).when(bucket < 3522, -3)
    )
    df = spark.range(500_000).select(coalesce(frequent_value, "id").alias("value"))
    frequent_items = profiling.frequent_values(
        df, "value", share=0.01, error=0.001
    ).collect()
    assert {row.value for row in frequent_items} == {-1, -2}
    _assert_frequent_items(
        frequent_items, dict(df.groupBy("value").count().toPandas().values)
    )
    assert profiling.frequent_values(df.limit(0), "value", 0.01, 0.001).isEmpty()
