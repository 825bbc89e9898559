"""Intraday quotes. The data can be heavily skewed by series, and series length is unbounded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, desc, desc_nulls_last

from tidemark.functions.arithmetic import null_if_nan
from tidemark.operators import rolling
from tidemark.operators.ranking import deduplicate

_QUOTE_WINDOWS = {
    "mom_21": rolling.momentum("quote_value", 21),
    "vol_21": rolling.volatility("quote_value", 21),
    "avg_63": rolling.mean("quote_value", 63),
    "zscore_252": rolling.zscore("quote_value", 252),
}


def get_latest_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the last received version of each quote, breaking ties by highest value, nulls last."""
    return deduplicate(
        raw_quotes.withColumn("quote_value", null_if_nan("quote_value")),
        ["quoted_at", "series_id"],
        [desc("received_at"), desc_nulls_last("quote_value")],
    )


def get_non_null_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Deduplicate with `get_latest_quotes`, then drop quotes with a null value."""
    return (
        get_latest_quotes(raw_quotes)
        .filter(col("quote_value").isNotNull())
        .drop("received_at")
    )


def quote_day() -> Column:
    """Return the UTC date of a quote's event time, regardless of when it arrived."""
    return col("quoted_at").cast("date").alias("obs_date")


def daily_means(raw_quotes: DataFrame) -> DataFrame:
    """Average the deduplicated quotes into one observation per series and date."""
    return (
        get_latest_quotes(raw_quotes)
        .groupBy("series_id", quote_day())
        .agg(
            avg("quote_value").alias("obs_value"),
            count("*").alias("n_quotes"),
            count("quote_value").alias("n_values"),
        )
    )


def compute_rolling_features(raw_quotes: DataFrame) -> DataFrame:
    """Compute rolling momentum, volatility, mean and z-score per series, across day boundaries."""
    return rolling.add_rolling_features(
        get_non_null_quotes(raw_quotes), ["series_id"], "quoted_at", _QUOTE_WINDOWS
    )
