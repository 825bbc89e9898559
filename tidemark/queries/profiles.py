"""Profile the stored series and the quote feed to set check thresholds and detect anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, year

from tidemark.operators import profiling
from tidemark.sources.warehouse import read_table


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 series with the most non-null values."""
    history_df = read_table(spark, data_dir, "series_history")
    ranked_df = profiling.get_column_values(
        spark, history_df, "series_id", where="obs_value is not null", max_records=100
    )
    return ranked_df.selectExpr(
        "series_id", "measure as n_rows", "int(value_rank) as value_rank"
    )


COLUMN_VALUES_SQL = """
select series_id, count(*) as n_rows,
    row_number() over (order by count(*) desc, series_id)::int as value_rank
from series_history where obs_value is not null group by series_id qualify value_rank <= 100"""


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p01, p50 and p99 per series name and year, with at most 0.1% rank error."""
    history_df = read_table(spark, data_dir, "series_history")
    return profiling.approx_quantiles(
        history_df.withColumn("obs_year", year("obs_date")),
        ["series_name", "obs_year"],
        "obs_value",
        {"p01": 0.01, "p50": 0.5, "p99": 0.99},
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct markets, market-days and values per series name.

    Useful for detecting duplicate loads and stuck feeds.
    """
    return profiling.approx_distinct(
        read_table(spark, data_dir, "series_history"),
        ["series_name"],
        {
            "approx_markets": ["market_id"],
            "approx_market_days": ["market_id", "obs_date"],
            "approx_values": ["obs_value"],
        },
        exact_counts={"n_rows": lit(True), "n_nulls": isnull("obs_value")},
    )


def approx_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that make up at least 1% of the quote feed, with estimated row counts."""
    quotes_df = read_table(spark, data_dir, "intraday_quotes")
    return profiling.frequent_values(quotes_df, "series_id", share=0.01, error=0.001)
