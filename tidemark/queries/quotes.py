"""Queries on the intraday quote feed, which is heavily skewed toward one series."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.regimes import inference
from tidemark.regimes.gaussian import Hmm
from tidemark.regimes.long_sequences import decode_long_sequences
from tidemark.regimes.predictions import REPORTED_REGIMES
from tidemark.series import quotes
from tidemark.sources.warehouse import read_table

# Three-state HMM for standardized quotes: compression, elevated and stress.
QUOTE_MODEL = Hmm(
    start_prob=np.array([0.5, 0.3, 0.2]),
    trans=np.array([[0.98, 0.01, 0.01], [0.01, 0.98, 0.01], [0.01, 0.01, 0.98]]),
    means=np.array([[-0.9], [0.1], [1.3]]),
    covars=np.array([[[0.2]], [[0.3]], [[0.5]]]),
)


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intraday_quotes")


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received version of each quote."""
    return quotes.get_latest_quotes(_read_quotes(spark, data_dir))


LATEST_QUOTES_SQL = """
select distinct on (series_id, quoted_at) *
from (
    select * replace (if(isnan(quote_value), null, quote_value) as quote_value) from intraday_quotes
)
order by received_at desc, quote_value desc nulls last"""


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average quotes into one observation per series and day."""
    return quotes.daily_means(_read_quotes(spark, data_dir))


RESAMPLE_DAILY_SQL = f"""
select series_id, quoted_at::date as obs_date,
    avg(quote_value) as obs_value, count(*) as n_quotes, count(quote_value) as n_values
from ({LATEST_QUOTES_SQL}) group by all"""


def quote_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling momentum, volatility, mean and z-score for each quote."""
    return quotes.compute_rolling_features(_read_quotes(spark, data_dir))


QUOTE_ROLLING_FEATURES_SQL = f"""
select series_id, quoted_at, quote_value,
    quote_value - lag(quote_value, 21) over by_time as mom_21,
    stddev_samp(step) over (by_time rows 20 preceding) as vol_21,
    avg(quote_value) over (by_time rows 62 preceding) as avg_63,
    case when min(quote_value) over long < max(quote_value) over long
        then (quote_value - favg(quote_value) over long) / stddev_samp(quote_value) over long
    end as zscore_252
from (
    select *,
        quote_value - lag(quote_value) over (partition by series_id order by quoted_at) as step
    from ({LATEST_QUOTES_SQL}) where quote_value is not null
)
window by_time as (partition by series_id order by quoted_at),
    long as (by_time rows 251 preceding)"""


def hmm_long_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each quote's regime with `QUOTE_MODEL`, treating each series as a single sequence."""
    non_null_df = quotes.get_non_null_quotes(_read_quotes(spark, data_dir))
    decoded_df = decode_long_sequences(
        non_null_df, ["series_id"], "quoted_at", ["quote_value"], QUOTE_MODEL
    )
    return decoded_df.withColumn("labels", lit(list(REPORTED_REGIMES))).select(
        "series_id",
        "quoted_at",
        inference.state_label().alias("regime_label"),
        *inference.probability_columns(),
    )
