"""Monitoring queries on stored predictions: current regimes, shifts and time in each regime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tidemark.operators.reshape import build_pivot_columns, unpivot
from tidemark.regimes import predictions
from tidemark.regimes.params import REGIME_NAMES
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_history")


SCORED_DAYS_SQL = """
select *,
    greatest(ifnull(prob_compression, 0), ifnull(prob_elevated, 0), ifnull(prob_stress, 0))
        as confidence,
    lag(regime_label) over (partition by market_id order by obs_date) as previous_label,
    obs_date = max(obs_date) over (partition by market_id) as is_newest
from (select distinct on (market_id, obs_date) * from prediction_history order by scored_at desc)"""


def current_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest regime, with rounded probabilities and spread."""
    return predictions.current_regime(_read_predictions(spark, data_dir))


def _round_sql(name: str) -> str:
    return f"sign({name}) * floor(1000 * abs({name}) + 0.5) / 1000 as {name}"


CURRENT_REGIME_SQL = f"""
select market_id, obs_date, regime_label,
    {", ".join(map(_round_sql, [*predictions.PROBABILITIES, "hy_oas"]))}
from ({SCORED_DAYS_SQL}) where is_newest"""


def regime_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each market whose regime changed on its latest scored day."""
    return predictions.build_shift_alerts(_read_predictions(spark, data_dir))


REGIME_SHIFT_SQL = f"""
select market_id, obs_date, previous_label, regime_label, confidence,
    'Credit regime shift: ' || previous_label || ' -> ' || regime_label || ' as of ' || obs_date
        || ' (confidence ' || round(confidence::varchar::decimal(38, 24), 2) || ')' as message
from ({SCORED_DAYS_SQL}) where is_newest and previous_label <> regime_label"""


def regime_shift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every regime shift in the stored predictions, with the previous regime's duration."""
    return predictions.build_shift_history(_read_predictions(spark, data_dir))


REGIME_SHIFT_HISTORY_SQL = f"""
with days as (
    select *, count(*) filter (previous_label <> regime_label)
        over (partition by market_id order by obs_date) as run
    from ({SCORED_DAYS_SQL})
), ended as (
    select market_id, run + 1 as run, min(obs_date) as previous_since, count(*) as previous_days
    from days group by all
)
select market_id, obs_date, previous_label, regime_label, confidence, previous_since, previous_days
from days join ended using (market_id, run) where previous_label <> regime_label"""


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day count, average spread and average stress for each market and regime."""
    return predictions.summarize_regimes(_read_predictions(spark, data_dir))


REGIME_DISTRIBUTION_SQL = f"""
select market_id, regime_label, count(*) as n_days,
    count(*) / sum(count(*)) over (partition by market_id) as day_share,
    avg(hy_oas) as avg_hy_oas, avg(stress_composite) as avg_stress_composite
from ({SCORED_DAYS_SQL}) group by market_id, regime_label"""


def pivot_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets in each regime per day, pivoted to one column per regime."""
    daily_df = predictions.get_latest_per_day(_read_predictions(spark, data_dir))
    pivot_columns = build_pivot_columns("regime_label", REGIME_NAMES[4], prefix="n_")
    return daily_df.groupBy("obs_date").agg(
        count("*").alias("n_markets"), *pivot_columns
    )


PIVOT_REGIMES_SQL = f"""
select obs_date, count(*) as n_markets,
    count(*) filter (regime_label = 'compression') as n_compression,
    count(*) filter (regime_label = 'elevated') as n_elevated,
    count(*) filter (regime_label = 'wide') as n_wide,
    count(*) filter (regime_label = 'stress') as n_stress
from ({SCORED_DAYS_SQL}) group by all"""


def sector_stress_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets in the stress regime per sector and day, unpivoted to long format."""
    markets_df = read_table(spark, data_dir, "markets")
    wide_df = predictions.count_regime_by_group(
        _read_predictions(spark, data_dir), markets_df, "sector", "stress"
    )
    output_names = {"field_name": "column_name", "value_name": "n_stress"}
    return unpivot(
        materialize(wide_df, "sector-stress"),
        ["obs_date"],
        cast_to="bigint",
        **output_names,
    )


SECTOR_STRESS_TABLE_SQL = f"""
with named as (
    select market_id, regexp_replace(
        regexp_replace(lower('sector_' || sector), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g'
    ) as own_column
    from markets where sector is not null
), cells as (
    select *, unnest((select list(distinct own_column) from named)) as column_name
    from ({SCORED_DAYS_SQL}) left join named using (market_id)
)
select obs_date, column_name,
    count(*) filter (regime_label = 'stress' and own_column = column_name) as n_stress
from cells group by all"""
