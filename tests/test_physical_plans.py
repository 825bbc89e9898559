"""Tests for the physical plan properties that jobs need to scale to a large cluster."""

import re

import pytest
from pyspark.sql.functions import col, rand, when
from tidemark.operators.joins import lookup_join
from tidemark.plans.score import score
from tidemark.queries import ingestion, monitoring, quality, quotes, scoring
from tidemark.series.staging import align_series

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 90_000, 1, 8).select(key.alias("key"), rand(0).alias("value"))


@pytest.mark.parametrize(
    "query",
    [
        quotes.deduplicate,
        quotes.resample_daily,
        monitoring.regime_shift,
        monitoring.regime_shift_history,
        monitoring.current_regime,
        quality.dq_sequential_values,
        ingestion.recent_rows,
    ],
)
def test_duplicates_are_reduced_before_first_shuffle(spark, given_data, plan_of, query):
    before_first_shuffle = plan_of(query(spark, given_data)).split("Exchange")[-1]
    assert re.search(r"partial_|WindowGroupLimit .* Partial", before_first_shuffle)


@pytest.mark.parametrize(
    "query",
    [
        scoring.hmm_posteriors,
        quotes.quote_rolling_features,
        quotes.hmm_long_sequence,
        ingestion.dq_extract_gate,
        ingestion.high_water_marks,
        quality.dq_equality,
        quality.dq_exclusive_ranges,
    ],
)
def test_plan_does_not_force_broadcast_or_single_partition(
    spark, given_data, configure, plan_of, query
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(query(spark, given_data))
    assert not re.search("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plan)


def test_lookup_join_to_own_aggregate_splits_skewed_partition(
    lopsided, configure, plan_of
):
    configure(LOW_SKEW_THRESHOLD_CONF)
    joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_regime_shift_uses_one_shuffle(spark, given_data, plan_of):
    assert plan_of(monitoring.regime_shift(spark, given_data)).count("Exchange") == 1
