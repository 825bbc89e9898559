"""Diagnostics for how a new model version or new data changes historical regime labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from tidemark.operators.ranking import top_n_per_key
from tidemark.regimes import inference, registry


def compute_version_agreement(
    sequences: DataFrame, artifacts: DataFrame, model_name: str = registry.SCORING_MODEL
) -> DataFrame:
    """Count days per (old, new) label pair across each market's two latest model versions.

    Labels are compared because state indices are not comparable across fits. A market is omitted
    unless both versions are usable.
    """
    all_versions = artifacts.filter(col("model_name") == model_name)
    latest_versions = top_n_per_key(
        all_versions, ["market_id"], [desc("model_version")], 2
    )
    versioned_label = struct("model_version", inference.state_label().alias("label"))
    return (
        inference.decode(sequences, registry.filter_usable_models(latest_versions))
        .groupBy("market_id", "obs_date")
        .agg(F.min(versioned_label).alias("old"), F.max(versioned_label).alias("new"))
        .filter(col("old.model_version") < col("new.model_version"))
        .groupBy(
            "market_id",
            col("old.label").alias("old_label"),
            col("new.label").alias("new_label"),
            col("old.model_version").alias("old_version"),
            col("new.model_version").alias("new_version"),
        )
        .agg(count("*").alias("n_days"))
    )


def _classify_change() -> Column:
    previous_label = col("label_before")
    return (
        when(previous_label.isNull(), "added")
        .when(previous_label != col("regime_label"), "relabelled")
        .otherwise("same")
    )


def detect_label_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add the previous label (`label_before`) and change type (`change`) to current predictions."""
    previous_labels = previous.select(
        "market_id", "obs_date", col("regime_label").alias("label_before")
    )
    joined = current.join(
        previous_labels.hint("merge"), ["market_id", "obs_date"], "left"
    )
    return joined.withColumn("change", _classify_change())
