"""Append-only model registry: look up the versions to score with and build rows for new versions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    col,
    desc,
    lit,
    size,
    transform,
    try_element_at,
)

from tidemark.functions.arithmetic import zero_if_null
from tidemark.functions.dates import datetime_literal
from tidemark.operators.ranking import deduplicate
from tidemark.regimes import metadata, params
from tidemark.series.features import MODEL_FEATURES

# The `model_name` of the model used to score each market.
SCORING_MODEL = "hmm"

MODEL_KEY = ["market_id", "model_name", "model_version"]


def get_latest_versions(registry: DataFrame) -> DataFrame:
    """Return the highest version for each market and model name, regardless of creation time."""
    return deduplicate(registry, ["market_id", "model_name"], [desc("model_version")])


def with_usability(models: DataFrame) -> DataFrame:
    """Add `feature_cols`, state `labels` and a `usable` flag marking models valid for scoring."""
    labels = transform(
        "params.start_prob",
        lambda _, state: try_element_at("regime_labels", state.cast("string")),
    )
    known_features = array_intersect("feature_cols", lit(list(MODEL_FEATURES)))
    is_usable = (
        params.is_usable_model()
        & (size("feature_cols") == size("params.scaler_mean"))
        & (size("feature_cols") == size(known_features))
        & (size("labels") == size(array_distinct(array_compact("labels"))))
    )
    with_metadata = metadata.with_metadata_fields(
        models, ["feature_cols", "regime_labels"]
    )
    return with_metadata.withColumn("labels", labels).withColumn(
        "usable", is_usable.eqNullSafe(True)
    )


def filter_usable_models(models: DataFrame) -> DataFrame:
    """Return the models valid for scoring, with their `params`, `feature_cols` and state `labels`."""
    usable_models = with_usability(models).filter("usable")
    return usable_models.select(*MODEL_KEY, "params", "feature_cols", "labels")


def get_scoring_models(
    registry: DataFrame, model_name: str = SCORING_MODEL
) -> DataFrame:
    """Return each market's latest version of a model if usable, with no fallback to older versions."""
    return filter_usable_models(
        get_latest_versions(registry.filter(col("model_name") == model_name))
    )


def build_next_versions(
    selected_models: DataFrame,
    registry: DataFrame,
    created_at: datetime,
    model_name: str = SCORING_MODEL,
) -> DataFrame:
    """Build a registry row for each market's selected model, incrementing its highest version.

    `selected_models` must have one row per market, with `params` and the metadata columns:
    `n_components`, `bic_scores`, `train_start`, `train_end`, `n_obs` and `converged`.
    """
    max_versions = (
        registry.filter(col("model_name") == model_name)
        .groupBy("market_id")
        .agg(F.max("model_version").alias("highest"))
    )
    return (
        params.with_state_labels(selected_models)
        .join(max_versions, "market_id", "left")
        .select(
            "market_id",
            lit(model_name).alias("model_name"),
            (zero_if_null("highest") + 1).alias("model_version"),
            datetime_literal(created_at).alias("created_at"),
            "params",
            metadata.to_json(created_at).alias("metadata"),
        )
    )
