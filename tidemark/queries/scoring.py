"""Regime scoring queries that use the stored models, standalone or within the scheduled jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.plans import refresh
from tidemark.plans.build import build_mart
from tidemark.plans.score import build_and_score
from tidemark.queries._inputs import mart_rows
from tidemark.regimes import diagnostics, inference, registry
from tidemark.regimes.sequences import pack_sequences
from tidemark.sources.warehouse import Warehouse, read_table


def _load_sequences_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    models = registry.get_scoring_models(read_table(spark, data_dir, "model_artifacts"))
    return pack_sequences(mart_rows(spark, data_dir)), models


def score_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full history with each market's latest model and return the new predictions."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return build_and_score(warehouse, full_refresh=True).drop("scored_at")


def score_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the days after each market's latest prediction and return the appended rows."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return build_and_score(warehouse).drop("scored_at")


def hmm_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily posteriors for all states, including those without a prediction column."""
    return inference.posteriors(*_load_sequences_and_models(spark, data_dir))


def point_in_time_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time predictions, flagging days whose state is revised in hindsight."""
    return inference.predict_point_in_time(*_load_sequences_and_models(spark, data_dir))


def model_version_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per (old, new) regime pair across each market's two latest model versions."""
    artifacts = read_table(spark, data_dir, "model_artifacts")
    return diagnostics.compute_version_agreement(
        pack_sequences(mart_rows(spark, data_dir)), artifacts
    )


def backfill_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, rebuild and rescore, then report which days were added or relabelled."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return refresh.backfill_and_rescore(warehouse, warehouse.require("archive_pulls"))


def backfill_pulled_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, then rebuild and rescore only the pulled markets; return their new predictions."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    if not warehouse.table("regime_feature_mart").exists():
        build_mart(warehouse)
    return refresh.backfill_markets(warehouse, warehouse.require("archive_pulls")).drop(
        "scored_at"
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return its new predictions, with `shift_from` set on alerted rows."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    result = refresh.run_daily_refresh(
        warehouse, warehouse.require("landed_observations")
    )
    join_keys = ["market_id", "obs_date"]
    shifts = result.alerts.select(*join_keys, col("previous_label").alias("shift_from"))
    return result.predictions.drop("scored_at").join(shifts, join_keys, "left")


def skipped_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the skipped markets with the reason for each."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    refresh.run_daily_refresh(warehouse, warehouse.require("landed_observations"))
    return warehouse.read("skipped_markets").drop("run_at")


def retrain_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain every market and return its rebuilt predictions with the model version."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    result = refresh.retrain(warehouse, build_mart(warehouse))
    versions = result.models.select("market_id", "model_version")
    return result.predictions.drop("scored_at").join(versions, "market_id")


def ingest_retrain_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed observations, run the scheduled retraining and return each market's outcome."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return refresh.ingest_and_retrain(
        warehouse, warehouse.require("landed_observations")
    )
