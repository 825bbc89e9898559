"""End-to-end scheduled jobs. A step that fails for one market does not block the others."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, size, when

from tidemark.functions.arithmetic import zero_if_null
from tidemark.functions.dates import datetime_literal, utc_now
from tidemark.plans import reports
from tidemark.plans.build import build_and_check, rebuild_markets
from tidemark.plans.ingest import backfill, ingest
from tidemark.plans.score import (
    build_and_score,
    rescore_markets,
    score,
    load_scoring_inputs,
)
from tidemark.plans.train import train, find_untrained_markets
from tidemark.regimes import diagnostics, inference, registry, sequences
from tidemark.regimes.training import TrainingRules
from tidemark.series import features, history, runs, staging
from tidemark.session import run_concurrently
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse

RETRAINED = "retrained"


@dataclass(frozen=True)
class PreparedMart:
    """The result of ingestion and a validated build. `mart` excludes the stopped markets."""

    appended: DataFrame
    check_results: DataFrame
    stopped_markets: DataFrame
    mart: DataFrame


@dataclass(frozen=True)
class DailyRefreshResult:
    predictions: DataFrame
    alerts: DataFrame
    stopped_markets: DataFrame


@dataclass(frozen=True)
class RetrainingResult:
    models: DataFrame
    predictions: DataFrame
    alerts: DataFrame | None


def prepare_mart(warehouse: Warehouse, lines: DataFrame) -> PreparedMart:
    """Ingest the landed lines, rebuild and validate the features, and report stopped markets.

    A market is stopped if its latest landed run failed or any of its checks reports an error.
    """
    load_result = ingest(warehouse, lines)
    build_result = build_and_check(warehouse)
    ingest_failures = runs.markets_with_failed_last_run(load_result.outcomes)
    skip_reasons = (
        ingest_failures.withColumn("reason", lit(reports.INGEST_FAILED))
        .join(build_result.failing_markets, "market_id", "full")
        .fillna({"reason": reports.CHECKS_FAILED})
    )
    stopped = reports.report_skipped(warehouse, skip_reasons)
    valid_mart = build_result.mart.join(stopped, "market_id", "left_anti")
    return PreparedMart(
        load_result.appended, build_result.check_results, stopped, valid_mart
    )


def run_daily_refresh(warehouse: Warehouse, lines: DataFrame) -> DailyRefreshResult:
    """Run `prepare_mart`, score new days with the stored models, and alert on regime shifts.

    This job never retrains, so labels stay comparable from one day to the next.
    """
    prepared, scoring_inputs = run_concurrently(
        warehouse.spark,
        lambda: prepare_mart(warehouse, lines),
        lambda: load_scoring_inputs(warehouse),
    )
    stopped = prepared.stopped_markets
    alert_fn = partial(reports.report_shifts, warehouse, leave_out=stopped)
    scoring_result = score(
        warehouse, prepared.mart, start=scoring_inputs, reported=stopped, alert=alert_fn
    )
    return DailyRefreshResult(scoring_result.written, scoring_result.alerts, stopped)


def backfill_markets(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Run a backfill and update the mart, predictions and alerts of the affected markets only.

    Returns their new predictions. Cost scales with those markets' buckets, not the warehouse size,
    and a `score` stream resumes from the rebuilt days. Requires an existing mart. Each step
    replaces its output, so an interrupted job is safe to rerun.
    """
    warehouse.require("regime_feature_mart")
    backfill_pulls = history.select_backfill_pulls(
        archive, warehouse.require("series_catalog")
    )
    markets = materialize(backfill_pulls.select("market_id").distinct(), "markets")
    backfill(warehouse, archive)
    rebuild_markets(warehouse, markets)
    return rescore_markets(warehouse, markets)


def backfill_and_rescore(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Run a backfill and rebuild the mart and predictions, bypassing the data quality checks.

    Returns the new predictions alongside the baseline labels that the same models produce without
    the backfill. Only the affected markets are scored a second time to compute that baseline.
    """
    old_history = warehouse.read("series_history")
    backfill(warehouse, archive)
    new_predictions = build_and_score(warehouse, full_refresh=True).drop("scored_at")

    backfill_pulls = history.select_backfill_pulls(
        archive, warehouse.read("series_catalog")
    )
    affected_markets = materialize(
        backfill_pulls.select("market_id").distinct(), "backfilled-markets"
    )
    old_series = staging.align_series(old_history).join(
        affected_markets, "market_id", "left_semi"
    )
    models = registry.get_scoring_models(warehouse.read("model_artifacts"))
    old_predictions = inference.predict(
        sequences.pack_sequences(features.build_feature_vectors(old_series)), models
    )
    unchanged = new_predictions.join(affected_markets, "market_id", "left_anti")
    return diagnostics.detect_label_changes(
        new_predictions, old_predictions.unionByName(unchanged)
    )


def retrain(
    warehouse: Warehouse,
    mart: DataFrame,
    rules: TrainingRules = TrainingRules(),
    rescore_history: bool = True,
    alert: bool = True,
    stopped: DataFrame | None = None,
) -> RetrainingResult:
    """Train and store new models, then read them back from the store and score with them.

    A new fit may define its regimes differently, so by default all of its market's predictions are
    replaced; with `rescore_history=False`, only new days are appended. The models are labelled with
    the job's final write, to `retrainings`, so retrying an interrupted job reuses them instead of
    training again. Markets in `stopped` were reported by an earlier step and are not re-reported.
    """
    model_table = warehouse.table("model_artifacts")
    retrainings_table = warehouse.table("retrainings")
    label = retrainings_table.next_label("retrain")
    if not model_table.has_label(label):
        train(warehouse, mart, rules, label)
    models = model_table.written(label)
    retrained_mart = mart.join(models, "market_id", "left_semi")
    reported = find_untrained_markets(mart, models, rules)
    if stopped is not None:
        reported = reported.unionByName(stopped)
    alert_fn = partial(reports.report_shifts, warehouse) if alert else None
    scoring_result = score(
        warehouse, retrained_mart, rescore_history, reported=reported, alert=alert_fn
    )
    summary_columns = datetime_literal(utc_now()).alias("finished_at"), count(
        "*"
    ).alias("n_models")
    retrainings_table.append(models.agg(*summary_columns), label)
    return RetrainingResult(models, scoring_result.written, scoring_result.alerts)


def ingest_and_retrain(
    warehouse: Warehouse,
    lines: DataFrame,
    rules: TrainingRules = TrainingRules(),
    rescore_history: bool = True,
) -> DataFrame:
    """Run `prepare_mart`, then `retrain` without alerts, and return each known market's outcome."""
    prepared = prepare_mart(warehouse, lines)
    stopped = prepared.stopped_markets
    retrain_result = retrain(
        warehouse, prepared.mart, rules, rescore_history, alert=False, stopped=stopped
    )

    catalog_markets = warehouse.read("series_catalog").select("market_id")
    markets = catalog_markets.union(
        prepared.check_results.select("market_id")
    ).distinct()
    skipped_markets = stopped.unionByName(
        find_untrained_markets(prepared.mart, retrain_result.models, rules)
    )
    load_summary = prepared.appended.groupBy("market_id").agg(
        count("*").alias("rows_inserted")
    )
    model_summary = retrain_result.models.select(
        "market_id", "model_version", size("params.start_prob").alias("n_components")
    )
    scoring_summary = retrain_result.predictions.groupBy("market_id").agg(
        count("*").alias("rows_scored"),
        F.max("obs_date").alias("last_date"),
        max_by("regime_label", "obs_date").alias("current_label"),
    )
    for summary in (skipped_markets, load_summary, model_summary, scoring_summary):
        markets = markets.join(summary, "market_id", "left")
    # A market with neither a model nor a skip reason has no mart rows at all.
    retrained_outcome = when(col("model_version").isNotNull(), RETRAINED)
    outcome = coalesce("reason", retrained_outcome, lit(reports.TOO_SHORT))
    return markets.select(
        "market_id",
        outcome.alias("outcome"),
        zero_if_null("rows_inserted").alias("rows_inserted"),
        "model_version",
        "rows_scored",
        "last_date",
        "n_components",
        "current_label",
    )
