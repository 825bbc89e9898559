"""Register new model versions, either by training or by selecting from supplied candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, when

from tidemark.functions.dates import utc_now
from tidemark.operators.joins import lookup_join
from tidemark.plans import reports
from tidemark.regimes import registry, selection, sequences, training
from tidemark.regimes.training import TrainingRules
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse


def find_untrained_markets(
    mart: DataFrame, models: DataFrame, rules: TrainingRules
) -> DataFrame:
    """Return the markets in `mart` for which training produced no model, each with a `reason`."""
    is_too_short = count("*") < rules.min_rows
    reason = when(is_too_short, reports.TOO_SHORT).otherwise(reports.TRAINING_FAILED)
    skip_reasons = mart.groupBy("market_id").agg(reason.alias("reason"))
    return skip_reasons.join(models, "market_id", "left_anti")


def _register_models(warehouse: Warehouse, models: DataFrame, label: str) -> DataFrame:
    model_table = warehouse.table("model_artifacts").create()
    return model_table.append(
        registry.build_next_versions(models, model_table.read(), utc_now()), label
    )


def train(
    warehouse: Warehouse,
    mart: DataFrame,
    rules: TrainingRules = TrainingRules(),
    label: str = "train",
) -> DataFrame:
    """Train a model for each market in `mart` and store it as that market's next version.

    Returns the selected models with their `model_version`. Markets with too few rows, or whose
    restarts all fail, keep their existing models and are reported in `skipped_markets`.
    """
    fits = training.fit_restarts(mart, rules, all_params=False, all_restarts=False)
    best_models = materialize(training.choose_models(fits, rules), "chosen-models")
    reports.report_skipped(warehouse, find_untrained_markets(mart, best_models, rules))
    registered_models = _register_models(warehouse, best_models, label)
    return best_models.drop("params").join(
        registered_models.select("market_id", "model_version", "params"), "market_id"
    )


def register_candidates(
    warehouse: Warehouse, mart: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Store each market's best candidate, unchanged, as its next version; return the new rows."""
    packed_sequences = sequences.pack_sequences(mart)
    summaries = mart.groupBy("market_id").agg(*sequences.summary_aggregates())
    selections = selection.select_candidates(packed_sequences, candidates).join(
        summaries, "market_id"
    )
    best_models = lookup_join(candidates, selections, selection.CANDIDATE)
    return _register_models(
        warehouse, best_models.withColumn("converged", lit(False)), "register"
    )
