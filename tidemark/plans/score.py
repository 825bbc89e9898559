"""Score each market with its latest stored model and write the predictions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidemark.functions.dates import datetime_literal, utc_now
from tidemark.plans import reports
from tidemark.plans.build import build_mart
from tidemark.regimes import inference, predictions, registry, sequences
from tidemark.session import run_concurrently
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ScoringInputs:
    """The scoring models and, except on a full refresh, each market's latest two predictions."""

    models: DataFrame
    earlier: DataFrame | None


@dataclass(frozen=True)
class ScoringResult:
    written: DataFrame
    alerts: DataFrame | None


def _load_recent_predictions(warehouse: Warehouse) -> DataFrame:
    return materialize(
        predictions.get_last_two_days(warehouse.read("prediction_history")), "recent"
    )


def load_scoring_inputs(
    warehouse: Warehouse, full_refresh: bool = False
) -> ScoringInputs:
    """Load all scoring inputs except the mart, so that the mart can be built concurrently."""
    model_artifacts = warehouse.read("model_artifacts")
    models, prior_predictions = run_concurrently(
        warehouse.spark,
        lambda: materialize(registry.get_scoring_models(model_artifacts), "models"),
        lambda: None if full_refresh else _load_recent_predictions(warehouse),
    )
    return ScoringInputs(models, prior_predictions)


def _predict_new_days(
    mart: DataFrame, models: DataFrame, prior_predictions: DataFrame
) -> DataFrame:
    """Return predictions for the days after each market's latest stored prediction.

    A market with new days is decoded over its full history, since decoding those days alone would
    lose the preceding regime. Markets with no new days are not decoded.
    """
    pending_sequences = (
        sequences.pack_sequences(mart, F.max("obs_date").alias("last_date"))
        .join(predictions.scored_through(prior_predictions), "market_id", "left")
        .filter(predictions.is_unscored(col("last_date")))
    )
    return inference.predict(pending_sequences, models)


def score(
    warehouse: Warehouse,
    mart: DataFrame,
    full_refresh: bool = False,
    scored_at: datetime | None = None,
    *,
    start: ScoringInputs | None = None,
    reported: DataFrame | None = None,
    alert: Callable[[DataFrame], DataFrame] | None = None,
) -> ScoringResult:
    """Append predictions for the unscored days in `mart` and overwrite `current_regime`.

    With `full_refresh`, all predictions for the scored markets are replaced instead, in a single
    write to their buckets. Every known market is scored, already up to date, or recorded in
    `skipped_markets` for lack of a usable model or mart rows; markets in `reported` are already
    recorded there. Stored predictions are read once, and the `alert` callback receives a small
    subset that includes each market's latest two days.
    """
    table = warehouse.table("prediction_history").create()
    start = start or load_scoring_inputs(warehouse, full_refresh)
    scored_at_col = datetime_literal(scored_at or utc_now())
    if full_refresh:
        scored = inference.predict(sequences.pack_sequences(mart), start.models)
        written = table.replace(
            scored.withColumn("scored_at", scored_at_col), label="score"
        )
        stored_predictions = recent = _load_recent_predictions(warehouse)
    else:
        scored = _predict_new_days(mart, start.models, start.earlier)
        written = table.append(scored.withColumn("scored_at", scored_at_col), "score")
        stored_predictions, recent = start.earlier, start.earlier.union(written)

    def report_unscored() -> None:
        known_markets = reports.get_known_markets(warehouse, stored_predictions)
        reports.report_unscored(warehouse, known_markets, mart, start.models, reported)

    alerts, *_ = run_concurrently(
        warehouse.spark,
        lambda: alert(recent) if alert else None,
        lambda: reports.report_current_regime(warehouse, recent),
        report_unscored,
    )
    return ScoringResult(written, alerts)


def build_and_score(warehouse: Warehouse, full_refresh: bool = False) -> DataFrame:
    """Rebuild the mart, `score` it, and return the predictions written."""
    mart, scoring_inputs = run_concurrently(
        warehouse.spark,
        lambda: build_mart(warehouse),
        lambda: load_scoring_inputs(warehouse, full_refresh),
    )
    return score(warehouse, mart, full_refresh, start=scoring_inputs).written


def rescore_markets(warehouse: Warehouse, markets: DataFrame) -> DataFrame:
    """Replace the predictions for `markets` using the stored mart, and return the new rows.

    Only those markets' buckets of the mart, the models, the predictions, `current_regime` and
    `regime_alerts` are read or written. A market that cannot be scored keeps its existing
    predictions and is recorded in `skipped_markets`.
    """
    markets = materialize(markets.selectExpr("bigint(market_id)").distinct(), "markets")
    mart = warehouse.rows_of("regime_feature_mart", markets)
    models = registry.get_scoring_models(warehouse.rows_of("model_artifacts", markets))
    scored = inference.predict(sequences.pack_sequences(mart), models)
    timestamped = scored.withColumn("scored_at", datetime_literal(utc_now()))
    written = (
        warehouse.table("prediction_history")
        .create()
        .replace(timestamped, label="score")
    )
    run_concurrently(
        warehouse.spark,
        lambda: reports.update_regime_reports(warehouse, markets),
        lambda: reports.report_unscored(warehouse, markets, mart, models),
    )
    return written
