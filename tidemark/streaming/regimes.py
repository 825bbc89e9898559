"""Streams that score incoming feature rows and monitor predictions for regime shifts.

Each micro-batch reloads the models and predictions of its markets, reading only their buckets. A
long-running stream therefore sees whatever the batch jobs write between micro-batches.

Spark disables adaptive query execution in a stateful stream's session, which fixes the task count.
Scoring therefore runs in the warehouse's session, where the task count scales with the batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    inline,
    lag,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import datetime_literal, utc_now
from tidemark.plans import reports
from tidemark.regimes import inference, predictions, registry, sequences
from tidemark.session import get_task_bytes, run_concurrently
from tidemark.sources import files
from tidemark.sources.scratch import materialize
from tidemark.sources.warehouse import Warehouse
from tidemark.streaming import memory
from tidemark.streaming.batches import StreamConfig, start_foreach_batch

_DAY_KEY = ["market_id", "obs_date"]

# Features compress poorly, so a task can handle this many times the on-disk bytes of series data.
_FEATURE_BYTES_FACTOR = 8


def score_arriving_days(
    warehouse: Warehouse, feature_rows: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Append a prediction for each new day to `prediction_history`, shared with the batch jobs.

    The stream must deliver each market's feature mart in date order, starting from its first day.
    A day is new if it is after the market's latest stored prediction, whichever job wrote that. It
    is scored with the latest model using only data up to that day, and is also written with a shift
    flag to `streamed_predictions`. Out-of-order days go to `late_days` unscored, and duplicates are
    ignored.

    A backfill invalidates a market's stream state. From then on, the stored mart replaces that
    state up to the mart's last date.
    """
    history_table = warehouse.table("prediction_history").create()
    streamed_table = warehouse.table("streamed_predictions").create()

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # Compute the batch even if its writes are already committed, so Spark persists its state.
        days_df = materialize(batch_df, "days", warehouse.spark)
        if history_table.has_label(label):
            return
        date_ranges_df = _get_batch_date_ranges(days_df)
        models_df, latest_df = run_concurrently(
            warehouse.spark,
            lambda: _load_scoring_models(warehouse, date_ranges_df),
            lambda: _load_latest_predictions(warehouse, date_ranges_df),
        )
        features_df = _resolve_feature_history(warehouse, days_df, date_ranges_df)
        scored_df = _score_days(
            features_df, date_ranges_df.join(latest_df, "market_id", "left"), models_df
        )
        late_df = days_df.filter("is_late").join(features_df, _DAY_KEY, "left_anti")
        skipped_df = date_ranges_df.join(models_df, "market_id", "left_anti")
        flagged_df, *_ = run_concurrently(
            warehouse.spark,
            lambda: streamed_table.append_once(
                _with_shift_flag(scored_df, latest_df), label
            ),
            lambda: warehouse.table("late_days").append_once(late_df, label),
            lambda: reports.report_skipped(
                warehouse, skipped_df, reports.NO_USABLE_MODEL, label
            ),
        )
        # If the stream was interrupted here, a batch job may since have stored some of these days.
        joined_df = flagged_df.join(latest_df, "market_id", "left")
        history_table.append(
            joined_df.filter(predictions.is_unscored(col("obs_date"))), label
        )

    accumulated_df = memory.accumulate_days(warehouse.keyed(feature_rows))
    return start_foreach_batch(
        accumulated_df, process_batch, schedule, _estimate_state_partitions(warehouse)
    )


def score_with_arriving_models(
    warehouse: Warehouse,
    feature_rows: DataFrame,
    schedule: StreamConfig,
    model_rows: DataFrame,
) -> StreamingQuery:
    """Score streaming features with streaming models, using one model version per market.

    Incoming models are appended to `model_artifacts`, and a market's active model is its highest
    version so far. When a usable model becomes active, the market's history is rescored and all its
    predictions are replaced. Each later day is scored using only data up to that day and appended.
    While the model is missing or unusable, the market is recorded in `skipped_markets` and its
    predictions are left unchanged.

    `serving_models` records the version that produced each market's predictions. After each batch,
    `current_regime` and `regime_alerts` are refreshed from the predictions of the batch's markets.
    """
    history_table = warehouse.table("prediction_history").create()
    artifacts_table = warehouse.table("model_artifacts")
    serving_table = warehouse.table("serving_models")
    model_rows = warehouse.keyed(model_rows).filter(
        col("model_name") == registry.SCORING_MODEL
    )
    accumulated_df = memory.accumulate_days_with_models(
        warehouse.keyed(feature_rows), model_rows
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df, "days-and-models", warehouse.spark)
        days_df = batch_df.filter("model_name is null").select(accumulated_df.columns)
        date_ranges_df = _get_batch_date_ranges(
            days_df, "model_version", "rebuilt_on", "ends_on"
        )
        rescored_markets_df = date_ranges_df.filter("rebuilt_on is not null")
        if not history_table.has_label(label):
            incoming_models_df = batch_df.filter(
                "model_name is not null"
            ).dropDuplicates(registry.MODEL_KEY)
            existing_models_df = warehouse.rows_of("model_artifacts", date_ranges_df)
            new_models_df, latest_df = run_concurrently(
                warehouse.spark,
                lambda: artifacts_table.append_once(
                    incoming_models_df.join(
                        existing_models_df, registry.MODEL_KEY, "anti"
                    ),
                    label,
                ),
                lambda: _load_latest_predictions(
                    warehouse, date_ranges_df.filter("rebuilt_on is null")
                ),
            )
            active_models_df = existing_models_df.union(new_models_df).join(
                date_ranges_df, ["market_id", "model_version"], "left_semi"
            )
            scoring_ranges_df = date_ranges_df.join(
                latest_df, "market_id", "left"
            ).selectExpr(
                "market_id",
                "scored_through",
                "if(rebuilt_on is null, first_arrived, null) as first_arrived",
                "date_sub(ends_on, 1) as last_arrived",
                "rebuilt_on as settled_before",
            )
            scored_df = _score_days(
                days_df.filter("not is_late"),
                scoring_ranges_df,
                registry.get_scoring_models(active_models_df),
            )
            history_table.replace(scored_df, rescored_markets_df, label)
        late_df = days_df.filter("is_late and arrived")
        skipped_df = date_ranges_df.filter(
            "model_version is null or ends_on is not null"
        )
        run_concurrently(
            warehouse.spark,
            lambda: serving_table.replace(rescored_markets_df),
            lambda: reports.update_regime_reports(warehouse, date_ranges_df),
            lambda: warehouse.table("late_days").append_once(late_df, label),
            lambda: reports.report_skipped(
                warehouse, skipped_df, reports.NO_USABLE_MODEL, label
            ),
        )

    stream_df = accumulated_df.unionByName(model_rows, allowMissingColumns=True)
    return start_foreach_batch(
        stream_df, process_batch, schedule, _estimate_state_partitions(warehouse)
    )


def maintain_standings(
    warehouse: Warehouse, scored_rows: DataFrame, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert each market's current regime and shift flag into `regime_standings`.

    Only a market's two latest days need to be stored, regardless of the order in which rows arrive.
    """
    table = warehouse.table("regime_standings").create()

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has_label(label):
            return
        existing_df = warehouse.rows_of("regime_standings", batch_df)
        stored_days_df = existing_df.select("market_id", inline("newest_days"))
        days_df = predictions.select_regime_labels(batch_df).unionByName(stored_days_df)
        table.replace(predictions.standings(days_df), label=label)

    return start_foreach_batch(warehouse.keyed(scored_rows), upsert_batch, schedule)


def _estimate_state_partitions(warehouse: Warehouse) -> int:
    """Estimate the partition count that bounds per-task state once the stored mart is ingested."""
    mart_bytes = files.get_scan_bytes(warehouse.read("regime_feature_mart"))
    return mart_bytes // (_FEATURE_BYTES_FACTOR * get_task_bytes(warehouse.spark)) + 1


def _get_batch_date_ranges(days_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return the first and last newly arrived date for each market in a batch."""
    arrived_date = when(col("arrived"), col("obs_date"))
    date_bounds = F.min(arrived_date).alias("first_arrived"), F.max(arrived_date).alias(
        "last_arrived"
    )
    return materialize(
        days_df.groupBy("market_id", *group_columns).agg(*date_bounds), "markets"
    )


def _load_scoring_models(warehouse: Warehouse, markets_df: DataFrame) -> DataFrame:
    artifacts_df = warehouse.rows_of("model_artifacts", markets_df)
    return materialize(registry.get_scoring_models(artifacts_df), "models")


def _load_latest_predictions(warehouse: Warehouse, markets_df: DataFrame) -> DataFrame:
    latest_df = predictions.get_latest_per_market(
        warehouse.rows_of("prediction_history", markets_df)
    ).selectExpr(
        "market_id", "obs_date as scored_through", "regime_label as stored_label"
    )
    return materialize(latest_df, "newest-predictions")


def _resolve_feature_history(
    warehouse: Warehouse, days_df: DataFrame, markets_df: DataFrame
) -> DataFrame:
    """Return the history in state. Backfilled markets use the stored mart up to its last date."""
    state_df = days_df.filter("not is_late").select("market_id", *sequences.DAY_FIELDS)
    if not warehouse.table("backfills").exists():
        return state_df
    backfilled_df = warehouse.rows_of("backfills", markets_df)
    mart_df = warehouse.rows_of("regime_feature_mart", backfilled_df).select(
        state_df.columns
    )
    mart_end_df = mart_df.groupBy("market_id").agg(F.max("obs_date").alias("mart_end"))
    after_mart_df = state_df.join(mart_end_df, "market_id", "left").filter(
        "(obs_date > mart_end) is not false"
    )
    return mart_df.dropna(subset="obs_date").union(after_mart_df.drop("mart_end"))


def _score_days(
    days_df: DataFrame, date_ranges_df: DataFrame, models: DataFrame
) -> DataFrame:
    """Score the days in each market's date range that are after its `scored_through` date.

    A null bound leaves that end of the range open.
    """
    scored_through = greatest("scored_through", date_sub("first_arrived", 1))
    truncated_days = expr(
        "filter(days, day -> (day.obs_date <= last_arrived) is not false)"
    )
    sequences_df = sequences.prevent_broadcast(sequences.pack_sequences(days_df)).join(
        date_ranges_df, "market_id"
    )
    sequences_df = sequences_df.withColumns(
        {"days": truncated_days, "scored_through": scored_through}
    )
    last_day = array_max("days.obs_date")
    pending_df = sequences_df.filter(
        last_day.isNotNull() & predictions.is_unscored(last_day)
    )
    scored_df = inference.predict_as_of(pending_df, models)
    return scored_df.withColumn("scored_at", datetime_literal(utc_now()))


def _with_shift_flag(scored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    lagged_label = lag("regime_label").over(
        Window.partitionBy("market_id").orderBy("obs_date")
    )
    joined_df = scored_df.join(latest_df, "market_id", "left")
    labelled_df = joined_df.withColumn(
        "previous_label", coalesce(lagged_label, "stored_label")
    )
    return labelled_df.withColumn("is_shift", predictions.is_shift())
