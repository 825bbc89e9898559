"""Fit a single pooled model across all markets, with one Spark job per Baum-Welch iteration.

Expected counts are additive across sequences. Each task aggregates its cached blocks and emits only
the totals (under 200 numbers for three states), which are summed to compute the next model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, size

from tidemark.operators.scaling import scaler_aggregates
from tidemark.regimes import gaussian, params
from tidemark.regimes.gaussian import SufficientStats, FitConfig, Hmm
from tidemark.regimes.sequences import pack_sequences, build_scaled_matrix, to_arrow
from tidemark.schemas import MODEL_PARAMS_TYPE
from tidemark.series.features import MODEL_FEATURES
from tidemark.sources.scratch import materialize

BLOCK_ROWS = 16_384

_POOLED_FIT_SCHEMA = f"params {MODEL_PARAMS_TYPE}, log_likelihood double, n_updates int, converged boolean"


def default_initial_model() -> Hmm:
    """Return a sticky three-state HMM with unit variance and means of -1, 0 and 1 for all features."""
    n_features = len(MODEL_FEATURES)
    means = np.outer([-1.0, 0.0, 1.0], np.ones(n_features))
    return Hmm.sticky(means, np.tile(np.eye(n_features), (3, 1, 1)), stay=0.9)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Standardize sequences and concatenate them into blocks of about `BLOCK_ROWS` rows."""

    def build_block(sequences: list[np.ndarray]) -> pa.RecordBatch:
        lengths = [len(rows) for rows in sequences]
        serialized = np.concatenate(sequences).tobytes()
        return pa.record_batch({"rows": [serialized], "lengths": [lengths]})

    buffer, buffered_rows = [], 0
    for batch in batches:
        scalers = batch.select(["scaler_mean", "scaler_scale"]).to_pylist()
        for days, scaler in zip(batch["days"], scalers):
            buffer.append(build_scaled_matrix(days.values, scaler))
            buffered_rows += len(days)
            if buffered_rows >= BLOCK_ROWS:
                yield build_block(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield build_block(buffer)


def _compute_partition_counts(
    batches: Iterator[pa.RecordBatch], models: Hmm
) -> Iterator[pa.RecordBatch]:
    """Sum the expected counts over a partition and yield them as one flattened row."""
    total = 0.0
    for batch in batches:
        for rows, lengths in zip(batch["rows"], batch["lengths"].to_pylist()):
            matrix = np.frombuffer(rows.as_buffer()).reshape(sum(lengths), -1)
            counts = gaussian.Sample(matrix, np.cumsum([0, *lengths[:-1]])).expect(
                models
            )
            total = total + np.concatenate([field.ravel() for field in counts])
    if np.ndim(total):
        yield pa.record_batch({"counts": to_arrow(total[None])})


def _run_e_step(blocks: DataFrame, models: Hmm) -> SufficientStats:
    """Run the E-step over all blocks as a single Spark job."""
    partial_counts = blocks.mapInArrow(
        partial(_compute_partition_counts, models=models), "counts array<double>"
    )
    sums = (
        partial_counts.select(posexplode("counts")).groupBy("pos").sum("col").collect()
    )
    total = np.array([value for _, value in sorted(sums)])
    n_models, n_states, n_features = models.means.shape
    moments_shape = n_models, n_states, n_features + 1, n_features + 1
    shapes = [
        (n_models,),
        models.start_prob.shape,
        models.trans.shape,
        moments_shape,
        models.means.shape,
    ]
    fields = np.split(total, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
    return SufficientStats(
        *(field.reshape(shape) for field, shape in zip(fields, shapes))
    )


def fit_pooled(
    mart: DataFrame, initial_model: Hmm | None = None, config: FitConfig = FitConfig()
) -> DataFrame:
    """Fit one model to the standardized sequences of all markets.

    Returns one row, or none if the mart is empty. `config.min_gain` applies per sequence. Each market
    is standardized with its own scaler, so the scaler in the returned `params` is the identity.
    """
    spark = mart.sparkSession
    sequences = pack_sequences(mart, *scaler_aggregates(MODEL_FEATURES))
    blocks = sequences.mapInArrow(_to_blocks, "rows binary, lengths array<bigint>")
    blocks = materialize(blocks, "pooled-blocks").persist()
    try:
        (n_sequences,) = blocks.agg(F.sum(size("lengths"))).first()
        if not n_sequences:
            return spark.createDataFrame([], _POOLED_FIT_SCHEMA)
        fits = gaussian.fit(
            partial(_run_e_step, blocks),
            Hmm.stack([initial_model or default_initial_model()]),
            replace(config, min_gain=config.min_gain * n_sequences),
        )
    finally:
        blocks.unpersist()
    ones = np.ones((1, len(MODEL_FEATURES)))
    model_params = fits.models._asdict() | {
        "scaler_mean": 0 * ones,
        "scaler_scale": ones,
    }
    columns = [
        to_arrow(model_params),
        fits.log_likelihood,
        fits.n_updates,
        fits.converged,
    ]
    return spark.createDataFrame(
        pa.table(columns, ["params", "log_likelihood", "n_updates", "converged"]),
        _POOLED_FIT_SCHEMA,
    )


def summarize_model(fitted_model: DataFrame) -> DataFrame:
    """Return the label, mean, variance and self-transition probability per state and feature."""
    state = col("regime_state")
    feature = col("feature")
    return (
        params.with_state_labels(fitted_model)
        .select("*", posexplode("labels").alias("regime_state", "regime_label"))
        .select(
            "*", posexplode(lit(list(MODEL_FEATURES))).alias("feature", "feature_name")
        )
        .select(
            state,
            "feature_name",
            "regime_label",
            col("params.means")[state][feature].alias("feature_mean"),
            col("params.covars")[state][feature][feature].alias("feature_variance"),
            col("params.trans")[state][state].alias("stay_prob"),
            "log_likelihood",
        )
    )
