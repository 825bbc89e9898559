"""HMM inference on per-market sequences: log-likelihoods, Viterbi paths and posteriors.

Models come from `registry.filter_usable_models` and sequences from `sequences.pack_sequences`.
A market's rows are treated as consecutive time steps, regardless of gaps between their dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, posexplode

from tidemark.functions.columns import only
from tidemark.regimes import chain, gaussian
from tidemark.regimes.predictions import REPORTED_REGIMES
from tidemark.regimes.sequences import (
    bundle_with_sequences,
    map_sequences,
    build_scaled_matrix,
    prevent_broadcast,
)

_MODEL_INPUT_COLS = ("params", "feature_cols")
_DECODED_SCHEMA = """obs_date date, hy_oas double, stress_composite double,
    regime_state int, state_probs array<double>"""
_POINT_IN_TIME_SCHEMA = (
    "obs_date date, regime_state int, state_probs array<double>, hindsight_state int"
)


def _build_log_steps(
    days: pa.StructArray, params: dict, feature_cols: list[str]
) -> np.ndarray:
    rows = build_scaled_matrix(days, params, feature_cols)
    return gaussian.build_log_steps(gaussian.Hmm.from_params(params), rows)


def _compute_model_likelihoods(
    days: pa.StructArray, number: str, models: list[dict]
) -> list:
    def compute_log_likelihood(model: dict) -> float:
        rows = build_scaled_matrix(days, model["params"], model["feature_cols"])
        return gaussian.log_likelihood(gaussian.Hmm.from_params(model["params"]), rows)

    return [
        np.array([model[number] for model in models]),
        np.full(len(models), len(days)),
        pa.array(
            [
                compute_log_likelihood(model) if model["params"] else None
                for model in models
            ],
            pa.float64(),
        ),
    ]


def _select_unscored_days(
    days: pa.StructArray,
    scored_through: date | None,
    states: np.ndarray,
    log_weights: np.ndarray,
) -> list:
    passthrough_cols = [
        days.field(name) for name in ("obs_date", "hy_oas", "stress_composite")
    ]
    n_scored = (
        np.asarray(days.field("obs_date")) <= np.datetime64(scored_through, "D")
    ).sum()
    return [
        column[n_scored:]
        for column in [*passthrough_cols, states, chain.softmax(log_weights).T]
    ]


def _decode_sequence(
    days: pa.StructArray, scored_through: date | None = None, **model
) -> list:
    steps = _build_log_steps(days, **model)
    forward, backward = chain.forward_backward(steps)
    return _select_unscored_days(
        days, scored_through, chain.viterbi_path(steps), forward + backward
    )


def _decode_with_hindsight(days: pa.StructArray, **model) -> list:
    steps = _build_log_steps(days, **model)
    as_of_states = chain.best_so_far(steps).argmax(0)
    hindsight_states = chain.viterbi_path(steps)
    # Both decodings use the same data on the latest day, so they must break ties the same way.
    as_of_states[-1] = hindsight_states[-1]
    filtered_probs = chain.softmax(chain.forward_backward(steps)[0]).T
    return [days.field("obs_date"), as_of_states, filtered_probs, hindsight_states]


def _decode_as_of(
    days: pa.StructArray,
    scored_through: date | None = None,
    settled_before: date | None = None,
    **model,
) -> list:
    steps = _build_log_steps(days, **model)
    states = chain.best_so_far(steps).argmax(0)
    log_weights = chain.forward_backward(steps)[0]
    if n_settled := (
        np.asarray(days.field("obs_date")) < np.datetime64(settled_before, "D")
    ).sum():
        states[:n_settled] = chain.viterbi_path(steps[..., :n_settled])
        log_weights[:, :n_settled] += chain.forward_backward(steps[..., :n_settled])[1]
    return _select_unscored_days(days, scored_through, states, log_weights)


def state_label(state_col: str = "regime_state") -> Column:
    """Look up the regime label that the row's model assigns to the state in `state_col`."""
    return col("labels")[col(state_col)]


def probability_columns() -> list[Column]:
    """Extract `prob_<label>` from `state_probs` per reported regime; null if the model lacks it."""
    return [
        get("state_probs", array_position("labels", label).cast("int") - 1).alias(
            f"prob_{label}"
        )
        for label in REPORTED_REGIMES
    ]


def prediction_columns() -> list[Column | str]:
    """Return the columns that project a decoded row onto the prediction schema."""
    return [
        "market_id",
        "obs_date",
        state_label().alias("regime_label"),
        "regime_state",
        *probability_columns(),
        "hy_oas",
        "stress_composite",
    ]


def compute_log_likelihoods(
    sequences: DataFrame, models: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compute `n_obs` and the total `log_likelihood` per model, for any number of models per market.

    `key_cols` identifies a model, starting with the market and ending with a version or restart
    number. A model with null `params` gets a null log-likelihood.
    """
    *group_cols, number_col = key_cols
    bundles = bundle_with_sequences(
        models, sequences, group_cols, number_col, *_MODEL_INPUT_COLS
    )
    output_schema = f"{number_col} {dict(models.dtypes)[number_col]}, n_obs bigint, log_likelihood double"
    return map_sequences(
        bundles,
        partial(_compute_model_likelihoods, number=number_col),
        ["models"],
        output_schema,
    )


def decode(sequences: DataFrame, models: DataFrame) -> DataFrame:
    """Return the Viterbi state and `state_probs` per model and day, given the full sequence.

    If a sequence has a `scored_through` date, the task emits only the days after it.
    """
    joined = prevent_broadcast(sequences).join(models, "market_id")
    input_cols = [*_MODEL_INPUT_COLS, *only(sequences.columns, ["scored_through"])]
    return map_sequences(joined, _decode_sequence, input_cols, _DECODED_SCHEMA)


def predict(sequences: DataFrame, models: DataFrame) -> DataFrame:
    """Return one prediction per day for each market that has a model."""
    return decode(sequences, models).select(prediction_columns())


def predict_as_of(sequences: DataFrame, models: DataFrame) -> DataFrame:
    """Like `predict`, but score each day using only the observations up to and including it.

    If a sequence has a `settled_before` date, the days before it are decoded jointly instead.
    """
    joined = prevent_broadcast(sequences).join(models, "market_id")
    input_cols = [
        *_MODEL_INPUT_COLS,
        *only(sequences.columns, ["scored_through", "settled_before"]),
    ]
    return map_sequences(joined, _decode_as_of, input_cols, _DECODED_SCHEMA).select(
        prediction_columns()
    )


def posteriors(sequences: DataFrame, models: DataFrame) -> DataFrame:
    """Return each state's daily posterior probability and whether it is on the Viterbi path."""
    return (
        decode(sequences, models)
        .select("*", posexplode("state_probs").alias("state", "probability"))
        .select(
            "market_id",
            "obs_date",
            col("state").alias("regime_state"),
            state_label("state").alias("regime_label"),
            "probability",
            (col("state") == col("regime_state")).alias("on_path"),
        )
    )


def predict_point_in_time(sequences: DataFrame, models: DataFrame) -> DataFrame:
    """Return each day's point-in-time prediction alongside its full-sequence (hindsight) label.

    One forward pass covers all days, so the sequence is not decoded again for each day.
    """
    joined = prevent_broadcast(sequences).join(models, "market_id")
    return map_sequences(
        joined, _decode_with_hindsight, _MODEL_INPUT_COLS, _POINT_IN_TIME_SCHEMA
    ).select(
        "market_id",
        "obs_date",
        state_label().alias("regime_label"),
        *probability_columns(),
        state_label("hindsight_state").alias("hindsight_label"),
        (col("regime_state") != col("hindsight_state")).alias("revised"),
    )
