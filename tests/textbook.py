"""Naive row-by-row hidden Markov model implementation, used as a reference in tests."""

from __future__ import annotations

import itertools
import json
from datetime import date
from functools import cache

import numpy as np
import pandas as pd

from tests.building import read_rows
from tidemark.queries.ingestion import SERIES_BACKFILL_SQL
from tidemark.series.features import MODEL_FEATURES

REPORTED_REGIMES = ("compression", "elevated", "stress")
logsumexp = np.logaddexp.reduce


def _log_probabilities(
    params: dict, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    log_emissions = []
    for mean, covar in zip(params["means"], np.array(params["covars"])):
        residuals = rows - mean
        mahalanobis_sq = (residuals * np.linalg.solve(covar, residuals.T).T).sum(1)
        log_emissions.append(
            -0.5 * (mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covar)[1])
        )
    with np.errstate(divide="ignore"):
        return (
            np.log(params["start_prob"]),
            np.log(params["trans"]),
            np.array(log_emissions).T,
        )


def enumerate_paths(
    params: dict, rows: np.ndarray
) -> tuple[float, list[int], np.ndarray]:
    """Compute the log-likelihood, most likely path and posteriors by enumerating all state paths."""
    log_start, log_trans, log_emissions = _log_probabilities(params, rows)
    paths = np.array(list(itertools.product(range(len(log_start)), repeat=len(rows))))
    log_weights = log_start[paths[:, 0]] + log_trans[paths[:, :-1], paths[:, 1:]].sum(1)
    log_weights += log_emissions[np.arange(len(rows)), paths].sum(1)
    weights = np.exp(log_weights - log_weights.max())
    posteriors = np.einsum(
        "p,ptk->tk", weights / weights.sum(), np.eye(len(log_start))[paths]
    )
    return logsumexp(log_weights), paths[log_weights.argmax()].tolist(), posteriors


class ReferenceDecoding:
    """Results of the forward, backward and Viterbi recursions, computed in extended precision."""

    def __init__(self, params: dict, rows: np.ndarray):
        log_start, log_trans, log_emissions = (
            arr.astype(np.longdouble) for arr in _log_probabilities(params, rows)
        )
        row_max = log_emissions.max(1, keepdims=True)
        log_emissions = log_emissions - row_max
        forward, viterbi, backward = (np.zeros_like(log_emissions) for _ in range(3))
        forward[0] = viterbi[0] = log_start + log_emissions[0]
        for t in range(1, len(rows)):
            forward[t] = (
                logsumexp(forward[t - 1][:, None] + log_trans) + log_emissions[t]
            )
            viterbi[t] = (viterbi[t - 1][:, None] + log_trans).max(0) + log_emissions[t]
        path = [viterbi[-1].argmax()]
        for t in range(len(rows) - 2, -1, -1):
            backward[t] = logsumexp(
                log_trans + log_emissions[t + 1] + backward[t + 1], 1
            )
            path.append((viterbi[t] + log_trans[:, path[-1]]).argmax())
        log_norm = logsumexp(forward[-1])
        log_future = (log_emissions + backward)[1:, None]

        self.log_likelihood = float(log_norm + row_max.sum())
        self.path = [int(state) for state in reversed(path)]
        self.best_so_far = viterbi.argmax(1).tolist()
        self.filtered = _softmax(forward)
        self.posteriors = _softmax(forward + backward)
        self.moves = (
            np.exp(forward[:-1, :, None] + log_trans + log_future - log_norm)
            .sum(0)
            .astype(float)
        )


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max(1, keepdims=True))
    return (weights / weights.sum(1, keepdims=True)).astype(float)


def _reestimate_params(
    params: dict, sequences: list[np.ndarray], decodings: list[ReferenceDecoding]
) -> dict:
    rows = np.concatenate(sequences)
    posteriors = np.concatenate([decoding.posteriors for decoding in decodings])
    transition_counts = sum(decoding.moves for decoding in decodings)
    new_params = {name: np.array(values, float) for name, values in params.items()}
    new_params["start_prob"] = np.mean(
        [decoding.posteriors[0] for decoding in decodings], 0
    )
    for state, weights in enumerate(posteriors.T):
        if transition_counts[state].sum() >= 1e-10:
            new_params["trans"][state] = (
                transition_counts[state] / transition_counts[state].sum()
            )
        if weights.sum() >= 1e-10:
            new_params["means"][state] = np.average(rows, 0, weights)
            covar = np.cov(rows.T, aweights=weights, bias=True)
            new_params["covars"][state] = covar + 1e-3 * np.eye(rows.shape[1])
    return new_params


def baum_welch(
    params: dict, sequences: list[np.ndarray], max_updates: int = 1000
) -> tuple[dict, list[float]]:
    """Return the fitted parameters and the total log-likelihood, initially and after each update."""
    log_likelihoods = []
    while True:
        decodings = [ReferenceDecoding(params, rows) for rows in sequences]
        log_likelihoods.append(sum(decoding.log_likelihood for decoding in decodings))
        improvement = (
            log_likelihoods[-1] - log_likelihoods[-2]
            if len(log_likelihoods) > 1
            else np.inf
        )
        if improvement < 1e-4 * len(sequences) or len(log_likelihoods) > max_updates:
            return params, log_likelihoods
        params = _reestimate_params(params, sequences, decodings)


def standardize(values: np.ndarray) -> np.ndarray:
    has_variance = values.min(0) < values.max(0)
    return np.where(
        has_variance,
        (values - values.mean(0)) / np.where(has_variance, values.std(0), 1),
        0,
    )


def scale_features(
    market_pdf: pd.DataFrame, params: dict, features=MODEL_FEATURES
) -> np.ndarray:
    return (market_pdf[list(features)].to_numpy() - params["scaler_mean"]) / params[
        "scaler_scale"
    ]


def is_usable(params: dict | None) -> bool:
    try:
        start, trans, means, covars, center, scale = (
            np.array(v, float) for v in params.values()
        )
        (n_states,), (n_features,) = start.shape, center.shape
        expected_shapes = [
            (n_states, n_states),
            (n_states, n_features),
            (n_states, n_features, n_features),
            (n_features,),
        ]
        assert [
            arr.shape for arr in (trans, means, covars, scale)
        ] == expected_shapes and n_features
        assert all(
            np.isfinite(arr).all()
            for arr in (start, trans, means, covars, center, scale)
        )
        assert all(
            row.min() >= 0 and abs(row.sum() - 1) <= 1e-6 for row in (start, *trans)
        )
        assert (
            scale.min() > 0 and np.abs(covars - covars.transpose(0, 2, 1)).max() <= 1e-9
        )
        np.linalg.cholesky(covars)
    except (AssertionError, AttributeError, TypeError, ValueError):
        return False
    return True


def get_state_names(params: dict) -> list[str]:
    levels = [mean[0] * params["scaler_scale"][0] for mean in params["means"]]
    sorted_states = sorted(range(len(levels)), key=levels.__getitem__)
    names = ["compression", "elevated", "wide"][: len(levels) - 1] + ["stress"]
    if not 2 <= len(levels) <= 4:
        names = [f"regime_{rank + 1}" for rank in range(len(levels))]
    return [names[sorted_states.index(state)] for state in range(len(levels))]


def read_valid_candidates(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "candidate_fits")
        if is_usable(row["params"])
        and np.shape(row["params"]["means"]) == (row["n_components"], 6)
    ]


def group_by_market(mart: pd.DataFrame) -> dict[int, pd.DataFrame]:
    return dict(iter(mart.sort_values("obs_date").groupby("market_id")))


def replace_history_table(sql: str, history_sql: str) -> str:
    """Rewrite a query to read from `history_sql` instead of the `series_history` table."""
    return f"with other as ({history_sql}) from (with series_history as (from other) from ({sql}))"


def get_latest_predictions(data_dir: str) -> dict[int, dict]:
    """Return the latest stored prediction for each market."""
    predictions = read_rows(data_dir, "prediction_history")
    sorted_predictions = sorted(
        predictions, key=lambda row: (row["obs_date"], row["scored_at"])
    )
    return {row["market_id"]: row for row in sorted_predictions}


def get_unscored_rows(rows: list[tuple], data_dir: str) -> list[tuple]:
    """Return rows newer than their market's latest stored prediction, appending the previous label."""
    latest_predictions = get_latest_predictions(data_dir)
    previous_labels = {
        market_id: row["regime_label"] for market_id, row in latest_predictions.items()
    }
    unscored_rows = []
    for market_id, obs_date, label, *rest in rows:
        if (
            market_id not in latest_predictions
            or obs_date > latest_predictions[market_id]["obs_date"]
        ):
            unscored_rows.append(
                (market_id, obs_date, label, *rest, previous_labels.get(market_id))
            )
            previous_labels[market_id] = label
    return unscored_rows


def _filter_market_days(mart: dict, date_predicate) -> dict:
    filtered = {
        market_id: pdf[pdf.obs_date.map(date_predicate)]
        for market_id, pdf in mart.items()
    }
    return {market_id: pdf for market_id, pdf in filtered.items() if len(pdf)}


def with_shift_from(rows: list[tuple]) -> list[tuple]:
    """Append the previous label to predictions that trigger an alert, and None to the rest.

    Rows must be sorted by market and date.
    """
    flagged_rows = []
    for _, market_rows in itertools.groupby(rows, lambda row: row[0]):
        *earlier, latest = market_rows
        shift_from = earlier[-1][2] if earlier and earlier[-1][2] != latest[2] else None
        flagged_rows += [*((*row, None) for row in earlier), (*latest, shift_from)]
    return flagged_rows
