"""Gaussian emissions and the Baum-Welch update (Rabiner, 1989) for rows within a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidemark.regimes import chain

# A state or transition row whose expected count is below this keeps its current parameters.
MIN_EXPECTED_COUNT = 1e-10

# The fast E-step clips weights to these floors to prevent underflow. It is recomputed in log space
# whenever the floors account for more than `MAX_LEAK` of the probability mass.
TRANSITION_FLOOR = 1e-40
_EMISSION_FLOOR = 1e-105
MAX_LEAK = 1e-20

# Standardised rows stay within this bound, but may exceed it if the scaler was fit on other data.
_MAX_UNCENTERED_OFFSET = 100.0


@dataclass(frozen=True)
class FitConfig:
    """Stopping criteria, and a ridge term to keep covariances of collinear features invertible."""

    max_updates: int = 1000
    min_gain: float = 1e-4
    ridge: float = 1e-3


class Hmm(NamedTuple):
    """Parameters of one HMM or, with an extra leading axis, a batch of equally sized HMMs."""

    start_prob: np.ndarray
    trans: np.ndarray
    means: np.ndarray
    covars: np.ndarray

    @classmethod
    def from_params(cls, params: Mapping[str, list]) -> Hmm:
        return cls(*(np.array(params[name], dtype=float) for name in cls._fields))

    @classmethod
    def sticky(cls, means: np.ndarray, covars: np.ndarray, stay: float) -> Hmm:
        """Build a model with self-transition probability `stay`.

        The start probabilities and the off-diagonal transition probabilities are uniform.
        """
        n_states = len(means)
        trans = np.full((n_states, n_states), (1 - stay) / max(n_states - 1, 1))
        np.fill_diagonal(trans, stay if n_states > 1 else 1.0)
        return cls(
            np.full(n_states, 1 / n_states),
            trans,
            np.asarray(means),
            np.asarray(covars),
        )

    @classmethod
    def stack(cls, models: list[Hmm]) -> Hmm:
        return cls(*map(np.stack, zip(*models)))

    def pick(self, index) -> Hmm:
        return Hmm(*(field[index] for field in self))


class SufficientStats(NamedTuple):
    """Sufficient statistics for a batch of models, additive across `Sample`s.

    A state's `moments` are the posterior-weighted sum of the outer products of (x - origin, 1), so
    one matrix holds its occupancy, weighted sum and scatter matrix.
    """

    log_likelihood: np.ndarray
    starts: np.ndarray
    moves: np.ndarray
    moments: np.ndarray
    origins: np.ndarray


def _cholesky(covars: np.ndarray) -> np.ndarray:
    """Return Cholesky factors, with NaN where factorisation fails so only that fit is affected."""
    try:
        return np.linalg.cholesky(covars)
    except np.linalg.LinAlgError:
        if covars.ndim == 2:
            return np.full_like(covars, np.nan)
        return np.stack([_cholesky(covar) for covar in covars])


def _whitening_params(covars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each state's whitening matrix and log normalisation constant."""
    cholesky_factors = _cholesky(covars)
    log_norm = -np.log(np.sqrt(2 * np.pi) * cholesky_factors.diagonal(0, -2, -1)).sum(
        -1
    )
    return np.linalg.inv(cholesky_factors), log_norm


def log_densities(model: Hmm, rows: np.ndarray) -> np.ndarray:
    """Return the K x T emission log densities of the T x d rows, per model."""
    whitening, log_norm = _whitening_params(model.covars)
    deviations = whitening @ (rows.T - model.means[..., None])
    return log_norm[..., None] - 0.5 * np.square(deviations).sum(-2)


def _build_relative_steps(
    model: Hmm, log_emissions: np.ndarray, start_indices
) -> np.ndarray:
    # Subtract each row's maximum so an outlier's density can't cost the transition terms precision.
    relative = log_emissions - log_emissions.max(0)
    steps = chain.log(model.trans)[:, :, None] + relative
    start_indices = np.asarray(start_indices, dtype=np.intp)
    steps[:, :, start_indices] = (
        chain.log(model.start_prob)[:, None] + relative[:, start_indices]
    )
    return steps


def build_log_steps(model: Hmm, rows: np.ndarray, start_indices=(0,)) -> np.ndarray:
    """Build the K x K x T log step matrices of one model, up to a constant per row.

    `start_indices` gives the first row of each sequence.
    """
    return _build_relative_steps(model, log_densities(model, rows), start_indices)


def log_likelihood(model: Hmm, rows: np.ndarray) -> float:
    """Return the log-likelihood of one sequence under one model, marginalised over state paths."""
    log_emissions = log_densities(model, rows)
    reduced_step = chain.reduce_steps(_build_relative_steps(model, log_emissions, [0]))
    return float(chain.log_sum(reduced_step[0], 0) + log_emissions.max(0).sum())


class Sample:
    """Rows preprocessed for repeated E-steps; `start_indices` gives each sequence's first row.

    The outer product of (x, 1) with itself is cached for each row, so the densities and weighted
    moments of a whole batch of models each take a single matrix multiplication.
    """

    def __init__(self, rows: np.ndarray, start_indices=(0,)):
        self.order = chain.pairing_order(len(rows))
        self.padded = np.column_stack([rows[self.order], np.ones(len(rows))])
        self.width = self.padded.shape[1]
        self.products = (self.padded[:, :, None] * self.padded[:, None]).reshape(
            len(rows), -1
        )
        self.firsts = self.order.argsort()[np.asarray(start_indices)]

    def moments(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted sums of the outer products and the origins they are taken about.

        `weights` has shape states x models x rows.
        """
        sums = weights.reshape(-1, weights.shape[-1]) @ self.products
        sums = sums.reshape(*weights.shape[:2], self.width, self.width).swapaxes(0, 1)
        return sums, np.zeros((*sums.shape[:2], self.width - 1))

    def expect(self, models: Hmm) -> SufficientStats:
        """Run the E-step for a batch of models."""
        log_emissions = self._log_densities(models)
        stats, leaked_mass = self._expect_with_floors(models, log_emissions)
        inexact_indices = np.flatnonzero(leaked_mass > MAX_LEAK)
        if len(inexact_indices):
            exact_stats = self._expect_with_logs(
                models.pick(inexact_indices), log_emissions[:, inexact_indices]
            )
            for field, values in zip(stats, exact_stats):
                field[inexact_indices] = values
        return stats

    def _log_densities(self, models: Hmm) -> np.ndarray:
        """Return states x models x rows log densities, computed as quadratic forms in (x, 1)."""
        whitening, log_norm = _whitening_params(models.covars)
        affine = np.concatenate([whitening, -whitening @ models.means[..., None]], -1)
        quadratic_forms = -0.5 * (affine.swapaxes(-1, -2) @ affine)
        quadratic_forms[..., -1, -1] += log_norm
        flat = (
            quadratic_forms.swapaxes(0, 1).reshape(-1, self.width**2) @ self.products.T
        )
        return flat.reshape(*log_norm.T.shape, -1)

    def _expect_with_floors(
        self, models: Hmm, log_emissions: np.ndarray
    ) -> tuple[SufficientStats, np.ndarray]:
        """Return the statistics and each model's expected transition count due to the floor.

        The log-likelihood gradient for a transition is its expected count per unit of probability.
        Counts multiply it by the unclipped probability, so impossible transitions stay impossible.
        """
        max_log_emission = log_emissions.max(0)
        emissions = np.exp(log_emissions - max_log_emission)
        clipped_emissions = np.maximum(emissions, _EMISSION_FLOOR)
        clipped_start = np.maximum(models.start_prob, TRANSITION_FLOOR)
        clipped_trans = np.maximum(models.trans, TRANSITION_FLOOR)
        steps = np.multiply(
            clipped_trans.transpose(1, 2, 0)[..., None], clipped_emissions, order="C"
        )
        steps[..., self.firsts] = (
            clipped_start.T[..., None] * clipped_emissions[..., self.firsts]
        )

        prefix, suffix = chain.prefix_suffix_scan(steps, chain.plain_product)
        prefix, suffix = prefix[0], suffix[:, 0]
        forward = np.einsum("i...,ij...->j...", prefix, steps)
        suffix /= np.einsum("j...,j...->...", forward, suffix)
        weighted_suffix = emissions * suffix
        start_grad = weighted_suffix[..., self.firsts].sum(-1).T
        weighted_suffix[..., self.firsts] = 0.0
        trans_grad = prefix.transpose(1, 0, 2) @ weighted_suffix.transpose(1, 2, 0)

        stats = SufficientStats(
            (np.log(forward.sum(0)) + max_log_emission).sum(-1),
            models.start_prob * start_grad,
            models.trans * trans_grad,
            *self.moments(forward * suffix),
        )
        leaked_mass = ((clipped_start - models.start_prob) * start_grad).sum(1)
        return stats, leaked_mass + ((clipped_trans - models.trans) * trans_grad).sum(
            (1, 2)
        )

    def _expect_with_logs(
        self, models: Hmm, log_emissions: np.ndarray
    ) -> SufficientStats:
        """Run an exact log-space E-step, for models whose data favours a near-zero transition."""
        steps = chain.log(models.trans).transpose(1, 2, 0)[..., None] + log_emissions
        initial_steps = (
            chain.log(models.start_prob).T[..., None] + log_emissions[..., self.firsts]
        )
        steps[..., self.firsts] = initial_steps

        prefix, suffix = chain.prefix_suffix_scan(steps, chain.sum_product)
        forward = prefix.swapaxes(0, 1) + steps
        log_likelihoods = (
            chain.log_sum(forward, (0, 1)) - chain.log_sum(prefix, (0, 1))
        ).sum(-1)
        joint = forward + suffix.swapaxes(0, 1)
        joint = np.exp(joint - chain.log_sum(joint, (0, 1)))
        posteriors = joint.sum(0)
        joint[..., self.firsts] = 0.0
        start_counts = posteriors[..., self.firsts].sum(-1).T
        trans_counts = joint.sum(-1).transpose(2, 0, 1)
        return SufficientStats(
            log_likelihoods, start_counts, trans_counts, *self.moments(posteriors)
        )


class CenteredSample(Sample):
    """A slower `Sample` that centers rows far from zero to avoid catastrophic cancellation."""

    def moments(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = weights.swapaxes(0, 1)
        sums = weights @ self.padded
        origins = sums / np.maximum(sums[..., -1:], MIN_EXPECTED_COUNT)
        origins[..., -1] = 0.0
        centered = self.padded - origins[..., None, :]
        return (
            centered.swapaxes(-1, -2) @ (weights[..., None] * centered),
            origins[..., :-1],
        )

    def _log_densities(self, models: Hmm) -> np.ndarray:
        return log_densities(models, self.padded[:, :-1]).swapaxes(0, 1)


def prepare_sample(rows: np.ndarray) -> Sample:
    """Wrap one sequence in the fastest `Sample` implementation that preserves its precision."""
    return (
        Sample(rows)
        if np.abs(rows).max() <= _MAX_UNCENTERED_OFFSET
        else CenteredSample(rows)
    )


def update(models: Hmm, stats: SufficientStats, ridge: float) -> Hmm:
    """Run the M-step for a batch of models."""
    outgoing_counts = stats.moves.sum(-1, keepdims=True)
    trans = stats.moves / np.maximum(outgoing_counts, MIN_EXPECTED_COUNT)

    occupancy = stats.moments[..., -1:, -1:]
    normalised_moments = stats.moments / np.maximum(occupancy, MIN_EXPECTED_COUNT)
    means = normalised_moments[..., -1, :-1]
    covars = (
        normalised_moments[..., :-1, :-1] - means[..., :, None] * means[..., None, :]
    )
    covars = (covars + covars.swapaxes(-1, -2)) / 2 + ridge * np.eye(means.shape[-1])

    is_unused = occupancy < MIN_EXPECTED_COUNT
    return Hmm(
        stats.starts / stats.starts.sum(-1, keepdims=True),
        np.where(outgoing_counts < MIN_EXPECTED_COUNT, models.trans, trans),
        np.where(is_unused[..., 0], models.means, stats.origins + means),
        np.where(is_unused, models.covars, covars),
    )


class FitResults(NamedTuple):
    """Results of fitting a batch of models. A failed fit has a NaN log-likelihood."""

    models: Hmm
    start_log_likelihood: np.ndarray
    log_likelihood: np.ndarray
    n_updates: np.ndarray
    converged: np.ndarray


def fit(
    e_step: Callable[[Hmm], SufficientStats], initial_models: Hmm, config: FitConfig
) -> FitResults:
    """Fit a batch of models with EM, stopping each once its gain falls below `config.min_gain`.

    `e_step` is either `Sample.expect` within a task, or a Spark job that sums its results.
    """
    return fit_with_indices(lambda models, _: e_step(models), initial_models, config)


def fit_with_indices(
    e_step: Callable[[Hmm, np.ndarray], SufficientStats],
    initial_models: Hmm,
    config: FitConfig,
) -> FitResults:
    """Like `fit`, but also pass `e_step` the indices of the active models in `initial_models`."""
    active_indices = np.arange(len(initial_models.start_prob))
    stats = e_step(initial_models, active_indices)
    prev_log_likelihood = stats.log_likelihood
    models = update(initial_models, stats, config.ridge)
    results = FitResults(
        initial_models.pick(active_indices),
        prev_log_likelihood,
        prev_log_likelihood.copy(),
        np.zeros(len(active_indices), np.int32),
        np.zeros(len(active_indices), bool),
    )
    for n_updates in range(1, config.max_updates + 1):
        stats = e_step(models, active_indices)
        gain = stats.log_likelihood - prev_log_likelihood
        still_active = (gain >= config.min_gain) & (n_updates < config.max_updates)
        for field, values in zip(results.models, models.pick(~still_active)):
            field[active_indices[~still_active]] = values
        results.log_likelihood[active_indices] = stats.log_likelihood
        results.n_updates[active_indices] = n_updates
        results.converged[active_indices] = gain < config.min_gain
        if not still_active.any():
            break
        active_indices = active_indices[still_active]
        prev_log_likelihood = stats.log_likelihood[still_active]
        models = update(models, stats, config.ridge).pick(still_active)
    return results
