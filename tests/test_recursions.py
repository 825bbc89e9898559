"""Tests comparing the vectorised HMM recursions with brute-force path enumeration and row-by-row Baum-Welch."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from tests import textbook
from tests.building import random_params
from tidemark.regimes import chain, gaussian
from tidemark.regimes.gaussian import FitConfig, Hmm, Sample

LEFT_TO_RIGHT_PARAMS = {"start_prob": [1.0, 0.0], "trans": [[0.9, 0.1], [0.0, 1.0]]}
WELL_SEPARATED_PARAMS = {"means": [[0.0], [60.0]], "covars": [[[1.0]], [[1.0]]]}


def _fit(params, observations, sequence_starts=(0,), config=FitConfig()):
    sample = (
        gaussian.prepare_sample(observations)
        if len(sequence_starts) == 1
        else Sample(observations, sequence_starts)
    )
    return gaussian.fit(sample.expect, Hmm.stack([Hmm.from_params(params)]), config)


def _assert_matches_reference(params, sequences, max_updates=1000):
    sequence_starts = np.cumsum([0, *map(len, sequences[:-1])])
    config = FitConfig(max_updates, 1e-4 * len(sequences))
    fits = _fit(params, np.concatenate(sequences), sequence_starts, config)
    expected_params, log_likelihoods = textbook.baum_welch(
        params, sequences, max_updates
    )
    assert fits.n_updates[0] == len(log_likelihoods) - 1
    assert_allclose(fits.start_log_likelihood, log_likelihoods[0], rtol=1e-9)
    assert_allclose(fits.log_likelihood, log_likelihoods[-1], rtol=1e-9)
    for name, values in fits.models.pick(0)._asdict().items():
        assert_allclose(values, expected_params[name], atol=1e-8, err_msg=name)
    return fits


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    states=st.integers(1, 4),
    length=st.integers(1, 7),
    spread=st.sampled_from([1.0, 300.0]),
    one_way=st.booleans(),
)
def test_recursions_match_brute_force_path_enumeration(
    seed, states, length, spread, one_way
):
    rng = np.random.default_rng(seed)
    params = random_params(rng, states, 2)
    if one_way:
        upper = np.triu(params["trans"])
        params |= {
            "start_prob": np.eye(states)[0],
            "trans": upper / upper.sum(1, keepdims=True),
        }
    observations = rng.normal(0, spread, (length, 2))
    log_likelihood, path, posteriors = textbook.enumerate_paths(params, observations)

    model = Hmm.from_params(params)
    log_steps = gaussian.build_log_steps(model, observations)
    forward, backward = chain.forward_backward(log_steps)
    assert_allclose(
        gaussian.log_likelihood(model, observations), log_likelihood, rtol=1e-11
    )
    assert chain.viterbi_path(log_steps).tolist() == path
    assert_allclose(chain.softmax(forward + backward).T, posteriors, atol=1e-9)
    for end in range(length):
        _, prefix_path, prefix_posteriors = textbook.enumerate_paths(
            params, observations[: end + 1]
        )
        assert chain.best_so_far(log_steps)[:, end].argmax() == prefix_path[-1]
        assert_allclose(
            chain.softmax(forward)[:, end], prefix_posteriors[-1], atol=1e-9
        )

    reference = textbook.ReferenceDecoding(params, observations)
    assert (reference.log_likelihood, reference.path) == (
        pytest.approx(log_likelihood),
        path,
    )
    assert_allclose(reference.posteriors, posteriors, atol=1e-9)


@pytest.mark.parametrize("length", [1, 2, 3, 12, 13, 1000, 1025])
def test_pairing_order_is_permutation_with_fixed_endpoints(length):
    order = chain.pairing_order(length)
    assert sorted(order) == list(range(length))
    assert (order[0], order[-1]) == (0, length - 1)


def test_extreme_outlier_does_not_reduce_precision_of_neighbours():
    rng = np.random.default_rng(8)
    params = random_params(rng, 3, 2)
    observations = rng.normal(size=(30, 2))
    observations[11] = 1e9
    log_steps = gaussian.build_log_steps(Hmm.from_params(params), observations)
    reference = textbook.ReferenceDecoding(params, observations)
    assert_allclose(
        chain.softmax(sum(chain.forward_backward(log_steps))).T, reference.posteriors
    )
    assert chain.viterbi_path(log_steps).tolist() == reference.path


def test_viterbi_does_not_mix_tied_paths():
    symmetric_model = Hmm(
        np.full(2, 0.5),
        np.array([[0.0, 1], [1, 0]]),
        np.zeros((2, 1)),
        np.ones((2, 1, 1)),
    )
    observations = np.random.default_rng(0).normal(size=(101, 1))
    path = chain.viterbi_path(gaussian.build_log_steps(symmetric_model, observations))
    assert (np.abs(np.diff(path)) == 1).all()


@pytest.mark.parametrize("lengths", [[1], [2], [120], [40, 1, 75]])
def test_fit_matches_reference_on_collinear_features(lengths):
    rng = np.random.default_rng(3)
    random_walks = [np.cumsum(rng.normal(0, 0.3, (length, 2)), 0) for length in lengths]
    sequences = [np.column_stack([walk, walk.mean(1)]) for walk in random_walks]
    assert _assert_matches_reference(random_params(rng, 3, 3), sequences).converged[0]


def test_fit_preserves_zero_probability_transitions():
    observations = np.array([[60.0], [0.1], [59.0], [61.0], [-0.2], [0.3], [60.5]])
    fits = _assert_matches_reference(
        LEFT_TO_RIGHT_PARAMS | WELL_SEPARATED_PARAMS, [observations]
    )
    assert fits.models.trans[0, 1, 0] == 0 and fits.models.start_prob[0, 1] == 0


def test_fit_is_numerically_stable_with_large_offset():
    rng = np.random.default_rng(6)
    observations = rng.normal(size=(90, 2)) + [3e7, 0]
    observations[30:60, 1] += 5
    params = random_params(rng, 2, 2) | {
        "means": [[0, 0], [0, 4]],
        "covars": [np.eye(2)] * 2,
    }
    _, log_likelihoods = textbook.baum_welch(params, [observations])
    assert_allclose(
        _fit(params, observations).log_likelihood, log_likelihoods[-1], rtol=1e-7
    )


def test_unvisited_state_keeps_initial_parameters():
    params = {
        "start_prob": [0.5, 0.5],
        "trans": [[0.5, 0.5], [0.3, 0.7]],
    } | WELL_SEPARATED_PARAMS
    fitted = _assert_matches_reference(
        params, [np.array([[0.1], [-0.4], [0.6]])]
    ).models.pick(0)
    assert (fitted.means[1, 0], fitted.covars[1, 0, 0], *fitted.trans[1]) == (
        60,
        1,
        0.3,
        0.7,
    )


def test_reaching_max_updates_is_not_reported_as_converged():
    rng = np.random.default_rng(4)
    fits = _assert_matches_reference(
        random_params(rng, 2, 2), [rng.normal(size=(80, 2))], 2
    )
    assert (fits.n_updates[0], fits.converged[0]) == (2, False)


def test_batched_fit_matches_individual_fits_and_isolates_invalid_model():
    rng = np.random.default_rng(5)
    observations = np.cumsum(rng.normal(0, 0.2, (150, 2)), 0)
    initial_params = [random_params(rng, 2, 2) for _ in range(5)]
    initial_params[2]["covars"] = -np.array(initial_params[2]["covars"])
    stacked_models = Hmm.stack([Hmm.from_params(params) for params in initial_params])
    batched_fits = gaussian.fit(
        Sample(observations).expect, stacked_models, FitConfig()
    )
    assert np.isnan(batched_fits.log_likelihood[2]) and not batched_fits.converged[2]
    for index in (0, 1, 3, 4):
        single_fit = _fit(initial_params[index], observations)
        assert batched_fits.n_updates[index] == single_fit.n_updates[0]
        assert_allclose(
            batched_fits.models.means[index], single_fit.models.means[0], atol=1e-9
        )
