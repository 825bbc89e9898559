"""Hidden Markov model recursions over a bounded block of rows within a single task.

Each row is represented by a K x K *step* matrix, where entry (i, j) is the weight of transitioning
from state i to state j and emitting that row. The forward, backward and Viterbi recursions are all
associative products of these matrices (Hassan, Särkkä and García-Fernández, 2021), so NumPy
can reduce a block pairwise in log2(T) vectorised passes and Spark can combine blocks the same way.

Arrays have states on the leading axes and time on the last. A step matrix with identical rows is
independent of the previous state, which is how the start of a sequence is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

SemiringProduct = Callable[[np.ndarray, np.ndarray], np.ndarray]


def log(probabilities: np.ndarray) -> np.ndarray:
    """Return the natural logarithm, mapping zero to -inf without a warning."""
    with np.errstate(divide="ignore"):
        return np.log(probabilities)


def log_sum(terms: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along `axis`."""
    max_term = terms.max(axis, keepdims=True, initial=np.finfo(float).min)
    return log(np.exp(terms - max_term).sum(axis)) + max_term.squeeze(axis)


def softmax(log_weights: np.ndarray) -> np.ndarray:
    """Normalise log weights into probabilities along the first (state) axis."""
    weights = np.exp(log_weights - log_weights.max(0))
    return weights / weights.sum(0)


def sum_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two batches of log steps, summing over paths, up to a constant per pair."""
    weights = log_sum(left[:, :, None] + right, 1)
    return weights - weights.max((0, 1))


def max_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two batches of log steps, maximising over paths, up to a constant per pair."""
    weights = (left[:, :, None] + right).max(1)
    return weights - weights.max((0, 1))


def plain_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `sum_product` in linear space: much faster, but unsafe for near-zero weights."""
    weights = np.einsum("ij...,jk...->ik...", left, right)
    weights *= 1.0 / weights.sum((0, 1))
    return weights


def pairing_order(length: int) -> np.ndarray:
    """Return a time permutation that pairs the first half with the second on every scan pass."""
    if length == 1:
        return np.zeros(1, dtype=np.intp)
    half = length // 2
    even_indices = 2 * pairing_order(length - half)
    return np.concatenate(
        [even_indices[:half], even_indices[:half] + 1, even_indices[half:]]
    )


def _split_pairs(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    half = steps.shape[-1] // 2
    return steps[..., :half], steps[..., half : 2 * half], steps[..., 2 * half :]


def prefix_suffix_scan(
    steps: np.ndarray, product: SemiringProduct
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive prefix (1 x K) and suffix (K x 1) state weights for each step.

    Both the input and the results are in `pairing_order`.
    """
    if steps.shape[-1] == 1:
        uniform_weight = 1.0 / len(steps)
        return np.full_like(steps[:1], uniform_weight), np.full_like(
            steps[:, :1], uniform_weight
        )
    left, right, unpaired = _split_pairs(steps)
    half = left.shape[-1]
    prefix, suffix = prefix_suffix_scan(
        np.concatenate([product(left, right), unpaired], -1), product
    )
    left_prefix = prefix[..., :half]
    return (
        np.concatenate(
            [left_prefix, product(left_prefix, left), prefix[..., half:]], -1
        ),
        np.concatenate([product(right, suffix[..., :half]), suffix], -1),
    )


def _viterbi_transitions(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's source and target state on a Viterbi path, in `pairing_order`."""
    if steps.shape[-1] == 1:
        return np.unravel_index([steps.argmax()], steps.shape[:2])
    left, right, unpaired = _split_pairs(steps)
    half = left.shape[-1]
    source, target = _viterbi_transitions(
        np.concatenate([max_product(left, right), unpaired], -1)
    )
    pair_indices = np.arange(half)
    middle = (
        left[source[:half], :, pair_indices].T + right[:, target[:half], pair_indices]
    ).argmax(0)
    return np.concatenate([source[:half], middle, source[half:]]), np.concatenate(
        [middle, target]
    )


def viterbi_path(steps: np.ndarray) -> np.ndarray:
    """Return the most likely state sequence for log steps in time order."""
    order = pairing_order(steps.shape[-1])
    return _viterbi_transitions(steps.take(order, -1))[1].take(order.argsort())


def forward_backward(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the K x T forward and backward log weights for log steps in time order."""
    order = pairing_order(steps.shape[-1])
    prefix, suffix = prefix_suffix_scan(steps.take(order, -1), sum_product)
    time_order = order.argsort()
    return log_sum(prefix[0].take(time_order, -1)[:, None] + steps, 0), suffix[
        :, 0
    ].take(time_order, -1)


def best_so_far(steps: np.ndarray) -> np.ndarray:
    """Return K x T log weights of the best path ending in each state, for steps in time order."""
    order = pairing_order(steps.shape[-1])
    prefix, _ = prefix_suffix_scan(steps.take(order, -1), max_product)
    return (prefix[0].take(order.argsort(), -1)[:, None] + steps).max(0)


def reduce_steps(steps: np.ndarray, semiring_add: Callable = log_sum) -> np.ndarray:
    """Reduce a block to one K x K step by summing over paths, or maximising with `np.max`."""
    while steps.shape[-1] > 1:
        n_paired = steps.shape[-1] // 2 * 2
        merged = semiring_add(
            steps[:, :, None, 0:n_paired:2] + steps[..., 1:n_paired:2], 1
        )
        steps = np.concatenate([merged, steps[..., n_paired:]], -1)
    return steps[..., 0]
