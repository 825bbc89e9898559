"""A bidirectional GRU (Cho et al., 2014) that classifies each byte of a window.

Windows are the columns of a matrix of byte values, padded with `PAD`. Network arrays use the axis
order (step, gate, direction, window, unit), omitting any axes that don't apply.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PAD = 256

_UPDATE, _RESET, _CANDIDATE = range(3)


class Weights(NamedTuple):
    """GRU parameters. `inputs` has a row per byte value and `PAD`, forward first, then backward."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    inputs = rng.normal(0, 0.1, (3, 2 * (PAD + 1), hidden_size))
    # Bias the update gate so units start with different timescales and padding preserves the state.
    inputs[_UPDATE] += np.linspace(0, 3, hidden_size)
    inputs[_UPDATE, PAD :: PAD + 1] = 100
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_classes, hidden_size))
    params = inputs, recurrent, outputs, np.zeros((num_classes, 1))
    return Weights(*(param.astype(np.float32) for param in params))


def predict_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return per-byte class probabilities with shape (position, class, window), 0 at padding."""
    return _output_probabilities(
        weights, _run(weights, _input_indices(windows)), windows
    )


def loss_and_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the per-byte cross-entropy loss, averaged over windows, and its gradients.

    Gradients are computed by backpropagation through time.
    """
    indices, cache = _input_indices(windows), []
    states = _run(weights, indices, cache)
    errors = _output_probabilities(weights, states, windows)
    is_byte = windows != PAD
    target_index = slice(None), labels, np.arange(len(labels))
    loss_weights = is_byte / is_byte.sum(axis=0) / len(labels)
    loss = -(loss_weights * np.log(errors[target_index] + 1e-30)).sum()
    errors[target_index] -= is_byte
    errors *= loss_weights[:, None]

    grad_logits = np.stack([errors, errors[::-1]], axis=1)
    grad_from_output = grad_logits.swapaxes(2, 3) @ weights.outputs
    grad_inputs = np.empty((len(indices), 3, *states.shape[1:]), states.dtype)
    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_from_next = np.zeros_like(states[0])
    for step in reversed(range(len(indices))):
        prev_state, (update, reset, candidate), candidate_proj = cache[step]
        grad_state = grad_from_next + grad_from_output[step]
        grad_gates = grad_inputs[step]
        grad_gates[_CANDIDATE] = grad_state * (1 - update) * (1 - candidate**2)
        grad_gates[_RESET] = (
            grad_gates[_CANDIDATE] * candidate_proj * reset * (1 - reset)
        )
        grad_gates[_UPDATE] = (
            grad_state * (prev_state - candidate) * update * (1 - update)
        )
        grad_proj = grad_gates.copy()
        grad_proj[_CANDIDATE] *= reset
        grad_recurrent += prev_state.swapaxes(1, 2) @ grad_proj
        grad_from_next = grad_state * update + (
            grad_proj @ weights.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    hidden_size = states.shape[-1]
    flat_indices = (indices[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    grad_sums = [
        np.bincount(flat_indices, grad_inputs[:, g].ravel(), weights.inputs[g].size)
        for g in range(3)
    ]
    return float(loss), Weights(
        np.reshape(grad_sums, weights.inputs.shape).astype(states.dtype),
        grad_recurrent,
        (grad_logits @ states).sum(axis=0),
        errors.sum(axis=(0, 2))[:, None],
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    num_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> Weights:
    """Train on seeded mini-batches of labelled windows, using Adam with linear learning rate decay.

    A quarter of each batch is truncated, so the network also learns to classify just a word or two.
    """
    rng = np.random.default_rng(0)
    weights = init_weights(hidden_size, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        lengths = np.where(
            np.arange(batch_size) % 4, len(windows), rng.integers(4, 20, batch_size)
        )
        batch = np.where(
            np.arange(len(windows))[:, None] < lengths, windows[:, batch_indices], PAD
        )
        _, gradients = loss_and_gradients(weights, batch, labels[batch_indices])
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            clipped = gradient / max(grad_norm, 1)
            m += 0.1 * (clipped - m)
            v += 0.01 * (clipped**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-7)
    return weights


def _input_indices(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + PAD + 1], axis=1).astype(np.intp)


def _run(
    weights: Weights, indices: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return each step's hidden state, appending activations for the backward pass to `cache`."""
    states = np.empty((*indices.shape, weights.inputs.shape[-1]), weights.inputs.dtype)
    prev_state = np.zeros_like(states[0])
    for step_indices, state in zip(indices, states):
        gates = weights.inputs.take(step_indices, axis=1)
        hidden_proj = prev_state @ weights.recurrent
        sigmoids = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        # Compute the sigmoid in place via tanh, since this hot loop runs over the whole corpus.
        sigmoids += hidden_proj[:_CANDIDATE]
        sigmoids *= 0.5
        np.tanh(sigmoids, out=sigmoids)
        sigmoids *= 0.5
        sigmoids += 0.5
        candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=state)
        state *= gates[_UPDATE]
        state += candidate
        if cache is not None:
            cache.append((prev_state, gates, hidden_proj[_CANDIDATE]))
        prev_state = state
    return states


def _output_probabilities(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    direction_logits = weights.outputs @ states.swapaxes(2, 3)
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (windows != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )
