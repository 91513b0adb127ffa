"""A small bidirectional GRU that labels every byte of a segment.

Arrays are laid out as (step, gate, direction, segment, unit), so each step is vectorized over both
directions and all segments in a batch. The gates are update, reset and candidate (Cho et al. 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
"""The symbol used to pad segments. Padded positions are not labeled."""

_VOCAB_SIZE = PADDING + 1
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99


class Network(NamedTuple):
    """The weights of the network, or a gradient with respect to them."""

    inputs: np.ndarray
    """Input embeddings for each gate: (gate, direction and symbol, unit)."""
    recurrent: np.ndarray
    """Recurrent weights: (gate, direction, unit, unit)."""
    output: np.ndarray
    """Output weights: (direction, label, unit)."""
    bias: np.ndarray
    """Output bias: (label, 1)."""

    @classmethod
    def random(
        cls, hidden_size: int, n_labels: int, rng: np.random.Generator
    ) -> Network:
        """Create a network with randomly initialized weights."""
        shapes = [
            (3, 2 * _VOCAB_SIZE, hidden_size),
            (3, 2, hidden_size, hidden_size),
            (2, n_labels, hidden_size),
            (n_labels, 1),
        ]
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))


def predict_label_probabilities(network: Network, segments: np.ndarray) -> np.ndarray:
    """Predict probabilities (step, label, segment) for symbols (segment, step); zero on padding."""
    steps = _forward_steps(network, _bidirectional_inputs(segments))
    return _class_probabilities(
        network, [_output_logits(network, state) for *_, state in steps], segments
    )


def compute_gradient(
    network: Network, segments: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of mean per-position cross-entropy by backpropagation through time."""
    symbols = _bidirectional_inputs(segments)
    steps = list(_forward_steps(network, symbols))
    states = np.stack([state for *_, state in steps])
    d_logits = _class_probabilities(network, _output_logits(network, states), segments)
    valid_mask = segments.T != PADDING
    d_logits[:, labels, np.arange(len(labels))] -= valid_mask
    d_logits /= valid_mask.sum()
    d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_state_from_output = d_directional_logits.swapaxes(2, 3) @ network.output

    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    d_inputs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    d_state = np.zeros_like(states[0])
    for step in reversed(range(len(steps))):
        (update, reset, candidate), candidate_projection, _ = steps[step]
        d_state += d_state_from_output[step]
        d_gates = d_inputs[step]
        d_gates[2] = d_state * update * (1 - candidate * candidate)
        d_gates[1] = d_gates[2] * candidate_projection * reset * (1 - reset)
        d_gates[0] = d_state * (candidate - prev_states[step]) * update * (1 - update)
        d_projections = d_gates.copy()
        d_projections[2] *= reset
        d_recurrent += prev_states[step].swapaxes(1, 2) @ d_projections
        d_state = d_state * (1 - update) + (d_projections @ recurrent_transposed).sum(
            axis=0
        )

    unique_symbols, inverse = np.unique(symbols.ravel(), return_inverse=True)
    one_hot = (inverse == np.arange(len(unique_symbols))[:, None]).astype(states.dtype)
    d_embeddings = np.zeros_like(network.inputs)
    d_embeddings[:, unique_symbols] = one_hot @ d_inputs.swapaxes(0, 1).reshape(
        3, symbols.size, -1
    )
    d_output = (d_directional_logits @ states).sum(axis=0)
    return Network(
        d_embeddings, d_recurrent, d_output, d_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    segments: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    n_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Network:
    """Train a network on segments with zero-based labels, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    network = Network.random(hidden_size, labels.max() + 1, rng)
    means, variances = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(segments), size=batch_size)
        grads = compute_gradient(network, segments[batch], labels[batch])
        norm = max(1.0, sum(float((grad * grad).sum()) for grad in grads) ** 0.5)
        bias_correction = (1 - _VARIANCE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / n_steps)
        for weights, grad, mean, variance in zip(network, grads, means, variances):
            mean += (1 - _MOMENTUM) * (grad / norm - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * ((grad / norm) ** 2 - variance)
            weights -= step_size * mean / (np.sqrt(variance) + 1e-7)
    return network


def _bidirectional_inputs(segments: np.ndarray) -> np.ndarray:
    """Return row indices into ``Network.inputs`` with shape (step, direction, segment)."""
    return np.stack([segments.T, segments.T[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _forward_steps(
    network: Network, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's gates, candidate recurrent projection (before reset) and hidden state."""
    state = np.zeros(
        (*symbols.shape[1:], network.inputs.shape[2]), network.inputs.dtype
    )
    for step_symbols in symbols:
        gates = network.inputs.take(step_symbols, axis=1)
        projections = state @ network.recurrent
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        # Compute the sigmoid via tanh, which is faster and cannot overflow.
        sigmoid_gates += projections[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * projections[2]
        np.tanh(candidate, out=candidate)
        delta = candidate - state
        delta *= update
        state = np.add(state, delta, out=delta)
        yield gates, projections[2], state


def _output_logits(network: Network, states: np.ndarray) -> np.ndarray:
    return network.output @ states.swapaxes(-1, -2)


def _class_probabilities(
    network: Network, directional_logits: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    directional_logits = np.asarray(directional_logits)
    logits = directional_logits[:, 0] + directional_logits[::-1, 1] + network.bias
    probs = np.exp(logits - logits.max(axis=1, keepdims=True))
    probs *= (segments.T != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
    return probs
