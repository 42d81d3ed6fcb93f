"""A bidirectional gated recurrent unit (GRU) network with attention pooling, in NumPy.

The network takes windows of words and outputs one logit per window. Arrays have shape (time step,
window, hidden unit), with the three gates (update, reset, candidate) on a separate axis.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

PADDING = -1
_DIRECTIONS = (slice(None), slice(None, None, -1))
_WINDOW_BATCH_SIZE = 1024


class ForwardCache(NamedTuple):
    """Activations cached during the forward pass for use in the backward pass."""

    inputs: np.ndarray
    steps: list[list[tuple]]
    states: list[np.ndarray]
    attention: np.ndarray
    votes: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights. The first axis is the direction, except for the output bias."""

    def sample_normal(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(input_size, 2, 3, input_size, hidden_size),
        "recurrent": sample_normal(4 * hidden_size, 2, 3, hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3, 1, hidden_size), np.float32),
        "heads": sample_normal(hidden_size, 2, hidden_size, 2),
        "bias": np.full(1, -3, np.float32),
    }


def predict_logits(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return one logit per window. ``windows`` holds indices into ``embeddings``, or ``PADDING``.

    Each distinct word is projected once, and windows run in batches that fit in the CPU cache.
    """
    projected = (
        _append_padding_vector(embeddings) @ weights["input"] + weights["gate_bias"]
    )
    logits = [np.zeros(0, np.float32)]
    for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
        batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
        states = [
            _run_recurrence(
                (table.take(word_ids, axis=1) for word_ids in batch[direction]),
                recurrent,
            )[direction]
            for direction, table, recurrent in zip(
                _DIRECTIONS, projected, weights["recurrent"]
            )
        ]
        attention, step_logits = _compute_attention(weights, states, batch)
        logits.append((attention * step_logits).sum(axis=0) + weights["bias"])
    return np.concatenate(logits)


def forward(
    weights: Weights, embeddings: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Compute the same logits as ``predict_logits``, also caching activations for training."""
    inputs = _append_padding_vector(embeddings)[windows]
    steps, states = [[], []], []
    for d, direction in enumerate(_DIRECTIONS):
        projected = (
            inputs[direction, None] @ weights["input"][d] + weights["gate_bias"][d]
        )
        states.append(
            _run_recurrence(projected, weights["recurrent"][d], steps[d])[direction]
        )
    attention, step_logits = _compute_attention(weights, states, windows)
    logits = (attention * step_logits).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(inputs, steps, states, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardCache, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``grad_logits`` and return the gradients of the weights and input vectors."""
    grad_step_logits = cache.attention * grad_logits
    grad_scores = grad_step_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    grad_heads = np.stack([grad_scores, grad_step_logits], axis=-1)
    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    gradients["bias"] += grad_logits.sum()
    grad_inputs = np.zeros_like(cache.inputs)
    for d, direction in enumerate(_DIRECTIONS):
        gradients["heads"][d] = (cache.states[d].mT @ grad_heads).sum(axis=0)
        grad_states = (grad_heads @ weights["heads"][d].T)[direction]
        grad_gates, grad_recurrent = _backprop_through_time(
            cache.steps[d], weights["recurrent"][d], grad_states
        )
        gradients["recurrent"][d] = grad_recurrent
        grad_gates = grad_gates[direction]
        gradients["gate_bias"][d] = grad_gates.sum(axis=0).sum(axis=1, keepdims=True)
        gradients["input"][d] = (cache.inputs[:, None].mT @ grad_gates).sum(axis=0)
        grad_inputs += (grad_gates @ weights["input"][d].mT).sum(axis=1)
    return gradients, grad_inputs


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimisation step with learning rate ``lr``."""
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                lr * self._means[name] / (np.sqrt(self._squares[name]) + 1e-6)
            )


def _append_padding_vector(embeddings: np.ndarray) -> np.ndarray:
    return np.pad(embeddings, ((0, 1), (0, 0)))


def _run_recurrence(
    projected, recurrent: np.ndarray, steps: list | None = None
) -> np.ndarray:
    """Return each time step's hidden state, appending gate activations to ``steps`` if given."""
    states, state = [], None
    for input_proj in projected:
        state = np.zeros_like(input_proj[0]) if state is None else state
        hidden_proj = state @ recurrent
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        if steps is not None:
            steps.append((state, update, reset, candidate, hidden_proj[2]))
        state = state + update * (candidate - state)
        states.append(state)
    return np.stack(states)


def _backprop_through_time(
    steps: list, recurrent: np.ndarray, grad_states: np.ndarray
) -> tuple:
    """Return the gradients with respect to each time step's projected input and ``recurrent``."""
    grad_projected = []
    grad_recurrent = np.zeros_like(recurrent)
    grad_next = 0
    for (prev_state, update, reset, candidate, hidden_proj), grad_state in zip(
        steps[::-1], grad_states[::-1]
    ):
        grad_total = grad_state + grad_next
        grad_candidate = grad_total * update * (1 - candidate**2)
        grad_update = grad_total * (candidate - prev_state) * update * (1 - update)
        grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
        grad_hidden_proj = np.stack([grad_update, grad_reset, grad_candidate * reset])
        grad_recurrent += prev_state.T @ grad_hidden_proj
        grad_next = grad_total * (1 - update) + (grad_hidden_proj @ recurrent.mT).sum(
            axis=0
        )
        grad_projected.append(np.stack([grad_update, grad_reset, grad_candidate]))
    return np.stack(grad_projected[::-1]), grad_recurrent


def _compute_attention(
    weights: Weights, states: list[np.ndarray], windows: np.ndarray
) -> tuple:
    """Return the attention weight and output-layer logit for each time step in each window.

    The output layer is linear, so applying it before pooling is equivalent to applying it after.
    """
    scores, step_logits = np.moveaxis(
        sum(map(np.matmul, states, weights["heads"])), -1, 0
    )
    scores = np.where(windows == PADDING, -np.inf, scores)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), step_logits
