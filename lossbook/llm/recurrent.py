"""A bidirectional GRU (Cho et al., 2014) with attention pooling that outputs one logit per window.

Arrays have shape (step, direction, feature, window), so both directions are computed in one matrix multiplication
and every gate is a contiguous slice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lossbook.llm.training import Weights, sigmoid


class ForwardCache(NamedTuple):
    """The logits of a forward pass and the activations needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights and zero biases. Gates are stacked in the order update, reset, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, for_training: bool = False
) -> ForwardCache:
    """Run a forward pass on ``inputs`` of shape (step, window, feature), ignoring steps where ``mask`` is false."""
    hidden_size = weights["recurrent"].shape[-1]
    inputs = _stack_bidirectional(inputs).swapaxes(2, 3)
    update_mask = _stack_bidirectional(mask)[:, :, None].astype(inputs.dtype)
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype)
    gates = []
    for step, state in enumerate(states[:-1]):
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        state_proj = weights["recurrent"] @ state
        gate_values = sigmoid(
            input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
        )
        update = gate_values[:, :hidden_size] * update_mask[step]
        reset = gate_values[:, hidden_size:]
        candidate_proj = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        states[step + 1] = state + update * (candidate - state)
        if for_training:
            gates.append((update, reset, candidate_proj, candidate))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ outputs, -1e9)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)
    return ForwardCache(
        weights["output"] @ pooled + weights["output_bias"],
        inputs,
        states,
        gates,
        outputs,
        attention,
        pooled,
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the gradients with respect to the weights and inputs."""
    d_pooled = np.outer(weights["output"], d_logits)
    d_attn_scores = cache.attention * np.einsum(
        "fw,sfw->sw", d_pooled, cache.outputs - cache.pooled
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + d_attn_scores[:, None] * weights["attention"][:, None]
    )
    d_forward, d_reverse = np.split(d_outputs, 2, axis=1)
    d_states = np.stack([d_forward, d_reverse[::-1]], axis=1)

    num_steps, _, hidden_size, num_windows = d_states.shape
    d_input_proj = np.empty(
        (num_steps, 2, 3 * hidden_size, num_windows), d_states.dtype
    )
    d_state_proj = np.empty_like(d_input_proj)
    d_state = np.zeros_like(d_states[0])
    for step in reversed(range(num_steps)):
        update, reset, candidate_proj, candidate = cache.gates[step]
        d_state += d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - cache.states[step]) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        np.concatenate([d_update, d_reset, d_candidate], axis=1, out=d_input_proj[step])
        np.concatenate(
            [d_update, d_reset, d_candidate * reset], axis=1, out=d_state_proj[step]
        )
        d_state = (
            d_state * (1 - update)
            + weights["recurrent"].swapaxes(1, 2) @ d_state_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": (d_state_proj @ cache.states[:-1].swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("sw,sfw->f", d_attn_scores, cache.outputs),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = d_input_proj.swapaxes(2, 3) @ weights["input"]
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
