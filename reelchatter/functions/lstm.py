"""Forward and backward passes of the character-level LSTM, run on the rows of a single task.

Gate columns form four equal blocks: input, forget, candidate, output. Class 1 is positive.
"""

from typing import NamedTuple

import numpy as np

# Inference runs on tiles that fit in the CPU cache. The fixed size also keeps BLAS on one code
# path, so a text gets an identical score regardless of the other texts in its batch.
_TILE_ROWS = 48

# tanh(z) = 2 / (1 + 2 ** (_TANH_EXPONENT * z)) - 1
_TANH_EXPONENT = -2 / np.log(2)


class Weights(NamedTuple):
    """Per-layer weight matrices. Row ``i`` of ``embedding`` belongs to character id ``i + 1``."""

    embedding: np.ndarray
    kernel: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def _gate_scale(weights: Weights) -> np.ndarray:
    """Return ``s`` so ``s * tanh(s * z) + 1 - s`` is tanh for the candidate, sigmoid otherwise."""
    return np.repeat(
        np.array([0.5, 0.5, 1, 0.5], weights.kernel.dtype), len(weights.recurrent)
    )


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)


def predict_logits(
    weights: Weights,
    embedding_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the positive-class logit for each text, given as a slice of ``embedding_indices``.

    Texts with a common prefix share state until they diverge, so each prefix is computed once.
    """
    embedding = weights.embedding
    units = len(weights.recurrent)
    embed_dim = embedding.shape[1]
    scale = _gate_scale(weights).astype(np.float64) * _TANH_EXPONENT
    gate_weights = np.ascontiguousarray(
        _split_gates(np.vstack([weights.kernel, weights.recurrent]) * scale)
    )
    bias = _split_gates(weights.bias * scale).repeat(_TILE_ROWS, axis=1)
    logit_weights = weights.dense[:, 1] - weights.dense[:, 0]
    logits = np.full(len(starts), weights.dense_bias[0, 1] - weights.dense_bias[0, 0])

    active = np.flatnonzero(lengths)
    state_ids = np.zeros_like(active)
    state, next_state = np.zeros((2, 2, len(active), units))
    inputs = np.zeros((_TILE_ROWS, embed_dim + units))
    gates = np.empty_like(bias)
    for step in range(lengths.max(initial=0)):
        transitions = (
            state_ids * len(embedding) + embedding_indices[starts[active] + step]
        )
        transitions, state_ids = np.unique(transitions, return_inverse=True)
        parents, characters = np.divmod(transitions, len(embedding))
        for tile_start in range(0, len(transitions), _TILE_ROWS):
            num_rows = min(_TILE_ROWS, len(transitions) - tile_start)
            tile = slice(tile_start, tile_start + num_rows)
            hidden, cell = state.take(parents[tile], axis=1)
            inputs[:num_rows, :embed_dim], inputs[:num_rows, embed_dim:] = (
                embedding.take(characters[tile], 0),
                hidden,
            )
            np.add(np.matmul(inputs, gate_weights, out=gates), bias, out=gates)
            _lstm_step(gates[:, :num_rows], cell, next_state[:, tile])
        state, next_state = next_state, state
        done = lengths[active] == step + 1
        logits[active[done]] += (state[0, state_ids[done]] * logit_weights).sum(axis=1)
        active = active[~done]
        state_ids = state_ids[~done]
    return logits


def _lstm_step(exponents: np.ndarray, cell: np.ndarray, out: np.ndarray) -> None:
    """Write the next hidden and cell states to ``out``. The other arguments are overwritten.

    With ``d = 1 + 2 ** exponent``, sigmoid is ``1 / d`` and tanh is ``2 / d - 1``, which is
    cheaper than calling tanh. Both saturate correctly if ``d`` overflows to infinity.
    """
    input_gate, forget_gate, candidate, output_gate = _sigmoid_denominators(exponents)
    cell /= forget_gate
    np.add(cell, _gated_tanh(candidate, input_gate, candidate), out=out[1])
    _gated_tanh(
        _sigmoid_denominators(np.multiply(out[1], _TANH_EXPONENT, out=cell)),
        output_gate,
        out[0],
    )


def _sigmoid_denominators(exponents: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", under="ignore"):
        return np.add(np.exp2(exponents, out=exponents), 1, out=exponents)


def _gated_tanh(
    denominator: np.ndarray, gate_denominator: np.ndarray, out: np.ndarray
) -> np.ndarray:
    np.divide(2, denominator, out=denominator)
    denominator -= 1
    return np.divide(denominator, gate_denominator, out=out)


def loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, labels: np.ndarray, dropout_mask: np.ndarray
) -> tuple[float, Weights]:
    """Compute a batch's mean cross-entropy loss and gradients by backpropagation through time.

    ``char_ids`` has one row per time step and one column per text, left-padded with zeros.
    """
    num_steps, batch_size = char_ids.shape
    scale = _gate_scale(weights)
    embedded = weights.embedding[char_ids.ravel() - 1]
    gates = (embedded @ weights.kernel).reshape(num_steps, batch_size, -1)
    hidden, cell = np.zeros(
        (2, num_steps + 1, batch_size, len(weights.recurrent)), gates.dtype
    )
    for step in range(num_steps):
        preactivations = gates[step] + hidden[step] @ weights.recurrent + weights.bias
        gates[step] = scale * np.tanh(scale * preactivations) + (1 - scale)
        input_gate, forget_gate, candidate, output_gate = _split_gates(gates[step])
        # Mask the input gate on padding steps so the state and all gradients stay zero there.
        input_gate *= char_ids[step, :, None] > 0
        cell[step + 1] = forget_gate * cell[step] + input_gate * candidate
        hidden[step + 1] = output_gate * np.tanh(cell[step + 1])

    features = hidden[-1] * dropout_mask
    logits = features @ weights.dense + weights.dense_bias
    log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    d_logits = (
        np.exp(log_probabilities) - np.eye(2, dtype=logits.dtype)[labels]
    ) / batch_size

    d_gates = np.empty_like(gates)
    recurrent_transposed = np.ascontiguousarray(weights.recurrent.T)
    d_hidden = d_logits @ weights.dense.T * dropout_mask
    d_cell = 0
    for step in reversed(range(num_steps)):
        input_gate, forget_gate, candidate, output_gate = _split_gates(gates[step])
        tanh_cell = np.tanh(cell[step + 1])
        d_cell = d_cell + d_hidden * output_gate * (1 - tanh_cell**2)
        d_outputs = [
            d_cell * candidate,
            d_cell * cell[step],
            d_cell * input_gate,
            d_hidden * tanh_cell,
        ]
        d_gates[step] = np.hstack(d_outputs) * (
            scale**2 - (gates[step] - (1 - scale)) ** 2
        )
        d_hidden = d_gates[step] @ recurrent_transposed
        d_cell = d_cell * forget_gate

    d_gates = d_gates.reshape(num_steps * batch_size, -1)
    d_embedding = np.zeros_like(weights.embedding)
    np.add.at(d_embedding, char_ids.ravel() - 1, d_gates @ weights.kernel.T)
    gradients = Weights(
        embedding=d_embedding,
        kernel=embedded.T @ d_gates,
        recurrent=hidden[:-1].reshape(num_steps * batch_size, -1).T @ d_gates,
        bias=d_gates.sum(axis=0, keepdims=True),
        dense=features.T @ d_logits,
        dense_bias=d_logits.sum(axis=0, keepdims=True),
    )
    return -float(log_probabilities[np.arange(batch_size), labels].mean()), gradients
