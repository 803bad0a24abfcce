"""A small character-level bidirectional LSTM with backpropagation, implemented in NumPy.

The batch axis comes last, so every time step operates on contiguous rows. Both directions are
computed together along a leading axis of length two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray


class BiLSTM(NamedTuple):
    """Model weights. ``gates`` maps the hidden state, embedding and bias input to four row blocks.

    The blocks are the input, forget and output gates, which use the activation ``(1 + tanh) / 2``,
    and the candidate cell state.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        vocab_size: int,
        embed_dim: int,
        hidden_dim: int,
        num_outputs: int,
        rng: np.random.Generator,
    ) -> BiLSTM:
        gates = rng.normal(
            0,
            0.5 / (hidden_dim + embed_dim) ** 0.5,
            (2, 4 * hidden_dim, hidden_dim + embed_dim + 1),
        )
        gates[:, hidden_dim : 2 * hidden_dim, -1] = 0.75
        weights = (
            rng.normal(0, 0.5, (embed_dim, vocab_size)),
            gates,
            rng.normal(0, 0.3, (2, num_outputs, hidden_dim)),
            np.full((num_outputs, 1), -2),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def blank_state(self, batch_size: int) -> np.ndarray:
        """Return zero-initialized hidden and cell states for both directions."""
        return np.zeros((2, 2, self.output.shape[2], batch_size), self.gates.dtype)

    def scores(
        self, chars: np.ndarray, state: np.ndarray, cache: list[StepCache] | None = None
    ) -> np.ndarray:
        """Return scores of shape (seq_len, num_outputs, batch_size). Updates ``state`` in place."""
        seq_len, batch_size = chars.shape
        _, num_outputs, hidden_dim = self.output.shape
        inputs = np.ones((2, self.gates.shape[2], batch_size), state.dtype)
        gates = np.empty((2, 4 * hidden_dim, batch_size), state.dtype)
        scores = np.empty((seq_len, 2, num_outputs, batch_size), state.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        hidden = inputs[:, :hidden_dim]
        cell = state[1]
        scratch = np.empty_like(state[1])
        sigmoid_gates, hidden[:] = gates[:, : 3 * hidden_dim], state[0]
        for step in range(seq_len):
            self.embedding.take(
                chars[step], axis=1, out=inputs[0, hidden_dim:-1], mode="clip"
            )
            self.embedding.take(
                chars[~step], axis=1, out=inputs[1, hidden_dim:-1], mode="clip"
            )
            np.tanh(np.matmul(self.gates, inputs, out=gates), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            if cache is not None:
                scratch = np.empty_like(cell)
                cache.append(
                    StepCache(inputs.copy(), gates.copy(), cell.copy(), scratch)
                )
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=scratch)
            np.multiply(output_gate, np.tanh(cell, out=scratch), out=hidden)
            np.matmul(self.output, hidden, out=scores[step])
        state[0] = hidden
        logits = scores[:, 0] + scores[::-1, 1]
        logits += self.bias
        return logits

    def gradients(
        self, chars: np.ndarray, cache: list[StepCache], d_scores: np.ndarray
    ) -> BiLSTM:
        """Compute weight gradients from score gradients using backpropagation through time."""
        inputs, gates, prev_cell, tanh_cell = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        hidden_dim = self.output.shape[2]
        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden_from_outputs = self.output.mT @ d_outputs
        d_hidden_d_cell = output_gate * (1 - tanh_cell**2)
        gate_derivatives = [
            candidate * 2 * input_gate * (1 - input_gate),
            prev_cell * 2 * forget_gate * (1 - forget_gate),
            tanh_cell * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(gate_derivatives, axis=2)
        d_inputs = np.empty_like(inputs)
        d_hidden = d_cell = 0
        for step in reversed(range(len(cache))):
            d_hidden = d_hidden + d_hidden_from_outputs[step]
            d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            np.matmul(self.gates.mT, d_gates[step], out=d_inputs[step])
            d_hidden = d_inputs[step, :, :hidden_dim]
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:, 0, hidden_dim:-1] + d_inputs[::-1, 1, hidden_dim:-1]
        ).swapaxes(0, 1)
        vocab_size = self.embedding.shape[1]
        return BiLSTM(
            np.array(
                [
                    np.bincount(chars.ravel(), row.ravel(), vocab_size)
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_outputs @ (output_gate * tanh_cell).mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
        )
