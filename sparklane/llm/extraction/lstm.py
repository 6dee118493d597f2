"""A NumPy bidirectional LSTM for binary sequence labelling.

Sequences are concatenated row-wise into one matrix and passed with their lengths. Each time step processes all
sequences in both directions, and finished sequences leave the batch, so no padding is needed.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from sparklane.llm.adam import Adam, sigmoid

_DIRECTIONS = np.arange(2)[:, None]
_BATCH_SIZE = 32
_LEARNING_RATE = 0.015
_WEIGHT_DECAY = 3e-5
_MAX_GRADIENT_NORM = 1.0


class _StepState(NamedTuple):
    rows: tuple[np.ndarray, np.ndarray]
    hidden_before: np.ndarray
    cell_before: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class BiLstm(NamedTuple):
    """Model weights, with direction as the first axis. The gate order is input, forget, output, candidate."""

    from_input: np.ndarray
    from_hidden: np.ndarray
    gate_bias: np.ndarray
    to_output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, input_dim: int, units: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Initialize a model with small random weights and a forget gate bias of 1."""
        gate_bias = np.zeros((2, 1, 4 * units))
        gate_bias[..., units : 2 * units] = 1
        weights = [
            rng.normal(0, 0.1, (2, *shape))
            for shape in ((input_dim, 4 * units), (units, 4 * units), (units, 1))
        ]
        return cls(
            *(
                param.astype(np.float32)
                for param in (*weights[:2], gate_bias, weights[2], np.zeros(1))
            )
        )

    def probabilities(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._output(self._hidden(len(inputs), self._steps(inputs, lengths)))

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute gradients of the mean log loss by backpropagation through time. Rows labelled NaN add no loss."""
        steps = list(self._steps(inputs, lengths))
        hidden = self._hidden(len(inputs), steps)
        units = self.from_hidden.shape[1]
        grad_logits = np.nan_to_num(self._output(hidden) - labels)[:, None] / len(
            labels
        )
        grad_output = grad_logits * self.to_output.mT
        grad_gates = np.zeros((2, len(inputs), 4 * units), hidden.dtype)
        prev_hidden = np.zeros_like(hidden)
        grad_next_hidden, grad_next_cell = np.zeros(
            (2, 2, len(lengths), units), hidden.dtype
        )
        for step in reversed(steps):
            n_active = step.hidden.shape[1]
            input_gate, forget_gate, output_gate = (
                step.gates[..., gate * units : (gate + 1) * units] for gate in range(3)
            )
            grad_hidden = grad_output[step.rows] + grad_next_hidden[:, :n_active]
            grad_cell = grad_next_cell[:, :n_active] + grad_hidden * output_gate * (
                1 - step.squashed_cell**2
            )
            grad_activations = [
                grad_cell * step.candidate,
                grad_cell * step.cell_before,
                grad_hidden * step.squashed_cell,
            ]
            grad_sigmoid_inputs = (
                np.concatenate(grad_activations, axis=2) * step.gates * (1 - step.gates)
            )
            grad_step = np.concatenate(
                [grad_sigmoid_inputs, grad_cell * input_gate * (1 - step.candidate**2)],
                axis=2,
            )
            grad_gates[step.rows], prev_hidden[step.rows] = (
                grad_step,
                step.hidden_before,
            )
            grad_next_hidden[:, :n_active], grad_next_cell[:, :n_active] = (
                grad_step @ self.from_hidden.mT,
                grad_cell * forget_gate,
            )
        grad_bias = grad_gates.sum(axis=1, keepdims=True)
        return BiLstm(
            inputs.T @ grad_gates,
            prev_hidden.mT @ grad_gates,
            grad_bias,
            hidden.mT @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _steps(self, inputs: np.ndarray, lengths: np.ndarray) -> Iterator[_StepState]:
        input_proj = inputs @ self.from_input + self.gate_bias
        units = self.from_hidden.shape[1]
        longest_first = np.argsort(-lengths, kind="stable")
        ends = lengths.cumsum()[longest_first]
        lengths = lengths[longest_first]
        start_rows = np.stack([ends - lengths, ends - 1])
        strides = np.array([[1], [-1]])
        hidden = cell = np.zeros((2, len(lengths), units), input_proj.dtype)
        for timestep, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            rows = _DIRECTIONS, start_rows[:, :n_active] + timestep * strides
            prev_hidden = hidden[:, :n_active]
            prev_cell = cell[:, :n_active]
            preactivations = input_proj[rows] + prev_hidden @ self.from_hidden
            gates = sigmoid(preactivations[..., : 3 * units])
            candidate = np.tanh(preactivations[..., 3 * units :])
            cell = (
                gates[..., units : 2 * units] * prev_cell
                + gates[..., :units] * candidate
            )
            tanh_cell = np.tanh(cell)
            hidden = gates[..., 2 * units :] * tanh_cell
            yield _StepState(
                rows, prev_hidden, prev_cell, gates, candidate, tanh_cell, hidden
            )

    def _hidden(
        self, row_count: int, steps: Iterator[_StepState] | list[_StepState]
    ) -> np.ndarray:
        hidden = np.zeros(
            (2, row_count, self.from_hidden.shape[1]), self.from_hidden.dtype
        )
        for step in steps:
            hidden[step.rows] = step.hidden
        return hidden

    def _output(self, hidden: np.ndarray) -> np.ndarray:
        return sigmoid((hidden @ self.to_output).sum(axis=(0, 2)) + self.output_bias)


def fit(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    units: int,
    steps: int,
    seed: int = 0,
) -> BiLstm:
    """Train for `steps` mini-batches. Each example is one sequence's input matrix and labels."""
    rng = np.random.default_rng(seed)
    model = BiLstm.untrained(examples[0][0].shape[1], units, rng)
    optimiser = Adam(model, _LEARNING_RATE, steps)
    for _ in range(steps):
        inputs, labels = zip(
            *(examples[idx] for idx in rng.integers(len(examples), size=_BATCH_SIZE))
        )
        gradients = model.gradients(
            np.concatenate(inputs),
            np.array(list(map(len, labels))),
            np.concatenate(labels),
        )
        clip_divisor = max(
            1.0,
            sum(float((grad**2).sum()) for grad in gradients) ** 0.5
            / _MAX_GRADIENT_NORM,
        )
        optimiser.step(
            [
                grad / clip_divisor + _WEIGHT_DECAY * weights
                for grad, weights in zip(gradients, model)
            ]
        )
    return model
