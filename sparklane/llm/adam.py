"""The Adam optimiser (Kingma and Ba, 2015), used to train small models on bounded samples."""

from collections.abc import Iterable, Sequence

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.999
_EPSILON = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Updates `parameters` in place. The learning rate decays linearly to 0 over the given number of `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = steps
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step to all parameters."""
        self._move(zip(self._parameters, gradients, self._means, self._squares))

    def step_rows(self, row_indices: np.ndarray, gradient: np.ndarray) -> None:
        """Apply a sparse update to the given rows only. Requires unique `row_indices` and a single matrix parameter."""
        matrices = (*self._parameters, *self._means, *self._squares)
        parameter, first_moment, second_moment = submatrices = [
            matrix.take(row_indices, axis=0) for matrix in matrices
        ]
        self._move([(parameter, gradient, first_moment, second_moment)])
        # View each row as a single item so it is written back in one copy rather than element by element.
        row_dtype = np.dtype((np.void, parameter.shape[1] * parameter.itemsize))
        for matrix, submatrix in zip(matrices, submatrices):
            matrix.view(row_dtype).put(row_indices, submatrix.view(row_dtype))

    def _move(self, states: Iterable[tuple[np.ndarray, ...]]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - _BETA2**self._taken) ** 0.5 / (1 - _BETA1**self._taken)
        for parameter, gradient, first_moment, second_moment in states:
            first_moment += (1 - _BETA1) * (gradient - first_moment)
            second_moment += (1 - _BETA2) * (gradient * gradient - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
