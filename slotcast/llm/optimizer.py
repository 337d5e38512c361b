"""Gradient descent optimizers for a flat parameter vector and for sparse rows of a large table."""

from __future__ import annotations

import numpy as np

MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-8


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray) -> None:
        self.steps = 0
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Perform one optimization step using ``gradient``."""
        self.steps += 1
        # The epsilon terms keep the moments of unused parameters from becoming slow subnormals.
        self._mean += (1 - MEAN_DECAY) * (gradient + EPSILON**2 - self._mean)
        self._square += (1 - SQUARE_DECAY) * (
            gradient * gradient + EPSILON**2 - self._square
        )
        bias_correction = (1 - SQUARE_DECAY**self.steps) ** 0.5 / (
            1 - MEAN_DECAY**self.steps
        )
        self._parameters -= (
            learning_rate * bias_correction * self._mean / np.sqrt(self._square)
        )


class RowAdagrad:
    """Adagrad (Duchi et al., 2011) with one step size per row. Updates ``table`` in place.

    Updates are sparse, so untouched rows add no cost. The squared-gradient accumulators start at 1
    to keep updates small for rows with little training signal.
    """

    def __init__(self, table: np.ndarray) -> None:
        self._table = table
        self._squares = np.ones(len(table), table.dtype)

    def step(
        self, rows: np.ndarray, gradients: np.ndarray, learning_rate: float
    ) -> None:
        """Update ``rows`` using their ``gradients``. The row indices must be distinct."""
        squared_sums = self._squares.take(rows) + np.einsum(
            "ij,ij->i", gradients, gradients
        )
        self._squares[rows] = squared_sums
        step_sizes = learning_rate / np.sqrt(squared_sums)
        self._table[rows] = self._table.take(rows, 0) - step_sizes[:, None] * gradients
