"""A factorization machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from slotcast.llm.batches import (
    segment_sums,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from slotcast.llm.optimizer import Adam


class SparseRows(NamedTuple):
    """Feature indices and values in CSR layout. Feature indices are unique within a row."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        offsets = lengths_to_offsets(self.offsets[indices + 1] - self.offsets[indices])
        positions = self.offsets[indices][segment_ids(offsets)] + segment_positions(
            offsets
        )
        return SparseRows(self.features[positions], self.values[positions], offsets)


@dataclass(frozen=True)
class FitConfig:
    """Hyperparameters for mini-batch gradient descent on the logistic loss.

    Attributes:
        rank: Number of latent factors per feature.
        steps: Number of training steps, over which the learning rate decays to 0.
        batch_rows: Rows per batch.
        learning_rate: Initial learning rate.
        seed: Random seed for factor initialization and row shuffling.
    """

    rank: int = 4
    steps: int = 400
    batch_rows: int = 256
    learning_rate: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, linear weights (row 0 of ``table``) and latent factors (other rows).

    The interaction weight of two features is the dot product of their factors. The pairwise sum is
    (square of the sum - sum of squares) / 2, so scoring a row is linear in its number of features.
    """

    bias: np.ndarray
    table: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return _sigmoid(self._logits(rows)[0])

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the flattened gradient of the mean loss: ``bias`` first, then ``table``."""
        logits, factor_sums = self._logits(rows)
        errors = (_sigmoid(logits) - labels) / len(labels)
        row_ids = segment_ids(rows.offsets)
        num_features = self.table.shape[1]
        entry_grads = errors[row_ids] * rows.values
        self_interaction = np.bincount(
            rows.features, entry_grads * rows.values, num_features
        )
        factor_grads = [
            np.bincount(rows.features, entry_grads * total[row_ids], num_features)
            - self_interaction * factor
            for total, factor in zip(factor_sums, self.table[1:])
        ]
        return np.concatenate(
            [
                [errors.sum()],
                np.bincount(rows.features, entry_grads, num_features),
                *factor_grads,
            ]
        )

    def _logits(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        features, values, offsets = rows
        linear, *factor_sums = (
            segment_sums(row.take(features) * values, offsets) for row in self.table
        )
        sum_of_squares = segment_sums(
            (self.table[1:] ** 2).sum(0).take(features) * values**2, offsets
        )
        return (
            self.bias
            + linear
            + (sum(total**2 for total in factor_sums) - sum_of_squares) / 2,
            factor_sums,
        )


def fit_factorization_machine(
    rows: SparseRows, labels: np.ndarray, l2_penalties: np.ndarray, config: FitConfig
) -> FactorizationMachine:
    """Train a model with per-feature L2 regularization for at least one epoch.

    If either class has no examples, the model predicts the smoothed class 1 prior for every row.
    """
    parameters = np.zeros(1 + (1 + config.rank) * len(l2_penalties))
    model = FactorizationMachine(
        parameters[:1], parameters[1:].reshape(-1, len(l2_penalties))
    )
    model.bias[:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    if len(np.unique(labels)) < 2:
        return model

    rng = np.random.default_rng(config.seed)
    model.table[1:] = rng.normal(0, 0.05, model.table[1:].shape)
    shuffled_indices = rng.permutation(len(labels))
    optimizer = Adam(parameters)
    batch_size = min(config.batch_rows, len(labels))
    num_steps = max(config.steps, -(-len(labels) // batch_size))
    for step in range(num_steps):
        batch_indices = shuffled_indices.take(
            step * batch_size + np.arange(batch_size), mode="wrap"
        )
        gradient = model.gradient(rows.take(batch_indices), labels[batch_indices])
        gradient[1:] += (model.table * l2_penalties).ravel()
        optimizer.step(gradient, config.learning_rate * (1 - step / num_steps))
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
