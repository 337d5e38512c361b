"""Gradient boosting with symmetric (oblivious) trees: split selection and early stopping.

A symmetric tree uses one split per level, so a row's split outcomes form the bits of its leaf
index. Splits are chosen from the residual sum and row count per leaf and feature bin.
"""

from __future__ import annotations

import numpy as np

from slotcast.config import Boosting
from slotcast.models.examples import TrainingExamples

# Gains below this are rounding noise; gains within this relative tolerance are treated as ties.
TOLERANCE = 1e-9


def _grow_tree(
    examples: TrainingExamples, config: Boosting, split_weights: np.ndarray
) -> tuple[list[int], list[float], np.ndarray]:
    """Grow one tree and return its splits, split gains and leaf values."""

    def score_split_side(sums: np.ndarray) -> np.ndarray:
        """Return the L2-regularized score of one side of each split. Overwrites ``sums``."""
        residual, regularized_count = sums[0], sums[1]
        regularized_count += config.leaf_l2
        return np.einsum(
            "lb,lb->b",
            residual,
            np.divide(residual, regularized_count, out=regularized_count),
        )

    examples.start_tree()
    splits, gains = [], []
    while len(splits) < config.depth:
        left_sums = examples.left_sums()
        # Skip empty leaves: they add no gain and make up most of a deep symmetric tree.
        occupied_left = examples.occupied_sums()
        occupied_right = np.empty(occupied_left.shape)
        occupied_right[...] = occupied_left[..., -1:]
        occupied_right -= occupied_left
        gain = score_split_side(occupied_left)
        parent_score = gain[-1]
        gain += score_split_side(occupied_right)
        gain -= parent_score
        split = int((gain * split_weights).argmax())
        if gain[split] * split_weights[split] <= TOLERANCE:
            residual, count = left_sums[..., -1]
            break
        examples.split(split)
        splits.append(split)
        gains.append(gain[split])
    else:
        left_child_sums = left_sums[..., split]
        residual, count = np.concatenate(
            [left_child_sums, left_sums[..., -1] - left_child_sums], axis=1
        )
    return splits, gains, config.learning_rate * residual / (count + config.leaf_l2)


def fit_boosted_trees(examples: TrainingExamples, config: Boosting) -> dict:
    """Fit one model and return it as a row with the columns of ``fitting.MODEL_COLUMNS``.

    With held-out rows, training stops early once their error has not improved for ``patience``
    rounds, and trees after the best round are discarded. The error curves cover every round.
    """
    bins = examples.bins
    rng = np.random.default_rng(config.seed)
    trees, errors, best_round = [], [], 0
    while len(trees) < min(config.max_rounds, best_round + config.patience):
        split_weights = 1 + TOLERANCE * rng.random(bins.count)
        split_weights[bins.last] = 0
        splits, gains, leaves = _grow_tree(examples, config, split_weights)
        trees.append(
            {
                "feature_nos": bins.feature[splits],
                "thresholds": bins.threshold[splits],
                "gains": gains,
                "leaves": leaves,
            }
        )
        train_rmse, held_out_rmse = examples.finish_tree(leaves)
        errors.append({"train_rmse": train_rmse, "held_out_rmse": held_out_rmse})
        if (
            not best_round
            or held_out_rmse is None
            or held_out_rmse < errors[best_round - 1]["held_out_rmse"]
        ):
            best_round = len(trees)
    return {
        "features": config.features,
        "base": examples.mean_label,
        "trees": trees[:best_round],
        "errors": errors,
    }
