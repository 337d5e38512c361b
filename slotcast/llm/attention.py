"""A small causal self-attention model over token sequences, implemented in NumPy.

Each token has two embeddings: a query, and a memory that serves as both key and value. Single-head
masked attention with a learned relative position bias adds context to the query. The next token is
predicted with a hierarchical softmax over a ``ClassTree``: a softmax over classes, a softmax over
the groups in the class, and a logistic decision at each fork on the path to the leaf. A batch only
touches the embeddings and forks of its own tokens, so the cost of scoring and computing gradients
does not grow with vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slotcast.llm.batches import lengths_to_offsets, segment_ids, segment_positions
from slotcast.llm.class_tree import ClassTree

# Clip logits to this magnitude so that float32 softmax is stable without subtracting the maximum.
LOGIT_LIMIT = 30.0


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Attributes:
        width: Embedding dimension.
        window: Attention window length in tokens.
        overlap: Tokens a scoring window shares with the previous window, used only as context.
        branching: Number of classes, and of groups per class.
        batch_windows: Number of windows per batch.
    """

    width: int = 16
    window: int = 16
    overlap: int = 4
    branching: int = 24
    batch_windows: int = 384

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.window:
            raise ValueError("overlap must be at least 0 and less than window")
        if not 2 <= self.branching <= 256:
            raise ValueError("branching must be from 2 to 256")
        if self.width % 2:
            raise ValueError("width must be even")

    def shapes(self, tree: ClassTree) -> list[tuple[int, ...]]:
        """Return the shape of each ``Weights`` field."""
        width, branching = self.width, self.branching
        return [
            (len(tree.groups), width),
            (len(tree.groups), width),
            (len(tree.fork_log_odds), width),
            (self.window,),
            (width, branching),
            (branching, width, branching),
        ]


class Weights(NamedTuple):
    """Views into the flat parameter vector. Each fork, class and member vector ends in its bias."""

    query: np.ndarray
    memory: np.ndarray
    forks: np.ndarray
    distance_bias: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class Gradient(NamedTuple):
    """Sparse gradients for distinct table ``rows``, and dense gradients for shared parameters."""

    rows: np.ndarray
    row_slopes: np.ndarray
    shared: np.ndarray


class Windows(NamedTuple):
    """A batch of windows: sequence indices, input tokens, target tokens and the loss mask."""

    sequence: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray


class _BranchDecisions(NamedTuple):
    """Binary decisions at forks: target indices, inputs and the odds against each branch taken."""

    owners: np.ndarray
    forks: np.ndarray
    weights: np.ndarray
    hidden: np.ndarray
    signs: np.ndarray
    odds_against: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations cached for the backward pass. Positions are sorted by target class."""

    query: np.ndarray
    memory: np.ndarray
    attention: np.ndarray
    positions: np.ndarray
    class_ranges: list[tuple[int, slice]]
    hidden: np.ndarray
    odds: np.ndarray
    total_odds: np.ndarray
    chosen: np.ndarray
    turns: _BranchDecisions


class AttentionModel:
    """A language model defined by an architecture, a class tree and a parameter vector.

    Every sequence must end with the same end-of-sequence token, which also serves as the context
    for a sequence's first token.

    Attributes:
        table: A view of the parameters with one row per query, memory and fork.
        shared: A view of the remaining parameters, which every batch uses.
    """

    def __init__(
        self, architecture: Architecture, tree: ClassTree, parameters: np.ndarray
    ) -> None:
        self.architecture = architecture
        self.tree = tree
        self.parameters = parameters
        shapes = architecture.shapes(tree)
        self.weights = Weights(*_split_into_views(parameters, shapes))
        self._shared_shapes = shapes[Weights._fields.index("distance_bias") :]
        table, self.shared = np.split(
            parameters, [-sum(map(math.prod, self._shared_shapes))]
        )
        self.table = table.reshape(-1, architecture.width)
        positions = np.arange(architecture.window)
        self._distance = positions[:, None] - positions

    def __reduce__(self) -> tuple:
        """Serialize the parameters once, so tasks do not receive an extra copy for each view."""
        return AttentionModel, (self.architecture, self.tree, self.parameters)

    def copy(self) -> AttentionModel:
        """Return a model with an independent copy of the parameters."""
        return AttentionModel(self.architecture, self.tree, self.parameters.copy())

    @classmethod
    def untrained(
        cls, architecture: Architecture, tree: ClassTree, seed: int
    ) -> AttentionModel:
        """Initialize a model that approximates the unigram distribution used to build ``tree``."""
        size = sum(map(math.prod, architecture.shapes(tree)))
        parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        model = cls(architecture, tree, parameters)
        counts = tree.group_counts.reshape(architecture.branching, -1)
        model.weights.forks[:, :-1] = 0
        model.weights.forks[:, -1] = tree.fork_log_odds
        model.weights.classes[-1] = np.log(counts.sum(1) / counts.sum())
        model.weights.members[:, -1] = np.log(counts / counts.sum(1, keepdims=True))
        model.weights.distance_bias[:] = -np.log1p(np.arange(architecture.window))
        return model

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each sequence in a ragged array."""
        totals = np.zeros(len(offsets) - 1)
        for batch in self.windows(tokens, offsets, self.architecture.overlap):
            cache = self._forward(batch)
            logp = np.log(cache.odds.take(cache.chosen) / cache.total_odds).sum(0)
            logp -= np.bincount(
                cache.turns.owners, np.log1p(cache.turns.odds_against), len(logp)
            )
            rows = cache.positions // self.architecture.window
            np.add.at(
                totals, batch.sequence, np.bincount(rows, logp, len(batch.sequence))
            )
        return totals

    def windows(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        overlap: int = 0,
        shuffle: np.random.Generator | None = None,
    ) -> Iterator[Windows]:
        """Yield batches of sliding windows in which every token is scored exactly once.

        A sequence's last window can extend into the next sequence, which the causal mask hides.
        """
        window = self.architecture.window
        batch_windows = self.architecture.batch_windows
        lengths = np.diff(offsets)
        stride = window - overlap
        window_offsets = lengths_to_offsets(
            np.maximum(1, -((overlap - lengths) // stride))
        )
        seq_ids = segment_ids(window_offsets)
        starts = segment_positions(window_offsets) * stride
        padded = np.concatenate([tokens[-1:], tokens, np.zeros(window, tokens.dtype)])
        spans = sliding_window_view(padded, window + 1)
        positions = np.arange(window)
        order = shuffle.permutation(len(starts)) if shuffle else np.arange(len(starts))
        for batch_offset in range(0, len(order), batch_windows):
            rows = order[batch_offset : batch_offset + batch_windows]
            batch_seq_ids = seq_ids[rows]
            batch_starts = starts[rows]
            batch_spans = spans[offsets[batch_seq_ids] + batch_starts]
            loss_mask = positions < (lengths[batch_seq_ids] - batch_starts)[:, None]
            loss_mask[batch_starts > 0, :overlap] = False
            yield Windows(
                batch_seq_ids, batch_spans[:, :-1], batch_spans[:, 1:], loss_mask
            )

    def gradient(self, batch: Windows) -> Gradient:
        """Compute the gradient of the negative log-likelihood of all unmasked targets."""
        weights = self.weights
        cache = self._forward(batch)
        width = self.architecture.width
        window = self.architecture.window
        d_shared = np.zeros_like(self.shared)
        d_distance_bias, d_classes, d_members = _split_into_views(
            d_shared, self._shared_shapes
        )

        d_class_logits, d_member_logits = cache.odds
        np.multiply(cache.odds, 1 / cache.total_odds[:, :, None], out=cache.odds)
        cache.odds.reshape(-1)[cache.chosen] -= 1
        np.matmul(cache.hidden.T, d_class_logits, out=d_classes)
        d_hidden = np.zeros((len(cache.positions) + 1, width), d_shared.dtype)
        for class_id, rows in cache.class_ranges:
            np.dot(cache.hidden[rows].T, d_member_logits[rows], out=d_members[class_id])
            np.dot(
                d_member_logits[rows], weights.members[class_id].T, out=d_hidden[rows]
            )
        d_hidden[:-1] += d_class_logits @ weights.classes.T
        branches = cache.turns
        d_logits = branches.signs * branches.odds_against / (1 + branches.odds_against)
        d_logits = d_logits.repeat(width).reshape(-1, width)
        _scatter_add_rows(
            d_hidden,
            branches.owners,
            np.multiply(branches.weights, d_logits, out=branches.weights),
        )
        d_forks = np.multiply(branches.hidden, d_logits, out=d_logits)
        d_hidden[:, -1] = 0
        inverse_order = np.full(batch.inputs.size, -1)
        inverse_order[cache.positions] = np.arange(len(cache.positions))
        d_output = d_hidden.take(inverse_order, 0).reshape(-1, window, width)

        d_scores = d_output @ cache.memory.mT
        d_scores -= np.einsum("wij,wij->wi", d_scores, cache.attention)[:, :, None]
        d_scores *= cache.attention
        causal_mask = self._distance >= 0
        d_distance_bias[:] = np.bincount(
            self._distance[causal_mask], d_scores.sum(0)[causal_mask]
        )
        d_memory = d_scores.mT @ cache.query
        d_memory += cache.attention.mT @ d_output
        d_output += d_scores @ cache.memory

        vocab_size = len(weights.query)
        tokens, embedding_grads = _sum_by_row(
            batch.inputs.ravel(), vocab_size, d_output, d_memory
        )
        forks, fork_grads = _sum_by_row(branches.forks, len(weights.forks), d_forks)
        rows = np.concatenate([tokens, vocab_size + tokens, 2 * vocab_size + forks])
        return Gradient(rows, np.concatenate([*embedding_grads, *fork_grads]), d_shared)

    def _forward(self, batch: Windows) -> _ForwardCache:
        width = self.architecture.width
        branching = self.architecture.branching
        weights = self.weights
        query = weights.query.take(batch.inputs, 0)
        memory = weights.memory.take(batch.inputs, 0)
        attention = _clipped_exp(query @ memory.mT)
        attention *= np.exp(weights.distance_bias)[self._distance] * (
            self._distance >= 0
        )
        attention *= 1 / _row_sums(attention)[:, :, None]
        output = attention @ memory
        output += query

        positions = np.flatnonzero(batch.counted)
        targets = batch.targets.ravel()[positions]
        class_ids, member_ids = np.divmod(self.tree.groups.take(targets), branching)
        order = np.argsort(class_ids.astype(np.uint8), kind="stable")
        positions = positions[order]
        labels = np.stack([class_ids[order], member_ids[order]])
        bounds = pairwise(np.searchsorted(labels[0], np.arange(branching + 1)).tolist())
        ranges = [
            (class_id, slice(a, b)) for class_id, (a, b) in enumerate(bounds) if a < b
        ]
        hidden = output.reshape(-1, width).take(positions, 0)
        hidden[:, -1] = 1

        class_logits, member_logits = odds = np.empty(
            (2, len(hidden), branching), hidden.dtype
        )
        np.dot(hidden, weights.classes, out=class_logits)
        for class_id, rows in ranges:
            np.dot(hidden[rows], weights.members[class_id], out=member_logits[rows])
        totals = _row_sums(_clipped_exp(odds))
        label_idx = np.arange(0, odds.size, branching).reshape(2, -1) + labels
        branches = self._turns(targets[order], hidden)
        return _ForwardCache(
            query,
            memory,
            attention,
            positions,
            ranges,
            hidden,
            odds,
            totals,
            label_idx,
            branches,
        )

    def _turns(self, targets: np.ndarray, hidden: np.ndarray) -> _BranchDecisions:
        branches, target_idx = self.tree.paths(targets)
        forks = branches >> 1
        signs = (1 - 2 * (branches & 1)).astype(hidden.dtype)
        weights = self.weights.forks.take(forks, 0)
        hidden = hidden.take(target_idx, 0)
        odds_against = _clipped_exp(signs * np.einsum("ij,ij->i", weights, hidden))
        return _BranchDecisions(target_idx, forks, weights, hidden, signs, odds_against)


def _split_into_views(
    flat: np.ndarray, shapes: list[tuple[int, ...]]
) -> list[np.ndarray]:
    parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]


def _scatter_add_rows(sums: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` into the given ``rows`` of ``sums`` in place.

    ``np.add.at`` is only fast in 1-D, and viewing float pairs as complex numbers doubles its speed.
    """
    complex_dtype = np.result_type(sums, np.complex64)
    sums = sums.view(complex_dtype)
    for total, column in zip(
        sums.T, values.view(complex_dtype).reshape(-1, sums.shape[1]).T
    ):
        np.add.at(total, rows, column)


def _sum_by_row(
    rows: np.ndarray, size: int, *values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` (all below ``size``) and each ``values`` array summed by row."""
    present = np.zeros(size, bool)
    inverse = np.empty(size, np.intp)
    present[rows] = True
    distinct = np.flatnonzero(present)
    inverse[distinct] = np.arange(len(distinct))
    inverse = inverse.take(rows)
    sums = np.zeros((len(values), len(distinct), values[0].shape[-1]), values[0].dtype)
    for total, array in zip(sums, values):
        _scatter_add_rows(total, inverse, array)
    return distinct, sums


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=logits), out=logits)


def _row_sums(rows: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For short rows a matrix product is much faster than ``sum``."""
    length = rows.shape[-1]
    return (rows.reshape(-1, length) @ np.ones(length, rows.dtype)).reshape(
        rows.shape[:-1]
    )
