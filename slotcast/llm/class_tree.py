"""Hierarchical softmax tree for a language model, with one leaf per token id.

The root has ``branching`` classes and each class has ``branching`` groups, roughly balanced by
corpus frequency. A frequent token gets its own group. Every other group is a Huffman tree, whose
binary internal nodes are called *forks*, so the average path stays short for any vocabulary size.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import chain

import numpy as np

from slotcast.llm.batches import lengths_to_offsets, segment_ids


@dataclass(frozen=True)
class ClassTree:
    """The path from the root to each token id.

    Attributes:
        groups: Group of each id, encoded as ``class * branching + member``.
        group_counts: Total token count of each group.
        turns: Ragged array of the branches between each id and its group, as ``2 * fork + side``.
        first_turns: Offsets into ``turns``.
        fork_log_odds: Log ratio of each fork's count on side 1 to its count on side 0.
    """

    groups: np.ndarray
    group_counts: np.ndarray
    turns: np.ndarray
    first_turns: np.ndarray
    fork_log_odds: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, order: np.ndarray, branching: int
    ) -> ClassTree:
        """Build a tree from positive token ``counts``. Ids adjacent in ``order`` stay close."""
        if len(counts) < branching**2:
            raise ValueError(f"a branching of {branching} needs {branching**2} ids")
        classes = _split_balanced(order, counts, branching, shortest=branching)
        members = [
            group
            for ids in classes
            for group in _split_into_groups(ids, counts, branching)
        ]
        groups = np.empty(len(counts), np.uint16)
        paths = [[] for _ in counts]
        log_odds = []
        for group, ids in enumerate(members):
            groups[ids] = group
            heap = sorted((float(counts[id_]), id_, [id_]) for id_ in ids.tolist())
            while len(heap) > 1:
                left = heapq.heappop(heap)
                right = heapq.heappop(heap)
                for branch, (_, _, leaves) in enumerate(
                    (left, right), 2 * len(log_odds)
                ):
                    for id_ in leaves:
                        paths[id_].append(branch)
                log_odds.append(math.log(right[0] / left[0]))
                heapq.heappush(heap, (left[0] + right[0], left[1], left[2] + right[2]))
        return cls(
            groups,
            np.bincount(groups, counts),
            np.fromiter(chain.from_iterable(paths), np.int32),
            lengths_to_offsets(list(map(len, paths))),
            np.array(log_odds),
        )

    def paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all branches on the paths to ``ids``, and each branch's index into ``ids``."""
        starts = self.first_turns.take(ids)
        offsets = lengths_to_offsets(self.first_turns[1:].take(ids) - starts)
        path_idx = segment_ids(offsets)
        branch_idx = np.arange(len(path_idx)) + (starts - offsets[:-1]).take(path_idx)
        return self.turns.take(branch_idx), path_idx


def _split_balanced(
    ids: np.ndarray, counts: np.ndarray, num_parts: int, shortest: int = 1
) -> list[np.ndarray]:
    """Split ``ids`` into contiguous parts with roughly equal total counts."""
    cum_counts = np.cumsum(counts[ids])
    splits = np.arange(1, num_parts)
    slack = (
        np.searchsorted(cum_counts, cum_counts[-1] * splits / num_parts)
        - shortest * splits
    )
    slack = np.maximum.accumulate(slack.clip(0, len(ids) - shortest * num_parts))
    return np.split(ids, slack + shortest * splits)


def _split_into_groups(
    ids: np.ndarray, counts: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Split a class into groups.

    An id gets its own group if its count is at least the mean count per remaining group.
    """
    singletons = []
    while num_groups > 1 and counts[ids].max() * num_groups >= counts[ids].sum():
        max_idx = counts[ids].argmax()
        singletons.append(ids[[max_idx]])
        ids = np.delete(ids, max_idx)
        num_groups = num_groups - 1
    return singletons + _split_balanced(ids, counts, num_groups)
