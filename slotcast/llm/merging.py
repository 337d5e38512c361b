"""Apply BPE merges to slices (pre-tokens), encoding each distinct slice only once."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.llm.batches import (
    lookup_indices,
    flatten_strings,
    list_array,
    lengths_to_offsets,
)
from slotcast.llm.vocabulary import Vocabulary

# Vectorized merging takes one iteration per merge, so longer slices use a heap instead.
MAX_VECTORIZED_BYTES = 256
CACHED_SLICES = 1 << 18
CACHED_SLICE_BYTES = 64
NO_MERGE = np.iinfo(np.int32).max


class PairMerger:
    """Repeatedly merges the lowest-ranked pair in a slice, taking the leftmost on ties."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        left, right, ranks, merged = vocabulary.merges.T
        self._vocabulary = vocabulary
        self._size = len(vocabulary.tokens)
        self._pairs = pd.Index(left.astype(np.int64) * self._size + right)
        self._ranks = np.append(ranks, NO_MERGE).astype(np.int64)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self._merged[ranks] = merged
        self._rank_by_pair: dict[int, int] = {}

    def merge(self, slices: pa.Array) -> pa.Array:
        """Return the token ids of each slice. ``slices`` must be distinct and non-empty."""
        data, offsets = flatten_strings(slices)
        lengths = np.diff(offsets)
        # The id of the token that starts at each byte, or -1 if none starts there.
        output_ids = np.full(len(data), -1, np.int32)
        if self._vocabulary.whole_slices:
            output_ids[offsets[:-1]] = lookup_indices(slices, self._vocabulary.tokens)
        is_pending = output_ids[offsets[:-1]] < 0
        is_short = is_pending & (lengths <= MAX_VECTORIZED_BYTES)
        ids = self._vocabulary.byte_ids.take(data).astype(np.int64)

        positions = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_side_by_side(
            ids[positions], positions, lengths[is_short], output_ids
        )
        for index in np.flatnonzero(is_pending & ~is_short):
            byte_range = slice(offsets[index], offsets[index + 1])
            output_ids[byte_range] = self._merge_with_heap(ids[byte_range].tolist())
        starts = np.flatnonzero(output_ids >= 0)
        return list_array(output_ids[starts], np.searchsorted(starts, offsets))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left * self._size + right)]

    def _merge_side_by_side(
        self,
        ids: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        """Apply one merge per slice per iteration, writing finished slices to ``output_ids``."""
        offsets = lengths_to_offsets(lengths)
        ranks = self._rank(ids, np.roll(ids, -1))
        while len(ids):
            ranks[offsets[1:] - 1] = NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != NO_MERGE
            active_mask = np.repeat(can_merge, lengths)
            finished_idx = np.flatnonzero(~active_mask)
            output_ids[positions[finished_idx]] = ids[finished_idx]

            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx] = self._rank(
                ids[merge_idx], ids.take(merge_idx + 2, mode="clip")
            )
            ranks[merge_idx - 1] = self._rank(ids[merge_idx - 1], ids[merge_idx])
            active_mask[merge_idx + 1] = False
            active_idx = np.flatnonzero(active_mask)
            ids = ids[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            lengths = lengths[can_merge] - 1
            offsets = lengths_to_offsets(lengths)

    def _merge_with_heap(self, ids: list[int]) -> list[int]:
        """Merge one slice of any length in place, setting each merged pair's right token to -1."""
        if not self._rank_by_pair:
            self._rank_by_pair = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
        end = len(ids)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))

        def rank_at(left: int) -> int:
            if left < 0 or ids[left] < 0 or next_idx[left] == end:
                return NO_MERGE
            return self._rank_by_pair.get(
                ids[left] * self._size + ids[next_idx[left]], NO_MERGE
            )

        heap = [
            rank << 32 | left
            for left in range(end)
            if (rank := rank_at(left)) != NO_MERGE
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if rank != rank_at(left):
                continue
            right = next_idx[left]
            ids[left], ids[right] = int(self._merged[rank]), -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed_idx in (prev_idx[left], left):
                if (rank := rank_at(changed_idx)) != NO_MERGE:
                    heapq.heappush(heap, rank << 32 | changed_idx)
        return ids


class CachedMerger:
    """A BPE merger with a memory-bounded LFU cache of encoded slices."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = CACHED_SLICES) -> None:
        self._merger = PairMerger(vocabulary)
        self._capacity = capacity
        self._slices = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of non-empty slices as a ragged array of values and offsets."""
        dict_encoded = pc.dictionary_encode(slices)
        cache_idx = lookup_indices(dict_encoded.dictionary, self._slices)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._slices) + np.arange(len(cache_misses))
        new_slices = dict_encoded.dictionary.take(cache_misses)
        self._slices = pa.concat_arrays([self._slices, new_slices])
        self._ids = pa.concat_arrays([self._ids, self._merger.merge(new_slices)])
        self._uses = np.pad(self._uses, (0, len(new_slices)))
        self._uses[cache_idx] += 1

        id_lists = self._ids.take(cache_idx).take(dict_encoded.indices)
        exceeds_byte_limit = self._slices.nbytes > self._capacity * CACHED_SLICE_BYTES
        if exceeds_byte_limit or len(self._slices) > self._capacity:
            self._evict()
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy().astype(np.int64)

    def _evict(self) -> None:
        eligible = np.flatnonzero(
            pc.binary_length(self._slices).to_numpy() <= CACHED_SLICE_BYTES
        )
        retained = eligible[
            np.argsort(-self._uses[eligible], kind="stable")[: self._capacity // 2]
        ]
        self._slices, self._ids = self._slices.take(retained), self._ids.take(retained)
        self._uses = self._uses[retained]
