"""Flat NumPy views of Arrow batches, which let tasks avoid Python loops over bytes and words.

A ragged array is a pair of ``values`` and ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate amount of text a task processes at a time, which bounds its memory use.
CHUNK_BYTES = 2 << 20
SPACE = ord(" ")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each ragged array value within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of a ragged array along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow strings to a ragged array of bytes. The input must not contain nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric Arrow lists to a ragged array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array of bytes as an Arrow binary array without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lookup_indices(distinct: pa.Array, lookup_values: pa.Array) -> np.ndarray:
    """Return the index of each ``distinct`` value in ``lookup_values``, or -1 if it is missing."""
    matches = pc.index_in(lookup_values, value_set=distinct).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(distinct), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices


def chunk_ranges(offsets: np.ndarray) -> Iterator[slice]:
    """Yield slices of whole segments, each covering about ``CHUNK_BYTES`` values."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_BYTES, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(offsets) - 1]):
        yield slice(start, end)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of about ``CHUNK_BYTES`` each, without splitting any text."""
    for rows in chunk_ranges(flatten_strings(texts)[1]):
        yield texts[rows]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column. It must return one value per text."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts))

    return F.arrow_udf(map_batches, result_type)(text_bytes())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a ragged array of words, lowercasing ASCII letters.

    Words are delimited by ASCII whitespace. Each has one leading space, so the bytes of
    consecutive words form a space-separated string.
    """
    data, offsets = flatten_strings(texts)
    data = np.insert(data, offsets[:-1], SPACE)
    is_whitespace = (data == SPACE) | (data - ord("\t") < 5)
    is_leading_space = is_whitespace & np.append(~is_whitespace[1:], False)
    keep_mask = is_leading_space | ~is_whitespace
    text_starts = offsets + np.arange(len(offsets))
    text_starts -= np.searchsorted(np.flatnonzero(~keep_mask), text_starts)
    data = data[keep_mask]
    starts = np.flatnonzero(is_leading_space[keep_mask])
    data[starts] = SPACE
    data += (data - ord("A") < 26).view(np.uint8) * np.uint8(ord("a") - ord("A"))
    return binary_array(data, np.append(starts, len(data))), np.searchsorted(
        starts, text_starts
    )
