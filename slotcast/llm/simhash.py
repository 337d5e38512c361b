"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Text that is null or has no words gets fingerprint 0 and is matched like any other. Texts are never
truncated. Fingerprints are deduplicated before the search, so large groups of duplicates cost no
more to search than single documents. Extra input columns are allowed, and empty input produces
empty output.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slotcast.llm.batches import (
    flatten_strings,
    segment_sums,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_words,
)
from slotcast.llm.components import connected_components
from slotcast.llm.expressions import unique_column_name, row_key
from slotcast.llm.trie_join import SUBTREE_SIZE, find_hamming_edges
from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize

SEED = 42
# Mask for packing one counter per byte of a uint64, and the maximum count before a byte overflows.
BYTE_COUNTERS = np.uint64(0x0101010101010101)
COUNTER_LIMIT = 255


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words, text_offsets = split_words(texts)
    data, word_starts = flatten_strings(words)
    word_counts = np.diff(text_offsets)
    shingle_offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    text_ids = segment_ids(shingle_offsets)
    first_word_indices = text_offsets[text_ids] + segment_positions(shingle_offsets)
    byte_ends = word_starts[
        np.minimum(first_word_indices + shingle_words, text_offsets[text_ids + 1])
    ]
    byte_slices = map(
        slice, memoryview(word_starts[first_word_indices] + 1), memoryview(byte_ends)
    )
    hashes = map(
        xxh64_intdigest, map(data.tobytes().__getitem__, byte_slices), repeat(SEED)
    )
    return _majority_bits(
        np.fromiter(hashes, np.uint64, len(first_word_indices)), shingle_offsets
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), COUNTER_LIMIT))
    packed_counts = [
        segment_sums(hashes >> bit & BYTE_COUNTERS, chunk_offsets, np.uint64)
        for bit in range(8)
    ]
    bit_counts = np.stack(
        [sums.astype("<u8").view(np.uint8).reshape(-1, 8) for sums in packed_counts],
        axis=2,
    )
    bit_counts = segment_sums(
        bit_counts.reshape(-1, 64), np.searchsorted(chunk_offsets, offsets), np.int64
    )
    bits = 2 * bit_counts > np.diff(offsets)[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``kept``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the minimum ``doc_id`` in the connected component, and is null only if all its IDs are null.
    ``kept`` marks the row with that ID and its exact duplicates. Ties between different texts with
    that ID are broken by hash.
    """
    fingerprint = map_texts(
        lambda texts: pa.array(compute_fingerprints(texts, shingle_words)), "bigint"
    )
    fingerprints_df = materialize(
        docs.select(
            "doc_id", row_key("text").alias("row_key"), fingerprint.alias("fingerprint")
        )
    )
    components_df = connected_components(
        find_hamming_edges(fingerprints_df, max_distance, subtree_size)
    )
    fingerprints_df = join_lookup_table(
        fingerprints_df,
        components_df.toDF("fingerprint", "root"),
        ["fingerprint"],
        "left",
    )
    fingerprints_df = fingerprints_df.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    representatives_df = fingerprints_df.groupBy("root").agg(
        F.min(sort_key).alias("leader")
    )
    return join_lookup_table(
        fingerprints_df, representatives_df, ["root"], "inner"
    ).selectExpr(
        "doc_id",
        "row_key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "row_key = leader.row_key AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, the one with the lowest ``doc_id``, with all its columns."""
    key_col = unique_column_name(docs, "row_key")
    row_number_col = unique_column_name(docs, "copy")
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives_df = (
        groups_df.filter("kept").select(F.col("row_key").alias(key_col)).distinct()
    )
    # Each task keeps only its first row per key before the shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduplicated_df = (
        docs.withColumn(key_col, row_key("text"))
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return deduplicated_df.join(representatives_df, key_col, "left_semi").drop(
        key_col, row_number_col
    )
