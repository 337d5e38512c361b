"""Byte-level BPE encoding and decoding of whole texts.

No shuffle is needed. The vocabulary is serialized with the tasks, and its size is independent of
the corpus. Null or empty text encodes to no ids, and null or empty ids decode to empty bytes. Texts
and pre-tokens are never truncated, and each row is processed independently, regardless of its other
columns. Existing columns are preserved unless an output column has the same name, and an empty
input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    binary_array,
    chunk_ranges,
    flatten_strings,
    flatten_lists,
    list_array,
    map_texts,
    lengths_to_offsets,
    struct_array,
)
from slotcast.llm.expressions import expand_struct
from slotcast.llm.merging import CachedMerger
from slotcast.llm.pretokenizer import Pretokenizer
from slotcast.llm.vocabulary import Vocabulary


class Codec:
    """Encodes a batch of texts as a ragged array of token ids, and decodes it back to bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pretokenizer = Pretokenizer()
        self._merger = CachedMerger(vocabulary)
        self._tokens = vocabulary.tokens
        self._token_bytes = np.diff(flatten_strings(vocabulary.tokens)[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        pretokens, pretoken_offsets = self._pretokenizer.split(texts)
        ids, id_offsets = self._merger.encode(pretokens)
        return ids, id_offsets[pretoken_offsets]

    def byte_offsets(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        starts = lengths_to_offsets(self._token_bytes[ids])
        return (starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))).astype(
            np.int32
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        data, starts = flatten_strings(self._tokens.take(ids))
        return binary_array(data, starts[offsets]).cast(pa.binary())


def encode_texts(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text``, adding the token ``ids`` and their starting byte ``offsets``.

    ``ids[i:j]`` decodes to the bytes from ``offsets[i]`` up to ``offsets[j]``.
    """
    codec = Codec(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        starts = codec.byte_offsets(ids, offsets)
        return struct_array(
            ids=list_array(ids, offsets), offsets=list_array(starts, offsets)
        )

    return expand_struct(
        docs_df, map_texts(encode, "ids array<int>, offsets array<int>")
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, skipping null and out-of-vocabulary ids."""
    codec = Codec(vocabulary)

    def is_in_vocab(token_id: Column) -> Column:
        return token_id.between(0, len(vocabulary.tokens) - 1)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in chunk_ranges(flatten_lists(id_lists)[1]):
                yield codec.decode(*flatten_lists(id_lists[chunk]))

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "binary")(F.filter("ids", is_in_vocab))
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode ``text`` in one pass, adding the ``ids`` and ``decoded`` columns."""
    codec = Codec(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        return struct_array(
            ids=list_array(ids, offsets), decoded=codec.decode(ids, offsets)
        )

    return expand_struct(
        docs_df, map_texts(encode_and_decode, "ids array<int>, decoded binary")
    )
