"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split. A null or empty text yields one piece containing
only the end token. Duplicate rows and rows with a null id are packed like any other row.
Extra columns are allowed, and empty input produces an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    binary_array,
    list_array,
    map_texts,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    struct_array,
)
from slotcast.llm.bpe import Codec
from slotcast.llm.expressions import unique_column_name
from slotcast.llm.ranking import with_rank
from slotcast.llm.vocabulary import Vocabulary
from slotcast.session import materialize, get_parallelism

PIECES_PER_SHARD = 100_000
ID_TYPE = np.dtype("<u4")
PIECE_TYPE = "struct<piece: int, start: bigint, length: bigint, ids: binary>"


class OpenBins:
    """Open bins indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with ``free_space`` capacity remaining."""
        self._bins[free_space].append(bin_id)
        self._set(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``. Return its id and free space, or None if none fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length to its best-fit bin in input order, returning (bin id, offset) pairs."""
    bins = OpenBins(capacity)
    num_bins = 0
    assignments = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(f"a piece must have 1 to {capacity} tokens, not {length}")
        bin_id, free_space = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        assignments.append((bin_id, capacity - free_space))
        if free_space > length:
            bins.add(bin_id, free_space - length)
    return assignments


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``
    (zero-based), ``start``, ``length`` and ``ids`` (token ids packed as little-endian uint32).
    """
    codec = Codec(vocabulary)

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
        num_full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
        piece_offsets = lengths_to_offsets(num_full_pieces + 1)
        lengths = np.full(piece_offsets[-1], capacity)
        lengths[piece_offsets[:-1]] = remainders + 1
        starts = lengths_to_offsets(lengths)
        pieces = struct_array(
            piece=segment_positions(piece_offsets).astype(np.int32),
            start=starts[:-1] - starts[piece_offsets[segment_ids(piece_offsets)]],
            length=lengths,
            ids=binary_array(ids.view(np.uint8), starts * ID_TYPE.itemsize).cast(
                pa.binary()
            ),
        )
        return list_array(pieces, piece_offsets)

    return docs.select(
        "doc_id", F.inline_outer(map_texts(tokenize_and_split, f"array<{PIECE_TYPE}>"))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding a ``sequence_id`` and the ``offset`` in that sequence.

    Pieces are ranked by descending length, with ties broken by ``doc_id`` and ``piece``, then
    assigned round-robin to shards of at most ``pieces_per_shard``. Every shard therefore mirrors
    the overall length distribution, and packing shards independently costs about one extra
    sequence per shard. Packing tasks receive only ranks and lengths.
    """
    rank_col = unique_column_name(pieces, "rank")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            rank_col, F.monotonically_increasing_id()
        )
    )
    ranked, count = with_rank(
        materialized, rank_col, F.desc("length"), "doc_id", "piece", rank_col
    )
    num_shards = max(1, -(-count // pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(rank_col)
        bin_ids, offsets = np.array(
            best_fit(shard["length"].to_numpy().tolist(), capacity)
        ).T
        sequence_ids = bin_ids * num_shards + key[0].as_py()
        return pa.table(
            {rank_col: shard[rank_col], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        ranked.select(rank_col, "length", (F.col(rank_col) % num_shards).alias("shard"))
        .repartition(get_parallelism(pieces.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            pack_shard, f"{rank_col} bigint, sequence_id bigint, offset bigint"
        )
    )
    return ranked.join(assignments, rank_col).drop(rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, plus their
    ``doc_ids`` and ``offsets`` so that a trainer can mask cross-document attention."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
