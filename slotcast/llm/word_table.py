"""BPE encoding with a lookup table of distinct words, and decoding with a table of token pieces.

Spark splits the texts into words. Each block of documents is dictionary-encoded and stored as lists
of dictionary indices, called *slots*. Only a block's distinct words are shuffled, so even the most
frequent word has one row per block and there are no hot keys. Each distinct word is encoded once;
its token ids are joined to its slots and then expanded to the word's positions in the texts.

Null or empty text encodes to no ids, and null or empty ids decode to an empty string. Texts and
words are never truncated. Every input row produces an output row, regardless of its id or of
duplicates, and an empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from slotcast.llm.batches import (
    binary_array,
    chunk_ranges,
    flatten_strings,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from slotcast.llm.expressions import extract_matches, text_or_empty
from slotcast.llm.word_tokenizer import WordTokenizer
from slotcast.session import session_defaults, get_parallelism
from slotcast.sources.buckets import BucketSpec

# Tokens never span whitespace or the boundary between a Latin-1 letter and trailing punctuation.
WORD_PATTERN = r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[.,;:!?])|\S++"
# Spark would otherwise keep the files of a finished shuffle until its next garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Approximate working memory per word or token id.
WORKING_BYTES = 8

# A block has one row per document and one per slot. Frequent words get low slot indices, so the
# indices compress well when each of their four bytes is stored in a separate column.
_BLOCK_SCHEMA = """block bigint, slot int, word string,
    doc_id bigint, slots struct<byte0: binary, byte1: binary, byte2: binary, byte3: binary>"""


def encode_documents(docs_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its ``text``."""
    return _encode_blocks(docs_df, tokenizer).filter("id IS NULL").drop("id")


def encode_and_decode(
    docs_df: DataFrame, tokenizer: WordTokenizer, **extra_columns: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``extra_columns`` derived from ``ids``, and ``decoded`` text.

    Equivalent to ``encode_documents`` followed by ``decode_documents``, but uses one fewer Python
    worker per task because each block already has the distinct ids needed for the join.
    """
    row = F.struct(
        "doc_id", "ids", *(column.alias(name) for name, column in extra_columns.items())
    )
    blocks_df = _encode_blocks(docs_df, tokenizer)
    return _decode_rows(
        blocks_df.select("id", F.when(F.isnull("id"), row).alias("row")), tokenizer
    )


def _encode_blocks(docs_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Encode each block as one row per distinct token ``id``, followed by one row per document."""
    spark = docs_df.sparkSession
    by_block, by_word = (
        BucketSpec((key,), get_parallelism(spark)) for key in ("block", "word")
    )
    words = extract_matches(text_or_empty(), WORD_PATTERN).alias("words")
    words_df = docs_df.select(F.col("doc_id").cast("bigint"), words)
    blocks_df = by_block.materialize(
        words_df.mapInArrow(_dictionary_encode_words, _BLOCK_SCHEMA)
    )

    slots_df = blocks_df.select("block", "slot", "word").dropna()
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        slots_df = by_word.materialize(by_word.gather(slots_df))
    lookup_df = by_word.materialize(encode_words(slots_df, tokenizer))
    encoded_slots_df = slots_df.join(lookup_df, "word").drop("word")
    positions_df = blocks_df.filter("slots IS NOT NULL").select(
        "block", "doc_id", "slots"
    )
    cogrouped = positions_df.groupBy("block").cogroup(encoded_slots_df.groupBy("block"))

    def assemble_ids(block_positions: pa.Table, block_slots: pa.Table) -> pa.Table:
        return _assemble_document_ids(block_positions, block_slots, tokenizer.id_type)

    return cogrouped.applyInArrow(assemble_ids, "id int, doc_id bigint, ids array<int>")


def encode_words(words_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids``, packed as ``tokenizer.id_type``."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in map(tokenizer.encode, batches):
            ids = id_lists.values.to_numpy().astype(tokenizer.id_type)
            yield binary_array(ids, id_lists.offsets.to_numpy() * ids.itemsize).cast(
                pa.binary()
            )

    distinct_df = words_df.select("word").dropna().distinct()
    return distinct_df.withColumn("ids", F.arrow_udf(encode, "binary")("word"))


def decode_documents(df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace ``ids`` with ``decoded``, their space-joined pieces, preserving other columns.

    Null and unknown ids are skipped. Each task looks up each distinct id once through a join,
    before the first row that needs it. The vocabulary-sized lookup table is broadcast, which
    preserves that order and avoids a shuffle.
    """
    df = df.drop("decoded").withColumn("ids", F.col("ids").try_cast("array<int>"))
    packed_df = df.select(
        F.lit(None).cast("int").alias("id"), F.struct("*").alias("row")
    )
    return _decode_rows(
        packed_df.mapInArrow(_prepend_unseen_ids, packed_df.schema.toNullable()),
        tokenizer,
    )


def _decode_rows(df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Decode each ``row``. Every token it uses must appear earlier in the task as an ``id`` row."""
    ids, pieces = zip(*tokenizer.pieces.items())
    table = pa.table({"id": pa.array(ids, pa.int32()), "piece": pieces})
    pieces_df = df.sparkSession.createDataFrame(table)
    joined_df = df.join(F.broadcast(pieces_df), "id", "left")
    passthrough_schema = df.select("row.*").drop("ids").schema.toNullable()
    return joined_df.mapInArrow(
        _join_pieces, StructType(passthrough_schema.fields).add("decoded", StringType())
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _iter_row_chunks(offsets: np.ndarray) -> Iterator[slice]:
    """Yield slices of whole rows, small enough for a task that chains several Python workers."""
    return chunk_ranges(offsets * WORKING_BYTES)


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode the words of each batch into one block."""
    for block_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        encoded = pc.dictionary_encode(batch["words"].flatten())
        by_count = np.argsort(-np.bincount(encoded.indices), kind="stable")
        slots = np.argsort(by_count).astype("<i4").take(encoded.indices)
        byte_planes = slots.view(np.uint8).reshape(-1, 4).T.copy()
        offsets = _list_offsets(batch["words"])
        fields = {
            f"byte{n}": binary_array(p, offsets).cast("binary")
            for n, p in enumerate(byte_planes)
        }
        slot_indices = np.arange(len(by_count), dtype=np.int32)
        words = encoded.dictionary.take(by_count)
        tables = [
            pa.table({"slot": slot_indices, "word": words}),
            pa.table({"doc_id": batch["doc_id"], "slots": struct_array(**fields)}),
        ]
        rows = pa.concat_tables(tables, promote_options="default")
        yield from rows.add_column(
            0, "block", pa.repeat(block_id, len(rows))
        ).to_batches()
        pa.default_memory_pool().release_unused()


def _assemble_document_ids(
    docs: pa.Table, slots: pa.Table, id_type: np.dtype
) -> pa.Table:
    """Build a block's distinct token ids and per-document id lists from the ids of its slots."""
    pa.default_memory_pool().release_unused()
    ids_by_slot = slots.sort_by("slot")["ids"].combine_chunks()
    distinct_ids = np.flatnonzero(
        np.bincount(flatten_strings(ids_by_slot)[0].view(id_type))
    )
    byte_planes = docs["slots"].combine_chunks().flatten()
    id_lists = []
    for row_slice in _iter_row_chunks(flatten_strings(byte_planes[0])[1]):
        slot_bytes, (doc_offsets, *_) = zip(
            *(flatten_strings(plane[row_slice]) for plane in byte_planes)
        )
        packed, word_offsets = flatten_strings(
            ids_by_slot.take(np.stack(slot_bytes, axis=1).view("<i4").ravel())
        )
        ids = packed.view(id_type).astype(np.int32)
        id_lists.append(list_array(ids, word_offsets[doc_offsets] // id_type.itemsize))
    tables = [
        pa.table({"id": distinct_ids.astype(np.int32)}),
        pa.table({"doc_id": docs["doc_id"], "ids": pa.chunked_array(id_lists)}),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _prepend_unseen_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Precede each batch with a batch of its token ids that have not been seen before."""
    seen_ids = np.empty(0, np.int32)
    for batch in batches:
        ids = batch["row"].field("ids")
        new_ids = np.setdiff1d(ids.flatten().unique().drop_null(), seen_ids)
        seen_ids = np.append(seen_ids, new_ids)
        yield pa.record_batch(
            {"id": new_ids, "row": pa.nulls(len(new_ids), batch["row"].type)}
        )
        for row_slice in _iter_row_chunks(_list_offsets(ids)):
            yield pa.record_batch(
                {"id": batch["id"][row_slice], "row": batch["row"][row_slice]}
            )


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lookup = pa.record_batch(
        {"id": pa.array([], pa.int32()), "piece": pa.array([], pa.string())}
    )
    for batch in batches:
        joined = batch.select(["id", "piece"]).drop_null()
        is_new = pc.invert(pc.is_in(joined["id"], value_set=lookup["id"]))
        lookup = pa.concat_batches([lookup, joined.filter(is_new)])
        rows = pa.RecordBatch.from_struct_array(batch["row"].drop_null())
        for chunk in (
            rows[row_slice]
            for row_slice in _iter_row_chunks(_list_offsets(rows["ids"]))
        ):
            indices = pc.index_in(chunk["ids"].flatten(), value_set=lookup["id"])
            offsets = _list_offsets(chunk["ids"])
            offsets -= np.searchsorted(np.flatnonzero(indices.is_null()), offsets)
            pieces = list_array(lookup["piece"].take(indices.drop_null()), offsets)
            yield chunk.append_column(
                "decoded", pc.binary_join(pieces, " ")
            ).drop_columns("ids")
