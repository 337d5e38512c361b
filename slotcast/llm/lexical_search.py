"""Rank all documents for many queries with integer BM25, sharing computation across queries.

Term sets shared between queries are mined into a graph. The first pass materializes each document's
query term frequencies. A second pass over those fills one accumulator per shared set and document,
combines them along the graph, and shuffles only each task's top-k documents. Postings are never
shuffled, so a term that occurs in every document does not create a hot key.

Terms are ASCII-lowercased runs of ASCII letters, digits and non-ASCII characters. Null or empty
text has no terms: such documents are not counted and such queries return nothing. Text is never
truncated. Every document row, including duplicates, is counted and searchable. Query rows with the
same ``item_id``, including null, form one query. Ties are broken by ``doc_id``, nulls last.
Other columns are ignored, and the result is empty if either input is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    binary_array,
    flatten_strings,
    flatten_lists,
    list_array,
    map_texts,
    segment_ids,
    struct_array,
)
from slotcast.llm.query_sharing import SharingGraph
from slotcast.llm.ranking import with_rank
from slotcast.session import materialize, work_folder

# Maximum number of terms per query batch. Only the current batch is sent to the executors.
TERMS_PER_BATCH = 1 << 18
# Target number of accumulator cells, which sets how many documents a task scores at a time.
ACCUMULATOR_CELLS = 1 << 21

RESULT_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"
_NULL_ID = np.iinfo(np.int64).max
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class RankingConfig:
    """BM25 parameters and the result limit.

    Attributes:
        depth: Maximum number of documents returned per query.
        saturation_tenths: BM25's ``k1`` times 10.
        length_percent: BM25's ``b`` times 100.
    """

    depth: int = 10
    saturation_tenths: int = 8
    length_percent: int = 90


DEFAULT_RANKING_CONFIG = RankingConfig()


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    config: RankingConfig = DEFAULT_RANKING_CONFIG,
    terms_per_batch: int = TERMS_PER_BATCH,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top documents for each ``item_id``.

    Both inputs need a ``text`` column. Only positive scores are returned. ``docs`` is scanned once
    per query batch.
    """
    spark = docs.sparkSession
    results_path = work_folder(spark, "rankings")
    spark.createDataFrame([], RESULT_SCHEMA).limit(0).write.parquet(results_path)
    for queries in _iter_query_batches(items, terms_per_batch):
        _rank_batch(docs, queries, config).write.mode("append").parquet(results_path)
    return spark.read.schema(RESULT_SCHEMA).parquet(results_path)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return their terms as a ragged array."""
    data, offsets = flatten_strings(texts)
    is_term_byte = _IS_TERM_BYTE.take(data)
    follows_boundary = np.append(True, ~is_term_byte)
    follows_boundary[offsets] = True
    is_term_start = is_term_byte & follows_boundary[:-1]
    term_bytes = _LOWERCASE_TABLE.take(data[is_term_byte])
    terms = binary_array(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    )
    return terms, np.searchsorted(np.flatnonzero(is_term_start), offsets)


def _iter_query_batches(items: DataFrame, terms_per_batch: int) -> Iterator[pa.Table]:
    """Yield query batches as tables of ``item_id`` and distinct ``terms``.

    Only a single-query batch can exceed ``terms_per_batch``.
    """
    terms = map_texts(lambda texts: list_array(*split_terms(texts)), "array<binary>")
    queries = items.select(
        F.col("item_id").cast("bigint"), F.explode(terms).alias("term")
    )
    queries = materialize(
        queries.groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    )
    queries, n_queries = with_rank(queries, "number", "item_id")
    start = 0
    while start < n_queries:
        # Every query has at least one term, so the term limit also bounds the number of queries.
        lookahead = queries.filter(
            F.col("number").between(start, start + terms_per_batch - 1)
        )
        sizes = (
            lookahead.select("number", F.size("terms").alias("size"))
            .toArrow()
            .sort_by("number")
        )
        start += max(
            1, int(np.searchsorted(np.cumsum(sizes["size"]), terms_per_batch, "right"))
        )
        yield lookahead.filter(F.col("number") < start).toArrow().sort_by("number")


def _rank_batch(docs: DataFrame, queries: pa.Table, config: RankingConfig) -> DataFrame:
    term_lists = queries["terms"].combine_chunks()
    encoded = pc.dictionary_encode(term_lists.flatten().cast(pa.large_binary()))
    vocabulary = encoded.dictionary
    graph = SharingGraph(
        list_array(encoded.indices, term_lists.offsets).to_pylist(), len(vocabulary)
    )

    schema = "length bigint, terms array<int>, counts array<int>"
    term_counts = map_texts(partial(_count_terms, vocabulary), schema).alias("counted")
    index = docs.select(F.col("doc_id").cast("bigint"), term_counts).select(
        "doc_id", "counted.*"
    )
    index = materialize(index).filter("length > 0")
    scorer = _BM25Scorer(
        graph, _CorpusStats.of(index, len(vocabulary)), config, queries["item_id"]
    )
    candidates = index.mapInArrow(
        scorer.leaders, "item_id bigint, doc_id bigint, score bigint"
    )
    window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = candidates.select(
        "item_id", F.row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked.filter(F.col("rank") <= config.depth)


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    """Return each text's total term count and the IDs and frequencies of its vocabulary terms."""
    terms, offsets = split_terms(texts)
    term_ids = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    vocab_size = len(vocabulary)
    keys = segment_ids(offsets) * vocab_size + term_ids
    keys, counts = np.unique(keys[term_ids >= 0], return_counts=True)
    key_offsets = np.searchsorted(keys, np.arange(len(offsets)) * vocab_size)
    return struct_array(
        length=np.diff(offsets),
        terms=list_array((keys % vocab_size).astype(np.int32), key_offsets),
        counts=list_array(counts.astype(np.int32), key_offsets),
    )


@dataclass(frozen=True)
class _CorpusStats:
    """Document count, total document length and the IDF weight of each query term."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, index: DataFrame, n_terms: int) -> _CorpusStats:
        n_docs, total_length = index.selectExpr("count(*)", "sum(length)").first()
        idf = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.count("*") + 1)))
        postings = index.select(F.explode("terms").alias("term"))
        idf_table = postings.groupBy("term").agg(idf.alias("weight")).toArrow()
        weights = np.zeros(n_terms, np.int64)
        weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
        return cls(n_docs, total_length, weights)


@dataclass(frozen=True)
class _BM25Scorer:
    graph: SharingGraph
    corpus: _CorpusStats
    ranking: RankingConfig
    item_ids: pa.ChunkedArray

    def leaders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top-k documents for each query within one partition."""
        shape = len(self.item_ids), self.ranking.depth
        top_scores, top_ids, null_mask = (
            np.zeros(shape, dtype) for dtype in (np.int64, np.int64, bool)
        )
        block_size = max(1, ACCUMULATOR_CELLS // self.graph.n_sums)
        for block in (
            batch[i : i + block_size]
            for batch in batches
            for i in range(0, len(batch), block_size)
        ):
            scores = self._scores(block)
            is_candidate = scores >= np.maximum(top_scores[:, -1:], 1)
            rows, columns = (np.flatnonzero(is_candidate.any(axis)) for axis in (1, 0))
            doc_ids = block["doc_id"].take(columns)
            incoming = np.broadcast_arrays(
                scores[np.ix_(rows, columns)],
                doc_ids.fill_null(_NULL_ID),
                doc_ids.is_null(),
            )
            merged = [
                np.hstack([old[rows], new])
                for old, new in zip((top_scores, top_ids, null_mask), incoming)
            ]
            order = np.lexsort((merged[2], merged[1], -merged[0]))[
                :, : self.ranking.depth
            ]
            for top_k, candidates in zip((top_scores, top_ids, null_mask), merged):
                top_k[rows] = np.take_along_axis(candidates, order, axis=1)
        is_hit = top_scores > 0
        yield pa.record_batch(
            {
                "item_id": self.item_ids.take(is_hit.nonzero()[0]).combine_chunks(),
                "doc_id": pa.array(top_ids[is_hit], mask=null_mask[is_hit]),
                "score": top_scores[is_hit],
            }
        )

    def _scores(self, block: pa.RecordBatch) -> np.ndarray:
        terms, offsets = flatten_lists(block["terms"])
        counts = flatten_lists(block["counts"])[0].astype(np.int64)
        doc_indices = segment_ids(offsets)
        b_percent = self.ranking.length_percent
        corpus = self.corpus
        norms = (
            100
            - b_percent
            + b_percent * block["length"].to_numpy() * corpus.documents // corpus.length
        )
        denominators = (
            1000 * counts + self.ranking.saturation_tenths * norms[doc_indices]
        )
        term_scores = corpus.weights[terms] * (10**9 * counts // denominators)
        return self.graph.evaluate(terms, doc_indices, term_scores, len(block))
