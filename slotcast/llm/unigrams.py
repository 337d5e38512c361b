"""Exact corpus word counts and the smoothed unigram model built from them.

A text's tokens are its words, as returned by ``split_words``, followed by an end-of-text token
represented as empty bytes. A bounded number of the most frequent words are shipped with each task.
The rest are looked up with a join, so counts are exact regardless of vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.batches import (
    lookup_indices,
    segment_sums,
    list_array,
    split_words,
    text_bytes,
    iter_text_chunks,
)
from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize

END = b""
SMOOTHING = 0.1
MAX_FREQUENT_WORDS = 200_000
FREQUENT_WORD_BYTES = 64
LEVELS_PER_DOUBLING = 8
# A task flushes its partial counts whenever they exceed this size.
MAX_PENDING_BYTES = 24 << 20
PARTIAL_COLUMNS = (
    "n_tokens bigint, n_known bigint, log_counts double, rare array<binary>"
)


def count_words(docs_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``text``, including the end-of-text token."""

    def merge_counts(partials: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = pa.concat_tables(partials).group_by("word", use_threads=False)
        sums = sums.aggregate([("count", "sum")])
        columns = {"word": sums["word"].cast(pa.binary()), "count": sums["count_sum"]}
        return pa.table(columns).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch[0])
        ):
            words, counts = pc.value_counts(split_words(texts)[0]).flatten()
            pending.append(pa.table({"word": words, "count": counts}))
            pending.append(
                pa.table({"word": pa.array([END], words.type), "count": [len(texts)]})
            )
            if sum(partial.nbytes for partial in pending) > MAX_PENDING_BYTES:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    counts_df = docs_df.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "word binary, count bigint"
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class FrequentWords:
    """Counts of the most frequent words, held in memory by each task."""

    words: pa.Array
    counts: np.ndarray
    ends: int

    def measure(
        self, words: pa.DictionaryArray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute ``PARTIAL_COLUMNS`` per text: sums over frequent tokens, plus the rare words."""
        codes = words.indices.to_numpy()
        vocab_indices = lookup_indices(words.dictionary, self.words)
        log_counts = np.zeros(len(vocab_indices))
        log_counts[vocab_indices >= 0] = np.log10(
            self.counts[vocab_indices[vocab_indices >= 0]] + SMOOTHING
        )
        rare_positions = np.flatnonzero((vocab_indices < 0).take(codes))
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return {
            "n_tokens": np.diff(offsets) + 1,
            "n_known": np.diff(offsets - rare_offsets) + (self.ends > 0),
            "log_counts": segment_sums(log_counts.take(codes), offsets)
            + math.log10(self.ends + SMOOTHING),
            "rare": list_array(
                words.dictionary.take(codes[rare_positions]).cast(pa.binary()),
                rare_offsets,
            ),
        }


@dataclass(frozen=True)
class UnigramModel:
    """Materialized word counts, total and distinct token counts, and the most frequent words."""

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: FrequentWords

    def complete(self, partial_df: DataFrame) -> DataFrame:
        """Finalize ``PARTIAL_COLUMNS`` into ``n_tokens``, ``n_known`` and ``base_score``."""
        indexed_df = materialize(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = indexed_df.select("row", F.explode("rare").alias("word"))
        rare_totals = join_lookup_table(rare_df, self.counts, ["word"], "left").groupBy(
            "row"
        )
        rare_totals = rare_totals.agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_logs"),
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
        return (
            indexed_df.join(rare_totals, "row", "left")
            .withColumn("n_known", F.col("n_known") + F.zeroifnull("rare_known"))
            .withColumn("base_score", log_counts - F.col("n_tokens") * log_total)
            .drop("row", "rare", "log_counts", "rare_known", "rare_logs")
        )


def fit_unigrams(
    docs_df: DataFrame, frequent_words: int = MAX_FREQUENT_WORDS
) -> UnigramModel:
    """Fit a unigram model on the ``text`` column.

    ``frequent_words`` caps the number of words collected to the driver and does not affect scores.
    """
    counts_df = materialize(count_words(docs_df))
    # Pick the frequency cutoff from a histogram of at most 512 bins to avoid sorting the words.
    count_bin = F.floor(LEVELS_PER_DOUBLING * F.log2("count"))
    count_bin = F.when(
        F.length("word").between(1, FREQUENT_WORD_BYTES), count_bin
    ).otherwise(0)
    end_count = F.when(F.col("word") == END, F.col("count")).otherwise(0)
    histogram = (
        counts_df.groupBy(count_bin)
        .agg(F.count("*"), F.sum("count"), F.sum(end_count))
        .collect()
    )
    histogram = np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 4)
    n_distinct, n_tokens, n_ends = histogram[:, 1:].sum(0).tolist()
    cutoff_bin = histogram[histogram[:, 1].cumsum() > frequent_words, 0].max(initial=0)
    top_words = counts_df.filter(count_bin > int(cutoff_bin)).toArrow()
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    return UnigramModel(
        counts_df,
        n_tokens,
        n_distinct,
        FrequentWords(words, top_words["count"].to_numpy(), n_ends),
    )
