"""Score document quality with a factorization machine.

Features are hashed words, text statistics and hashed metadata columns chosen by the caller. The
full text is always used. Null text is scored as empty text, null metadata is treated as a distinct
value, and identical inputs get identical scores. Scoring does not require a shuffle.
Existing columns are preserved unless an output column has the same name, and empty input produces
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from slotcast.llm.batches import (
    chunk_ranges,
    flatten_strings,
    flatten_lists,
    segment_sums,
    list_array,
    segment_ids,
    split_words,
    struct_array,
    text_bytes,
)
from slotcast.llm.expressions import expand_struct
from slotcast.llm.factorization import (
    FactorizationMachine,
    FitConfig,
    SparseRows,
    fit_factorization_machine,
)
from slotcast.session import materialize

SAMPLING_HASH_RANGE = 1 << 48
WORD_BUCKETS = 1 << 12
METADATA_BUCKETS = 1 << 10
# Each group yields one statistic, based on the fraction of a text's bytes that belong to it.
BYTE_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_|~{}[]",
    b"\n",
    bytes(range(0x80, 0x100)),
)
NUM_STATISTICS = len(BYTE_GROUPS) + 6
# Evenly spaced knots on [0, 1]. Each statistic is linearly interpolated between the two nearest.
NUM_KNOTS = 11
KNOT_OFFSET = WORD_BUCKETS + METADATA_BUCKETS
NUM_FEATURES = KNOT_OFFSET + NUM_STATISTICS * NUM_KNOTS


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings for the quality model.

    Attributes:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash. Their
            features, at most ``NUM_FEATURES`` each, are shuffled to the task that fits the model.
        word_penalty: L2 penalty on word features, which could otherwise overfit to label noise.
        prior_strength: L2 penalty on every feature, before dividing by the number of examples.
        fitting: Gradient descent settings.
    """

    max_examples: int = 20_000
    word_penalty: float = 0.002
    prior_strength: float = 1.0
    fitting: FitConfig = FitConfig()


DEFAULT_TRAINING_CONFIG = QualityTrainingConfig()


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    config: QualityTrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> FactorizationMachine:
    """Train a model to predict ``quality`` from ``text`` and ``metadata``, joining on ``doc_id``.

    Null ids and labels other than 0 or 1 are ignored. Duplicate ids are reduced to one document
    row with their mean label. If either class is missing, every score is the smoothed positive rate.
    """
    labelled = materialize(
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so that tasks don't each send a full sample to the final limit task.
    fraction = (2 * config.max_examples + 100) / max(1, labelled.count())
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_HASH_RANGE))
    targets = (
        labelled.filter(id_hash < fraction * SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(config.max_examples)
    )

    def to_arrow(rows: SparseRows) -> pa.Array:
        return struct_array(
            features=list_array(rows.features.astype(np.int16), rows.offsets),
            values=list_array(rows.values.astype(np.float32), rows.offsets),
        )

    def fit(examples: pa.Table) -> pa.Table:
        model = _fit_examples(examples.sort_by("doc_id"), config)
        return pa.table({"bias": [model.bias], "table": [model.table.ravel()]})

    featurize = _make_feature_udf(
        to_arrow, "features array<smallint>, values array<float>"
    )
    model_row = (
        docs.select("doc_id", *_input_columns(metadata))
        .join(F.broadcast(targets), "doc_id")
        .select("doc_id", "label", featurize("text", "metadata").alias("row"))
        .groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "label", "row.*")
        .groupBy()
        .applyInArrow(fit, "bias array<double>, table array<double>")
        .first()
    )
    bias, table = model_row or ([0.0], np.zeros(NUM_FEATURES))
    return FactorizationMachine(np.array(bias), np.reshape(table, (-1, NUM_FEATURES)))


def _fit_examples(
    examples: pa.Table, config: QualityTrainingConfig
) -> FactorizationMachine:
    features, offsets = flatten_lists(examples["features"].combine_chunks())
    values, _ = flatten_lists(examples["values"].combine_chunks())
    penalties = np.full(NUM_FEATURES, config.prior_strength / len(examples))
    penalties[:WORD_BUCKETS] += config.word_penalty
    rows = SparseRows(features, values, offsets)
    return fit_factorization_machine(
        rows, examples["label"].to_numpy(), penalties, config.fitting
    )


def score_quality(
    docs: DataFrame, model: FactorizationMachine, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Add ``score``, the probability that quality is 1. Pass the same ``metadata`` as in training."""
    score_udf = _make_feature_udf(
        lambda rows: pa.array(model.probabilities(rows)), "double"
    )
    return expand_struct(
        docs, F.struct(score_udf(*_input_columns(metadata)).alias("score"))
    )


def extract_document_features(texts: pa.Array, metadata: np.ndarray) -> SparseRows:
    """Return a sparse feature row for each text, given its row of metadata hash buckets."""
    words, word_offsets = split_words(texts)
    dict_encoded = pc.dictionary_encode(words)
    word_ids = dict_encoded.indices.to_numpy().astype(np.int64)
    text_idx = segment_ids(word_offsets)
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    buckets = np.fromiter(map(xxh32_intdigest, distinct_words), np.int64) % WORD_BUCKETS
    buckets, counts, offsets = _counts_per_text(text_idx, buckets[word_ids], len(texts))
    weights = np.sqrt(counts / np.repeat(np.diff(word_offsets), np.diff(offsets)))

    scaled_stats = _compute_text_statistics(texts, word_ids, word_offsets).clip(
        0, 1 - 1e-9
    ) * (NUM_KNOTS - 1)
    upper_weight, lower_knot = np.modf(scaled_stats)
    lower_knot = (
        KNOT_OFFSET
        + np.arange(NUM_STATISTICS) * NUM_KNOTS
        + lower_knot.astype(np.int64)
    )
    features = np.hstack([lower_knot, lower_knot + 1, WORD_BUCKETS + metadata])
    values = np.hstack([1 - upper_weight, upper_weight, np.ones(metadata.shape)])
    insert_idx = np.repeat(offsets[:-1], features.shape[1])
    return SparseRows(
        np.insert(buckets, insert_idx, features.ravel()),
        np.insert(weights, insert_idx, values.ravel()),
        offsets + np.arange(len(offsets)) * features.shape[1],
    )


def _counts_per_text(
    text_idx: np.ndarray, values: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values and their counts as ragged arrays with shared offsets."""
    stride = values.max(initial=0) + 1
    keys, counts = np.unique(text_idx * stride + values, return_counts=True)
    return (
        keys % stride,
        counts,
        np.searchsorted(keys, np.arange(num_texts + 1) * stride),
    )


def _compute_text_statistics(
    texts: pa.Array, word_ids: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return ``NUM_STATISTICS`` values per text. ``word_ids`` holds the dictionary-encoded words."""
    data, offsets = flatten_strings(texts)
    group_by_byte = np.zeros(256, np.uint8)
    for group, members in enumerate(BYTE_GROUPS, 1):
        group_by_byte[list(members)] = group
    groups = group_by_byte.take(data)
    width = len(BYTE_GROUPS) + 1
    matched_idx = np.flatnonzero(groups > 0)
    flat_idx = (
        segment_ids(np.searchsorted(matched_idx, offsets)) * width + groups[matched_idx]
    )
    group_counts = np.bincount(flat_idx, minlength=len(texts) * width).reshape(
        -1, width
    )[:, 1:]

    num_bytes = np.maximum(np.diff(offsets), 1)
    text_idx = segment_ids(word_offsets)
    num_words = np.maximum(np.diff(word_offsets), 1)
    _, counts, count_offsets = _counts_per_text(text_idx, word_ids, len(texts))
    bigram_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    left = word_ids[bigram_idx]
    right = word_ids[bigram_idx + 1]
    bigram_offsets = _counts_per_text(
        text_idx[bigram_idx], left * len(word_ids) + right, len(texts)
    )[2]
    consecutive_repeats = np.bincount(text_idx[bigram_idx], left == right, len(texts))
    return np.column_stack(
        [
            np.sqrt(group_counts / num_bytes[:, None]),
            np.log2(1 + np.diff(word_offsets)) / 16,
            np.log2(num_bytes / num_words + 1) / 6,
            np.diff(count_offsets) / num_words,
            np.sqrt(segment_sums(counts**2, count_offsets)) / num_words,
            (np.diff(bigram_offsets) + 1) / num_words,
            np.sqrt(consecutive_repeats / num_words),
        ]
    )


def _input_columns(metadata: Sequence[Column]) -> tuple[Column, Column]:
    buckets = [
        F.pmod(F.xxhash64(F.lit(index), column), F.lit(METADATA_BUCKETS))
        for index, column in enumerate(metadata)
    ]
    return text_bytes().alias("text"), F.array(*buckets).cast("array<bigint>").alias(
        "metadata"
    )


def _make_feature_udf(
    convert: Callable[[SparseRows], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that extracts features from ``_input_columns`` and applies ``convert``."""

    def convert_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        buckets = flatten_lists(metadata)[0].reshape(len(texts), -1)
        chunks = chunk_ranges(flatten_strings(texts)[1])
        return pa.concat_arrays(
            [
                convert(extract_document_features(texts[rows], buckets[rows]))
                for rows in chunks
            ]
        )

    return F.arrow_udf(convert_batch, return_type)
