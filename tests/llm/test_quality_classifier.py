"""Test the factorization machine against its definition and the classifier on held-out labels."""

import math
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from slotcast.llm.corpus import Corpus
from slotcast.llm.factorization import (
    FactorizationMachine,
    FitConfig,
    SparseRows,
    fit_factorization_machine,
)
from slotcast.llm.quality_classifier import (
    BYTE_GROUPS,
    KNOT_OFFSET,
    NUM_KNOTS,
    WORD_BUCKETS,
    QualityTrainingConfig,
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from slotcast.llm.queries import quality_scores
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    prose,
    words_of,
    write_corpus,
)
from tests.support import to_multiset


def to_sparse_rows(dense):
    rows, features = dense.nonzero()
    return SparseRows(
        features, dense[rows, features], np.searchsorted(rows, range(len(dense) + 1))
    )


def make_factorization_machine(parameters):
    return FactorizationMachine(parameters[:1], parameters[1:].reshape(4, 6))


def test_linear_time_score_and_gradient_match_pairwise_reference():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.4, 25)
    labels = rng.integers(0, 2, 9)
    dense = rng.normal(size=(9, 6)) * (rng.random((9, 6)) < 0.6)
    dense[4] = 0

    def predict_pairwise(parameters):
        weights = make_factorization_machine(parameters).table[0]
        factors = make_factorization_machine(parameters).table[1:].T
        logits = parameters[0] + dense @ weights
        for i, j in combinations(range(6), 2):
            logits += factors[i] @ factors[j] * dense[:, i] * dense[:, j]
        return 1 / (1 + np.exp(-logits))

    def loss(parameters):
        return -np.log(np.abs(1 - labels - predict_pairwise(parameters))).mean()

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(25) * 1e-6
    ]
    assert make_factorization_machine(parameters).probabilities(
        to_sparse_rows(dense)
    ) == pytest.approx(predict_pairwise(parameters))
    assert make_factorization_machine(parameters).gradient(
        to_sparse_rows(dense), labels
    ) == pytest.approx(numerical_gradient, abs=1e-7)


def test_factorization_machine_learns_xor():
    rows = to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    labels = np.array([0, 1, 1, 0])
    model = fit_factorization_machine(rows, labels, np.full(4, 1e-4), FitConfig())
    assert model.probabilities(rows) == pytest.approx(labels, abs=0.05)


def test_features_are_independent_of_other_rows_in_batch():
    texts = pa.array([(row[1] or "").encode() for row in make_edge_case_documents()])
    metadata = np.arange(len(texts))[:, None]
    batch_features = extract_document_features(texts, metadata)
    for row in range(len(texts)):
        row_features = extract_document_features(
            texts[row : row + 1], metadata[row : row + 1]
        )
        assert all(
            map(np.array_equal, row_features, batch_features.take(np.array([row])))
        )


def test_classifies_held_out_documents_accurately(spark, medium):
    labeled_df = quality_scores(spark, medium).join(
        Corpus(spark, medium).labels(), "doc_id"
    )
    rows = labeled_df.filter("held_out").collect()
    high_quality_preds, low_quality_preds = (
        [row.predicted for row in rows if row.quality == label] for label in (1, 0)
    )
    assert np.mean(high_quality_preds) > 0.97 and np.mean(low_quality_preds) < 0.25


def test_held_out_duplicate_and_invalid_labels_do_not_affect_scores(
    spark, tmp_path_factory
):
    rows = [document(n, prose(n) if n % 3 else "BUY!! $$$ " * n) for n in range(1, 90)]
    labels = [(n, int(n % 3 > 0)) for n in range(1, 90)] + [
        (1000, 0),
        (1007, 1),
        (1008, 1),
    ]
    noisy_labels = [
        (n, quality if zlib.crc32(b"%d" % n) % 5 else 1 - quality)
        for n, quality in labels
    ]
    noisy_labels += [*noisy_labels[:9], (None, 1), (1003, None), (1004, 7), (5000, 0)]

    def compute_scores(labels):
        folder = tmp_path_factory.mktemp("corpus")
        write_corpus(folder, documents=rows + make_edge_case_documents(), labels=labels)
        return quality_scores(spark, str(folder)).collect()

    scores = compute_scores(labels)
    assert to_multiset(scores) == to_multiset(compute_scores(noisy_labels)) and len(
        scores
    ) == len(rows + make_edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scores)
    assert {(row.doc_id, row.predicted) for row in scores} >= set(labels[:89])


def test_learns_metadata_features_from_bounded_sample(spark):
    docs_df = make_df(
        spark, [document(n, "same", "good" if n % 2 else None) for n in range(200)]
    )
    labels_df = make_df(spark, [(n, n % 2) for n in range(200)], "labels")
    metadata_cols = [F.col("source")]
    model = fit_quality_model(
        docs_df, labels_df, metadata_cols, QualityTrainingConfig(max_examples=60)
    )
    scores = dict(
        score_quality(docs_df, model, metadata_cols).select("source", "score").collect()
    )
    assert scores[None] < 0.2 and scores["good"] > 0.8


def test_features_match_python_reference():
    def compute_expected_features(text):
        text_bytes = text.encode()
        words = words_of(text, lower=True)
        n_bytes = max(len(text_bytes), 1)
        n_words = max(len(words), 1)
        word_counts = Counter(words)
        bucket_counts = Counter(
            xxh32_intdigest(f" {word}".encode()) % WORD_BUCKETS for word in words
        )
        features = {
            bucket: math.sqrt(count / n_words)
            for bucket, count in bucket_counts.items()
        }
        statistics = [
            *(
                math.sqrt(sum(map(text_bytes.count, group)) / n_bytes)
                for group in BYTE_GROUPS
            ),
            math.log2(1 + len(words)) / 16,
            math.log2(n_bytes / n_words + 1) / 6,
            len(word_counts) / n_words,
            math.hypot(*word_counts.values()) / n_words,
            (len(set(pairwise(words))) + 1) / n_words,
            math.sqrt(sum(a == b for a, b in pairwise(words)) / n_words),
        ]
        for stat_index, statistic in enumerate(statistics):
            for knot in range(NUM_KNOTS):
                distance = abs(min(statistic, 1) * (NUM_KNOTS - 1) - knot)
                features[KNOT_OFFSET + stat_index * NUM_KNOTS + knot] = 1 - distance
        return {key: value for key, value in features.items() if value > 1e-6} | {
            WORD_BUCKETS + 7: 1
        }

    texts = [
        "",
        "WIN win win!! $$$ 100%\nnow",
        *(row[1] for row in make_edge_case_documents() if row[1]),
    ]
    rows = extract_document_features(pa.array(texts), np.full((len(texts), 1), 7))
    for text, (start, end) in zip(texts, pairwise(rows.offsets)):
        row_features = zip(rows.features[start:end], rows.values[start:end])
        assert {key: v for key, v in row_features if v > 1e-6} == pytest.approx(
            compute_expected_features(text), abs=1e-6
        )
