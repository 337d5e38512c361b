"""Test the attention model and document scores against Python reference implementations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slotcast.llm.attention import Architecture, AttentionModel
from slotcast.llm.averaging import BLOCK_SIZE, apply_deltas, average_deltas, pack_deltas
from slotcast.llm.batches import lengths_to_offsets
from slotcast.llm.class_tree import ClassTree
from slotcast.llm.corpus import MULTILINGUAL_RANKS
from slotcast.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from slotcast.llm.queries import language_model_scores
from slotcast.llm.unigrams import fit_unigrams
from slotcast.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    prose,
    words_of,
    write_corpus,
)

TINY_ARCHITECTURE = Architecture(
    width=4, window=5, overlap=2, branching=3, batch_windows=4
)
TINY_TREE = ClassTree.from_counts(
    1 / np.arange(1, 26), np.arange(25), TINY_ARCHITECTURE.branching
)


def make_tiny_model(perturbation=0.0):
    num_parameters = sum(map(math.prod, TINY_ARCHITECTURE.shapes(TINY_TREE)))
    return AttentionModel(
        TINY_ARCHITECTURE,
        TINY_TREE,
        np.random.default_rng(0).normal(0, 0.7, num_parameters) + perturbation,
    )


def make_sequences(*lengths):
    rng = np.random.default_rng(1)
    sequences = [np.append(rng.integers(1, 25, length - 1), 0) for length in lengths]
    return (
        sequences,
        np.concatenate(sequences).astype(np.uint16),
        lengths_to_offsets(np.array(lengths)),
    )


def predict_next_symbol_probs(model, context):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum(-1, keepdims=True)

    query, memory, branch_weights, distance_bias, class_weights, member_weights = (
        model.weights
    )
    attention = softmax(
        memory[context] @ query[context[-1]] + distance_bias[: len(context)][::-1]
    )
    hidden = np.append((query[context[-1]] + attention @ memory[context])[:-1], 1)
    group_probs = (
        softmax(hidden @ class_weights)[:, None] * softmax(hidden @ member_weights)
    ).ravel()
    branch_probs = softmax(np.outer(branch_weights @ hidden, [0, 1])).ravel()
    paths = np.split(model.tree.turns, model.tree.first_turns[1:-1])
    return group_probs[model.tree.groups] * [
        branch_probs[path].prod() for path in paths
    ]


def test_batched_windows_score_each_symbol_once_from_preceding_context():
    model, (sequences, symbols, offsets) = make_tiny_model(), make_sequences(
        1, 2, 5, 6, 8, 9, 23, 1
    )

    def score_unbatched(sequence):
        total = 0.0
        for position, symbol in enumerate(sequence):
            window_start = max(0, position - 2) // 3 * 3
            context = np.append(0, sequence)[window_start : position + 1]
            total += math.log(predict_next_symbol_probs(model, context)[symbol])
        return total

    assert model.log_probabilities(symbols, offsets) == pytest.approx(
        list(map(score_unbatched, sequences))
    )


def test_gradient_matches_finite_differences():
    _, symbols, offsets = make_sequences(7, 3, 4)
    (batch,) = make_tiny_model().windows(symbols, offsets, TINY_ARCHITECTURE.overlap)

    def loss(perturbation):
        return -make_tiny_model(perturbation).log_probabilities(symbols, offsets).sum()

    steps = np.eye(len(make_tiny_model().parameters)) * 1e-6
    numerical_gradient = [(loss(step) - loss(-step)) / 2e-6 for step in steps]
    gradient = make_tiny_model().gradient(batch)
    table_gradient = np.zeros_like(make_tiny_model().table)
    table_gradient[gradient.rows] = gradient.row_slopes
    assert len(gradient.rows) < len(table_gradient)
    assert np.append(table_gradient, gradient.shared) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_subwords_have_unique_leaves_and_probabilities_sum_to_one():
    vocab_size = len(load_vocabulary(MULTILINGUAL_RANKS).tokens) + 1
    counts = np.random.default_rng(0).zipf(1.5, vocab_size) - 0.9
    tree = ClassTree.from_counts(counts, np.arange(vocab_size), branching=8)
    paths = map(tuple, np.split(tree.turns, tree.first_turns[1:-1]))
    assert len(set(zip(tree.groups, paths))) == vocab_size

    model = AttentionModel.untrained(Architecture(branching=8), tree, seed=0)
    model.parameters += np.random.default_rng(1).normal(0, 0.3, len(model.parameters))
    assert len(model.weights.query) == len(model.weights.memory) == vocab_size
    assert predict_next_symbol_probs(model, [5, 40_000, 7]).sum() == pytest.approx(1)


def test_parameter_is_averaged_over_tasks_that_updated_it(spark):
    first_delta, second_delta, parameters = np.zeros(
        (3, 3 * BLOCK_SIZE + 1), np.float32
    )
    first_delta[[0, BLOCK_SIZE - 1]], second_delta[[0, 3 * BLOCK_SIZE]] = (4, 1), (
        8,
        -2,
    )
    deltas = pa.Table.from_batches(
        [pack_deltas(first_delta, steps=3), pack_deltas(second_delta, steps=1)]
    )
    apply_deltas(parameters, average_deltas(spark.createDataFrame(deltas)).toArrow())
    updated = {index: parameters[index] for index in np.flatnonzero(parameters)}
    assert updated == {0: 5, BLOCK_SIZE - 1: 1, 3 * BLOCK_SIZE: -2}


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = random.Random(0)
    phrases = [
        "the red fox runs",
        "the red car stops",
        "a green fox sleeps",
        "a green car starts",
    ]
    texts = [" ".join(rng.choices(phrases, k=40)) for _ in range(121)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 160))
    train_df = make_df(
        spark, [document(id_, text) for id_, text in enumerate(texts)][1:]
    )
    unigrams = fit_unigrams(train_df, frequent_words=3)
    config = TrainingConfig(Architecture(batch_windows=8), round_shares=(1, 1))
    model = train_language_model(
        train_df, unigrams, load_vocabulary(MULTILINGUAL_RANKS), config
    )

    test_df = make_df(spark, [document(0, texts[0]), document(1, shuffled_text)])
    ordered, shuffled = (
        score_documents(test_df, model, unigrams).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 2 * ordered.score < 0


def test_base_scores_match_python_reference(spark, tmp_path):
    rows = make_edge_case_documents() + [
        document(n, f"{prose(n)} only{n} {'x' * 99}") for n in range(40)
    ]

    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(b"%d" % doc_id) % 10 == 0

    def tokenize(text):
        return [*words_of(text, lower=True), None]

    counts = Counter(
        token for row in rows if not is_held_out(row[0]) for token in tokenize(row[1])
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id, text, *_):
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    actual = language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert all(-math.inf < row.score < 0 for row in actual)
    expected = [build_expected_row(*row) for row in rows]
    for results in (actual, expected):
        results.sort(key=lambda row: (str(row[0]), row[5]))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
