"""Train a causal self-attention language model on a corpus and use it to score documents.

Text is split into words, ASCII-lowercased, encoded as subwords and terminated with an
end-of-sequence (EOS) token. The model trains on every token of every training document. In each of
a few rounds, all tasks start from the same parameters and run gradient descent on their partition,
and Spark averages the results. Every subword ID has its own embeddings and class tree leaf. A task
emits only the parameters it updated, and each is averaged over the tasks that updated it.

Null or empty text is encoded as EOS alone. Texts of any length are scored in full using overlapping
windows. Duplicate rows are trained on and scored once per occurrence. With no training documents,
the subword distribution is roughly uniform.
Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.attention import Architecture, AttentionModel
from slotcast.llm.averaging import (
    DELTA_SCHEMA,
    apply_deltas,
    average_deltas,
    pack_deltas,
)
from slotcast.llm.batches import (
    map_texts,
    split_words,
    struct_array,
    text_bytes,
    iter_text_chunks,
)
from slotcast.llm.class_tree import ClassTree
from slotcast.llm.merging import CachedMerger, PairMerger
from slotcast.llm.optimizer import Adam, RowAdagrad
from slotcast.llm.unigrams import END, PARTIAL_COLUMNS, SMOOTHING, UnigramModel
from slotcast.llm.vocabulary import Vocabulary


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        architecture: Model dimensions.
        round_shares: Relative sizes of the corpus splits, assigned by a hash of ``doc_id``.
            Parameters are averaged after each split.
        epochs: Number of passes over the full corpus.
        learning_rate: Initial learning rate for the parameters shared by all subwords.
        row_learning_rate: Maximum step size for an embedding or an internal class tree node.
        decay_steps: The shared learning rate is divided by ``sqrt(1 + steps / decay_steps)``.
        seed: Random seed for parameter initialization and window shuffling.
    """

    architecture: Architecture = Architecture()
    round_shares: tuple[int, ...] = (1, 3, 12)
    epochs: int = 1
    learning_rate: float = 0.03
    row_learning_rate: float = 1.0
    decay_steps: int = 100
    seed: int = 42


DEFAULT_TRAINING_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class LanguageModel:
    """A probability distribution over texts. Model size is independent of the corpus.

    The network's symbols are the subword IDs plus one final ID for the EOS token.
    """

    vocabulary: Vocabulary
    network: AttentionModel

    def closed(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append the EOS token to each sequence in a ragged array of IDs."""
        symbols = np.insert(ids, offsets[1:], len(self.vocabulary.tokens))
        return symbols, offsets + np.arange(len(offsets))

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each sequence of subword IDs followed by EOS."""
        return self.network.log_probabilities(*self.closed(ids, offsets)) / math.log(10)


def train_language_model(
    docs: DataFrame,
    unigrams: UnigramModel,
    vocabulary: Vocabulary,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> LanguageModel:
    """Train a model on the full ``text`` column. ``unigrams`` must hold its word counts."""
    counts = _count_subwords(unigrams, vocabulary) + SMOOTHING
    lexical_order = np.append(
        len(counts) - 1, pc.sort_indices(vocabulary.tokens).cast(pa.int64())
    )
    tree = ClassTree.from_counts(counts, lexical_order, config.architecture.branching)
    network = AttentionModel.untrained(config.architecture, tree, config.seed)
    model = LanguageModel(vocabulary, network)
    steps = 0.0
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(sum(config.round_shares)))
    for _ in range(config.epochs):
        for start, end in pairwise(accumulate(config.round_shares, initial=0)):
            round_docs = docs.filter(bucket.between(start, end - 1))
            model, steps = _train_round(round_docs, model, config, steps)
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, unigrams: UnigramModel
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability of its ``text`` as ``score``.

    The result also includes the unigram model's ``base_score``, token count ``n_tokens`` and
    in-vocabulary token count ``n_known``.
    """
    merger = CachedMerger(model.vocabulary)
    frequent_words = unigrams.frequent

    def score_batch(texts: pa.Array) -> pa.Array:
        words, word_offsets = split_words(texts)
        words = pc.dictionary_encode(words)
        ids, id_offsets = merger.encode(words)
        scores = model.log10_probabilities(ids, id_offsets[word_offsets])
        return struct_array(score=scores, **frequent_words.measure(words, word_offsets))

    score_struct = map_texts(score_batch, f"score double, {PARTIAL_COLUMNS}")
    scored = docs.select("doc_id", score_struct.alias("row"))
    return unigrams.complete(scored.select("doc_id", "row.*"))


def _count_subwords(unigrams: UnigramModel, vocabulary: Vocabulary) -> np.ndarray:
    """Count occurrences of each subword ID, encoding each distinct word only once."""
    merger = PairMerger(vocabulary)
    vocab_size = len(vocabulary.tokens)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            encoded = merger.merge(batch["word"].cast(pa.large_binary()))
            weights = np.repeat(batch["count"].to_numpy(), encoded.value_lengths())
            np.add.at(totals, encoded.values.to_numpy(), weights)
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    words = unigrams.counts.filter(F.col("word") != END)
    id_counts = (
        words.mapInArrow(count_partition, "id bigint, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.append(np.zeros(vocab_size), unigrams.frequent.ends)
    counts[id_counts[0].to_numpy()] = id_counts[1].to_numpy()
    return counts


def _train_round(
    docs: DataFrame, model: LanguageModel, config: TrainingConfig, steps: float
) -> tuple[LanguageModel, float]:
    """Run one parameter-averaging round and return the updated model and cumulative step count."""
    merger = CachedMerger(model.vocabulary)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network.copy()
        rng = np.random.default_rng(config.seed)
        shared_optimizer = Adam(network.shared)
        row_optimizer = RowAdagrad(network.table)
        for texts in (
            chunk for batch in batches for chunk in iter_text_chunks(batch[0])
        ):
            words, word_offsets = split_words(texts)
            ids, id_offsets = merger.encode(words)
            symbols, offsets = model.closed(ids, id_offsets[word_offsets])
            for windows in network.windows(symbols, offsets, shuffle=rng):
                gradient = network.gradient(windows)
                decay = math.sqrt(
                    1 + (steps + shared_optimizer.steps) / config.decay_steps
                )
                shared_optimizer.step(gradient.shared, config.learning_rate / decay)
                row_optimizer.step(
                    gradient.rows, gradient.row_slopes, config.row_learning_rate
                )
        if shared_optimizer.steps:
            yield pack_deltas(
                network.parameters - model.network.parameters, shared_optimizer.steps
            )

    deltas = docs.select(text_bytes().alias("text")).mapInArrow(
        train_partition, DELTA_SCHEMA
    )
    mean_deltas = average_deltas(deltas).toArrow()
    if not len(mean_deltas):
        return model, steps
    network = model.network.copy()
    apply_deltas(network.parameters, mean_deltas)
    return (
        replace(model, network=network),
        steps + pc.mean(mean_deltas["steps"]).as_py(),
    )
