"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, a documents DataFrame and the corpus folder. All but the last
return only ``DOCUMENT_COLUMNS``, and stages that modify the text update ``n_chars``. Texts are
never truncated, nulls in columns other than ``text`` never cause a row to be dropped, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.corpus import (
    END_ID,
    MAX_BIT_DISTANCE,
    QUALITY_FOLDS,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    TRAINING_TOKENIZER,
    Corpus,
)
from slotcast.llm.expressions import is_held_out, text_or_empty
from slotcast.llm.packing import split_into_pieces, pack_pieces
from slotcast.llm.quality_classifier import fit_quality_model, score_quality
from slotcast.llm.quality_rules import apply_quality_rules
from slotcast.llm.secret_scan import find_secrets, redact
from slotcast.llm.simhash import drop_near_duplicates
from slotcast.llm.vocabulary import load_vocabulary

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)
MIN_QUALITY = 0.3


def with_quality_score(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """Add a ``score`` column from a model fitted on the training split of the corpus labels.

    The model's metadata feature is the log2 bucket of the recorded text length.
    """
    length = F.greatest(F.coalesce("n_chars", F.length(text_or_empty())), F.lit(1))
    metadata = [F.floor(F.log2(length))]
    train_labels_df = corpus.labels().filter(~is_held_out(QUALITY_FOLDS))
    return score_quality(
        docs, fit_quality_model(corpus.documents(), train_labels_df, metadata), metadata
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty text, and duplicate rows are kept or dropped together.
    """
    scored_df = with_quality_score(docs, Corpus(spark, folder))
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that fail a quality rule.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together.
    """
    valid_df = apply_quality_rules(docs, "source").filter("kept")
    return _recompute_n_chars(valid_df.withColumn("text", F.col("cleaned_text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate group.

    Null and empty texts form one group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each secret with a redaction marker. All rows are kept, and null text stays null."""
    return _recompute_n_chars(redact(find_secrets(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's checksum and position in a sequence.

    Null or empty text produces only the end token, and duplicate rows are packed separately.
    """
    pieces_df = split_into_pieces(
        docs, load_vocabulary(TRAINING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    pieces_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).select(*PIECE_COLUMNS)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    length = F.length(text_or_empty()).cast("bigint")
    return docs.withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)
