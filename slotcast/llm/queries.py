"""Queries that run each operator on its full input table in a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.bpe import round_trip
from slotcast.llm.corpus import (
    LANGUAGE_MODEL_FOLDS,
    MAX_BIT_DISTANCE,
    MULTILINGUAL_RANKS,
    QUALITY_FOLDS,
    SHINGLE_WORDS,
    WORD_TOKENIZER,
    Corpus,
)
from slotcast.llm.embedding_dedup import deduplicate_embeddings
from slotcast.llm.expressions import is_held_out
from slotcast.llm.html_extraction import extract_main_text
from slotcast.llm.language_model import score_documents, train_language_model
from slotcast.llm.lexical_search import rank_documents
from slotcast.llm.license_scan import scan_licenses
from slotcast.llm.quality_rules import apply_quality_rules
from slotcast.llm.secret_scan import PATTERNS, find_secrets
from slotcast.llm.simhash import find_near_duplicate_groups
from slotcast.llm.stages import MIN_QUALITY, pack_sequences, with_quality_score
from slotcast.llm.unigrams import fit_unigrams
from slotcast.llm.vocabulary import load_vocabulary
from slotcast.llm.word_table import encode_and_decode
from slotcast.llm.word_tokenizer import WordTokenizer


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts_df = extract_main_text(Corpus(spark, folder).pages())
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models fitted on the training split."""
    docs = Corpus(spark, folder).documents()
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    train_df = docs.filter(~held_out)
    unigrams = fit_unigrams(train_df)
    model = train_language_model(
        train_df, unigrams, load_vocabulary(MULTILINGUAL_RANKS)
    )
    return score_documents(docs, model, unigrams).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``.

    Also includes per-kind counts and a digest of the regex-matched spans.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return find_secrets(Corpus(spark, folder).documents(), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's license, using ``<source>/<doc_id>`` as its file path.

    Returns one row per input row, including duplicates. Null path components are omitted, null text
    declares no license, and empty input produces empty output.
    """
    path = F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path")
    files_df = Corpus(spark, folder).documents().select("doc_id", path, "text")
    return scan_licenses(files_df).drop("text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = Corpus(spark, folder).documents()
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and quality rule results, using ``source`` as the host."""
    return apply_quality_rules(Corpus(spark, folder).documents(), "source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    corpus = Corpus(spark, folder)
    return with_quality_score(corpus.documents(), corpus).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group."""
    return deduplicate_embeddings(Corpus(spark, folder).embeddings())


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return all document pieces with their positions in the packed training sequences."""
    return pack_sequences(spark, Corpus(spark, folder).documents(), folder)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = round_trip(
        Corpus(spark, folder).documents(), load_vocabulary(MULTILINGUAL_RANKS)
    )
    return docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-level token count and digests of its IDs and decoded pieces."""
    tokenizer = WordTokenizer.load(WORD_TOKENIZER)
    ids_string = F.replace(
        F.btrim(F.to_json("ids"), F.lit("[]")), F.lit(","), F.lit(" ")
    )
    decoded_df = encode_and_decode(
        Corpus(spark, folder).documents(),
        tokenizer,
        n_tokens=F.size("ids").cast("bigint"),
        ids_sha256=F.sha2(ids_string, 256),
    )
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    corpus = Corpus(spark, folder)
    return rank_documents(corpus.documents(), corpus.benchmark())
