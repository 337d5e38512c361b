"""Remove per-host boilerplate lines and flag low-quality documents with heuristic rules.

Line frequency is counted by *family*, a cluster of exact and near-duplicates, so duplicates never
turn their own lines into boilerplate. The threshold is the same regardless of host size.

Implemented entirely with native Spark expressions. Null text has no words and fails the rules. Null
hosts are grouped as one host, and duplicate rows get the same result. Cost per text is
``O(n log n)``. Input columns are preserved unless an output column has the same name, and empty
input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.expressions import (
    WORD_PATTERN,
    unique_column_name,
    let,
    extract_matches,
    text_or_empty,
    expand_struct,
)
from slotcast.session import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
# Near-duplicates are detected with a bottom-k sketch: the k smallest n-gram hashes of a text.
SKETCH_WINDOWS = 32
# Number of leading sketch hashes used to derive a near-duplicate family's ID.
NAMING_WINDOWS = 2


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A value equal to a threshold passes.

    Attributes:
        min_words: Minimum number of words in a text.
        max_repeat_percent: Maximum percentage of a text's words covered by repeated n-grams.
        max_line_documents: Lines found in more than this many families on a host are removed. If
            one family accounts for most documents containing the line, near-duplicates keep it.
        max_removed_share: Maximum fraction of words a document can lose without being rejected.
        near_copy_share: Minimum fraction of sketch hashes shared with other documents for a
            document to count as a near-duplicate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_removed_share: float = 0.5
    near_copy_share: float = 0.8


STANDARD_RULES = QualityRules()


def apply_quality_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Evaluate the quality rules for each row using its ``text`` and ``host``.

    Adds statistics for the original text (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``) and the boilerplate removal results (``n_removed_lines``,
    ``n_removed_words``, ``cleaned_text``). ``base_failed`` flags statistics that violate a
    threshold, and ``kept`` flags documents that pass and do not lose too many words. Text is
    shuffled only if the caller selects it.
    """
    key_col = unique_column_name(docs, "document")
    removed_col = unique_column_name(docs, "removed")
    removals_df = _find_lines_to_remove(docs, host, rules).toDF(key_col, removed_col)
    stats_df = expand_struct(
        docs.withColumn(key_col, _document_key(host)), text_statistics()
    )
    joined_df = stats_df.join(removals_df, key_col, "left")

    n_words = F.col("n_words")
    line_numbers = F.col(removed_col)["numbers"]
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_removed_words = F.coalesce(F.col(removed_col)["words"], F.lit(0))
    return joined_df.withColumns(
        {
            "base_failed": base_failed,
            "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
                "bigint"
            ),
            "n_removed_words": n_removed_words,
            "cleaned_text": F.when(line_numbers.isNull(), F.col("text")).otherwise(
                _remove_lines(line_numbers)
            ),
            "kept": ~base_failed
            & (n_removed_words <= rules.max_removed_share * n_words),
        }
    ).drop(key_col, removed_col)


def text_statistics() -> Column:
    """Return a struct of word, symbol and repetition counts for the full ``text``."""

    def compute_stats(words: Column) -> Column:
        lines = F.filter(_lines(), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(extract_matches(text_or_empty(), WORD_PATTERN), compute_stats)


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _get_word_ngram(words: Column, start: Column) -> list[Column]:
    return [
        F.get(words, start + offset if offset else start)
        for offset in range(WINDOW_WORDS)
    ]


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes equal n-grams adjacent. Each n-gram is first sorted as a single integer, with its
    hash in the high bits and its position in the low bits. Only candidates whose hash matches a
    neighbor's are then sorted by their text.
    """
    last_start = F.size(words) - WINDOW_WORDS
    position_range = 1 << 31

    def sort_key(start: Column) -> Column:
        return (
            F.hash(*_get_word_ngram(words, start)).cast("bigint") * position_range
            + start
        )

    def find_candidates(keys: Column) -> Column:
        collisions = F.filter(
            F.sequence(F.lit(1), last_start),
            lambda i: keys[i] - keys[i - 1] < position_range,
        )
        pairs = F.transform(collisions, lambda i: F.array(keys[i - 1], keys[i]))
        return F.array_distinct(F.flatten(pairs))

    def key_to_ngram(key: Column) -> Column:
        start = F.pmod(key, F.lit(position_range)).cast("int")
        return F.struct(
            F.concat_ws(" ", *_get_word_ngram(words, start)).alias("words"),
            start.alias("at"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(ngrams, i + offset)["words"] for offset in (-1, 1))
            )

        starts = F.filter(ngrams, is_repeated)["at"]
        spans = F.transform(
            starts, lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    keys = F.sort_array(F.transform(F.sequence(F.lit(0), last_start), sort_key))
    sorted_ngrams = F.sort_array(F.transform(let(keys, find_candidates), key_to_ngram))
    return F.when(last_start > 0, let(sorted_ngrams, count_covered_words)).otherwise(0)


def _document_key(host: Column | str) -> Column:
    """Return a join key shared by rows with the same host and text."""
    return F.xxhash64(F.xxhash64(host), "text")


def _document_signature(host: Column | str) -> Column:
    """Return a struct of the hashed ``lines`` and ``sketch`` of ``text``, seeded by host.

    Case, digits and whitespace are normalized, and lines without words are skipped.
    """
    normalized_text = F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0")
    tokenized_lines = F.transform(
        F.split(normalized_text, "\n"), lambda line: extract_matches(line, WORD_PATTERN)
    )

    def build_signature(seed: Column, lines: Column) -> Column:
        def build_line_struct(words: Column, line_number: Column) -> Column:
            fields = {
                "line": F.xxhash64(seed, words),
                "number": line_number,
                "words": F.size(words),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def build_sketch(words: Column) -> Column:
            starts = F.sequence(
                F.lit(0), F.greatest(F.size(words) - WINDOW_WORDS, F.lit(0))
            )
            hashes = F.transform(
                starts, lambda start: F.xxhash64(seed, *_get_word_ngram(words, start))
            )
            return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_WINDOWS)

        non_empty_lines = F.filter(
            F.transform(lines, build_line_struct), lambda line: line["words"] > 0
        )
        return F.struct(
            non_empty_lines.alias("lines"),
            let(F.flatten(lines), build_sketch).alias("sketch"),
        )

    return let(
        F.xxhash64(host),
        lambda seed: let(tokenized_lines, lambda lines: build_signature(seed, lines)),
    )


def _assign_families(signatures_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each distinct ``document`` with its ``lines``, ``family`` ID and ``is_copy`` flag."""
    unique_ngram_counts_df = (
        signatures_df.select("document", F.explode("sketch").alias("window"))
        .groupBy("window")
        .agg(F.min("document").alias("document"), F.max("document").alias("last"))
        .filter("document = last")
        .groupBy("document")
        .agg(F.count("*").alias("own"))
    )
    family_id = F.xxhash64(F.slice("sketch", 1, NAMING_WINDOWS)).alias("name")
    candidates_df = signatures_df.select(
        "document", "lines", family_id, F.size("sketch").alias("windows")
    )
    is_near_duplicate = F.expr(
        "windows - nvl(own, 0)"
    ) >= rules.near_copy_share * F.col("windows")
    return (
        candidates_df.distinct()
        .join(unique_ngram_counts_df, "document", "left")
        .withColumn("is_copy", is_near_duplicate)
        .selectExpr(
            "document", "lines", "is_copy", "if(is_copy, name, document) AS family"
        )
    )


def _find_lines_to_remove(
    docs: DataFrame, host: Column | str, rules: QualityRules
) -> DataFrame:
    """Return the boilerplate line numbers and their total word count per affected ``document``.

    Aggregates are materialized before joining so adaptive query execution can split skewed keys.
    """
    signatures_df = docs.select(
        _document_key(host).alias("document"),
        F.inline(F.array(_document_signature(host))),
    )
    families_df = materialize(_assign_families(materialize(signatures_df), rules))
    frequent_lines_df = (
        families_df.select(
            "family", F.explode(F.array_distinct("lines.line")).alias("line")
        )
        .groupBy("line", "family")
        .count()
        .groupBy("line")
        .agg(
            F.expr("count(*) AS families"),
            F.expr("2 * max(count) > sum(count) AS is_owned"),
        )
        .filter(F.col("families") > rules.max_line_documents)
    )
    lines_df = families_df.select("document", "is_copy", F.inline("lines"))
    removal_summary = F.struct(
        F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
    )
    return materialize(
        lines_df.join(materialize(frequent_lines_df), "line")
        .filter("NOT (is_copy AND is_owned)")
        .groupBy("document")
        .agg(removal_summary.alias("removed"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Return ``text`` with the given lines removed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    return let(_lines(), join_remaining_lines)
