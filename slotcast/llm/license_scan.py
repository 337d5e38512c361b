"""Detect each file's license from its own notice or the nearest license file up the directory tree.

Uses only Spark expressions and joins. Passages are matched to templates by cosine similarity of
sparse TF-IDF vectors over unigrams and bigrams. Passages are deduplicated before matching, and only
the caller-supplied templates are broadcast. A passage must contain the template words that identify
the license and version, and must match it better than any other license by a minimum margin.

Null or empty text has no notice, and a row with a null path inherits no license. Texts are searched
in full. Duplicate rows get identical results, and ties between passages go to the license name that
sorts last. Other columns are preserved unless an output column has the same name, and empty input
produces an empty result.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm.expressions import unique_column_name, let, extract_matches
from slotcast.llm.license_templates import COMMON_TEMPLATES, PROPRIETARY
from slotcast.operators.joins import join_lookup_table
from slotcast.session import materialize

MIN_COSINE = 0.6
MIN_MARGIN = 0.01
UNKNOWN_LICENSE = "LicenseRef-unknown"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*)?(\.(txt|md|rst|lesser))?$"
)
SPDX_TAG_PATTERN = (
    r"SPDX-License-Identifier:[ (]*([\w.-]+?)(?:-only|-or-later)?\.?(?![\w.-])"
)
# Text from a negation such as "not licensed under" to the end of the sentence is ignored.
NEGATION_PATTERN = r"(?i)\b(?:not|never|no longer)\s+(?:\w+\s+){0,2}?(?:under|covered by)\b(?:[^.\n]|\.\d)*+"
# Keyword selection prefers longer words, up to this length.
KEYWORD_LETTERS = 5
# A line containing only comment markers ends a paragraph but not a header.
PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*\n"
HEADER_BREAK = r"\n[ \t\r]*\n"

Templates = Sequence[tuple[str, str]]


def scan_licenses(
    files: DataFrame,
    templates: Templates = COMMON_TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each row from its ``text`` and ``/``-separated ``path``.

    ``templates`` holds (license ID, text) pairs. Adds the file's ``own_license``, the ``cosine`` of
    that match, the effective ``license``, and the ``license_path`` of the file that declares it.
    An unmatched license file propagates ``LicenseRef-unknown``, which is also assigned to files with
    an unrecognized SPDX tag. Multiple license files in one folder are combined with ``AND``.
    The ``text`` column is shuffled only if the caller selects it.
    """
    key_col, folder_col, hash_col, own_col, inherited_col = (
        unique_column_name(files, name)
        for name in ("file_key", "folder", "key_hash", "own", "above")
    )
    file_key = F.concat_ws(":", "path", F.hex(F.xxhash64("text")))
    inputs = files.select("path", "text", file_key.alias("file_key"))
    matches = materialize(match_texts(inputs, templates, min_cosine))
    inherited = _find_nearest_license_files(inputs, matches)

    files = files.withColumns({key_col: file_key, folder_col: _folder()})
    files = join_lookup_table(
        files, matches.toDF(key_col, own_col), [key_col], "left", hash_col
    )
    files = join_lookup_table(
        files, inherited.toDF(folder_col, inherited_col), [folder_col], "left", hash_col
    )
    own_match = F.col(own_col)
    inherited_match = F.col(inherited_col)
    return files.withColumns(
        {
            "own_license": own_match["license"],
            "cosine": own_match["cosine"],
            "license": F.coalesce(own_match["license"], inherited_match["license"]),
            "license_path": F.when(
                own_match.isNull(), inherited_match["path"]
            ).otherwise(F.col("path")),
        }
    ).drop(key_col, folder_col, own_col, inherited_col)


def match_texts(files: DataFrame, templates: Templates, min_cosine: float) -> DataFrame:
    """Return the best ``match`` for each ``file_key``, omitting unmatched files.

    Unrecognized SPDX tags take precedence, followed by license grants, then proprietary notices.
    Within a precedence level, the match that accounts for the most text is selected.
    """
    has_keyword = partial(_has_keyword, ["spdx", *select_keywords(templates)])
    is_license_file = F.coalesce(
        F.col("path").rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    candidate_passages = F.filter(
        _extract_passages(), lambda passage: is_license_file | has_keyword(passage)
    )
    passages = materialize(
        files.filter(is_license_file | has_keyword(F.col("text")))
        .select("file_key", F.explode(candidate_passages).alias("text"))
        .withColumn("text", F.regexp_replace("text", NEGATION_PATTERN, ""))
        .withColumn("passage", F.xxhash64("text"))
    )
    best_matches = _match_best_templates(
        passages.drop("file_key").dropDuplicates(["passage"]), templates
    )
    best_matches = best_matches.filter(F.col("cosine") >= min_cosine)
    template_matches = join_lookup_table(
        passages.drop("text"), best_matches, ["passage"], "inner"
    ).selectExpr(
        "file_key",
        f"int(license != '{PROPRIETARY}')",
        "cosine * length",
        "license",
        "cosine",
    )
    unknown_tags = F.array_except(
        extract_matches(F.col("text"), SPDX_TAG_PATTERN, 1),
        F.lit(sorted(dict(templates))),
    )
    tag_matches = passages.filter(F.size(unknown_tags) > 0)
    tag_matches = tag_matches.selectExpr(
        "file_key", "2", "0", f"'{UNKNOWN_LICENSE}'", "NULL"
    )
    match_cols = ["standing", "explained", "license", "cosine"]
    all_matches = template_matches.union(tag_matches).toDF("file_key", *match_cols)
    return all_matches.groupBy("file_key").agg(
        F.max(F.struct(match_cols)).alias("match")
    )


def select_keywords(templates: Templates) -> list[str]:
    """Select a small set of keywords such that every template contains at least one.

    Passages outside license files are considered only if they contain a keyword.
    """
    uncovered, keywords = [
        words for _, text in templates if (words := set(_tokenize(text)))
    ], []
    while uncovered:
        counts = Counter(word for words in uncovered for word in words)
        keywords.append(
            max(
                counts,
                key=lambda w: (min(len(w), KEYWORD_LETTERS), counts[w], len(w), w),
            )
        )
        uncovered = [words for words in uncovered if keywords[-1] not in words]
    return keywords


def extract_license_id_words(license_id: str, text: str) -> set[str]:
    """Return the template words that also appear in the license ID, such as the version."""
    id_words = {word.removesuffix(".0") for word in _tokenize(license_id)}
    return {word for word in _tokenize(text) if word.removesuffix(".0") in id_words}


def _tokenize(text: str) -> list[str]:
    return re.findall(
        r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)?", text.lower().replace("licence", "license")
    )


def _normalize_text(text: Column | str) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _has_keyword(cues: Sequence[str], text: Column) -> Column:
    """Check whether the text contains a keyword. A substring prefilter usually avoids the regex."""
    word_pattern = (
        rf"(?<!\p{{L}})(?:{'|'.join(filter(str.isalpha, cues))})[ds]?(?!\p{{L}})"
    )
    pattern = "|".join(
        [
            word_pattern,
            *(re.escape(keyword) for keyword in cues if not keyword.isalpha()),
        ]
    )

    def match_keywords(normalized: Column) -> Column:
        return reduce(or_, map(normalized.contains, cues)) & normalized.rlike(pattern)

    return let(_normalize_text(text), match_keywords)


def _extract_passages() -> Column:
    """Return the distinct lines, paragraphs and headers, plus the full text for license files."""
    splits = (
        F.split("text", pattern) for pattern in ("\n", PARAGRAPH_BREAK, HEADER_BREAK)
    )
    full_text = F.array(
        F.when(F.col("path").rlike(LICENSE_FILE_PATTERN), F.col("text"))
    )
    return F.array_compact(F.array_distinct(F.concat(*splits, full_text)))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency, ``1 + log(count)``, of each unigram and bigram per key."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(F.get(words, i - 1), F.lit(" "), word)
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = let(
        extract_matches(_normalize_text("text"), r"\p{L}+|[0-9]+(?:\.[0-9]+)?"),
        add_bigrams,
    )
    return (
        texts.select(*keys, F.explode(terms).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + F.log(F.count("*"))).alias("frequency"))
    )


def _build_postings(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build an inverted index of the templates.

    Each ``term`` has its IDF (``rarity``) and its L2-normalized TF-IDF ``weight`` per template.
    """
    rows = [
        {
            "template": index,
            "license": id_,
            "text": text,
            "names": sorted(extract_license_id_words(id_, text)),
        }
        for index, (id_, text) in enumerate(templates)
    ]
    row_schema = (
        "struct<template: int, license: string, text: string, names: array<string>>"
    )
    template_array = F.from_json(F.lit(json.dumps(rows)), f"array<{row_schema}>")
    texts = spark.range(0, 1, 1, 1).select(F.inline(template_array))
    terms = _term_frequencies(texts, "template", "license", "names")
    idf = F.log((1 + len(templates)) / F.count("*").over(Window.partitionBy("term")))
    weight = F.col("frequency") * F.col("rarity")
    norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    posting = F.struct(
        "template",
        "license",
        "length",
        (weight / F.col("length")).alias("weight"),
        F.size("names").alias("n_names"),
        F.expr("array_contains(names, term) AS is_name"),
    )
    return (
        terms.withColumn("rarity", idf)
        .withColumn("length", norm)
        .groupBy("term", "rarity")
        .agg(F.collect_list(posting).alias("postings"))
    )


def _match_best_templates(passages: DataFrame, templates: Templates) -> DataFrame:
    """Return the ``cosine``, ``license`` and ``length`` of the best match for each ``passage``.

    Passages without an unambiguous match are dropped.
    """
    postings = F.broadcast(_build_postings(passages.sparkSession, templates))
    idf = F.coalesce("rarity", F.lit(math.log(1 + len(templates))))
    vectors = _term_frequencies(passages, "passage").join(postings, "term", "left")
    vectors = vectors.select(
        "passage", "postings", (F.col("frequency") * idf).alias("value")
    )
    margin_condition = f"m.cosine <= best.cosine - {MIN_MARGIN}"
    norms = vectors.groupBy("passage").agg(F.expr("sqrt(sum(value * value)) AS norm"))
    return (
        vectors.select("passage", "value", F.inline("postings"))
        .groupBy("passage", "template", "license", "length", "n_names")
        .agg(
            F.expr("sum(value * weight) AS product"),
            F.count_if("is_name").alias("named"),
        )
        .filter("named = n_names")
        .join(norms, "passage")
        .withColumn("cosine", F.round(F.col("product") / F.col("norm"), 9))
        .groupBy("passage")
        .agg(F.collect_list(F.struct("cosine", "license", "length")).alias("matches"))
        .withColumn("best", F.array_max("matches"))
        .filter(f"forall(matches, m -> m.license = best.license OR {margin_condition})")
        .select("passage", "best.*")
    )


def _folder() -> Column:
    """Return ``path`` up to and including its last slash, or an empty string for the root folder."""
    return F.regexp_extract("path", "(?s)^.*/", 0)


def _find_nearest_license_files(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the license declared in each ``folder``, falling back to its nearest ancestor's."""
    declared_licenses = (
        join_lookup_table(
            files.filter(F.col("path").rlike(LICENSE_FILE_PATTERN)),
            matches,
            ["file_key"],
            "left",
        )
        .select(
            _folder().alias("ancestor"),
            "path",
            F.coalesce("match.license", F.lit(UNKNOWN_LICENSE)),
        )
        .toDF("ancestor", "path", "license")
        .groupBy("ancestor")
        .agg(
            F.array_join(F.sort_array(F.collect_set("license")), " AND ").alias(
                "license"
            ),
            F.min("path").alias("path"),
        )
    )
    depths = F.sequence(F.lit(0), F.regexp_count("folder", F.lit("/")))
    ancestor = F.expr("if(depth = 0, '', substring_index(folder, '/', depth) || '/')")
    ancestors = (
        files.select(_folder().alias("folder"))
        .distinct()
        .select("folder", F.explode(depths).alias("depth"))
        .withColumn("ancestor", ancestor)
    )
    nearest = F.max_by(F.struct("license", "path"), "depth")
    return (
        join_lookup_table(ancestors, declared_licenses, ["ancestor"], "inner")
        .groupBy("folder")
        .agg(nearest)
    )
