"""Test the secret scan against Python's regular expressions. All credentials here are fake."""

import math
import random
import re
from itertools import groupby, pairwise
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from slotcast.llm.queries import secret_spans
from slotcast.llm.randomness import (
    ENCODINGS,
    benjamini_hochberg_threshold,
    fisher_statistic,
)
from slotcast.llm.secret_scan import find_secrets, redact
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    has_python_operator,
    sha256,
    write_corpus,
)
from tests.support import to_multiset

RULES = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
NON_SECRET_WORDS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameNamespace2",
    "/usr/local/lib/python3/site-packages",
    "how-to-train-a-language-model-in-2024",
    "MAX_CONNECTION_POOL_SIZE_DEFAULT",
    "com/questions/1234567/what-is-this",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "x1x1x1x1x1x1x1x1x1x1x1x1x1x1",
    "------------------------------",
    "41111111222233334444",
    "2024-01-15T10-30-00-backup",
]


def find_pattern_matches(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        ":",
        " = ",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "Q7" * 4,
        "😀",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += ["token:token:abcdefg", "ſecret=abcdefg", f"passwd='{'0a' * 12}'"]
    texts.append("secret=abcdef " * 5000)
    rows = make_edge_case_documents() + [
        document(id_, text) for id_, text in enumerate(texts)
    ]

    def make_expected_row(doc_id, text, *_):
        spans = find_pattern_matches(text)
        counts = (sum(span.startswith(kind) for span in spans) for kind, _, _ in RULES)
        return doc_id, *counts, sha256(",".join(spans))

    spans_df = secret_spans(spark, write_corpus(tmp_path, documents=rows))
    actual = spans_df.collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        make_expected_row(*row) for row in rows
    )
    for row in actual:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("random_")
        ]
        assert sha256(",".join(pattern_spans)) == row.base_sha256
    assert not has_python_operator(spans_df)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [document(1, f"😀 token = '{'0a' * 12}' secret=short")]
    (actual,) = secret_spans(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert actual[1:5] == (1, 0, 1, sha256("assign:2:35,hex:11:35"))


def test_detects_random_keys_and_ignores_non_secret_words(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ENCODINGS.values()
        for length in [28, 40, 64, 400] * 8
    ]
    rows = [
        document(id_, f"é {candidate}.")
        for id_, candidate in enumerate(keys + NON_SECRET_WORDS)
    ]
    spans_by_text = {
        row.text[2:-1]: row.spans
        for row in find_secrets(make_df(spark, rows)).collect()
    }
    assert [word for word in NON_SECRET_WORDS if spans_by_text[word]] == []

    spans = [
        (key, span)
        for key in keys
        for span in spans_by_text[key]
        if span.kind.startswith("random_")
    ]
    assert len(spans) >= 0.95 * len(keys)
    for key, span in spans:
        assert (span.start, span.end) == (2, 2 + len(key))
        assert set(key) <= set(ENCODINGS[span.kind.removeprefix("random_")])


@pytest.mark.parametrize(
    "p_values, limit",
    [
        ([0.04], 0.04),
        ([0.04, 0.9], None),
        ([0.9, 0.035, 0.03, 0.01], 0.035),
        ([], None),
    ],
)
def test_benjamini_hochberg_threshold_adjusts_for_candidate_count(
    spark, p_values, limit
):
    threshold = benjamini_hochberg_threshold(
        F.lit(p_values).cast("array<double>"), 0.05
    )
    assert spark.range(1).select(threshold).first()[0] == limit


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    hex_secret = "0a" * 12
    cases = {
        f'😀 token = "{hex_secret}"\N{BOM}!': '😀 token = "[REDACTED]"\N{BOM}!',
        f"{hex_secret}\N{BOM} and {hex_secret}": "[REDACTED]\N{BOM} and [REDACTED]",
        f"secret=xx{hex_secret}.yy\nend": "secret=[REDACTED]\nend",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs_df = make_df(spark, [document(id_, text) for id_, text in enumerate(cases)])
    redacted_df = redact(find_secrets(docs_df)).select("doc_id", "text")
    assert to_multiset(redacted_df) == to_multiset(enumerate(cases.values()))


def test_fisher_statistic_matches_python_reference(spark):
    def approximate_log_p_value(z):
        return -0.717 * abs(z) - 0.416 * z * z

    def compute_expected(values, base):
        def chi_squared(edges):
            bins = [range(low, high) for low, high in pairwise(edges)]
            counts = (
                (sum(v in bin_ for v in values), n * len(bin_) / base) for bin_ in bins
            )
            return sum(
                (observed - expected) ** 2 / expected for observed, expected in counts
            )

        n = len(values)
        variance = 2 / (9 * (base - 1))
        mean = fmean(range(base))
        frequency_z = (
            math.cbrt(chi_squared(range(base + 1)) / (base - 1)) - 1 + variance
        ) / variance**0.5
        half_chi2 = chi_squared([i * base // 5 for i in range(6)]) / 2
        runs = len(list(groupby(2 * value < base for value in values)))
        serial_corr = fmean((a - mean) * (b - mean) for a, b in pairwise(values))
        serial_corr /= pvariance(range(base))
        z_scores = (
            frequency_z,
            (runs - (n + 1) / 2) / math.sqrt((n - 1) / 4),
            serial_corr * math.sqrt(n - 1),
        )
        return -2 * (
            sum(map(approximate_log_p_value, z_scores))
            + math.log1p(half_chi2)
            - half_chi2
        )

    rng = random.Random(0)
    cases = [
        (rng.choices(range(base), k=n), base)
        for base in (10, 16, 62)
        for n in (20, 500)
    ]
    cases += [([3] * 30, 16), (list(range(36)), 36), ([0, 63] * 20, 64)]
    df = spark.createDataFrame(cases, "digits array<int>, base int").coalesce(1)
    actual = [
        value
        for (value,) in df.select(
            fisher_statistic(F.col("digits"), F.col("base"))
        ).collect()
    ]
    assert actual == pytest.approx([compute_expected(*case) for case in cases])
