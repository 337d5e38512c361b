"""Test the quality rules against a Python reference implementation and hand-computed cases."""

import random
import re
import struct
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

from slotcast.llm.quality_rules import SKETCH_WINDOWS, QualityRules, apply_quality_rules
from slotcast.llm.queries import quality_verdicts
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    prose,
    has_python_operator,
    words_of,
    write_corpus,
)
from tests.support import to_multiset


def compute_expected_stats(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def make_near_duplicate(seed, variant):
    lines = [prose(seed + line, 30).split() for line in range(3)]
    lines[variant % 3][variant % 30] = "edit" + "x" * variant
    return "\n".join(map(" ".join, lines))


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` for strings and 64-bit integers."""
    state = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else struct.pack("<q", value)
        state = xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def compute_cleaned_texts(host, texts, limit):
    """Map each of a host's texts to its expected content after boilerplate line removal."""
    lines_by_text = {}
    sketches = {}
    seed = spark_hash(host)
    for text in texts:
        normalized = re.sub("[0-9]+", "0", text.lower())
        lines_by_text[text] = [tuple(words_of(line)) for line in normalized.split("\n")]
        words = words_of(normalized)
        shingle_hashes = {
            spark_hash(seed, *words[start : start + 3])
            for start in range(max(len(words) - 2, 1))
        }
        sketches[text] = sorted(shingle_hashes)[:SKETCH_WINDOWS]
    doc_freqs = Counter(
        shingle_hash for sketch in sketches.values() for shingle_hash in sketch
    )
    near_duplicates = {
        t
        for t, s in sketches.items()
        if sum(doc_freqs[h] > 1 for h in s) >= 0.8 * len(s)
    }
    cluster_counts_by_line = defaultdict(Counter)
    for text, lines in lines_by_text.items():
        for line in filter(None, set(lines)):
            cluster_counts_by_line[line][
                tuple(sketches[text][:2]) if text in near_duplicates else text
            ] += 1

    def should_keep_line(text, line):
        cluster_counts = cluster_counts_by_line[line].values()
        return len(cluster_counts) <= limit or (
            text in near_duplicates and 2 * max(cluster_counts) > sum(cluster_counts)
        )

    return {
        text: "\n".join(
            raw_line
            for raw_line, line in zip(text.split("\n"), lines)
            if should_keep_line(text, line)
        )
        for text, lines in lines_by_text.items()
    }


def test_line_removal_matches_python_reference(spark):
    rng, rows, expected = random.Random(1), [], []
    boilerplate_lines = [
        "",
        " ",
        "Page 1",
        "PAGE  22",
        *(prose(-n, n) for n in range(1, 40)),
    ]
    for host in ("shop", "blog"):
        texts = [
            "\n".join([*rng.choices(boilerplate_lines, k=n % 4), prose(n, n % 50)])
            for n in range(100, 220)
        ]
        texts += [
            f"{make_near_duplicate(7000, n)}\n{boilerplate_lines[n % 5]}"
            for n in range(25)
        ] + texts[:20]
        cleaned = compute_cleaned_texts(host, texts, limit=4)
        rows += [document(n, text, host) for n, text in enumerate(texts)]
        expected += [(n, host, cleaned[text]) for n, text in enumerate(texts)]
        assert (
            20
            < sum(text != cleaned_text for text, cleaned_text in cleaned.items())
            < len(cleaned) - 20
        )
    result_df = apply_quality_rules(
        make_df(spark, rows), "source", QualityRules(max_line_documents=4)
    )
    assert to_multiset(
        result_df.select("doc_id", "source", "cleaned_text")
    ) == to_multiset(expected)


def test_keeps_near_duplicates_regardless_of_host_or_cluster_size(spark):
    rng, rows = random.Random(2), []
    for host, n_unique_docs in (("small", 200), ("large", 1300)):
        rows += [document(n, make_near_duplicate(6000, n), host) for n in range(12)]
        rows += [document(n, prose(n), host) for n in range(100, 100 + n_unique_docs)]
    for n in range(3000):
        lines = [prose(line, 20).split() for line in range(10)]
        for words in rng.sample(lines, 2):
            words[rng.randrange(20)] = "".join(rng.choices("xyzw", k=12))
        rows.append(document(n, "\n".join(map(" ".join, lines)), "mirror"))
    result_df = apply_quality_rules(make_df(spark, rows), "source").select(
        "n_removed_lines", "kept"
    )
    assert to_multiset(result_df) == {(0, True): len(rows)}


def test_statistics_match_python_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a", "A", "b", "#|", "é", " ", " ", "\n", "\r\n", "\t"]
    unique_words = [f"w{n}" for n in range(60)]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 5)]
    texts += [
        "x x x",
        "x x x x",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
    ]
    texts += [" ".join(unique_words + unique_words[:size]) for size in (20, 21)]
    rows = make_edge_case_documents() + [
        document(id_, text, f"host{id_}") for id_, text in enumerate(texts)
    ]
    result_df = quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    actual = result_df.collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (row[0], *compute_expected_stats(row[1])) for row in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert not has_python_operator(result_df)


def test_removes_frequent_lines_and_rejects_mostly_boilerplate_documents(spark):
    footer = "Page {} of  our SHOP"
    legal_notice = prose(99, 70)
    shop_texts = {
        n: f"{footer.format(n)}\n{prose(n)}\n\npage 1 of our shop" for n in range(4)
    }
    expected = {n: (f"{prose(n)}\n", 2, 10, True) for n in shop_texts}
    rows = [document(n, text, "shop") for n, text in shop_texts.items()]
    # Lines at the frequency limit are kept; other hosts and exact duplicates do not add to the count.
    unchanged_rows = [
        document(n, f"{prose(n)}\n{footer.format(n)}", "blog") for n in range(10, 13)
    ]
    unchanged_rows += [document(n, prose(20), "blog") for n in range(20, 30)]
    unchanged_rows += [document(n, prose(n), "wiki") for n in range(104, 150)]
    expected |= {row[0]: (row[1], 0, 0, True) for row in unchanged_rows}
    # Lines over the limit are removed, even if only a small fraction of the host's documents have them.
    rows += [document(n, f"{prose(n)}\nHello", "wiki") for n in range(100, 104)]
    expected |= {n: (prose(n), 1, 1, True) for n in range(100, 104)}
    for n, n_content_words in zip(range(30, 34), (1, 69, 70, 200)):
        rows += [document(n, f"{legal_notice}\n{prose(n, n_content_words)}", None)] * 2
        expected[n] = (prose(n, n_content_words), 1, 70, n_content_words >= 70)

    rules = QualityRules(max_line_documents=3)
    result_df = apply_quality_rules(
        make_df(spark, rows + unchanged_rows), "source", rules
    )
    result_df = result_df.select(
        "doc_id", "cleaned_text", "n_removed_lines", "n_removed_words", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], *expected[row[0]]) for row in rows + unchanged_rows
    )


def test_removes_shared_passages_but_keeps_near_duplicates_on_large_host(spark):
    shared_passage = prose(-7000, 70)
    tagline = "Made by hand"
    texts, expected = [], []

    def add_case(text, removed_lines=0, is_kept=True):
        expected.append((len(texts), removed_lines, is_kept))
        texts.append(text)

    for n in range(11):
        add_case(f"{shared_passage}\n{prose(5000 + n, 40)}", 1, False)
    for n in range(10):
        add_case(f"{prose(5100 + n)}\nAt the limit")
    for n in range(30):
        add_case(make_near_duplicate(6000, n))
    for n in range(12):
        add_case(f"{make_near_duplicate(6100 + 10 * (n % 2), n)}\n{tagline}")
    for n in range(3500):
        add_case(prose(n, 50))
    docs_df = make_df(spark, [document(n, text) for n, text in enumerate(texts)])
    result_df = apply_quality_rules(docs_df, "source").select(
        "doc_id", "n_removed_lines", "kept"
    )
    assert to_multiset(result_df) == to_multiset(expected)
