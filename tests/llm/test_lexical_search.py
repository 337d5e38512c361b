"""Test shared query evaluation against brute-force Python scoring of all query-document pairs."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm.lexical_search import RankingConfig, rank_documents, split_terms
from slotcast.llm.queries import benchmark_rankings
from slotcast.llm.query_sharing import SharingGraph, mine_shared_sets
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    prose,
    write_corpus,
)
from tests.support import to_multiset, get_sample_folder


def terms_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def rankings(docs, queries, top_k=10, saturation=8, length_norm_pct=90):
    doc_term_counts = [
        (row[0], counts) for row in docs if (counts := Counter(terms_of(row[1])))
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    for item_id in {item_id for item_id, _ in queries}:
        terms = {
            term
            for query_id, text in queries
            if query_id == item_id
            for term in terms_of(text)
        }
        scored_docs = []
        for doc_id, counts in doc_term_counts:
            length_norm = (
                100
                - length_norm_pct
                + length_norm_pct * counts.total() * n_docs // total_length
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * counts[term]
                    // (1000 * counts[term] + saturation * length_norm)
                )
                for term in terms
            )
            scored_docs += [(-score, doc_id is None, doc_id)] * (score > 0)
        for rank, (score, _, doc_id) in enumerate(sorted(scored_docs)[:top_k], 1):
            yield item_id, rank, doc_id, -score


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ09_ \n\0@[`{/:É\xa0😀")))
def test_split_terms_matches_regex_reference(texts):
    terms, offsets = split_terms(pa.array(texts, pa.string()))
    actual = [terms[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(terms_of, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 11)), max_size=14))
def test_sharing_graph_sums_each_query_term_once(queries):
    terms = np.arange(12)
    sums = SharingGraph(queries, 12).evaluate(terms, terms % 2, 10**terms, 2)
    assert sums.tolist() == [
        [sum(10**term for term in query if term % 2 == doc) for doc in (0, 1)]
        for query in queries
    ]


def test_shared_sets_reuse_smaller_shared_sets():
    queries = [{0, 1, 2, 5}, {0, 1, 2, 3, 4}, {0, 1, 2, 3, 4, 6}, {7}]
    assert mine_shared_sets(queries, 8) == [
        [0, 1, 2],
        [3, 4, 8],
        [5, 8],
        [9],
        [6, 9],
        [7],
    ]


def test_rankings_match_brute_force_on_edge_cases_and_ties(spark, tmp_path):
    docs = make_edge_case_documents() + [
        document(n, prose(n % 4, 30)) for n in range(60, 0, -1)
    ]
    queries = [(n, prose(n, 12)) for n in range(6)] * 2 + [
        (1, "one, TWO"),
        (None, prose(1009)),
    ]
    queries += [
        (7, None),
        (8, ""),
        (9, "unheard-of"),
        (10, "É\xa0İ 漢字 S"),
        (11, prose(5, 30_000)),
    ]
    result_df = benchmark_rankings(
        spark, write_corpus(tmp_path, documents=docs, benchmark=queries)
    )
    assert to_multiset(result_df) == to_multiset(rankings(docs, queries))


def test_query_and_document_batching_does_not_affect_rankings(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    docs = [document(n * 37 % 101, prose(n % 30, 25)) for n in range(101)]
    queries = [(0, prose(0, 60)), *((n, prose(n, 9)) for n in range(1, 6))]
    input_dfs = make_df(spark, docs), make_df(spark, queries, "benchmark")
    result_df = rank_documents(*input_dfs, RankingConfig(5, 12, 75), terms_per_batch=30)
    assert to_multiset(result_df) == to_multiset(rankings(docs, queries, 5, 12, 75))


def test_rankings_match_brute_force_on_sample_corpus(spark):
    folder = get_sample_folder("sf0.001")
    tables = (
        pq.read_table(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")
    )
    docs, queries = (
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    )
    assert to_multiset(benchmark_rankings(spark, folder)) == to_multiset(
        rankings(docs, queries)
    )


@pytest.mark.parametrize(
    "tables", [{"documents": [document(1, "a")]}, {"benchmark": [(1, "a")]}]
)
def test_returns_no_rankings_when_either_table_is_empty(spark, tmp_path, tables):
    assert benchmark_rankings(spark, write_corpus(tmp_path, **tables)).collect() == []
