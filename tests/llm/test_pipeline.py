"""Test each pipeline stage on a synthetic corpus, and the queries on empty tables."""

import pytest

import corpus_pipeline
from slotcast.llm import queries
from slotcast.llm.license_scan import scan_licenses
from slotcast.llm.stages import DOCUMENT_COLUMNS, PIECE_COLUMNS
from slotcast.session import materialize
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    prose,
    write_corpus,
)

JUNK, SHORT, ORIGINAL, COPY, NEAR_COPY, LEAKY = range(200, 206)
# Dummy password used only for testing.
LEAKED_SECRET = "password = tr0ub4dor"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    good_docs = [
        document(n, f"{prose(n, 60 + n)}\nAll prices include tax") for n in range(60)
    ]
    spam_docs = [document(n, "WIN!! $$$ " * n) for n in range(60, 90)]
    stage_cases = [
        document(JUNK, "FREE!! $$$ " * 70),
        document(SHORT, prose(SHORT, 49)),
        document(ORIGINAL, prose(ORIGINAL, 400)),
        document(COPY, prose(ORIGINAL, 400)),
        document(NEAR_COPY, prose(ORIGINAL, 400).capitalize().replace(". ", ".  ")),
        document(LEAKY, f"{prose(LEAKY)} {LEAKED_SECRET}"),
    ]
    labels = [(n, int(n < 60)) for n in range(90)]
    documents = good_docs + spam_docs + stage_cases
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
    )


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def run(spark, docs, folder):
            stage_inputs.append({row.doc_id: row for row in docs.collect()})
            return stage(spark, docs, folder)

        return run

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, folder)
    raw, classified, cleaned, deduplicated, redacted = stage_inputs

    assert raw.keys() - classified.keys() == {*range(60, 90), JUNK}
    assert classified.keys() - cleaned.keys() == {SHORT}
    assert all(cleaned[n].text == prose(n, 60 + n) for n in range(60))
    assert cleaned.keys() - deduplicated.keys() == {COPY, NEAR_COPY}
    assert [n for n in deduplicated if deduplicated[n] != redacted[n]] == [LEAKY]
    assert redacted[LEAKY].text.endswith(" password = [REDACTED]")
    assert all(
        row.n_chars == len(row.text) for row in [*cleaned.values(), *redacted.values()]
    )
    assert {row.doc_id for row in packed_df.collect()} == redacted.keys()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, folder, name, stage):
    result_df = stage(spark, make_df(spark, make_edge_case_documents()), folder)
    doc_ids = [row.doc_id for row in result_df.collect()]
    assert tuple(result_df.columns) == (
        PIECE_COLUMNS if "packing" in name else DOCUMENT_COLUMNS
    )
    assert doc_ids.count(1007) == (1 if "dedup" in name else 3)
    assert {1006, 1008, 1010, None} <= set(doc_ids)


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.language_model_scores,
        queries.secret_spans,
        queries.simhash_groups,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.embedding_groups,
        queries.packed_pieces,
        queries.token_digests,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_license_scan_returns_no_rows_for_empty_input(spark):
    assert scan_licenses(make_df(spark, [], "files")).collect() == []


def test_cleaning_and_deduplication_keep_at_least_one_near_duplicate(spark, folder):
    shared_text = "\n".join(prose(seed, 30) for seed in range(9000, 9010))
    docs_df = make_df(
        spark, [document(n, f"{shared_text}\nedit{'x' * n}") for n in range(12)]
    )
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, folder))
    texts = [row.text for row in docs_df.collect()]
    assert 0 < len(texts) < 12 and all(text.startswith(shared_text) for text in texts)
