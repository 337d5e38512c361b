"""Test encoding with the distinct-word lookup table against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm.corpus import TRAINING_TOKENIZER, WORD_TOKENIZER
from slotcast.llm.queries import word_token_digests
from slotcast.llm.word_table import decode_documents, encode_documents, encode_words
from slotcast.llm.word_tokenizer import WordTokenizer
from tests.llm.support import (
    document,
    make_df,
    make_edge_case_documents,
    prose,
    sha256,
    write_corpus,
)
from tests.support import to_multiset

# Contractions, special tokens, combining marks, letters whose length changes when normalized,
# and unusual whitespace.
TEXT_FRAGMENTS = [
    *"a B é ÿ İ Σ ß J 1 ² . , ! ' 's 'LL | < 漢 😀 \0 \u0301 \u030c \u0338 क़ \u1c89".split(),
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|> </w> ᄀ ᅡ \u07fd the".split(),
    *" \n\t\x0b\x1c\x85\xa0\u2000\u200b",
]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.load(WORD_TOKENIZER)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
def test_token_ids_match_reference_tokenizer(tokenizer, library, words):
    actual = tokenizer.encode(pa.array(words, pa.string())).to_pylist()
    assert actual == [encode_token_ids(library, word) for word in words]


def test_digests_match_reference_tokenizer(spark, tmp_path, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=size % 60)) for size in range(600)]
    texts += [
        "ab" * 40_000,
        "!" * 9_000,
        "漢" * 3_000,
        prose(0, 300_000),
        "after a long one",
    ]
    rows = make_edge_case_documents() + [
        document(n, text) for n, text in enumerate(texts)
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = encode_token_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert to_multiset(
        word_token_digests(spark, write_corpus(tmp_path, documents=rows))
    ) == to_multiset(expected)


def test_token_ids_are_independent_of_batch_boundaries(
    spark, setting, tokenizer, library
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        document(n, f"the {prose(n % 7, 20)} the" if n > 8 else None) for n in range(30)
    ]
    actual = encode_documents(make_df(spark, rows), tokenizer).collect()
    assert dict(actual) == {
        doc_id: encode_token_ids(library, text) for doc_id, text, *_ in rows
    }


def test_word_table_is_deduplicated(spark, tokenizer, library):
    words_df = spark.createDataFrame(
        zip(["the"] * 50 + ["The", "cat's", None]), "word string"
    )
    encoded_rows = encode_words(words_df, tokenizer).collect()
    table = sorted(
        (word, np.frombuffer(ids, tokenizer.id_type).tolist())
        for word, ids in encoded_rows
    )
    assert table == [
        (word, encode_token_ids(library, word)) for word in ("The", "cat's", "the")
    ]


def test_decoding_skips_unknown_ids_and_preserves_columns_without_shuffle(
    spark, setting, tokenizer, library
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    id_lists = [
        None,
        [],
        [None],
        [-1, 49407, 10**6, 5, None],
        list(range(300, 330)),
        [7],
        [7],
    ]
    rows = [(ids, "old", "extra", None, n // 2) for n, ids in enumerate(id_lists)]
    schema = "ids array<int>, decoded string, row string, piece string, id int"
    decoded_df = decode_documents(
        spark.createDataFrame(rows, schema).coalesce(1), tokenizer
    )
    filtered_id_lists = (
        [id_ for id_ in ids or () if id_ is not None and id_ >= 0] for ids in id_lists
    )
    texts = (
        library.decode(ids, skip_special_tokens=False) for ids in filtered_id_lists
    )
    assert to_multiset(decoded_df) == to_multiset(
        (*row[2:], text) for row, text in zip(rows, texts)
    )
    assert (
        "hashpartitioning"
        not in decoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_corpus_returns_no_digests(spark, tmp_path):
    assert word_token_digests(spark, write_corpus(tmp_path)).collect() == []


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer.load(TRAINING_TOKENIZER)
