"""Test byte-level BPE against the reference regex, tiktoken and Hugging Face tokenizers."""

import base64
import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotcast.llm import batches
from slotcast.llm.batches import list_array, split_words, iter_text_chunks
from slotcast.llm.bpe import Codec, decode_ids, encode_texts
from slotcast.llm.corpus import MULTILINGUAL_RANKS, TRAINING_TOKENIZER
from slotcast.llm.merging import CachedMerger
from slotcast.llm.pretokenizer import Pretokenizer
from slotcast.llm.queries import token_digests
from slotcast.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, load_vocabulary
from tests.llm.support import (
    make_df,
    make_edge_case_documents,
    prose,
    sha256,
    words_of,
    write_corpus,
)
from tests.support import to_multiset

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("'''  \n\t\xa0\x1c\x85strevmldSé漢1²!😀", max_size=24), max_size=6
)
LONG_SLICES = [
    "a" * 3000,
    " " * 700 + "x",
    "!?" * 900,
    "漢字" * 400,
    "7" * 1000,
    "<|endoftext|>",
]


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ[TOKENIZER_DIR_ENV_VAR], MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None)
@given(TRICKY_TEXTS)
def test_pretokenizer_matches_reference_regex(pretokenizer, texts):
    pretokens = list_array(*pretokenizer.split(to_binary_array(texts))).to_pylist()
    assert pretokens == [
        [match.encode() for match in regex.findall(PRETOKENIZER_PATTERN, text)]
        for text in texts
    ]


@pytest.mark.parametrize(
    "kind, neighbour", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken_for_all_code_points(
    pretokenizer, kind, neighbour
):
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "kind", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    _, offsets = pretokenizer.split(to_binary_array(neighbour + char for char in chars))
    unsplit_indices = (offsets[1:] - offsets[:-1] == 1).nonzero()[0]
    assert "".join(chars[i] for i in unsplit_indices).encode() == bytes(
        reference.encode("".join(chars))
    )


@settings(max_examples=60, deadline=None)
@given(TRICKY_TEXTS | st.lists(st.text(max_size=40), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    encoded = codec.encode(to_binary_array(texts))
    assert list_array(*encoded).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(*encoded) == to_binary_array(texts)


def test_long_pretokens_are_merged_without_splitting(codec, library):
    ids = list_array(*codec.encode(to_binary_array(LONG_SLICES))).to_pylist()
    assert ids == [library.encode_ordinary(text) for text in LONG_SLICES]


def test_invalid_utf8_round_trips(codec):
    # These byte sequences are intentionally malformed.
    invalid_utf8 = pa.array([b"\x80\xff a\xc3", b"\xbf", b"\xf0\x9f"])
    assert codec.decode(*codec.encode(invalid_utf8)) == invalid_utf8


def test_merge_list_encoding_matches_hugging_face():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], TRAINING_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    texts = [row[1] or "" for row in make_edge_case_documents()] + LONG_SLICES
    ids = list_array(
        *Codec(load_vocabulary(TRAINING_TOKENIZER)).encode(to_binary_array(texts))
    )
    assert ids.to_pylist() == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_full_cache_does_not_change_token_ids(vocabulary):
    small_cache = CachedMerger(vocabulary, capacity=16)
    large_cache = CachedMerger(vocabulary)
    for seed in range(4):
        words, _ = split_words(to_binary_array([prose(seed), "z" * 100]))
        assert list_array(*small_cache.encode(words)) == list_array(
            *large_cache.encode(words)
        )


@settings(max_examples=100, deadline=None)
@given(TRICKY_TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = list_array(*split_words(to_binary_array(texts))).to_pylist()
    assert words == [
        [f" {word}".encode() for word in words_of(t, lower=True)] for t in texts
    ]


def test_chunking_preserves_text_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 8)
    texts = to_binary_array(["", "abc", "defghijklmnopqrstuvw", "", "x", ""])
    chunks = list(iter_text_chunks(texts))
    assert len(chunks) > 1 and pa.concat_arrays(chunks) == texts


def test_offsets_match_token_boundaries(spark, vocabulary, library):
    rows = decode_ids(
        encode_texts(make_df(spark, make_edge_case_documents()), vocabulary), vocabulary
    ).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        data = (row.text or "").encode()
        tokens = [
            data[start:end]
            for start, end in zip(row.offsets, [*row.offsets[1:], len(data)])
        ]
        assert (row.decoded, tokens) == (data, library.decode_tokens_bytes(row.ids))


def test_decoding_skips_unknown_ids(spark, vocabulary, library):
    known_id = library.encode_single_token("a")
    df = spark.sql(
        f"VALUES (array({known_id}, NULL, -1, 99999)), (NULL), (array()) AS t(ids)"
    )
    assert [row.decoded for row in decode_ids(df, vocabulary).collect()] == [
        b"a",
        b"",
        b"",
    ]


def test_token_digests_match_tiktoken(spark, tmp_path, library):
    def build_expected_row(doc_id, text, *_):
        ids = library.encode_ordinary(text or "")
        return doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or "")

    result_df = token_digests(
        spark, write_corpus(tmp_path, documents=make_edge_case_documents())
    )
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in make_edge_case_documents()
    )
