"""Per-word encoding for BPE tokenizers that use an end-of-word suffix and drop whitespace."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from slotcast.llm.batches import flatten_lists, list_array, lengths_to_offsets
from slotcast.llm.merging import PairMerger
from slotcast.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, Vocabulary

# This byte never occurs in valid UTF-8, so it is safe as an end-of-word sentinel.
END_OF_WORD = b"\xff"
# Tokenizer files store printable Latin-1 bytes as is and map the rest to code points from U+0100.
_ESCAPED_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_CODE_POINT_TO_BYTE = dict(enumerate(_ESCAPED_BYTES, 256))


class WordTokenizer:
    """A BPE tokenizer built from a ``tokenizers`` file.

    Normalization and pre-tokenization are delegated to that library because they depend on its
    Unicode tables. Merges are applied here, vectorized across words.

    Attributes:
        pieces: Token text by id, including special tokens.
        id_type: The smallest little-endian dtype that fits every id.
    """

    def __init__(self, content: str) -> None:
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._cutter = tokenizer.pre_tokenizer
        is_supported = (
            model.get("end_of_word_suffix") and self._cutter and not config["decoder"]
        )
        if not is_supported or list(self._slices("a b.")) != [
            b"a\xff",
            b"b\xff",
            b".\xff",
        ]:
            raise ValueError(
                "only BPE with word ends that drops white space is supported"
            )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.pieces = {
            id_: piece for piece, id_ in (model["vocab"] | self._specials).items()
        }
        self.id_type = np.min_scalar_type(max(self.pieces)).newbyteorder("<")
        self._merger = PairMerger(_vocabulary(model, self.pieces))

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> WordTokenizer:
        """Load a file from ``directory`` (default ``TOKENIZER_DIR``). Only the driver needs it."""
        return cls(
            Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Special token strings map to their own ids."""
        # Words split into special tokens, which are indexed first, and pre-tokens to merge.
        part_to_index: dict[str | bytes, int] = {
            text: n for n, text in enumerate(self._specials)
        }
        word_parts = [
            [
                part_to_index.setdefault(part, len(part_to_index))
                for part in self._parts(word)
            ]
            for word in words.to_pylist()
        ]
        pre_tokens = pa.array(
            list(part_to_index)[len(self._specials) :], pa.large_binary()
        )
        special_ids = pa.array(
            [[id_] for id_ in self._specials.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays([special_ids, self._merger.merge(pre_tokens)])
        ids, offsets = flatten_lists(
            encoded.take(pa.array(word_parts, pa.list_(pa.int32())).flatten())
        )
        return list_array(ids, offsets[lengths_to_offsets(list(map(len, word_parts)))])

    def _parts(self, word: str) -> Iterator[str | bytes]:
        for segment in self._special.split(word):
            if segment in self._specials:
                yield segment
            else:
                yield from self._slices(segment)

    def _slices(self, text: str) -> Iterator[bytes]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        for pre_token, _ in self._cutter.pre_tokenize_str(normalized):
            yield pre_token.translate(_CODE_POINT_TO_BYTE).encode(
                "latin-1"
            ) + END_OF_WORD


def _vocabulary(model: dict, pieces: dict[int, str]) -> Vocabulary:
    """Build the vocabulary, prepending merges that attach the end-of-word marker to a byte."""
    vocab = model["vocab"]
    suffix = model["end_of_word_suffix"]
    byte_to_char = {
        byte: chr(code_point) for code_point, byte in _CODE_POINT_TO_BYTE.items()
    }
    alphabet = [byte_to_char.get(byte, chr(byte)) for byte in range(256)]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    rules = [(char, alphabet[ord(END_OF_WORD)], char + suffix) for char in alphabet]
    rules += [(left, right, left + right) for left, right in pairs]
    merges = [
        (vocab[a], vocab[b], rank, vocab[merged])
        for rank, (a, b, merged) in enumerate(rules)
    ]
    return Vocabulary(
        tokens=pa.array(
            [pieces.get(id_, "") for id_ in range(max(pieces) + 1)], pa.large_binary()
        ),
        byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
        merges=np.array(merges, np.int32),
        whole_slices=False,
    )
