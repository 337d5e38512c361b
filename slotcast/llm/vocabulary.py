"""Load byte-level BPE vocabularies from ``tiktoken`` and ``tokenizers`` files."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and their merge rules.

    Attributes:
        tokens: Token bytes, indexed by token id.
        byte_ids: Token id of each single byte.
        merges: Rows of left id, right id, rank and merged id. The lowest rank merges first.
        whole_slices: Whether a pre-token already in the vocabulary is emitted without merging.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    whole_slices: bool


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file or a byte-level BPE ``.json`` file in ``tokenizers`` format.

    ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable. Only the driver needs the
    file. Special token strings are treated as ordinary text.
    """
    path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
    parse = _from_merge_list if path.suffix == ".json" else _from_ranks
    return parse(path.read_bytes())


def _from_ranks(content: bytes) -> Vocabulary:
    """Parse a rank file. Two tokens merge if their concatenation is a token, ranked by its id."""
    lines = map(bytes.split, content.splitlines())
    token_to_id = {
        base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
    }
    merges = [
        (token_to_id[token[:split]], token_to_id[token[split:]], rank, rank)
        for token, rank in token_to_id.items()
        for split in range(1, len(token))
        if token[:split] in token_to_id and token[split:] in token_to_id
    ]
    return _vocabulary(token_to_id, merges, whole_slices=True)


def _from_merge_list(content: bytes) -> Vocabulary:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not required.items() <= pre_tokenizer.items()
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or prefix space is supported"
        )

    # The file stores printable Latin-1 bytes as is and maps the rest to code points from U+0100.
    escaped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    code_point_to_byte = dict(enumerate(escaped_bytes, 256))
    vocab = model["vocab"]
    token_to_id = {
        token.translate(code_point_to_byte).encode("latin-1"): id_
        for token, id_ in vocab.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [
        (vocab[left], vocab[right], rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    ]
    return _vocabulary(
        token_to_id, merges, whole_slices=model.get("ignore_merges", False)
    )


def _vocabulary(
    token_to_id: dict[bytes, int], merges: list[tuple], whole_slices: bool
) -> Vocabulary:
    tokens = [b""] * (max(token_to_id.values()) + 1)
    for token, id_ in token_to_id.items():
        tokens[id_] = token
    return Vocabulary(
        tokens=pa.array(tokens, pa.large_binary()),
        byte_ids=np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        ),
        merges=np.array(merges, np.int32).reshape(-1, 4),
        whole_slices=whole_slices,
    )
