"""DOM trees with text replaced by digests, so page alignment does not shuffle the full text."""

from __future__ import annotations

import json

from xxhash import xxh64_intdigest, xxh128_digest

from slotcast.llm.dom import Block, Node

HASH_BITS = 63


class TextDigest(int):
    """An integer with a text's length in the high bits and its hash in the low bits.

    Equality and ``len`` behave as they do for the original text.
    """

    def __len__(self) -> int:
        return self >> HASH_BITS

    def key(self) -> int:
        """Return the hash without the length bits."""
        return self % (1 << HASH_BITS)


def hash_text(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of ``text`` that fits in a ``bigint``."""
    return xxh64_intdigest(text.encode(), seed) >> (64 - HASH_BITS)


def serialize_tree(tree: Node) -> bytes:
    """Serialize a tree to bytes deterministically, replacing any raw text with its digest."""

    def to_record(item: Node | Block) -> tuple:
        if isinstance(item, Node):
            return item.label, len(item.items)
        if isinstance(item.text, TextDigest):
            return item
        return (
            item.label,
            len(item.text) << HASH_BITS | hash_text(item.text),
            item.link_chars,
        )

    return json.dumps([to_record(tree), *map(to_record, tree.descendants())]).encode()


def unpack(tree: bytes) -> Node:
    """Deserialize the output of ``serialize_tree`` into a tree of digests."""
    stack: list[Node | Block] = []
    for label, value, *link_chars in reversed(json.loads(tree)):
        if link_chars:
            stack.append(Block(label, TextDigest(value), *link_chars))
        else:
            stack.append(Node(label, [stack.pop() for _ in range(value)]))
    return stack.pop()


def page_key(host: str, tree: bytes) -> bytes:
    """Return a key shared by pages with the same host and serialized tree."""
    return xxh128_digest(tree + host.encode())
