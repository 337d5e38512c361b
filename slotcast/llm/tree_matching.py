"""Wrapper induction by aligning DOM trees with simple tree matching (Yang, 1991).

Child lists are aligned in full, regardless of length. Common prefixes and suffixes take linear
time; the remaining sublists, of lengths m and n, take O(m * n) time and O(m + n) memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, product, takewhile
from operator import eq
from typing import NamedTuple

import numpy as np

from slotcast.llm.dom import Node, get_tag
from slotcast.llm.furniture import is_suspected_boilerplate

# Weights evicted from the cache are recomputed.
WEIGHT_CACHE_SIZE = 1 << 16
# Subtrees up to this height are scored recursively, which is faster and gives the same weights.
RECURSIVE_LEVELS = 32

Pairs = list[tuple[int, int]]


class LabelTotals(NamedTuple):
    """Character counts for one label's blocks in a slot: total, in links, and in distinct texts."""

    chars: int
    link_chars: int
    distinct_chars: int

    def repetition(self) -> float:
        """Return the mean number of pages a text appears on, weighted by text length."""
        return self.chars / self.distinct_chars


class Slot:
    """A layout position shared by aligned nodes across pages.

    Attributes:
        pages: Number of pages with a node in this slot.
        pages_with: Page count for each text directly inside this slot.
        texts: Distinct texts of the blocks directly inside this slot, by block label.
        chars: Character count across all pages, by block label.
        link_chars: Number of those characters inside links, by block label.
        totals: Totals by block label, populated once all pages are aligned.
    """

    def __init__(self, node: Node) -> None:
        self.label, self.tag = node.label, get_tag(node)
        self.children: list[Slot] = []
        self.pages = 0
        self.pages_with: Counter[str] = Counter()
        self.texts: defaultdict[str, set[str]] = defaultdict(set)
        self.chars: Counter[str] = Counter()
        self.link_chars: Counter[str] = Counter()
        self.totals: dict[str, LabelTotals] = {}

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in document order."""
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)


class Wrapper:
    """A tree of slots built by aligning pages incrementally."""

    def __init__(self, pages: list[Node]) -> None:
        self.pages = pages
        self._root = Slot(Node("body", []))
        self._slots: dict[int, Slot] = {}
        seen: set[str] = set()
        for page in pages:
            texts = {block.text for block in page.blocks()}
            matcher = _Matcher(self._root, page, texts & seen)
            stack = [(self._root, page)]
            while stack:
                stack += self._absorb(*stack.pop(), matcher)
            seen |= texts
        self.slots = list(self._root.walk())
        for slot in self.slots:
            for label, texts in slot.texts.items():
                char_counts = (
                    slot.chars[label],
                    slot.link_chars[label],
                    sum(map(len, texts)),
                )
                slot.totals[label] = LabelTotals(*char_counts)

    def slot_of(self, node: Node) -> Slot:
        """Return the slot assigned to a node from one of the aligned pages."""
        return self._slots[id(node)]

    def _absorb(
        self, slot: Slot, node: Node, matcher: _Matcher
    ) -> list[tuple[Slot, Node]]:
        """Add a node to its slot's counts and pair each child with a matched or new slot."""
        self._slots[id(node)] = slot
        blocks = node.own_blocks()
        children = node.children()
        matches = matcher.partners(slot.children, children)
        slot.pages += 1
        slot.pages_with.update({block.text for block in blocks})
        for label, text, link_chars in dict.fromkeys(blocks):
            slot.texts[label].add(text)
            slot.chars[label] += len(text)
            slot.link_chars[label] += link_chars

        merged, pairs, cursor = [], [], 0
        for index, child in enumerate(children):
            if index in matches:
                merged += slot.children[cursor : matches[index] + 1]
                cursor = matches[index] + 1
            else:
                merged.append(Slot(child))
            pairs.append((merged[-1], child))
        slot.children = merged + slot.children[cursor:]
        return pairs


class _Shape(NamedTuple):
    """The subtree signature that determines match weights. Children are stored as shape ids."""

    kind: tuple[str, bool]
    label: str
    block_labels: frozenset[str]
    shared_texts: frozenset[str]
    children: tuple[int, ...]
    height: int


class _Matcher:
    """Aligns one page with the slots. Equivalent siblings share a shape, which is scored once."""

    def __init__(self, root: Slot, page: Node, shared_texts: set[str]) -> None:
        self._shared_texts = shared_texts
        self._numbers: dict[_Shape, int] = {}
        self._shapes: list[_Shape] = []
        self._number_of: dict[int, int] = {}
        for item in reversed([*root.walk(), *page.nodes()]):
            self._describe(item)
        self._low_weight = lru_cache(WEIGHT_CACHE_SIZE)(self._weigh)
        self._tall_weights: dict[tuple[int, int], int] = {}

    def partners(
        self, slot_children: list[Slot], page_children: list[Node]
    ) -> dict[int, int]:
        """Map node indices to slot indices in the maximum-weight order-preserving matching.

        Ties between slots of the same shape resolve to the earliest one.
        """
        if not slot_children or not page_children:
            return {}
        slots = [self._number_of[id(slot)] for slot in slot_children]
        nodes = [self._number_of[id(node)] for node in page_children]
        # No match scores higher than an identical shape, so matching the common prefix and suffix
        # directly is optimal.
        prefix_len = _common_prefix_length(slots, nodes)
        suffix_len = _common_prefix_length(
            slots[prefix_len:][::-1], nodes[prefix_len:][::-1]
        )
        slot_end = len(slots) - suffix_len
        node_end = len(nodes) - suffix_len
        pairs = [(i, i) for i in range(prefix_len)]
        pairs += self._pairs(
            slots[prefix_len:slot_end],
            nodes[prefix_len:node_end],
            prefix_len,
            prefix_len,
        )
        pairs += [(slot_end + i, node_end + i) for i in range(suffix_len)]
        matches, last_slot = {}, -1
        for i, j in pairs:
            matches[j] = last_slot = slots.index(slots[i], last_slot + 1)
        return matches

    def _describe(self, item: Slot | Node) -> None:
        if isinstance(item, Slot):
            labels, texts, children = (
                item.texts.keys(),
                item.pages_with.keys(),
                item.children,
            )
        else:
            blocks, children = item.own_blocks(), item.children()
            labels = {block.label for block in blocks}
            texts = {block.text for block in blocks}
        child_ids = tuple([self._number_of[id(child)] for child in children])
        shared = frozenset(texts & self._shared_texts)
        height = 1 + max(
            [self._shapes[shape_id].height for shape_id in child_ids], default=0
        )
        kind = get_tag(item), is_suspected_boilerplate(item)
        shape = _Shape(kind, item.label, frozenset(labels), shared, child_ids, height)
        shape_id = self._number_of[id(item)] = self._numbers.setdefault(
            shape, len(self._shapes)
        )
        if shape_id == len(self._shapes):
            self._shapes.append(shape)

    def _weight(self, slot: int, node: int) -> int:
        """Memoize ``_weigh``. Deep subtrees are scored bottom-up to avoid the recursion limit."""
        if not self._is_tall(slot) or not self._is_tall(node):
            return self._low_weight(slot, node)
        cache, stack = self._tall_weights, [(slot, node)]
        while (slot, node) not in cache:
            slot_shape, node_shape = (self._shapes[shape_id] for shape_id in stack[-1])
            tall_children = (
                set(filter(self._is_tall, shape.children))
                for shape in (slot_shape, node_shape)
            )
            uncached = [pair for pair in product(*tall_children) if pair not in cache]
            if uncached and slot_shape.kind == node_shape.kind:
                stack += uncached
            else:
                pair = stack.pop()
                cache[pair] = self._weigh(*pair)
        return cache[slot, node]

    def _is_tall(self, number: int) -> bool:
        return self._shapes[number].height > RECURSIVE_LEVELS

    def _weigh(self, slot_shape_id: int, node_shape_id: int) -> int:
        """Compute the weight of the best top-down matching of two shapes.

        Roots match if their tags are equal and both or neither are suspected boilerplate. Equal
        labels, shared block labels and shared text increase the weight.
        """
        slot = self._shapes[slot_shape_id]
        node = self._shapes[node_shape_id]
        if slot.kind != node.kind:
            return 0
        weight = (
            1
            + 4 * (slot.label == node.label)
            + len(slot.block_labels & node.block_labels)
        )
        weight += not slot.shared_texts.isdisjoint(node.shared_texts)
        if len(slot.children) > 1 and len(node.children) > 1:
            return weight + int(self._best(slot.children, node.children)[-1])
        child_weights = [
            self._weight(i, j) for i in slot.children for j in node.children
        ]
        return weight + max(child_weights, default=0)

    def _rows(self, slots: Sequence[int], nodes: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield each node's match weights against all slots."""
        slot_to_index: dict[int, int] = {}
        indices = np.array(
            [slot_to_index.setdefault(slot, len(slot_to_index)) for slot in slots]
        )
        for node, run in groupby(nodes):
            row = np.array([self._weight(slot, node) for slot in slot_to_index])[
                indices
            ]
            yield from (row for _ in run)

    def _best(self, slots: Sequence[int], nodes: Sequence[int]) -> np.ndarray:
        """Return the maximum weight of matching the nodes against each prefix of the slots."""
        best = np.zeros(len(slots) + 1, np.int64)
        for row in self._rows(slots, nodes):
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + row))
        return best

    def _pairs(
        self, slots: list[int], nodes: list[int], slot_offset: int, node_offset: int
    ) -> Pairs:
        """Find the maximum-weight matching by divide and conquer (Hirschberg, 1975)."""
        if not slots or not nodes:
            return []
        if len(nodes) == 1:
            (row,) = self._rows(slots, nodes)
            return [(slot_offset + int(row.argmax()), node_offset)] if row.any() else []
        mid = len(nodes) // 2
        forward = self._best(slots, nodes[:mid])
        total = forward + self._best(slots[::-1], nodes[mid:][::-1])[::-1]
        split = int(np.where(total == total.max(), forward, -1).argmax())
        return [
            *self._pairs(slots[:split], nodes[:mid], slot_offset, node_offset),
            *self._pairs(
                slots[split:], nodes[mid:], slot_offset + split, node_offset + mid
            ),
        ]


def _common_prefix_length(first: list[int], second: list[int]) -> int:
    return sum(takewhile(bool, map(eq, first, second)))
