"""Separate a page's main content from its template, using aligned pages from the same host.

Text that appears in the same slot on most pages is treated as template, as are slots that rotate
through a few texts or contain mostly links. The slot with the most page-specific prose is the core
of the article.

Near-duplicates of an article share its title, so text frequency is measured relative to title
frequency. This keeps an article that was crawled many times from being classified as template.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from operator import itemgetter
from typing import NamedTuple

from slotcast.llm.dom import (
    ARTICLE_TAGS,
    HEADING_TAGS,
    TITLE_TAG,
    Block,
    Node,
    count_non_link_chars,
    get_tag,
)
from slotcast.llm.furniture import is_suspected_boilerplate
from slotcast.llm.tree_matching import Slot, Wrapper

# Elements that occur within prose, so their text counts toward the parent element.
INSET_TAGS = frozenset("blockquote dd dl figure li ol ul".split())
ROW_TAGS = ("tr", "tbody", "thead")
BOX_TAGS = ("div", "section")

# A text is constant if it appears on at least this many, and this fraction, of its slot's pages.
CONSTANT_PAGES = 3
CONSTANT_SHARE = 0.8
# Mean repetition at which text counts as rotating. For named containers, the threshold is a
# multiple of the core's repetition.
REPETITION_THRESHOLD = 4
BOX_REPETITION_THRESHOLD = 1.3
MAX_LINK_DENSITY = 0.7
# If no heading varies and less than this fraction of the core does, all pages are the same article.
MIN_VARYING_SHARE = 0.1
# Score multipliers for prose near the title or inside an article element, and for template text.
HINT_WEIGHT = 4
TEMPLATE_WEIGHT = 1e-6
# Score multiplier applied once per enclosing element that is suspected boilerplate.
SUSPECT_WEIGHT = 1 / 32


class SlotWeight(NamedTuple):
    """A slot's prose weight and character count, and its largest label's size and repetition."""

    prose: float
    chars: int
    main_chars: int
    main_repetition: float


class ContentFinder:
    """Extracts the main text from each page of a wrapper.

    Attributes:
        weights: Per-slot weights from these pages. May be replaced with totals over more pages.
    """

    def __init__(self, wrapper: Wrapper) -> None:
        self._pages = [_Page(page, wrapper) for page in wrapper.pages]
        prose_by_slot: Counter[Slot] = Counter()
        for page in self._pages:
            for ctx, weight in page.prose:
                prose_by_slot[ctx.slot] += weight
        self.weights = {
            slot: _compute_slot_weight(slot, prose_by_slot[slot])
            for slot in wrapper.slots
        }

    def main_blocks(self) -> list[list[Block]]:
        """Return each page's content blocks in document order."""
        return [page.content(self.weights) for page in self._pages]

    def main_texts(self) -> list[str]:
        """Return the text of each page's content blocks in document order, joined by spaces."""
        return [
            " ".join(block.text for block in blocks) for blocks in self.main_blocks()
        ]


def _compute_slot_weight(slot: Slot, prose_weight: float) -> SlotWeight:
    stats = ((totals.chars, totals.repetition()) for totals in slot.totals.values())
    return SlotWeight(
        prose_weight, slot.chars.total(), *max(stats, default=(0, REPETITION_THRESHOLD))
    )


class _NodeContext(NamedTuple):
    """A node, with the article tags and suspected boilerplate count on its path from the root."""

    node: Node
    slot: Slot
    parent: _NodeContext | None
    tags: frozenset[str]
    suspects: int


class _Page:
    """One aligned page.

    Attributes:
        prose: (context, weight) pairs for the nodes that contain prose, in document order. A text's
            weight is divided evenly among the pages that contain it.
    """

    def __init__(self, root: Node, wrapper: Wrapper) -> None:
        self._root, self._slot_of = root, wrapper.slot_of
        contexts = []
        stack = [_NodeContext(root, self._slot_of(root), None, frozenset(), 0)]
        while stack:
            contexts.append(ctx := stack.pop())
            for child in reversed(ctx.node.children()):
                tags = ctx.tags | {get_tag(child)}.intersection(ARTICLE_TAGS)
                boilerplate_depth = ctx.suspects + is_suspected_boilerplate(child)
                stack.append(
                    _NodeContext(
                        child, self._slot_of(child), ctx, tags, boilerplate_depth
                    )
                )
        title = min(_varying_headings(contexts), default=None)
        self._is_titled = title is not None
        _, self._copies, self._usual_copies = title or ("", 1, 1.0)

        weights: dict[int, float] = {}
        for node, slot, *_ in reversed(contexts):
            weights[id(node)] = sum(
                (
                    self._share(slot, item)
                    if isinstance(item, Block)
                    else weights[id(item)]
                    * (
                        get_tag(item) in INSET_TAGS
                        and not is_suspected_boilerplate(item)
                    )
                )
                for item in node.items
            )
        self.prose = [
            (ctx, weight) for ctx in contexts if (weight := weights[id(ctx.node)])
        ]

    def content(self, weights: dict[Slot, SlotWeight]) -> list[Block]:
        """Return the article's blocks, given slot weights aggregated over all pages."""
        candidates = (
            (self._claim(ctx, weights[ctx.slot]), ctx) for ctx, _ in self.prose
        )
        score, ctx = max(candidates, key=itemgetter(0), default=(0, None))
        if not score:
            return []
        core = weights[ctx.slot]
        path_ids = {id(ancestor.node) for ancestor in _walk_to_root(ctx)}
        node_blocks = list(self._blocks_in(*self._region(ctx), path_ids))
        if not self._is_titled and core.prose < MIN_VARYING_SHARE * core.chars:
            blocks = [block for _, block in node_blocks]
        else:
            threshold = BOX_REPETITION_THRESHOLD * core.main_repetition
            blocks = [
                block
                for node, block in node_blocks
                if self._varies(node, block, threshold)
            ]
        if any(get_tag(block) == TITLE_TAG for _, block in node_blocks):
            return blocks
        return [*self._title_before(node_blocks[0][1], path_ids), *blocks]

    def _share(self, slot: Slot, block: Block) -> float:
        chars_per_page = (len(block.text) - block.link_chars) / slot.pages_with[
            block.text
        ]
        return chars_per_page * (
            TEMPLATE_WEIGHT if self._is_template(slot, block) else 1
        )

    def _is_template(self, slot: Slot, block: Block) -> bool:
        min_constant_pages = max(
            CONSTANT_PAGES, CONSTANT_SHARE * slot.pages, self._copies + 1
        )
        if slot.pages_with[block.text] >= min_constant_pages:
            return True
        totals = slot.totals[block.label]
        is_link_heavy = totals.link_chars > MAX_LINK_DENSITY * totals.chars
        is_repetitive = totals.repetition() >= REPETITION_THRESHOLD * self._usual_copies
        if (
            is_repetitive
            and block.label == "p"
            and slot.pages_with[block.text] <= self._copies
        ):
            is_repetitive = False
        return (is_link_heavy or is_repetitive) and get_tag(block) not in HEADING_TAGS

    def _claim(self, ctx: _NodeContext, weight: SlotWeight) -> float:
        """Score a node as a core candidate: its slot's prose weight, scaled by the page's hints.

        Inside an ``article`` even constant text counts once, since the pages may be duplicates.
        Suspected boilerplate only scores through prose that varies across pages.
        """
        own_chars = (
            count_non_link_chars(ctx.node.own_blocks()) if "article" in ctx.tags else 0
        )
        if (
            ctx.suspects
            and not own_chars
            and weight.prose < MIN_VARYING_SHARE * weight.chars
        ):
            return 0
        self_and_parent = (c for c in (ctx, ctx.parent) if c and c.parent)
        num_hints = bool(ctx.tags) + any(map(self._own_title, self_and_parent))
        return (
            max(weight.prose, own_chars)
            * HINT_WEIGHT**num_hints
            * SUSPECT_WEIGHT**ctx.suspects
        )

    def _own_title(self, ctx: _NodeContext) -> Block | None:
        titles = (
            block for block in ctx.node.own_blocks() if get_tag(block) == TITLE_TAG
        )
        return next(
            (title for title in titles if not self._is_template(ctx.slot, title)), None
        )

    def _region(self, ctx: _NodeContext) -> tuple[Node, list[Node | Block]]:
        """Return the article's container node for a core, and its items that belong to the article.

        The container is the nearest ``article``, or else the element enclosing all of the core's
        fragments. Below a title or inside ``main``, the items also include any lead text before the
        core and later paragraph containers with a unique label.
        """
        for ancestor in _walk_to_root(ctx):
            if get_tag(ancestor.node) == "article":
                return ancestor.node, ancestor.node.items
        while (parent := ctx.parent) and not self._own_title(ctx):
            if _is_content_fragment(ctx.node, parent.node):
                ctx = parent
                continue
            title = parent.parent and self._own_title(parent)
            if title or get_tag(parent.node) == "main":
                return parent.node, _collect_surrounding_content(
                    ctx.node, parent.node.items, title
                )
            break
        return ctx.node, ctx.node.items

    def _blocks_in(
        self, node: Node, items: list[Node | Block], allowed_ids: set[int]
    ) -> Iterator[tuple[Node, Block]]:
        """Yield (node, block) pairs under ``items``, skipping suspected boilerplate unless allowed."""
        stack = [(node, item) for item in reversed(items)]
        while stack:
            node, item = stack.pop()
            if isinstance(item, Block):
                yield node, item
            elif not is_suspected_boilerplate(item) or id(item) in allowed_ids:
                stack += [(item, child) for child in reversed(item.items)]

    def _varies(self, node: Node, block: Block, repetition_threshold: float) -> bool:
        slot = self._slot_of(node)
        if self._is_template(slot, block):
            return False
        if (
            slot.totals[block.label].repetition() < repetition_threshold
            or get_tag(block) in HEADING_TAGS
        ):
            return True
        return not _is_box(node) and not _is_box(block)

    def _title_before(self, first_block: Block, allowed_ids: set[int]) -> list[Block]:
        """Return a list holding the last non-template title before ``first_block``, if any."""
        node_blocks = self._blocks_in(self._root, self._root.items, allowed_ids)
        preceding = takewhile(lambda pair: pair[1] is not first_block, node_blocks)
        titles = (
            (node, block) for node, block in preceding if get_tag(block) == TITLE_TAG
        )
        return [
            title
            for node, title in titles
            if self._varies(node, title, REPETITION_THRESHOLD)
        ][-1:]


def _walk_to_root(ctx: _NodeContext | None) -> Iterator[_NodeContext]:
    while ctx:
        yield ctx
        ctx = ctx.parent


def _varying_headings(contexts: list[_NodeContext]) -> Iterator[tuple[str, int, float]]:
    """Yield (tag, page count, label's mean repetition) for each heading that varies across pages."""
    for node, slot, _, _, boilerplate_depth in contexts:
        for block in () if boilerplate_depth else node.own_blocks():
            if (
                get_tag(block) in HEADING_TAGS
                and slot.pages_with[block.text] < slot.pages
            ):
                mean_repetition = slot.totals[block.label].repetition()
                yield get_tag(block), slot.pages_with[block.text], mean_repetition


def _collect_surrounding_content(
    core: Node, items: list[Node | Block], title: Block | None
) -> list[Node | Block]:
    """Return the items from title to core, plus later paragraph containers with a unique label."""
    index_by_id = {id(item): index for index, item in enumerate(items)}
    end = index_by_id[id(core)]
    label_counts = Counter(item.label for item in items)
    trailing = (
        item
        for item in items[end + 1 :]
        if isinstance(item, Node) and label_counts[item.label] == 1
    )
    return [
        *items[min(index_by_id.get(id(title), 0), end) : end + 1],
        *filter(_has_paragraphs, trailing),
    ]


def _has_paragraphs(node: Node) -> bool:
    return any(get_tag(block) == "p" for block in node.own_blocks())


def _is_box(item: Node | Block) -> bool:
    return get_tag(item) in BOX_TAGS and item.label not in BOX_TAGS


def _is_content_fragment(node: Node, parent: Node) -> bool:
    """Return whether a node is a list or table row, or has paragraphs or similar nodes as siblings."""
    if get_tag(node) in INSET_TAGS or get_tag(node) in ROW_TAGS:
        return True
    same_label = [child for child in parent.children() if child.label == node.label]
    if _is_box(node) or node.label == "section":
        is_repeated = len(same_label) > 1
    else:
        is_repeated = len(same_label) > 1 and all(
            len(child.items) == 1 for child in same_label
        )
    return is_repeated or (_has_paragraphs(parent) and parent.label != "body")
