"""Detection and removal of page boilerplate such as menus, adverts and comments.

Boilerplate often varies between pages just as articles do, so alignment alone would keep it.
Elements with a boilerplate tag are removed. A matching name or heading only flags an element as
*suspected*: it is aligned as usual and can still be the article if it contains the varying prose.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from slotcast.llm.dom import (
    ARTICLE_TAGS,
    SUBHEADING_TAGS,
    TITLE_TAG,
    Block,
    Node,
    get_tag,
)
from slotcast.llm.element_names import has_boilerplate_name, name_words

# Tags that identify boilerplate, and headings (matched in full) that start a boilerplate section.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*((reader )?comments?|replies|responses|leave a (comment|reply)|advertisement|sponsored"
    r"|related( (articles|links|posts|stories))?|share this|newsletter)[\d\W]*",
    re.IGNORECASE,
)
# Label suffix for suspected boilerplate. Names contain no whitespace, so it cannot collide.
_SUSPECT_MARKER = " \t"


class _SubtreeStats(NamedTuple):
    prose: int
    has_main: bool
    has_title: bool


def remove_boilerplate(page: Node) -> Node:
    """Return the tree with definite boilerplate removed and suspected boilerplate flagged.

    Applies at any depth. A header outside the article keeps only titles that contain no link text.
    """
    stats = _compute_subtree_stats(page)
    cleaned = Node(page.label, [])
    stack = [(page, cleaned.items, False)]
    while stack:
        node, output_items, in_article = stack.pop()
        in_article = in_article or get_tag(node) in ARTICLE_TAGS
        heading_match_ids = _find_boilerplate_by_heading(node)
        for item in node.items:
            tag = get_tag(item)
            is_header = (
                "header" in name_words(item.label)
                and not in_article
                and tag != TITLE_TAG
            )
            is_boilerplate = is_header or tag in BOILERPLATE_TAGS
            is_suspected = (
                has_boilerplate_name(item.label) or id(item) in heading_match_ids
            )
            if isinstance(item, Node) and _wraps_main_content(
                item, stats[id(item)], stats[id(node)]
            ):
                is_boilerplate = is_suspected = False
            if isinstance(item, Block):
                if not is_boilerplate:
                    output_items.append(
                        Node(item.label + _SUSPECT_MARKER, [item])
                        if is_suspected
                        else item
                    )
            elif not is_boilerplate:
                output_items.append(
                    Node(item.label + _SUSPECT_MARKER * is_suspected, [])
                )
                stack.append((item, output_items[-1].items, in_article))
            elif is_header:
                titles = (
                    block for block in item.blocks() if get_tag(block) == TITLE_TAG
                )
                output_items += [title for title in titles if not title.link_chars]
    return cleaned


def is_suspected_boilerplate(node: Node) -> bool:
    """Return whether ``remove_boilerplate`` flagged the node as suspected boilerplate."""
    return node.label.endswith(_SUSPECT_MARKER)


def _compute_subtree_stats(page: Node) -> dict[int, _SubtreeStats]:
    """Compute statistics for the subtree rooted at each node, keyed by ``id(node)``."""
    stats: dict[int, _SubtreeStats] = {}
    for node in reversed(page.nodes()):
        tags, prose_chars = {get_tag(node)}, 0
        has_main = has_title = False
        for item in node.items:
            if isinstance(item, Block):
                tags.add(get_tag(item))
                prose_chars += len(item.text) - item.link_chars
            else:
                child_stats = stats[id(item)]
                prose_chars += child_stats.prose
                has_main |= child_stats.has_main
                has_title |= child_stats.has_title
        has_main = has_main or "main" in tags
        has_title = has_title or TITLE_TAG in tags
        stats[id(node)] = _SubtreeStats(prose_chars, has_main, has_title)
    return stats


def _find_boilerplate_by_heading(parent: Node) -> set[int]:
    """Return the ``id`` of each child that starts with a boilerplate heading.

    A child is excluded if a sibling with the same node and heading labels has a regular heading.
    """
    sections = [child for child in parent.children() if _starts_with_heading(child)]
    matches = [
        child
        for child in sections
        if BOILERPLATE_HEADING.fullmatch(child.items[0].text)
    ]
    if not matches:
        return set()
    label_counts = Counter((child.label, child.items[0].label) for child in sections)
    label_counts.subtract((child.label, child.items[0].label) for child in matches)
    return {
        id(child)
        for child in matches
        if not label_counts[child.label, child.items[0].label]
    }


def _starts_with_heading(node: Node) -> bool:
    return (
        isinstance(node.items[0], Block) and get_tag(node.items[0]) in SUBHEADING_TAGS
    )


def _wraps_main_content(
    node: Node, node_stats: _SubtreeStats, parent_stats: _SubtreeStats
) -> bool:
    """Return whether a node contains ``main``, or the title and most of its parent's prose."""
    has_content_title = node_stats.has_title and get_tag(node) != "header"
    return (
        node_stats.has_main
        or has_content_title
        and 2 * node_stats.prose > parent_stats.prose
    )
