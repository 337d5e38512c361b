"""Parse a web page into a tree of text blocks.

Inline markup is flattened, and a text-only element becomes a ``Block`` in its parent, so the number
of nodes stays small regardless of article length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

from slotcast.llm.element_names import has_boilerplate_name

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
ARTICLE_TAGS = ("article", "main")
HEADING_TAGS = TITLE_TAG, *SUBHEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Elements with non-prose content, and void elements, which have no end tag.
NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# An inline element directly inside one of these may be treated as a standalone block.
CONTAINER_TAGS = frozenset("article body div main section".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PLAIN_TAGS = BLOCK_TAGS | {"a", "b", "br", "em", "i", "span", "strong"}
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"&]*)"')
_PLAIN_START = re.compile(rf"<([a-z][a-z0-9]*)((?:{_PLAIN_ATTRIBUTE.pattern})*)>")
_PLAIN_PARAGRAPH = re.compile(r"<(p|h[1-6])>([^<]*)</\1>")
_PLAIN_END = re.compile(r"</([a-z][a-z0-9]*)>")
_SERIAL_NUMBER = re.compile(r"\b[0-9]{3,}\b")


class Block(NamedTuple):
    """A text block and its element's label, which is empty if it has no element of its own."""

    label: str
    text: str
    link_chars: int


class Node(NamedTuple):
    """An element containing blocks. Its label is the tag followed by its id, classes and role."""

    label: str
    items: list[Node | Block]

    def children(self) -> list[Node]:
        """Return the direct child nodes."""
        return [item for item in self.items if isinstance(item, Node)]

    def own_blocks(self) -> list[Block]:
        """Return the direct child blocks."""
        return [item for item in self.items if isinstance(item, Block)]

    def descendants(self) -> Iterator[Node | Block]:
        """Yield all descendant nodes and blocks in document order."""
        stack = self.items[::-1]
        while stack:
            item = stack.pop()
            yield item
            if isinstance(item, Node):
                stack += reversed(item.items)

    def nodes(self) -> list[Node]:
        """Return this node and all descendant nodes in document order."""
        return [self, *(item for item in self.descendants() if isinstance(item, Node))]

    def blocks(self) -> list[Block]:
        """Return all descendant blocks in document order."""
        return [item for item in self.descendants() if isinstance(item, Block)]


def get_tag(item: Node | Block) -> str:
    """Return the HTML tag name of a node or block."""
    return item.label.partition(" ")[0]


def count_non_link_chars(blocks: Iterable[Block]) -> int:
    """Count the characters outside links."""
    return sum(len(block.text) - block.link_chars for block in blocks)


def parse_page(html: str) -> Node:
    """Parse a page's visible text into a tree, tolerating missing and unmatched end tags."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    node: Node | None
    silent: bool


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._nodes = [Node("body", [])]
        self._open: list[_OpenElement] = []
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        self._silenced = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def finish(self) -> Node:
        self.close()
        while self._open:
            self._end_element()
        self._end_block()
        return self._nodes[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        node = None
        if tag in BLOCK_TAGS or (attributes and self._is_inline_box(tag, attributes)):
            self._end_implied(tag)
            self._end_block()
            node = Node(_build_label(tag, attributes), [])
            self._nodes.append(node)
        is_hidden = "hidden" in attributes
        if "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]):
            is_hidden = True
        self._open.append(_OpenElement(tag, node, is_hidden or tag in NON_CONTENT_TAGS))
        self._open_tags[tag] += 1
        self._silenced += self._open[-1].silent

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
        elif self._open[-1].tag == tag:
            self._end_element()
        elif (
            tag in BLOCK_TAGS
            or tag in NON_CONTENT_TAGS
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_starttag(self, i: int) -> int:
        """Parse simple markup with a regex fast path, falling back to the base class."""
        paragraph_match = _PLAIN_PARAGRAPH.match(self.rawdata, i)
        if paragraph_match and self._is_between_blocks():
            if text := " ".join(unescape(paragraph_match[2]).split()):
                self._nodes[-1].items.append(Block(paragraph_match[1], text, 0))
            return paragraph_match.end()
        tag_match = _PLAIN_START.match(self.rawdata, i)
        if not tag_match or tag_match[1] not in _PLAIN_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(tag_match[1], _PLAIN_ATTRIBUTE.findall(tag_match[2]))
        return tag_match.end()

    def parse_endtag(self, i: int) -> int:
        """Parse simple end tags with a regex fast path, falling back to the base class."""
        tag_match = _PLAIN_END.match(self.rawdata, i)
        if not tag_match or self.cdata_elem:
            return super().parse_endtag(i)
        self.handle_endtag(tag_match[1])
        return tag_match.end()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class rejects most of them."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip the base class's line and column tracking, which is unused here."""
        return j

    def _is_between_blocks(self) -> bool:
        return not (
            self._parts
            or self._silenced
            or self._open_tags["a"]
            or self._open_tags["p"]
        )

    def _is_inline_box(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether an inline element starts a block and is named as boilerplate (e.g. ad)."""
        if get_tag(self._nodes[-1]) not in CONTAINER_TAGS or any(
            map(str.strip, self._parts)
        ):
            return False
        return has_boilerplate_name(_build_label(tag, attributes))

    def _end_implied(self, tag: str) -> None:
        while (current_tag := get_tag(self._nodes[-1])) in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(current_tag)

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._nodes[-1].items.append(
                Block("", text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _end_element(self) -> str:
        tag, node, suppresses_text = self._open.pop()
        self._open_tags[tag] -= 1
        self._silenced -= suppresses_text
        if node is not None:
            self._end_block()
            self._nodes.pop()
            match node.items:
                case [Block(label="") as block] if tag not in ("article", "main"):
                    self._nodes[-1].items.append(
                        Block(node.label, block.text, block.link_chars)
                    )
                case [_, *_]:
                    self._nodes[-1].items.append(node)
        return tag


def _build_label(tag: str, attributes: dict[str, str]) -> str:
    """Build an element's label, dropping serial numbers because they vary between pages."""
    if not attributes:
        return tag
    names = " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
    return " ".join([tag, *sorted(set(_SERIAL_NUMBER.sub("", names).split()))])
