"""Extract the main text of web pages using wrapper induction.

Pages are parsed map-side and aligned as trees of digests. Each host's pages are split into groups
for alignment, but template and article content are classified using counts over the whole host.
Pages are then parsed again to extract the selected blocks, which avoids storing intermediate text.

A null or empty page yields empty text, and pages whose URL has no host are grouped as one host.
Pages with identical trees are deduplicated so that copies do not make an article look like
boilerplate. If a host has only one page, extraction relies on that page's own structure. Text is
never truncated, regardless of length or depth. Ties between article candidates go to the earlier
one in the page. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.dom import Node, parse_page
from slotcast.llm.furniture import remove_boilerplate
from slotcast.llm.host_wrappers import select_content_blocks
from slotcast.llm.tree_digests import serialize_tree, page_key
from slotcast.operators.joins import join_lookup_table

PAGES_PER_WRAPPER = 64
HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, pages_per_wrapper: int = PAGES_PER_WRAPPER
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. ``pages`` is scanned twice and must return the same rows both times.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit(""))
    html = F.coalesce("html", F.lit("")).cast("binary")
    trees = pages.select(
        host.alias("host"), F.arrow_udf(_serialize_trees, "binary")(html).alias("tree")
    )
    parsed = F.arrow_udf(_extract_keyed_texts, "struct<page: binary, texts: binary>")(
        host, html
    )
    page_texts = pages.select(
        F.col("page_id").cast("bigint"), "url", F.inline(F.array(parsed))
    )
    main_text = F.arrow_udf(_join_block_texts, "string")("texts", "blocks")
    joined = join_lookup_table(
        page_texts, select_content_blocks(trees, pages_per_wrapper), ["page"], "left"
    )
    return joined.select("page_id", "url", main_text.alias("text"))


def _parse(html: pa.Scalar) -> Node:
    return remove_boilerplate(parse_page(html.as_py().decode(errors="replace")))


def _serialize_trees(pages: pa.Array) -> pa.Array:
    return pa.array([serialize_tree(_parse(html)) for html in pages], pa.binary())


def _extract_keyed_texts(hosts: pa.Array, pages: pa.Array) -> pa.Array:
    """Return each page's key and its compressed, newline-delimited block texts.

    The delimiter is safe because block texts never contain a newline.
    """
    rows = []
    for host, tree in zip(hosts.to_pylist(), map(_parse, pages)):
        lines = "\n".join(block.text for block in tree.blocks())
        rows.append(
            (page_key(host, serialize_tree(tree)), zlib.compress(lines.encode(), 1))
        )
    return pa.array(rows, pa.struct({"page": pa.binary(), "texts": pa.binary()}))


def _join_block_texts(texts: pa.Array, blocks: pa.Array) -> pa.Array:
    def join_blocks(compressed: pa.Scalar, block_indices: list[int]) -> str:
        lines = zlib.decompress(compressed.as_py()).decode().split("\n")
        return " ".join(lines[index] for index in block_indices)

    return pa.array(
        map(join_blocks, texts, blocks.to_pylist()), pa.string(), size=len(texts)
    )
