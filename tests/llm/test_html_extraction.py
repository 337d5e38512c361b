"""Test wrapper induction on synthetic sites with known article text."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import tree_matching
from slotcast.llm.dom import Node, parse_page, get_tag
from slotcast.llm.furniture import remove_boilerplate
from slotcast.llm.html_extraction import extract_main_text
from slotcast.llm.page_content import ContentFinder
from slotcast.llm.queries import page_texts
from slotcast.llm.tree_matching import Wrapper
from tests.llm.support import make_df, prose, write_corpus
from tests.support import to_multiset


def make_paragraphs(page):
    return [prose(1000 * page + n, 30) for n in range(1 + page % 4)]


def article(page):
    return " ".join([f"Title {page}", *make_paragraphs(page)])


def body(page):
    return "".join(f"<p>{text}</p>" for text in make_paragraphs(page))


def links(page):
    return "".join(f'<li><a href="/">{prose(7 * page + n, 3)}</a>' for n in range(5))


def make_comments_html(page, attribute=""):
    texts = (prose(-100 * page - n, 12) for n in range(page % 5))
    return "".join(
        f"<div {attribute}><b>reader</b><p>{text}</p></div>" for text in texts
    )


def semantic(page):
    return f"""<title>Site</title><script>a = "</p>"</script><header><h1><a>Site</a></h1></header>
        <nav><ul>{links(page)}</ul></nav><div class="ad">{prose(-page, 60)}</div>
        <article><header><h1>Title {page}</h1></header>{body(page)}
        <aside>{prose(page + 5, 9)}</aside><form><label>Mail</label></form></article>
        <section id="comments">{make_comments_html(page)}</section><footer>{prose(page + 9, 50)}</footer>"""


def named(page):
    return f"""<form><div class="page has-sidebar"><div id="mainMenu"><ul>{links(page)}</ul></div>
        <div class="post post-{page}"><h1>Title {page}</h1>
        <div class="body">{body(page)}</div></div>
        <div class="side">Editors love this site</div>{make_comments_html(page, 'class="comment"')}</div>"""


def anonymous(page):
    """Build a page with no semantic markup, so extraction must rely on comparing pages."""
    optional_banner = f"<div><div>Breaking</div><ul>{links(page)}</ul></div>" * (
        page % 3 == 0
    )
    return f"""<div><h1>Site</h1><ul>{links(0)}</ul></div>{optional_banner}
        <div><div><h1>Title {page}</h1><div>{prose(page % 2, 15)}</div>{body(page)}
        <p>Like us? Tell a friend.</p><ul>{links(page)}</ul></div>
        <div><h3>About</h3><p>{prose(-1, 400)}</p></div></div>
        <div>{make_comments_html(page)}</div><div><p>{prose(-2, 90)}</p></div>"""


def scrambled(page):
    """Build a page with obfuscated classes, an inline ad and comments longer than the article."""
    comments = "".join(
        f'<div class="x7">{prose(-50 * page - n, 40)}</div>' for n in range(4)
    )
    return f"""<div class="x1"><ul>{links(0)}</ul></div><div class="row">
        <div class="col-8 c3ad9"><h1>Title {page}</h1><div class="x2">{body(page)}
        <div class="x3"><p>{prose(page % 9, 10)}</p></div></div></div>
        <div class="col-4"><p>{prose(page + 77, 25)}</p></div></div><div class="x6">{comments}</div>"""


def boxed(page):
    """Build a page with per-page classes and in-article boilerplate marked only by a heading."""
    return f"""<div class="n{page}">We use cookies</div><main><article><h1>Title {page}</h1>
        {body(page)}<p class="m{page}">Thanks for reading</p>
        <div><h3>{page} Comments</h3>{make_comments_html(page)}</div></article>
        <article><h2><a>{prose(page, 4)}</a></h2><p>{prose(page + 3, 20)}</p></article></main>"""


def teased(page):
    """Build a page where only the teaser uses an ``<article>`` tag."""
    return f"""<div><h1>Title {page}</h1>{body(page)}</div>
        <div><article><p>{prose(page + 3, 8)}</p></article></div>"""


def wrapped(page):
    paragraphs_html = "".join(
        f"<div><p>{text}</p></div>" for text in make_paragraphs(page)
    )
    return f"<div><ul>{links(0)}</ul></div><div><h1>Title {page}</h1>{paragraphs_html}</div><div>Bye</div>"


def sectioned(page):
    sections = "".join(
        f"<section><p>{text}</p></section>" for text in make_paragraphs(page)
    )
    return f"<div>Welcome</div><div class=story><h1>Title {page}</h1>{sections}</div>"


def tabled(page):
    return f"""<table><tr><td>Welcome<tr><td><ul>{links(page)}</ul>
        <td><h1>Title {page}</h1>{"<br><br>".join(make_paragraphs(page))}<td>{prose(3, 99)}</table>"""


def main_texts(pages):
    trees = [remove_boilerplate(parse_page(page)) for page in pages]
    return ContentFinder(Wrapper(trees)).main_texts()


@pytest.mark.parametrize(
    "layout",
    [semantic, named, anonymous, scrambled, boxed, teased, wrapped, sectioned, tabled],
)
def test_extracts_article_from_varying_slots(layout):
    assert main_texts(map(layout, range(1, 17))) == list(map(article, range(1, 17)))


@pytest.mark.parametrize("layout", [semantic, named, teased, wrapped, sectioned])
def test_single_page_extraction_uses_dom_structure(layout):
    assert main_texts([layout(7)]) == [article(7)]


def test_extracts_article_from_near_duplicate_pages():
    pages = [f"{semantic(3)}<div>Served by node {node}</div>" for node in range(9)]
    assert main_texts(pages) == [article(3)] * 9


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post tag-social"><h2>{title}</h2><p>{lead}</p><p>{text}</p></article>',
        '<h1>{title}</h1><div class="content has-sidebar"><article><p>{lead}<p>{text}</article>',
        '<p>Welcome</p><div class="story share"><h2>{title}</h2><p>{lead}</p><p>{text}</p></div>'
        "<div class=comments><div class=comment><p>{other}</p></div></div>",
        "<main><h1>{title}</h1><div class=lead><p>{lead}</div>"
        "<div class=text><p>{text}</div></main>",
        "<main><h1>{title}</h1><div class=lead>{lead}</div><div class=text><p>{text}</div>"
        "<div class=x6><div><b>reader</b><p>Well said, {title}</p></div></div></main>",
        "<article><h1>{title}</h1><p>{lead}</p> <ins class=advert>{other}</ins><p>{text}</article>",
        '<article><h1>{title}</h1><p><span class="comment">{lead}</span><p>{text}</article>',
    ],
)
def test_treats_class_names_as_hints_and_keeps_lead_paragraph(layout):
    page_fields = [
        {
            "title": f"T{n}",
            "lead": prose(n, 30),
            "text": prose(n + 50, 60),
            "other": prose(n + 99),
        }
        for n in range(16)
    ]
    expected = ["{title} {lead} {text}".format(**fields) for fields in page_fields]
    assert main_texts(layout.format(**fields) for fields in page_fields) == expected


@pytest.mark.parametrize("heading", ["Related work", "Comments"])
def test_section_is_not_removed_based_on_heading_alone(heading):
    template = (
        "<section><h2>Method</h2><p>{}</section><section><h2>{}</h2><p>{}</section>"
    )
    page_fields = [(prose(n), heading, prose(n + 50)) for n in range(16)]
    actual = main_texts(
        f"<article>{template.format(*fields)}</article>" for fields in page_fields
    )
    assert all(
        first in text and last in text
        for text, (first, _, last) in zip(actual, page_fields)
    )


@pytest.mark.parametrize("crawls", [[4] * 16, [60] + [1] * 16, [400] + [1] * 16])
def test_removes_only_template_text_from_near_duplicates(crawls):
    pages, expected = [], []
    for page, count in enumerate(crawls, 3):
        for update_text in (prose(-500 * page - crawl, 10) for crawl in range(count)):
            notice = "<p>Like us? Tell a friend.</p>"
            pages.append(
                f"<div><h1>Title {page}</h1>{body(page)}<p class=u>{update_text}</p>{notice}"
            )
            expected.append(f"{article(page)} {update_text}")
    assert main_texts(pages) == expected


@pytest.mark.parametrize("layout", [anonymous, scrambled, teased, wrapped])
@pytest.mark.parametrize("depth", [125, 140, 1500])
def test_nesting_depth_does_not_affect_extracted_text(layout, depth):
    pages = ("<div>" * depth + layout(page) for page in range(1, 17))
    assert main_texts(pages) == list(map(article, range(1, 17)))


def test_selects_first_article_candidate_on_tie():
    assert main_texts(
        ["<article><p>one</p></article><article><p>two</p></article>"]
    ) == ["one"]


LABELS = st.sampled_from(["div", "div a", "ul"])
TREES = st.recursive(
    LABELS.map(lambda label: (label, ())),
    lambda trees: st.tuples(LABELS, st.lists(trees, max_size=4).map(tuple)),
    max_leaves=12,
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(TREES, max_size=4),
    st.lists(TREES, max_size=4),
    st.sampled_from([0, 1, 32]),
)
def test_alignment_weight_matches_recursive_reference(first, second, recursive_levels):
    def match_weight(a, b):
        return 1 + 4 * (a == b)

    @cache
    def max_alignment_weight(left, right):
        if not left or not right:
            return 0
        (a, a_children), (b, b_children) = left[0], right[0]
        pair_weight = (
            match_weight(a, b) + max_alignment_weight(a_children, b_children)
        ) * (a[:2] == b[:2])
        skip_weights = max_alignment_weight(left[1:], right), max_alignment_weight(
            left, right[1:]
        )
        return max(
            pair_weight + max_alignment_weight(left[1:], right[1:]), *skip_weights
        )

    def build_node(label, children):
        return Node(label, [build_node(*child) for child in children])

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tree_matching, "RECURSIVE_LEVELS", recursive_levels)
        wrapper = Wrapper([build_node("body", first), build_node("body", second)])
    pairs = [(wrapper.slot_of(node), node) for node in wrapper.pages[1].nodes()[1:]]
    assert all(slot.tag == get_tag(node) for slot, node in pairs)
    weight = sum(
        match_weight(slot.label, node.label) for slot, node in pairs if slot.pages == 2
    )
    assert weight == max_alignment_weight(tuple(first), tuple(second))


def test_optional_node_does_not_shift_alignment():
    optional_box = "<div><h3>Box</h3></div>"
    template = "<div><h1>{}</h1><p>{}</p></div>"
    first = parse_page(template.format("a", "b"))
    second = parse_page(optional_box + template.format("c", "d"))
    wrapper = Wrapper([first, second])
    assert wrapper.slot_of(first.items[0]) is wrapper.slot_of(second.items[1])
    assert wrapper.slot_of(second.items[0]).pages == 1


@pytest.mark.parametrize("long_page", [0, 8, 15])
def test_removes_footer_shared_by_long_and_short_pages(long_page):
    pages, expected = [], []
    for page in range(16):
        texts = [
            prose(1000 * page + n, 30) for n in range(100 if page == long_page else 5)
        ]
        paragraphs_html = "".join(f"<div><p>{text}</p></div>" for text in texts)
        footer = "<div class=x9><p>Thanks for reading</p></div>"
        pages.append(f"<div><h1>Title {page}</h1>{paragraphs_html}{footer}</div>")
        expected.append(" ".join([f"Title {page}", *texts]))
    assert main_texts(pages) == expected


def test_aligns_distant_children_without_common_prefix_or_suffix():
    def build_page(row_numbers):
        return parse_page("".join(f"<div><p>row {n}</p></div>" for n in row_numbers))

    first = build_page(range(200))
    second = build_page([*range(120, 190), *range(300, 305)])
    wrapper = Wrapper([first, second])
    slots = [wrapper.slot_of(node) for node in first.items[120:190]]
    assert [wrapper.slot_of(node) for node in second.items[:70]] == slots


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;amp; &#x1F600;&eacute;\n\t b<!-- c --></p>", "a &amp; 😀é b"),
        ("<p><b>un<i>bro</i>ken<br>line<p>next</b> one", "unbroken line next one"),
        ("plain < text", "plain < text"),
        ("<p>a<span hidden>b</span><style>p {}</style><![if x]>c</p></div>", "ac"),
        (
            "<article><p>a</p><ul><li>b<li>c</ul><table><tr><td>d<td>e</table>",
            "a b c d e",
        ),
        ("<nav><a>only a menu</a></nav>", ""),
    ],
)
def test_converts_markup_to_plain_text(html, text):
    assert main_texts([html]) == [text]


def test_preserves_all_text_in_very_deep_and_wide_pages():
    rows = "".join(f"<tr><td>{n}<td>x" for n in range(1500))
    pages = [
        "<article>" + "<div>a" * 3000,
        f"<article><table>{rows}",
        f"<article>b<table>{rows}",
    ]
    assert [len(text.split()) for text in main_texts(pages)] == [3000, 3000, 3001]


@pytest.mark.parametrize("depth", [99, 150, 3000])
def test_separates_article_from_boilerplate_at_any_depth(depth):
    pages = ["<div>" * depth + semantic(page) for page in range(1, 5)]
    assert main_texts(pages) == list(map(article, range(1, 5)))


@pytest.mark.parametrize("opening", ["<div>", "<article>", "<main class=ad>"])
def test_handles_deep_nesting_around_and_inside_article(opening):
    inner_html = f"{opening * 2000}<h1>Title 7</h1>{body(7)}{'<nav>Home' * 2000}"
    assert (
        main_texts([f"{'<div>' * 150}Welcome<article>{inner_html}"] * 2)
        == [article(7)] * 2
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <h1> <header> <article> <svg/> <![ <!-- "
            "<script> </script> <main> < & &#0; x".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    for text in main_texts(
        ["".join(fragments), "".join(fragments[::2]), "".join(fragments[1:])]
    ):
        assert text == " ".join(text.split())


def test_hot_host_is_split_across_wrappers(spark):
    pages = [(n, f"https://hot.example/{n}", anonymous(n)) for n in range(1, 150)]
    result_df = extract_main_text(make_df(spark, pages, "pages"), pages_per_wrapper=40)
    assert to_multiset(result_df) == to_multiset(
        (n, url, article(n)) for n, url, _ in pages
    )


def test_rare_layout_is_inferred_from_all_its_pages(spark):
    def make_rare_page(page):
        return f"<section><h1>Title {page}</h1>{body(page)}<p>Prices may change</p></section>"

    pages = [
        (n, "//hot.example", (semantic if n % 50 else make_rare_page)(n))
        for n in range(1, 601)
    ]
    result_df = extract_main_text(make_df(spark, pages, "pages"), pages_per_wrapper=8)
    assert to_multiset(result_df) == to_multiset(
        (n, url, article(n)) for n, url, _ in pages
    )


def test_text_frequency_counts_distinct_pages_per_host(spark):
    def make_ad_text(page):
        return prose(-1 - page % 40, 12)

    def make_page(n):
        return f"<article><h1>Title {n}</h1>{body(n)}<p class=x3>{make_ad_text(n)}</p></article>"

    rotating_ad_pages = [(n, "//hot.example", make_page(n)) for n in range(320)]
    duplicate_pages = [(n, "//copies.example", make_page(n % 5)) for n in range(320)]
    expected = [(n, url, article(n)) for n, url, _ in rotating_ad_pages]
    expected += [
        (n, url, f"{article(n % 5)} {make_ad_text(n % 5)}")
        for n, url, _ in duplicate_pages
    ]
    assert to_multiset(
        extract_main_text(make_df(spark, rotating_ad_pages + duplicate_pages, "pages"))
    ) == to_multiset(expected)


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    assert page_texts(spark, write_corpus(tmp_path)).collect() == []


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = prose(0, 200_000)
    cases = [
        (1, "https://a.example/", None, ""),
        (2, None, "", ""),
        (None, "no url", "<p>😀 é</p>", "😀 é"),
        (4, "https://b.example/", f"<p>{long_text}", long_text),
        *[(5, "https://c.example/", semantic(5), article(5))] * 200,
    ]
    result_df = page_texts(
        spark, write_corpus(tmp_path, pages=[case[:3] for case in cases])
    )
    assert to_multiset(result_df) == to_multiset(
        (id_, url, text, len(text)) for id_, url, _, text in cases
    )
