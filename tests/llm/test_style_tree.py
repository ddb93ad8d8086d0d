"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import row_multiset, generate_text, sample, table
from tripmart.llm import queries
from tripmart.llm.markup import parse_outline
from tripmart.llm.style_tree import extract_main_text

ARTICLE_HTML = "<h1>Title</h1><p>The first part.<p>The second part."
ARTICLE_TEXT = "Title\n\nThe first part.\n\nThe second part."
OTHER_TEXT = generate_text("other", 40)

SINGLE_PAGES = {
    "<p>a &amp;amp;\n b&nbsp;&#x1F600; <i>c</i>d 1 < 2": "a &amp; b 😀 cd 1 < 2",
    "d<br>e<br> <br>f": "d e\n\nf",
    "<P TITLE='a>b'>one<!-- <p>no --><SCRIPT>'</p>'</SCRIPT> two<style>p{}": "one two",
    "<title>no</title>plain<span hidden>no<span>no</span>no</span> text<a href='cut": "plain text",
    "<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>d<td>e<tr><td>f": "\n\n".join(
        "abcdef"
    ),
    f"<header><h1>Site</h1></header><div>{ARTICLE_HTML}</div><aside>{OTHER_TEXT}</aside><footer>x": ARTICLE_TEXT,
    f"<div id=cookieBar>x</div><div class='post has-sidebar'>{ARTICLE_HTML}<div class=ad-slot>x": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<form><p>x</form><section class=comments><article><p>{OTHER_TEXT}": ARTICLE_TEXT,
    f"<div>{OTHER_TEXT}</div><article><header>{ARTICLE_HTML}</header></article><div>{OTHER_TEXT}</div>": ARTICLE_TEXT,
    f"<div><a href=/>Home</a> | <a href=/a>About us</a></div><div>{ARTICLE_HTML}<button>x</button>": ARTICLE_TEXT,
    f"<form id=page><nav>x</nav><div class=sidebar-layout>{ARTICLE_HTML}</div></form>": ARTICLE_TEXT,
    f"<nav><a href=/>never closed</a><main>{ARTICLE_HTML}</main>": ARTICLE_TEXT,
    "<nav>x</nav><article></article><footer>y</footer>": "",
    f"<div class=c1>Hello</div><div class=c2>{ARTICLE_HTML}</div><div class=c3><p>Nice post!": ARTICLE_TEXT,
    f"<div class=part>{ARTICLE_HTML}</div><div class=part><p>The end.": f"{ARTICLE_TEXT}\n\nThe end.",
    f"<section><div>{ARTICLE_HTML}</div></section><section>The end.": f"{ARTICLE_TEXT}\n\nThe end.",
    f"<div>{ARTICLE_HTML}</div><p>The end.": f"{ARTICLE_TEXT}\n\nThe end.",
    "<div>" * 3000 + ARTICLE_HTML: ARTICLE_TEXT,
}


def extract_page_texts(spark, rows, **options):
    result_df = extract_main_text(table(spark, "pages", rows), **options)
    return dict(row_multiset(result_df, "page_id", "text").keys())


def test_page_main_text_returns_exact_article_text(spark, sample_dir):
    expected = Counter()
    for page_id, url, page in sample(sample_dir, "pages", "page_id", "url", "html"):
        parts = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert row_multiset(queries.page_main_text(spark, sample_dir), "*") == expected


def test_single_page_sites_are_cleaned_using_markup_hints(spark):
    rows = [
        (n, f"http://site{n}.example/", page) for n, page in enumerate(SINGLE_PAGES)
    ]
    assert extract_page_texts(spark, rows) == dict(enumerate(SINGLE_PAGES.values()))


@pytest.mark.usefixtures("without_broadcasts")
def test_style_tree_detects_template_without_markup_hints(spark):
    rows, expected = [], {}
    for page_id in range(60):
        host = "large" if page_id < 57 else "small"
        blocks = [generate_text(f"{page_id} {part}", 12) for part in range(3)] + [
            "Shared closing line."
        ]
        items = [generate_text(f"{page_id} item", 3)] * (page_id % 3)
        page = (
            f"<div class=a><div class=b>Welcome to {host}</div>"
            f"<div class=c>{generate_text(page_id // 19 % 3, 9)}</div></div>"
            f"<div class=d><h1>{blocks[0]}</h1></div>"
            f"<div class=e><p>{'<p>'.join(blocks[1:])}<p class=f>Print this page</p>"
            f"<ul>{''.join(f'<li>{item}' for item in items)}</ul></div>"
            f"<div class=g><div class=h>{generate_text(host, 300)}</div><div class=i>Visit {page_id}"
        )
        rows.append((page_id, f"https://{host}.example:{page_id}/{page_id}", page))
        expected[page_id] = "\n\n".join(blocks + items)
    assert extract_page_texts(spark, rows, use_markup=False) == expected


def test_removes_template_divs_regardless_of_similar_sibling_count(spark):
    rows, expected = [], {}
    for article_index in (2, 5, 8, 70):
        for _ in range(10):
            page_id, blocks = len(rows), [
                generate_text(f"box {i}", 6) for i in range(article_index + 3)
            ]
            blocks[article_index] = expected[page_id] = generate_text(page_id, 60)
            page = "".join(
                f"<div class=c{i}>{text}</div>" for i, text in enumerate(blocks)
            )
            rows.append(
                (page_id, f"http://site{article_index}.example/{page_id}", page)
            )
    assert extract_page_texts(spark, rows) == expected


def test_preserves_article_spanning_many_divs_and_table_rows(spark):
    rows, expected = [], {}
    for page_id in range(10):
        title, *blocks = [
            generate_text(f"{page_id} {part}", 12) for part in range(30 + page_id)
        ]
        divs = "".join(f"<div>{text}</div>" for text in blocks[:15])
        cells = "".join(f"<tr><td>{text}" for text in blocks[15:])
        page = f"<div class=top>Welcome</div><div><h1>{title}</h1>{divs}<table>{cells}</table>"
        rows.append((page_id, f"http://boxes.example/{page_id}", page))
        expected[page_id] = "\n\n".join([title, *blocks])
    assert extract_page_texts(spark, rows) == expected


def test_article_in_duplicate_pages_is_not_classified_as_template(spark):
    page = f"<nav>x</nav><div>{ARTICLE_HTML}<ul><li>An item</ul></div>"
    rows = [(page_id, "http://copies.example/", page) for page_id in range(50)]
    assert set(extract_page_texts(spark, rows).values()) == {
        f"{ARTICLE_TEXT}\n\nAn item"
    }


def test_edge_case_pages_each_produce_one_row(spark):
    long_blocks = [generate_text(seed, 10) for seed in range(20_000)]
    rows = [
        (None, None, ARTICLE_HTML),
        (1, "", None),
        (2, "no url", ""),
        *[(3, "//a.example", ARTICLE_HTML)] * 2,
    ]
    rows.append((3, "http://b.example", "<p>".join(long_blocks)))
    actual = row_multiset(
        extract_main_text(table(spark, "pages", rows)), "page_id", "text"
    )
    expected_texts = [
        ARTICLE_TEXT,
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join(long_blocks),
    ]
    assert actual == Counter(zip([row[0] for row in rows], expected_texts, strict=True))


TAGS = [
    f"<{slash}{name}>"
    for name in "div p li td h1 a b br article nav".split()
    for slash in ("", "/")
]


@given(st.lists(st.sampled_from([*TAGS, "x ", " y"]), max_size=40))
def test_parse_outline_preserves_text_order_in_malformed_html(tokens):
    nodes, blocks = parse_outline("".join(tokens), "site", use_markup=True)
    parsed_text = "".join(text for _, text, _ in blocks)
    assert re.findall("[xy]", parsed_text) == re.findall("[xy]", "".join(tokens))
    assert all(node[1] < position for position, node in enumerate(nodes))
    assert len({node[0] for node in nodes}) == len(nodes)


def test_empty_input_returns_no_rows(spark):
    assert extract_page_texts(spark, []) == {}
