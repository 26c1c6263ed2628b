"""Tests for main text extraction on synthetic sites, using the style tree for non-semantic HTML and markup hints for single pages."""

import math

import pytest

from skyledger.llm import frames
from skyledger.llm.html_outline import parse_outline
from skyledger.llm.style_tree import (
    extract_main_text,
    parse_page_outlines,
    build_style_tree,
)
from skyledger.operators.counting import create_small_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support.results import assert_rows, collect_rows, collect_values

PAGE_SCHEMA = "page_id long, url string, html string"

NON_SEMANTIC_TEMPLATE = """<div class=k1>The Daily Example, first with the news since long ago</div>
<div class=k2><div class=k3><h1>{title}</h1><p>{first}</p>
  <div class=k4><h3>Like this?</h3><p>Pay us every month.</p></div><h2>Details</h2><p>{second}</p></div>
  <div class=k5><h3>More</h3><ul><li><a href=/a>{other}</a><li><a href=/b>{other} too</a></ul></div></div>
<div class=k6><p>{legal}</p></div>"""

SEMANTIC_TEMPLATE = """<html><head><title>Tab</title><style>p{{margin:0}}</style><script>var end="</p>";</script></head>
<body class=has-sidebar><form><div id=cookie-notice>We use cookies.</div>
<header><h1>Site</h1><nav><a href=/>Home</a></header>
<div class="page sidebar-left"><main><article><header><h1><a href=#>{title}</a></h1></header><p><b>{first}<br>
<div class="ad slot3">{other}</div><!-- <p>draft</p> --><p>{second}<span hidden>unseen</span><button>Share</button>
<section id=comments><article><p>{legal}</article></section></article>
<aside><article><h2>Teaser</h2><p>{other}</article><article><h1>{other}</h1></article></aside>
</main></div><footer>&copy; {other}</footer></form>"""

# Layouts with no semantic tags or class names, where per-page user comments outweigh the article or sit inside its container.
TEMPLATES_WITH_COMMENTS = [
    "<div><div><h1>{title}</h1><p>{first}<p>{second}</div><div><p>{other}<p>{other} {other} {other} {other}</div>",
    "<div class=a><h1>{title}</h1><p>{first}<p>{second}<div class=b><h3>Your views</h3><p>{other}</div></div>",
    "<div class=a><h1>{title}</h1><div class=b><div>{first}</div><div>{second}</div></div><div class=c>{other}</div>",
    """<table><tr><td>The Daily Example<tr><td><a href=/>Home</a> <a href=/x>{other}</a>
       <td><h1>{title}</h1>{first}<br> <br>{second}<td>{other}<tr><td>{legal}</table>""",
]


def line(seed, word_count):
    return " ".join(generate_text(seed, word_count).split())


def render_template(template, seed):
    parts = {
        "title": line(seed, 5),
        "first": line(seed + 100, 40),
        "second": line(seed + 200, 30),
    }
    return template.format(
        **parts, other=line(seed + 300, 12), legal=line(0, 300)
    ), list(parts.values())


def extract_texts(spark, rows):
    return collect_values(
        extract_main_text(create_small_dataframe(spark, rows, PAGE_SCHEMA)).orderBy(
            "page_id"
        ),
        "text",
    )


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_removes_site_wide_boilerplate_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    pages = [render_template(NON_SEMANTIC_TEMPLATE, seed) for seed in range(1, 7)]
    rows = [
        (page_id, f"https://News.example:{8000 + page_id}/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    *site_texts, single_page_text = extract_texts(
        spark, [*rows, (9, "https://other.example/", pages[0][0])]
    )
    assert site_texts == [
        "\n\n".join([title, first, "Details", second])
        for _, (title, first, second) in pages
    ]
    assert "Pay us every month." in single_page_text


def test_distinguishes_article_from_comments_by_position(spark):
    pages = [
        (site, *render_template(template, seed))
        for site, template in enumerate(TEMPLATES_WITH_COMMENTS)
        for seed in range(1, 5)
    ]
    rows = [
        (page_id, f"http://site{site}.example", html)
        for page_id, (site, html, _) in enumerate(pages)
    ]
    assert extract_texts(spark, rows) == ["\n\n".join(parts) for *_, parts in pages]


@pytest.mark.parametrize("count", [1, 4])
def test_removes_marked_boilerplate_even_from_single_page(spark, count):
    pages = [render_template(SEMANTIC_TEMPLATE, seed) for seed in range(1, count + 1)]
    rows = [
        (page_id, f"http://blog.example/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    assert extract_texts(spark, rows) == ["\n\n".join(parts) for _, parts in pages]


def test_boilerplate_keywords_in_attributes_do_not_remove_article_content(spark):
    html = """<div class=post><div class=post-header><h1>Title</h1></div><h2 id=social-search>Part</h2>
        <pre>x = 1 <span class=comment># one</span></pre><p>Text<span class=share>Tell a friend</span></div>"""
    assert extract_texts(spark, [(1, "http://code.example", html)]) == [
        "Title\n\nPart\n\nx = 1 # one\n\nText"
    ]


def test_preserves_article_when_all_site_pages_are_duplicates(spark):
    html, parts = render_template(SEMANTIC_TEMPLATE, 1)
    rows = [
        (page_id, "http://mirror.example/", f"{html}<!-- served {page_id // 2} -->")
        for page_id in range(6)
    ]
    assert extract_texts(spark, rows) == ["\n\n".join(parts)] * 6


def test_entropy_uses_node_page_count_as_log_base(spark):
    bodies = [
        "<p>same</p>",
        "<p>same</p><!-- 2 -->",
        "<p>else</p><h2>x</h2>",
        "<p>more</p><h2>x</h2>",
    ]
    pages_df = create_small_dataframe(
        spark, [(1, "http://a.example", body) for body in bodies], PAGE_SCHEMA
    )
    tree_df = build_style_tree(parse_page_outlines(pages_df)).select(
        "pages", "styles", "style_entropy", "text_importance", "chars"
    )
    two_style_entropy = math.log(2) / math.log(4)
    assert_rows(
        tree_df,
        [
            (4, 2, two_style_entropy, 1.0, 0.0),
            (4, 1, 0.0, 1 - two_style_entropy / 2, 4.0),
            (2, 1, 0.0, 0.0, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P title='a > b'>One&nbsp;&amp;\n <i>t</i>wo<BR>&#x1F600; 1 < 2",
            ["One & two 😀 1 < 2"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul>e<hr>f", list("abcdef")),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></b>d", list("abcd")),
        (
            "<p>a<svg><svg/><text>x</text></svg><p style='display: none'>x<p>b<select><option>x</select>",
            ["a", "b"],
        ),
        ("<p>&amp;lt;<script>never closed<p>x", ["&lt;"]),
        ("<p>a<!-- never closed <p>x", ["a"]),
        ("<p>a<a href='cut", ["a"]),
        pytest.param(
            f"a&#{'9' * 5000};", ["a\N{REPLACEMENT CHARACTER}"], id="endless reference"
        ),
    ],
)
def test_parses_malformed_html_into_browser_visible_blocks(html, blocks):
    assert [block.text for block in parse_outline(html).blocks] == blocks


def test_extracts_text_for_every_edge_case_row(spark):
    paragraphs = [line(seed, 30) for seed in range(3000)]
    rows = [
        (1, "http://a.example", None, ""),
        (2, None, "", ""),
        (None, None, "plain text", "plain text"),
        *[(3, "not a url", "<p>twice</p>", "twice")] * 2,
        (4, "http://b.example", "<nav>only a menu</nav>", ""),
        (5, "http://c.example", "<div>" * 100_000 + "deep", "deep"),
        (
            6,
            "http://d.example",
            "<p>".join(["<article>", *paragraphs]),
            "\n\n".join(paragraphs),
        ),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    assert_rows(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []
