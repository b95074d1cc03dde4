"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillsight.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_weights,
    extract_article,
)
from tillsight.llm.markup import parse_html

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    "Rivers of the far north",
    generate_text(1, 60),
    "Ice",
    generate_text(2, 45),
    "One",
    "Two",
    "End.",
]
ARTICLE = "<h1>{}</h1>\n<p>{}</p>{inset}<h2>{}</h2><p>{}<ul><li>{}<li>{}</ul><p>{}</p>"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(n, 150)}</p></div>" for n in range(4)
)
INLINE_AD = f'<div class="inline-ad"><a href="/buy">Buy now</a> {generate_text(3, 20)}</div><script>go("</p>")</script>'
LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article>{article}</article>"
    '<section id="comments">{comments}</section></main><aside><p>{filler}</p></aside><footer>{filler}</footer>',
    "classes": '<div id="header">Site{menu}</div><div class="cookieNotice"><p>{filler}</p></div><div class="page">'
    '<div class="post">{article}</div><div class="comment-list">{comments}</div></div><div id=footer>{filler}</div>',
    "no hints": "<div>{menu}</div><div><div>{article}</div></div><div>{menu}</div>"
    "<div><div>All rights kept</div></div>",
    "unnamed comments": "<div>{menu}</div><div>{article}</div><div><h3>4 thoughts</h3>{comments}</div>",
    "unnamed comments in main": "<main><div>{article}</div><section>{comments}</section></main>",
    "one unnamed comment": "<main><div>{article}</div><div><h3>1 Comment</h3><p>{filler}</p></div></main>",
    "no bylines": "<div><div>{article}</div><section><h2>Comments (2)</h2><p>{filler}<p>{filler}</section></div>",
    "table": "<table><tr><td>{menu}<td>{article}<td>{menu}</table>",
    "wrapped": '<form><div class="wrap has-sidebar"><nav>{menu}</nav><div>{article}</div></div></form>',
    "unclosed menu": "<nav>{menu}<article>{article}</article><footer>{filler}",
    "teasers": '<div>{article}</div><div class="related"><article><h3>More</h3><p>{filler}</p></article></div>',
    "hidden": '<div style="display: none">{filler}</div><div role="main">{article}<p hidden>{filler}</p></div>',
}


def make_page(layout: str, inset: str = "") -> str:
    article = ARTICLE.format(*BLOCKS, inset=inset)
    body = layout.format(
        menu=MENU, comments=COMMENTS, filler=generate_text(4, 40), article=article
    )
    return f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>{body}"


@given(st.lists(st.integers(-5, 5), max_size=12))
@settings(derandomize=True, database=None)
def test_max_subarray_matches_brute_force(scores):
    subarrays = [
        scores[start:stop]
        for start in range(len(scores) + 1)
        for stop in range(start, len(scores) + 1)
    ]
    assert sum(scores[slice(*find_max_subarray(scores))]) == max(map(sum, subarrays))


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([2, -3, 2]) == (0, 1)


@pytest.fixture(scope="module")
def learnt(spark, tiny_dir):
    return fit_weights(spark.read.parquet(f"{tiny_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("inset", ["", INLINE_AD], ids=["plain", "inset"])
def test_extracts_article_from_each_layout(learnt, layout, inset):
    for weights in ({}, learnt):
        assert extract_article(
            make_page(LAYOUTS[layout], inset), weights
        ) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("layout", "entry"),
    [
        ("<div>{opening}<div>{entries}</div></div>", "<div><b>{}</b><p>{}</p></div>"),
        (
            "<article><div>{opening}</div><ol>{entries}</ol></article>",
            "<li><p>{}</p><p>{}</p></li>",
        ),
        (
            "<main><div>{opening}</div><div>{entries}</div></main>",
            "<section><h2>{}</h2><p>{}</p></section>",
        ),
    ],
    ids=["interview", "steps", "sections"],
)
def test_article_sections_are_not_classified_as_comments(learnt, layout, entry):
    blocks = [
        "Title",
        generate_text(1, 60),
        "First",
        generate_text(2, 40),
        "Second",
        generate_text(3, 40),
    ]
    markup = layout.format(opening="<h1>{}</h1><p>{}</p>", entries=2 * entry).format(
        *blocks
    )
    assert not any(
        segment.element.is_furniture for segment in parse_html(markup).pieces
    )
    assert extract_article(markup, learnt) == "\n\n".join(blocks)


def test_keeps_article_section_titled_comments(learnt):
    blocks = ["Title", generate_text(1, 60), "Comments", generate_text(2, 40)]
    markup = (
        "<div><h1>{}</h1><p>{}</p><section><h2>{}</h2><p>{}</p></section></div>".format(
            *blocks
        )
    )
    assert extract_article(markup, learnt) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("just text", "just text"),
        (
            "<p> a&amp;b\n\t&lt;p&gt;&nbsp;&#x1F600; &amp;amp; </p>",
            "a&b <p> \U0001f600 &amp;",
        ),
        ("<P>un<B>brok</b>en<br>line</P><p>next", "unbroken line\n\nnext"),
        ('<p title="a > b">1 < 2 <!-- <p>no</p> --> yes</span></p>', "1 < 2 yes"),
        (
            '<p>see <a href="/x">this link</a>.<img src=x alt="no"><p>cut <a href="/',
            "see this link.\n\ncut",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Text</p><footer>Tags</footer></article>",
            "Title\n\nText",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_html_parsing_matches_browser_behavior(markup, expected):
    assert extract_article(markup, {}) == expected


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<a ",
        '<a b="',
        "<!--",
        "</i>",
        "<b>x<p>",
        "<li><i>",
        "<script></script ",
    ],
)
def test_pathological_html_parses_in_linear_time(unit):
    start = time.process_time()
    extract_article(unit * 40_000, {})
    assert time.process_time() - start < 5


@given(
    st.lists(
        st.sampled_from(
            [
                *"<div> </div> <h1> </h1> <p> <li> <a> <nav> <article> x".split(),
                generate_text(0, 9),
            ]
        )
    )
)
@settings(derandomize=True, database=None, max_examples=300)
def test_handles_malformed_html_after_article(fragments):
    assert "<" not in extract_article(
        f"<div><h1>Title</h1><p>{generate_text(1, 20)}</p></div><div>{''.join(fragments)}",
        {},
    )


def test_fitted_weights_generalize_to_unlabelled_pages(table):
    layout = "<div {mark}>{{article}}</div><blockquote>{{filler}}</blockquote>"
    labelled, unlabelled = (
        make_page(layout.format(mark=attribute)) for attribute in ('role="main"', "")
    )
    weights = fit_weights(
        table([(n, None, f"{labelled}<!-- {n} -->") for n in range(60)], PAGE_SCHEMA),
        max_pages=30,
    )
    assert all((weight > 0) == is_word for (is_word, _, _), weight in weights.items())
    assert (
        extract_article(unlabelled, {})
        != extract_article(unlabelled, weights)
        == "\n\n".join(BLOCKS)
    )


def test_handles_edge_case_pages(table):
    paragraphs = [generate_text(seed, 50) for seed in range(4000)]
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, None, "<main>\U0001f600 x</main>")] * 2,
        (3, "u", "<p>".join(paragraphs)),
    ]
    pages = with_conflicting_columns(table(rows, PAGE_SCHEMA)).selectExpr(
        "*", "1 AS text", "'' AS n_chars"
    )
    actual = (
        extract_main_text(pages, fit_weights(pages))
        .select("page_id", "text", "n_chars", "row")
        .collect()
    )
    texts = ["", "", "\U0001f600 x", "\U0001f600 x", "\n\n".join(paragraphs)]
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], text, len(text), "mine") for row, text in zip(rows, texts)
    )
    assert (
        collect_sorted_rows(
            extract_main_text(
                table([], PAGE_SCHEMA), fit_weights(table([], PAGE_SCHEMA))
            )
        )
        == []
    )
