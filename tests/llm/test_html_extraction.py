"""All pages in this module, including their comments and notices, are synthetic test data."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lexishard.llm import jobs
from lexishard.llm.html_extraction import extract_main_text, find_consensus_paths
from lexishard.llm.html_page import Page
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    assert_columns_passed_through,
    read_table_rows,
    with_conflicting_columns,
)

FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> </h2> <b x".split()
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 4 + "</ul>"
ARTICLE_TEXT = "A sentence that is long enough to pass for the body of an article."


def text_of(markup):
    page = Page(markup)
    container = page.best_container()
    return page.text_of(container) if container else ""


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("bare  text\n", "bare text"),
        ("<p>un<b>brok</b>en<br>two<p>three</p>four", "unbroken two three four"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x41; &nosuch; 1 < 2",
            "<b> &amp; \xe9A &nosuch; 1 < 2",
        ),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>x -->kept",
            "kept",
        ),
        ('<P title="a > b">upper</P><img alt=">">', "upper"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("<nav>only</nav><footer>clutter</footer>", ""),
        (
            f"<div>{MENU_HTML}</div><div><p>{ARTICLE_TEXT}</div><div>Imprint</div>",
            ARTICLE_TEXT,
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>story",
            "T story",
        ),
        (
            f"<div class=post><h1>T</h1><div class=body><p>{ARTICLE_TEXT}</div></div>",
            f"T {ARTICLE_TEXT}",
        ),
        (
            f"<form><div class='has-sidebar'><main>{ARTICLE_TEXT}<form>Mail:</form></main></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<article>a<div class=ad-slot>Buy</div>b<span hidden>x</span><aside>{ARTICLE_TEXT}",
            "a b",
        ),
        (
            f"<article>Hi</article><div id=userComments><article>{ARTICLE_TEXT}</article></div>",
            "Hi",
        ),
        (
            "<article><section>a <a>link</a></section><section>b</section></article>",
            "a link b",
        ),
        (
            f"<div><div class=part><h1>T</h1>{ARTICLE_TEXT}</div><div class=part>b</div>",
            f"T {ARTICLE_TEXT} b",
        ),
        (
            "<div class='page menu-open'><article class=comments-on><h1>T</h1>story",
            "T story",
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td><p>{ARTICLE_TEXT}<td>A shorter note at its side.</table>",
            ARTICLE_TEXT,
        ),
        ("<p>cut off <a href='x", "cut off"),
        (
            "<p>one <span class=advert>Buy</span> two<ins class=adsbygoogle>Buy</ins>",
            "one two",
        ),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        ("<h2><span id=Market_share>Market share</span></h2>grew", "Market share grew"),
        ("<article class=comments-open>story</article>", "story"),
        (
            "<div class='page nav-open'>story<p class=comments-closed>Closed.</div>",
            "story",
        ),
        (
            "<article>story<ol class=commentlist><li>First!</ol><div class=navbar>Up</div>",
            "story",
        ),
        (
            "<article>story<div itemprop=comment>First!</div><p role=Navigation>Up",
            "story",
        ),
        (
            "<article><p aria-label=Advertisement>Buy<p aria-label='Market share'>story",
            "story",
        ),
        ("<article>story<section><h2>3 Comments</h2><p>First!</section>", "story"),
        (
            "<article>a<section><h2>Comments</h2><p>start with #",
            "a Comments start with #",
        ),
        ("<script src='x'/><iframe src='y'/><p>story", "story"),
        ("<script src='x'/>code()</script><p>story<script>cut(", "story"),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert text_of(markup) == expected


def test_pathological_pages_parse_in_linear_time():
    assert text_of("<div><b>" * 20_000 + "deep" + "</i>" * 20_000) == "deep"
    assert text_of("<p>x" + "<a b='" * 50_000) == "x"
    assert text_of("<script/>" * 100_000 + "x") == "x"
    assert text_of("&#" + "9" * 9_000 + ";") == "\N{REPLACEMENT CHARACTER}"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@for_all(st.lists(st.sampled_from(FRAGMENTS)))
def test_accepts_arbitrary_markup(fragments):
    assert set(text_of("".join(fragments))) <= {"x", " "}


def test_container_path_ignores_css_state_classes():
    pages = [
        Page(f"<div class='page {state}'>{ARTICLE_TEXT}")
        for state in ("", "nav-open", "is-wide")
    ]
    assert {page.best_container().path() for page in pages} == {"body>div.page"}


def test_host_consensus_overrides_longer_sidebar(spark):
    def make_page_row(page_id, article, sidebar):
        markup = f"<div class='entry-{page_id} box'>{article}</div><div class=c>{sidebar}</div>"
        return page_id, f"https://User@News.example.org:80/{page_id}", markup

    rows = [make_page_row(i, ARTICLE_TEXT, "Nice") for i in range(5)] + [
        make_page_row(5, "Short", ARTICLE_TEXT)
    ]
    rows += [(6, "http://news.example.org", "<main>Other template</main>")] * 2
    rows += [(7, "http://elsewhere.example.org/", rows[5][2]), (8, None, rows[5][2])]
    pages_df = make_pages_df(spark, rows)
    paths = dict(find_consensus_paths(pages_df).collect())["news.example.org"]
    assert paths == ["body>div.box.entry-#", "body>main", "body>div.c"]
    texts = [
        *[ARTICLE_TEXT] * 5,
        "Short",
        "Other template",
        "Other template",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    expected = [(row[0], text, row[1] is not None) for row, text in zip(rows, texts)]
    result_df = extract_main_text(pages_df).select(
        "page_id", "extracted.text", "extracted.by_consensus"
    )
    assert_same_rows(result_df, expected)


def test_extracts_all_containers_on_selected_path_in_document_order(spark):
    longer_text = f"{ARTICLE_TEXT} And a little more."
    boilerplate = "<article hidden>x</article><article id=comments>First!</article><article></article>"
    cases = [
        (
            f"<main><article>a</article>{boilerplate}<article>{ARTICLE_TEXT}</article></main>",
            f"a {ARTICLE_TEXT}",
        ),
        (
            f"<div><div><h1>T</h1>{ARTICLE_TEXT}</div><div>{longer_text}</div></div>",
            f"T {ARTICLE_TEXT} {longer_text}",
        ),
        (
            f"<div><article>{ARTICLE_TEXT}</article></div>Up<div><article>b</article></div>",
            f"{ARTICLE_TEXT} b",
        ),
    ]
    rows = [
        (n, url, case[0])
        for n, case in enumerate(cases)
        for url in (f"//host{n}", None)
    ]
    result_df = extract_main_text(make_pages_df(spark, rows))
    expected = [(n, cases[n][1], url is not None) for n, url, _ in rows]
    assert_same_rows(
        result_df.select("page_id", "extracted.text", "extracted.by_consensus"),
        expected,
    )


def test_job_extracts_every_article(spark, medium):
    expected = []
    for page_id, url, markup in read_table_rows(
        medium.folder, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert (
        sorted(
            row[:4] for row in jobs.extract_page_texts(spark, medium.folder).collect()
        )
        == expected
    )


@pytest.mark.parametrize("count", [0, 4])
def test_handles_edge_case_rows_and_empty_input(spark, count):
    rows = [
        (None, None, None),
        (1, "//a", ""),
        (1, "no url", "x"),
        (2, "//a", "<p>w" * 200_000),
    ]
    pages_df = make_pages_df(spark, rows[:count])
    result_df = extract_main_text(pages_df)
    assert_columns_passed_through(result_df, pages_df, "extracted")
    expected = [(None, ""), (1, ""), (1, "x"), (2, " ".join("w" * 200_000))]
    assert_same_rows(result_df.select("page_id", "extracted.text"), expected[:count])
