"""Tests for main-text extraction from synthetic pages with a variety of HTML layouts."""

import html
import re

import pytest

from tests.llm.corpus import documents, make_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tiffin.llm import jobs
from tiffin.llm.extraction import extract_main_text, find_main_text

BLOCKS = ["A title", make_text(60, 1), "Short.", "one", "two", make_text(45, 2), "End."]
ARTICLE_HTML = "<h1>{}</h1>\n<p>{}</p>\n\n<p>{}<ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote><p>{}</p>".format(
    *BLOCKS
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(9, n)}</a></li>' for n in range(12))
    + "</ul>"
)
NOTE = make_text(14, "note")
CHATTER = make_text(200, "chatter")
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside>",
    "labelled": f'<div id="cookieNotice">{CHATTER}</div><div>{ARTICLE_HTML}</div><div class="comment-list">{CHATTER}</div>',
    "unlabelled": f'<div class="x">{LINKS}</div><div class="y"><p>{NOTE}</div><div class="z">{ARTICLE_HTML}</div><div>{NOTE}',
    "bare": f"<div>{NOTE}</div><div>{ARTICLE_HTML}</div><div>{NOTE}</div><div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{NOTE}</table>",
    "in a form": f"<form><div>{LINKS}</div><div>{ARTICLE_HTML}</div></form><form><p>{CHATTER}</p></form>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><p>{NOTE}</p></article></main><p>{CHATTER}</p>",
    "comments": f'<div class="has-sidebar"><article>{ARTICLE_HTML}<article>{CHATTER}</article></article></div>',
    "unclosed menu": f"<nav>{LINKS}<main>{ARTICLE_HTML}</main>",
    "hidden": f'<div style="display: none">{CHATTER}</div><p hidden>{CHATTER}<div>{ARTICLE_HTML}</div><!-- <p>{CHATTER} -->',
    "advert inside": "<div>"
    + ARTICLE_HTML.replace("<ul>", f'<div class="ad"><div>{CHATTER}</div></div><ul>')
    + "</div>",
    "long unlabelled comments": f'<div class="x">{ARTICLE_HTML}</div><div>'
    + f'<div class="y"><p>{CHATTER}</p></div>' * 3,
    "misleading wrapper": f'<div class="sidebar-layout"><article class="comments-open">{ARTICLE_HTML}</article></div>',
    "links inside": "<div>"
    + ARTICLE_HTML.replace("<p>End", f"<div>{LINKS}</div><p>End")
    + "</div>",
    "linked advert": "<article>"
    + ARTICLE_HTML.replace("<ul>", f'<div><a href="x">{NOTE}</a></div><ul>')
    + "</article>",
    "site title": f"<div><h1>Site</h1><p>A motto</p></div><section><div>{ARTICLE_HTML}</div></section>",
    "wrapped blocks": "".join(
        f'<div class="block"><p>{block}</p></div>' for block in BLOCKS
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = f'<head><title>{NOTE}</title><style>p {{}}</style><script>if (a<b) w("</p>{CHATTER}")</script></head>'
    assert find_main_text(
        f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}"
    ) == " ".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F336; &amp;amp;", "a&b <i> é\U0001f336 &amp;"),
        (
            '<P title="a>b">un<b>broken</b>\n\t <a href=x>link</a><BR>next 1 < 2',
            "unbroken link next 1 < 2",
        ),
        ("</div></p>just text<div", "just text"),
        ('<article><p><a href="x">all a link</a></p></article>', "all a link"),
        ("<p>a<![odd]>b<?php ?> &#" + "1" * 5000 + ";", "ab \N{REPLACEMENT CHARACTER}"),
        ("<p>R&D</p><!-- never closed <p>hidden</p>", "R&D"),
        ("ends in &amp", "ends in &"),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        ("<article>tie</article><article>too</article>", "tie too"),
    ],
    ids=lambda value: value[:20],
)
def test_text_is_decoded_and_joined(page, text):
    assert find_main_text(page) == text


def test_keeps_region_only_if_it_reaches_minimum_fraction_of_peak():
    page = f'<div class="x">{"a" * 100}</div><div class="y">{"b" * 30}</div>'
    assert find_main_text(page) == "a" * 100
    assert (
        find_main_text(page, surge_share=0.3)
        == find_main_text(page, window=5)
        == "a" * 100 + " " + "b" * 30
    )


def test_handles_edge_case_rows(spark):
    long_page = "<div>" * 20_000 + "<p><b>word " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (3, "<p>y"),
        (3, "<p>y"),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        documents(spark, rows, "html")
    ).withColumnRenamed("kind", "text")
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (3, "y"),
        (3, "y"),
        (4, " ".join(["word"] * 50_000)),
    ]
    assert_rows_equal(extract_main_text(pages_df).select("doc_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page in jobs.read_table(spark, sample_dir, "pages").collect():
        article = re.sub(
            "<.*?>", " ", re.search("<article>.*</article>", page.html, re.DOTALL)[0]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(jobs.page_texts(spark, sample_dir), expected)
