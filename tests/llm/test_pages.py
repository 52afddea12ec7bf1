"""Pages whose marks mislead, and plain ones. All pages are made up for the tests."""

from __future__ import annotations

import pytest

from airshed.llm import html_text

BODY = "<h1>Title</h1><p>First sentence.</p><p>Second one.</p>"
TEXT = ["Title", "First sentence.", "Second one."]


def texts(html: str) -> list[str]:
    return [text for _, text in html_text.Blocks(html).found]


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>{}</article></div>',
    '<div class="post no-comments">{}</div>',
    '<div id="search-engines-history">{}</div>',
    '<form action="/x"><div class="nav-wrapper"><main>{}</main></div><div class="footer"><p>Imprint</p></div></form>',
    '<div class="menu"><a>Home</a></div>{}<form><input><p>Your mail</p></form><div class="comments"><p>Nice</p><p>one</p><p>here</p><p>!</p></div>',
])
def test_the_article_stays_and_the_rest_goes(page):
    assert texts(f"<html><body><nav><p>Menu</p></nav>{page.format(BODY)}</body></html>") == TEXT


def test_a_page_without_an_article_stays_empty():
    assert texts('<body><div class="footer"><p>Imprint</p></div><div class="comments"><p>a</p><p>b</p><p>c</p></div></body>') == []


def test_formulas_stay_in_their_sentence():
    assert texts("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold.</p>") == ["Let x=2 hold."]


def test_empty_table_and_long_page(spark):
    pages = spark.createDataFrame([(1, "http://a.example/x", f"<p>{'word ' * 200_000}</p>"), (2, None, None)], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in html_text.main_texts(pages).collect()} == {1: 999_999, 2: 0}
    assert html_text.main_texts(pages.limit(0)).count() == 0
