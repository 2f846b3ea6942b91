"""The article of a web page, with and without markup that names it. All pages are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from eddy.llm.articles import article_blocks, article_text

LONG = "The boats of the village are on the sand, and the nets that were wet in the night hang from the old wall."
LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">All the pages of the site and what is on them</a></li></ul>'


def test_marked_article_keeps_all_its_blocks():
    page = f"""<html><head><title>No</title><style>p {{}}</style></head><body><nav>{LINKS}</nav><p>Buy this, it is the best!</p>
        <article><h1>Nets &amp; boats</h1><p>{LONG}<p>Ah.<script>let a = "</p>";</script> Oh.<br>So
        <div class="ad-slot">{LONG}</div><p>1 2 3</p><section id="comments"><p>{LONG}</p></section></article>
        <footer>{LONG}</footer>"""
    assert article_blocks(page) == ["Nets & boats", LONG, "Ah. Oh. So", "1 2 3"]


def test_unmarked_page_is_judged_by_words_links_and_neighbours():
    page = f"""<body class="has-sidebar">{LINKS}<div>Only today</div><h2>Boats</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p>
        <p>The end.</p><div>All rights reserved</div><div class="cookie-notice">{LONG}</div><form>{LONG}</form></body>"""
    assert article_blocks(page) == ["Boats", LONG, "Short.", LONG, "The end."]


def test_languages_without_known_small_words_are_judged_by_length():
    text = "Лодки деревни лежат на песке, а сети, мокрые с ночи, висят на старой стене у самой воды и сохнут."
    assert article_blocks(f"{LINKS}<p>{text}</p>") == [text]


@pytest.mark.parametrize("page", ["", " ", "<", "<p", "<!-- <p>a</p>", "<script><p>a</p>", "</p></div>", "<p></p>"])
def test_pages_without_text(page):
    assert article_blocks(page) == []


@pytest.mark.parametrize("part", ["<a ", "<div>x", "<li>x", "<!--", '<p a="', "</", "&", "<p>x"])
def test_long_broken_pages_end_soon(part):
    assert len("".join(article_blocks(part * 20_000))) <= 20_000


def test_very_long_page_is_read_to_its_end():
    words = " ".join(["and so on"] * 100_000)
    assert article_blocks(f"<article><p>{words}</p><p>Last</p></article>") == [words, "Last"]


def test_column_handles_nulls_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<article><p>a  b&nbsp;c</p><p>d</p></article>")] * 2, "id int, html string")
    rows = pages.select("id", article_text(F.col("html")).alias("text")).collect()
    assert sorted(map(tuple, rows)) == sorted([(1, ""), (2, ""), (3, "a b c\n\nd")] * 2)
    assert pages.limit(0).select(article_text(F.col("html"))).count() == 0
