"""Main texts of pages that are made up for the test, and of whole stored pages."""

import os

import pytest

from gatehouse.llm.main_text import blocks, extract_main_text, main_blocks
from gatehouse.llm.queries import main_texts
from tests.conftest import data_root

SCHEMA = "page_id long, url string, html string, text int"


def texts(spark, rows):
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)).collect()}


PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<!-- <p>hidden</p> --><div class="has-sidebar"><article class="post"><header><h1>A  &quot;title&quot;</h1></header>
<p title="a > b">First <b>bo</b>ld&nbsp;line<br>second &lt;p&gt; &amp;amp; done<p>No end tag
<div class="ad">Buy now</div><aside>Side note</aside><ul><li>one<li>two</ul><form>Name</form>
<p class="share-links">Share this</p><section id="comments"><p>Great post!</p></section></article></div><footer>&copy; site</footer>"""


def test_an_article_is_taken_whole_and_alone():
    article, unmarked, around = main_blocks(PAGE)
    assert article == ['A "title"', "First bold line second <p> &amp; done", "No end tag", "one", "two"]
    assert unmarked == [] and {"Menu", "Site name", "Buy now", "Great post!"} <= set(around)


@pytest.mark.parametrize("page,want", [
    ("<article>cut off in the mid", ["cut off in the mid"]),
    ("<article><p>a < b and c > d</p></article>", ["a < b and c > d"]),
    ("<main>all<nav>menu</nav></main>", ["all"]),
    ("<main><p>intro</p><article>story</article></main>", ["story"]),
    ("<form><div class=header><article>x</article></div></form>", ["x"]),
    ("<article></div></section>still in</article>out", ["still in"]),
    ("<aside><article>teaser</article></aside><article>text<script>1</article>", ["text"]),
])
def test_odd_markup(page, want):
    assert main_blocks(page)[0] == want


def test_broken_pages_take_linear_time():
    for part in ('<a "', "<a<", "<div>", "</div>", "<!--", "&#", '<p class="'):
        blocks(part * 200_000)


def test_unmarked_pages_lose_what_their_host_repeats(spark):
    box = "<div>{}</div>"
    rows = [(i, "http://h.example/x", box.format("Home News Contact us today") + box.format(f"Story {i} tells its own tale") + box.format("Read on")) for i in range(4)]
    # The same words on another host, and in a menu of this one.
    rows += [(9, "http://other.example/", "<p>Home News Contact us today</p>"), (10, "http://h.example/", "<nav>All rights are reserved here</nav><article>x</article>")]
    rows += [(11, "http://h.example/y", "<p>We said that all rights are mine. All rights are reserved here</p>"), (12, None, None), (13, "", "")]
    found = texts(spark, rows + rows[:1])
    assert found == {
        **{i: f"Story {i} tells its own tale" for i in range(4)},
        9: "Home News Contact us today", 10: "x", 11: "We said that all rights are mine.", 12: "", 13: "",
    }


def test_no_pages_have_no_text(spark):
    assert texts(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_pages_keep_every_word_of_their_article(spark, folder):
    path = os.path.join(data_root(), folder)
    import html
    import re

    pages = spark.read.parquet(os.path.join(path, "pages.parquet")).collect()
    found = {(r.page_id, r.url): r for r in main_texts(spark, path).collect()}
    for page in pages:
        inner = re.search(r"<article>(.*?)(?:</article>|\Z)", page.html or "", re.DOTALL)
        words = html.unescape(re.sub(r"</?(?:p|h1|br)\b[^>]*>", " ", re.sub("</?b>", "", inner[1]))).split() if inner else []
        row = found[page.page_id, page.url]
        assert row.text.split() == words and row.n_chars == len(row.text)
