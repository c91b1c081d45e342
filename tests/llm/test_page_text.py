"""Article text of made-up pages: with and without tags and names that tell its parts apart."""
import random

import pytest

from clickweave.llm.page_text import Page, extract_text

LONG = "A first sentence, then a second one, and a third that makes the paragraph long enough to count for something."
MENU = '<ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li><li><a href="/c">About</a></li></ul>'


def article(html):
    return Page(html).text().split("\n\n")


def test_parts_that_are_no_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var p = "<p>no</p>";</script></head><body class="with-sidebar">
    <header><a href="/">Site</a><h1>Site name</h1></header><nav>{MENU}</nav><div class="cookie-notice"><p>{LONG}</p></div>
    <article><header><h1>Tom &amp; Ann</h1><p>By someone</p></header><p>{LONG}</p><div class="ad">Buy, buy, buy</div><p>Short.</p>
    <aside>{LONG}</aside><ul class="share-buttons"><li><a>Share</a></ul><form><label>Mail</label><p>{LONG}</p></form></article>
    <section id="comments"><article class="comment"><p>{LONG} {LONG}</p></article></section><footer>(c)</footer></body></html>"""
    assert article(page) == ["Tom & Ann", LONG, "Short."]


def test_scores_find_an_article_without_names():
    """The container with the most text wins; the one beside it that scores well is a part of it."""
    page = f"""<div class=x1>{MENU}</div><div class=x2><h1>Title</h1><div class=x3><p>{LONG}<p>{LONG} <a href=x>link</a><p>End.</div>
    <div class=x4><p>{LONG}</p></div><div class=x5>{MENU}<p><a href=y>One more, and more, and more</a></p></div></div><div class=x6>Imprint</div>"""
    assert article(page) == ["Title", LONG, f"{LONG} link", "End.", LONG]


def test_blocks_and_white_space():
    assert article("<article><h2>a\n\tb</h2><p>one<br>two <b>th</b>ree&nbsp;&eacute;&#233;<p> </p><ul><li>x<li>y</ul><table><tr><td>1<td>2</table>tail") == [
        "a b", "one two three éé", "x", "y", "1", "2", "tail"]


@pytest.mark.parametrize(("page", "text"), [
    ("", ""), ("plain", "plain"), ("<p>cut <b>off", "cut off"), ("<p>cut</p><a href='x", "cut"), ("<p>a</p><!-- cut", "a"), ("</p></div>x", "x"), ("1 < 2", "1 < 2"),
    ("<article></article><nav>menu</nav>", ""), ("<article><p>x<script>'<p>y</p>'", "x"), ("<nav>" * 3000 + "x", ""), ("<b>" * 3000 + "x" + "</i>" * 3000, "x")])
def test_odd_pages(page, text):
    assert Page(page).text() == text


def test_any_cut_is_read():
    chance = random.Random(2)
    page = f"<html><body><nav>{MENU}</nav><article><h1>T</h1><p>{LONG}</p><!-- c --><p class='a b'>{LONG}</article><footer>f</footer>"
    for _ in range(200):
        assert set(article(page[: chance.randrange(len(page))])) <= {"", "T", LONG, *(LONG[:k].strip() for k in range(len(LONG)))}


def test_table_of_pages(spark):
    rows = [(1, None, "x"), (1, "", "x"), (2, "<p>é</p>", "x"), (2, "<p>é</p>", "x"), (None, "<p>w</p>" * 50_000, "x")]
    found = extract_text(spark.createDataFrame(rows, "page_id int, html string, extracted string")).collect()
    assert [(r["page_id"], r["extracted"]["n_chars"]) for r in found] == [(1, 0), (1, 0), (2, 1), (2, 1), (None, 50_000 * 3 - 2)]
    assert found[2]["extracted"]["text"] == "é"
    assert extract_text(spark.createDataFrame([], "html string")).collect() == []
