"""Article texts of pages with other layouts than those the classifier learned from, and of odd pages."""

from __future__ import annotations

import html
import re

import pytest

from stopwise.llm import jobs
from stopwise.llm.page_text import article_text, blocks_of, extract_text, trained_tree

# The pages below are made up.
LONG = "The river rose slowly through the night and by morning the lower fields had turned into a shallow lake that held the colour of the sky."
MORE = "Nobody in the village could remember a spring like it, although some of the older people said that their parents had told such stories."

PAGES = {
    "article with parts inside": (
        f"""<!doctype html><html><head><title>Flood</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><a href=/>Daily</a><form>Search <button>Go</button></form></header>
        <div class="cookie-notice"><p>We use cookies to make this page better. {LONG}</p></div>
        <article class="post"><header class="entry-header"><h1>The&nbsp;flood &amp; after</h1></header>
        <p>{LONG}</p><script>document.write("<p>no</p>")</script><p>Yes.</p>
        <div class="advertisement">Buy boats today, only here, for very little money.</div>
        <ul><li>one</li><li>two <b>b</b>old</li></ul><table><tr><td>3</td><td>4 m</td></tr></table><p>{MORE}
        <aside>Also read: {LONG}</aside></article>
        <section id="comments"><h2>2 comments</h2><article class="comment"><p>{MORE}</p></article></section>
        <footer>&copy; Daily</footer></body></html>""",
        f"The flood & after {LONG} Yes. one two bold 3 4 m {MORE}",
    ),
    "main without article": (
        f"<nav><a href=1>Home</a></nav><main><h2>Short</h2><p>Be.</p><p>5 &lt; 6 &amp;amp; 7</p></main><div>{LONG}</div>",
        "Short Be. 5 < 6 &amp; 7",
    ),
    "neither, with unclosed tags": (
        f"<div class=menu><a href=1>Home<a href=2>News</div><h1>The flood at last</h1><p>{LONG}<p><i>{MORE}<p>So it was.<p>{LONG}<div id=footer>All rights reserved",
        f"The flood at last {LONG} {MORE} So it was. {LONG}",
    ),
    "long menu of links": (
        f"<ul>{''.join(f'<li><a href={i}>Part {i} of the list</a></li>' for i in range(40))}</ul><h1>The flood</h1><p>{LONG}</p><p>{MORE}</p>",
        f"The flood {LONG} {MORE}",
    ),
    "no article": ("<nav><a href=1>Home</a></nav><footer>Imprint</footer>", ""),
    "plain text": (LONG, LONG),
    "only broken markup": ("<<a <p></ <!-- x", None),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    page, want = PAGES[name]
    got = article_text(page, trained_tree())
    assert want is None or got == want


def test_blocks_hold_words_and_links():
    got = [(b.text, b.words, b.linked) for b in blocks_of("<p>a  b <a href=x>c\nd</a>e<br>f</p><a><h2>g h</h2>i</a>")]
    assert got == [("a b c de", 4, 2), ("f", 1, 0), ("g h", 2, 2), ("i", 1, 1)]


def test_job_on_stored_pages(spark, small_dir):
    """The stored pages have one article element each, so its text is known."""
    pages = {r.page_id: r.html or "" for r in jobs.table(spark, small_dir, "pages").collect()}
    got = jobs.article_texts(spark, small_dir).collect()
    assert len(got) == len(pages)
    for r in got:
        inner = re.search("<article>(.*)</article>", pages[r.page_id], re.S)
        text = re.sub("<(?!/?b>)[^>]*>", " ", inner[1] if inner else "").replace("<b>", "").replace("</b>", "")
        assert r.text == " ".join(html.unescape(text).split()) and r.n_chars == len(r.text)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "y"), (None, f"<article>{'<p>é</p>' * 200_000}</article>", None)]
    got = extract_text(spark.createDataFrame(rows, "page_id bigint, html string, text string")).collect()
    assert sorted(len(r.text) for r in got) == [0, 0, 399_999]
    assert extract_text(spark.createDataFrame([], "page_id bigint, html string")).count() == 0
