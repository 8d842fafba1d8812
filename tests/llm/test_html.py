"""Blocks of pages, and main texts of pages with known parts."""

import random

import numpy as np
import pytest

from tidewire.llm.html_blocks import blocks
from tidewire.llm.html_text import compose, extract_text, fit_labeller, vectors

WORDS = "river stone walks under bright morning while seven boats carry old letters home again".split()
PAGE = """<!doctype html><html><head><title>Head</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header class="top"><p>Site name</p></header><div class="menu"><ul><li><a href="/">Home</a><li><a href="/b">News</a></ul></div>
<div class="cookie-notice">We use cookies.</div>
<article><h1>Title &amp; more</h1><p>First   <b>bold</b>&nbsp;part<br>goes on.<p>Second &lt;part&gt; is here, also quite long.
<div class="ad">Buy this now</div><p>Third part of the text.</p></article>
<section id="comments"><div class="comment"><p>I liked it a lot.</p></div></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; Site</footer></body></html>"""
TEXT = "Title & more\n\nFirst bold part goes on.\n\nSecond <part> is here, also quite long.\n\nThird part of the text."


@pytest.fixture(scope="module")
def labeller():
    return fit_labeller([" ".join(WORDS * 30)])


def test_blocks():
    assert [b[0] for b in blocks("a<!-- x > y --> b<p>c<p>d <i>e</i>f<script>g</script><textarea>h</textarea><a title='>'>i</a> &am")] == ["a b", "c", "d ef i &am"]
    assert blocks(None) == blocks("") == blocks("<p> </p><br>") == []
    assert [b[0] for b in blocks("2 < 3 <p>unclosed <b")] == ["2 < 3", "unclosed"]


@pytest.mark.parametrize(
    "html, shown",
    [
        ("<p>a <svg class='i'/> b</p><p>c</p><svg><text>no</text></svg><p>d", ["a b", "c", "d"]),
        ("<p>a <svg-icon name=x></svg-icon> b</p><p>c", ["a", "b", "c"]),
        ("<p>a <math/> b</p><p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='tex'>x=2</annotation></semantics></math> then", ["a b", "If x=2 then"]),
        ("<!doctype html><html><head><meta charset=utf-8><title>T</title><link rel=x><style>p{}</style><h1>a</h1><p>b", ["a", "b"]),
        ("<head><title>T</title>\n a <p>b", ["a", "b"]),
        ("<head><script/>var no</script><title>T</title></head><body><p>a", ["a"]),
    ],
)
def test_short_forms_of_pages(html, shown):
    found = blocks(html)
    assert [b[0] for b in found] == shown
    assert not any("<head>" in b[1] for b in found)


def test_held_out_layouts(labeller):
    rng, right, n = random.Random(123), 0, 0
    for _ in range(300):
        html, labels = compose(rng, WORDS * 50)
        found = labeller.label([vectors(blocks(html))])[0]
        right, n = right + (found == np.array(labels)).sum(), n + len(labels)
    assert right / n > 0.99


STORY = "".join(f"<p>{' '.join(WORDS[i:] + WORDS)}.</p>" for i in range(5))
SIDE = '<div class="sidebar"><ul><li><a href="/">Home page</a></li><li><a href="/n">News</a></li></ul></div>'
COMMENTS = '<div id="comments"><div class="comment"><p>I liked it a lot.</p></div></div>'


@pytest.mark.parametrize(
    "html",
    [
        f'<html class="no-js sidebar"><body class="has-sidebar"><header><p>Site</p></header><article>{STORY}</article>{SIDE}{COMMENTS}</body></html>',
        f'<html><body class="right-sidebar comments-open"><div class="content">{STORY}</div>{SIDE}{COMMENTS}</body></html>',
        f'<html><body><a href="#c">Skip</a><div class="has-sidebar comments-open"><article>{STORY}</article>{SIDE}{COMMENTS}</div></body></html>',
        f'<html><body><div class="layout has-sidebar">{STORY}{SIDE}{COMMENTS}</div><footer>Foot text</footer></body></html>',
        STORY,
    ],
)
def test_articles_in_frames_named_for_other_parts(labeller, html):
    page = blocks(html)
    own = labeller.label([vectors(page)])[0]
    assert [b[0] for b, k in zip(page, own) if k] == [b[0] for b in blocks(STORY)]


@pytest.mark.parametrize("html", [" ".join(WORDS), f"<p>{' '.join(WORDS)}</p>", "<p>Hello there.</p>", "one line\nand another"])
def test_pages_of_nothing_but_text(labeller, html):
    assert labeller.label([vectors(blocks(html))])[0].all()


def test_pages(spark, labeller):
    rows = [(1, "u", PAGE, "old"), (2, None, None, None), (3, "u", "", None), (1, "u", PAGE, None), (4, "u", "<article>" + "<p>One more line of the story.</p>" * 3000 + "</article>", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(df, labeller=labeller).collect()
    texts = sorted((r.page_id, r.text) for r in got)
    assert texts[:4] == [(1, TEXT), (1, TEXT), (2, ""), (3, "")]
    assert texts[4][1].count("\n\n") == 2999
    assert extract_text(df.limit(0), labeller=labeller).count() == 0
