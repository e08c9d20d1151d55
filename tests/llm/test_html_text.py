"""Main text of made-up pages of several designs, and the minimum cut against all labellings."""

from __future__ import annotations

import itertools
import random

import pytest

from tabfit.llm.html_text import content_blocks, extract_text
from tabfit.llm.minimum_cut import best_labels

BODY = ["The harbour at dawn", "Fishing boats leave the harbour long before the sun is up, and the market opens when they return.", "So it goes.",
        "Nobody remembers who built the first pier, but its stones are older than the church & the town hall.", "Tools: nets, ropes", "The end."]
ARTICLE = ("<h1>The harbour at dawn</h1><p>Fishing boats leave the <a href=/h>harbour</a> long before the sun is up,\n   and the market <b>opens</b> when they return.<p>So it&nbsp;goes.</p>"
           "<p>Nobody remembers who built the first pier, but its stones are older than the church &amp; the town&#32;hall.</p><ul><li>Tools: nets, ropes</ul><p>The end.</p>")
LONG = "This reader wrote a long and thoughtful reply about the pier, with whole sentences. It goes on for a while. "
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'

PAGES = {
    "semantic": f'<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><h2>The Daily</h2></header><nav>{MENU}</nav><div class="ad">Buy now. It is cheap.</div>'
                f'<article>{ARTICLE}</article><aside><p>{LONG}</p></aside><footer>&copy; The Daily</footer></body></html>',
    "classes": f'<body><div id="topMenu">{MENU}</div><div class="page-wrap"><div class="post-content">{ARTICLE}</div><div class="sidebar"><p>{LONG}</p></div>'
               f'<div id="comments"><h3>Comments</h3><article class="comment"><p>{LONG * 9}</p></article></div></div><div class="site-footer"><p>Made by us.</p></div>',
    "plain": f'<body><div>{MENU}</div><div><div>{ARTICLE}</div></div><div class="cookie-notice"><p>We use cookies. You may accept them all.</p><button>Yes</button></div><div>All rights reserved</div>',
    "inside": f'<main><header>{ARTICLE[:28]}</header>{ARTICLE[28:90]}<script>var t = "</p>";</script>{ARTICLE[90:]}<div class="share">Share this. Tell all.</div><form><p>Write to us. We read it.</p><input></form></main>',
    "one form": f'<form id="aspnetForm"><div role="navigation">{MENU}</div><div class="story">{ARTICLE}</div><div role="complementary"><p>{LONG}</p></div></form>',
    "cut off": f'<nav>{MENU}</nav><article class="post">{ARTICLE}</article><!-- x --><footer>&copy; a.example &am',
    "hidden": f'<article>{ARTICLE}<p hidden>{LONG}</p><p style="display: none">{LONG}</p></article><noscript><p>{LONG}</p></noscript><textarea><p>x.</textarea>',
}


@pytest.mark.parametrize("design", PAGES)
def test_main_text(design):
    assert content_blocks(PAGES[design]) == BODY


def test_pages_table(spark):
    odd = {100: None, 101: "", 102: "no markup at all, but a sentence of some length.", 103: "<<>><a b='", 104: "<div>" * 2000 + "Deep down there is one sentence to be read.", 105: f"<nav>{MENU}</nav>",
           106: "<article>" + "<p>One more line of text.</p>" * 20_000 + "</article>", 107: "\x00 &#0; &#xD800; &bogus; 1 < 2 and 3 > 2, as everyone knows."}
    rows = [(i, "u", page, None) for i, page in enumerate(PAGES.values())] + [(i, None, page, 1) for i, page in odd.items()]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int").repartition(3)).collect()}
    assert all(got[i].text == "\n".join(BODY) and got[i].url == "u" for i in range(len(PAGES))) and len(got) == len(rows)
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert [got[i].text for i in (100, 101, 103, 105)] == ["", "", "", ""] and got[102].text == odd[102] and got[104].text.startswith("Deep")
    assert got[106].text.count("\n") == 19_999 and got[107].text.endswith("1 < 2 and 3 > 2, as everyone knows.")


def test_minimum_cut():
    rng = random.Random(1)
    for _ in range(2000):
        n = rng.randint(1, 8)
        gains = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(rng.randrange(n), rng.randrange(n), rng.randint(0, 6)) for _ in range(rng.randint(0, 14))]
        value = lambda chosen: sum(g for g, c in zip(gains, chosen) if c) - sum(w for i, j, w in edges if chosen[i] != chosen[j])
        assert value(best_labels(gains, edges)) == max(map(value, itertools.product([False, True], repeat=n)))
