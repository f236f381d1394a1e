"""Main text of pages that are made up for the tests."""

from __future__ import annotations

import pytest

from storelens.llm.main_text import extract_text, main_text

LONG = "It was the first day of the year and the people of the town were out in the snow, as they are on every such day."
MENU = "<ul><li><a href='/a'>News</a></li><li><a href='/b'>Sport and more</a></li></ul>"
PAGES = {
    "article element": (
        f"<head><title>T</title></head><body><nav>{MENU}</nav><div class='ad'>Buy the best of it now.</div><article><h1>Snow</h1>"
        f"<p>{LONG}</p><p>So.</p></article><footer>&copy; me</footer>",
        ["Snow", LONG, "So."],
    ),
    "no article element": (
        f"<body class='has-sidebar'><div id=top>{MENU}</div><div><h2>Snow</h2><p>{LONG}<p>Short.<p>{LONG}</div><div class='post-comments'><p>{LONG}</p></div>"
        "<div>\N{COPYRIGHT SIGN} 2024 Somebody</div>",
        ["Snow", LONG, "Short.", LONG],
    ),
    "asides within": (
        f"<main><header><h1><a href='/x'>A title</a></h1></header><p>{LONG}</p><aside>{LONG}</aside><div class='newsletter-box'>{LONG}</div>"
        f"<form><p>{LONG}</p></form><p>End</p><section id='comments'><article class='comment'>{LONG}</article></section></main>",
        ["A title", LONG, "End"],
    ),
    "markup and references": (
        "<article><p>a &amp;amp; b &lt;i&gt; &eacute;&#8364;\n\t<b>bo</b>ld<br>new&nbsp;line<!-- <p>no</p> --><script>if (a<b) '</p>'</script></p>"
        "<style>p{}</style><p> \n </p><p>x < y</p></article>",
        ["a &amp; b <i> é€ bold new line", "x < y"],
    ),
    "only short blocks": ("<p>Hello</p><p>there</p>", ["Hello", "there"]),
    "no markup": ("just  text", ["just text"]),
    "cut off": (f"<article><p>{LONG}</p><p>The en", [LONG, "The en"]),
    "another script": ("<nav><a href=x>x</a></nav><article><p>雪が降る</p></article>", ["雪が降る"]),
    "left open": (f"<article><p><b>One<br><p>{LONG}</p></article><footer>{LONG}</footer>", ["One", LONG]),
    "a link left open": (f"<article><p><a href=x>One</p><p>{LONG}</p></article>", [LONG]),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, blocks = PAGES[name]
    assert main_text(html).split("\n\n") == blocks


def test_odd_rows_and_columns(spark):
    html = PAGES["article element"][0]
    rows = [(1, "u", html, 5), (1, "u", html, 5), (None, None, None, None), (2, "", "", 0), (3, "v", f"<p>{LONG * 20_000}", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = [tuple(row) for row in extract_text(pages).collect()]
    text = f"Snow\n\n{LONG}\n\nSo."
    assert got[:4] == [(1, "u", text, len(text))] * 2 + [(None, None, "", 0), (2, "", "", 0)]
    assert got[4][3] == len(LONG) * 20_000 and extract_text(pages.limit(0)).count() == 0
