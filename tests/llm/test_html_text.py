"""Main text of small pages with known articles."""

from __future__ import annotations

import time

from civicmood.llm import html_text

FIRST = "The harbour opened again on Monday, after weeks of repairs, and the first boats came in."
SECOND = "Fishers, traders and visitors filled the quay, while the band played until late, as it always does."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>News</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><h2>The Paper</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">Sport</a></ul></nav>
    <div class="cookie notice">We use cookies, many cookies, and more cookies than you would ever think.</div>
    <div id="content"><h1>Harbour&nbsp;open &amp; busy</h1><p>{FIRST}<br>Next   line.
    <p><b>{SECOND}<p>Short.</p><!-- <p>hidden</p> --><aside>Read also this, that, and the other story of today.</aside>
    <form><p>Your name, your mail, your wishes for the paper.</p></form></div>
    <section class="comments"><p>I think, as a reader, that boats are nice, and large, and loud.</p></section>
    <div class="ad">Buy boats, nets, ropes, and hooks.</div><footer>&copy; The Paper, all rights, all seas.</footer></body></html>"""
    assert html_text.main_text(page) == f"Harbour open & busy\n\n{FIRST} Next line.\n\n{SECOND}\n\nShort."


def test_siblings_with_enough_points_are_kept():
    page = f"<body><div><p>{FIRST}</p><p>{SECOND}</p></div><div><p>{FIRST}</p></div><div><a href='/x'>More, more, more of this</a></div></body>"
    assert html_text.main_text(page) == f"{FIRST}\n\n{SECOND}\n\n{FIRST}"


def test_headings_and_paragraphs_beside_the_main_block_are_kept():
    many = f"<p>{FIRST}</p><p>{SECOND}</p>" * 5
    page = f"<body><div><h1>Title</h1><div>{many}</div><p>Last words.</p><p><a href='/x'>More of this</a></p></div></body>"
    assert html_text.main_text(page) == "\n\n".join(["Title", *[FIRST, SECOND] * 5, "Last words."])


def test_frames_with_marked_names_are_kept():
    comments = f'<div id="comments"><article><p>{SECOND}</p></article></div>'
    for name in ("content-sidebar-wrap", "content has-sidebar", "post comments-open"):
        assert html_text.main_text(f'<div class="{name}"><main><p>{FIRST}</p>{comments}</main></div>') == FIRST
        assert html_text.main_text(f'<div class="{name}"><div><p>{FIRST}</p></div><div class="share">Share, like, send</div></div>') == FIRST
    assert html_text.main_text(f'<div><p>{FIRST}</p></div><div class="comments">{f"<p>{SECOND}</p>" * 5}</div>') == FIRST


def test_a_page_inside_one_form_is_kept():
    search = "<form><input><p>Search, find, and look up</p></form>"
    page = f'<body><form id="aspnetForm"><div class="menu">Home, News</div><div id="main"><p>{FIRST}</p><p>{SECOND}</p></div></form></body>'
    assert html_text.main_text(page) == f"{FIRST}\n\n{SECOND}"
    assert html_text.main_text(f"<body>{search}<div><p>{FIRST}</p></div></body>") == FIRST


def test_headings_do_not_mark_their_sections():
    page = f"""<article><header><h1>History of ads</h1></header><h2 id="related-work">Related work</h2><p id="share-prices">{FIRST}</p>
    <section id="social-history"><p>{SECOND}</p></section><div id="comment-list"><p>{FIRST}</p></div><div id="ad-slot-3">Buy, buy</div></article>"""
    assert html_text.main_text(page) == f"History of ads\n\nRelated work\n\n{FIRST}\n\n{SECOND}"


def test_broken_pages_take_time_in_proportion():
    # Each of these once took time with the square of its length.
    parts = ["<a ", '<a "', "<a", "<!", "<a '\"", "</p>", "<div>x", "<div></p>", "<b>y", "<p ='", "<!--"]
    start = time.perf_counter()
    for part in parts:
        html_text.main_text(f"<p>{FIRST}</p>" + part * (1_000_000 // len(part) // 10))
    assert time.perf_counter() - start < 20


def test_odd_markup():
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("just text, 3 < 4") == "just text, 3 < 4"
    assert html_text.main_text("<p>one, two<script>x") == "one, two"
    assert html_text.main_text('<p title="a>b">in</p><p title="open>after</p>') == "in\n\nafter"
    assert html_text.main_text("<div>" * 20000 + "deep, text" + "</div>" * 20000) == "deep, text"
    long = "word, " * 50000
    assert html_text.main_text(f"<article><p>{long}</p></article>") == long.strip()


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", f"<article><p>{FIRST}</p></article>", 5), (1, None, None, 5), (None, "v", "", None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long")
    got = html_text.extract_text(df).collect()
    assert sorted(map(str, got)) == sorted(str(r) for r in df.selectExpr(
        "page_id", "url", f"if(html <> '', '{FIRST}', '') as text", f"if(html <> '', {len(FIRST)}L, 0L) as n_chars").na.fill("", ["text"]).na.fill(0, ["n_chars"]).collect())
    assert html_text.extract_text(df.limit(0)).count() == 0
