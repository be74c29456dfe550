from __future__ import annotations

from brewlens.llm.html_text import extract_text, main_text, page_texts

ARTICLE = "A long first paragraph of the article that says what it is about."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">A menu entry of some length</a></li></ul></nav>
<!-- <p>hidden</p> --><div id="cookie-notice">We use cookies, and say so at some length in this notice.</div>BODY
<aside>Side text that is about as long as a paragraph of the article.</aside>
<section class="comments"><p>A reader's comment that is about as long as a paragraph.</p></section><footer>&copy; 2025</footer></body></html>"""


def test_article_between_boilerplate():
    body = f"<h1>Tea &amp; milk</h1><p><b>{ARTICLE}<br><p>Short.</p><div class='ad'>Buy now</div><p> More\n\t&nbsp;words </p><form><label>Name</label></form>"
    want = f"Tea & milk\n{ARTICLE}\nShort.\nMore words"
    assert main_text(PAGE.replace("BODY", f"<article>{body}</article>")) == want
    assert main_text(PAGE.replace("BODY", f"<div class=content>{body}</div>")) == want


def test_unclosed_elements_and_pages_without_text():
    assert main_text(f"<nav><ul><li>Menu<article><p>{ARTICLE}") == ARTICLE
    assert main_text(f"<p class=notice>Notice<p>{ARTICLE}") == ARTICLE
    assert main_text(f"<form><p>{ARTICLE}</p></form>") == ARTICLE
    assert main_text("a < b &lt;c&gt; &#8364;") == "a < b <c> €"
    for page in (None, "", " ", "<nav>Menu</nav>", "<script>var a = 1", "<!-- never closed <p>text</p>", "<"):
        assert main_text(page) in ("", "<")


def test_very_long_pages_take_linear_time():
    assert main_text("<p>word " * 100_000).count("\n") == 99_999
    for page in ("<a " * 300_000, "<a '>" * 100_001, '<div class="ad">' * 50_000, "<!--" * 100_000, "<script>" * 100_000):
        assert main_text(page) == ""


def test_rows_stay_as_they_are(spark):
    rows = [(1, "<p>x y</p>", "old"), (1, "<p>x y</p>", "old"), (None, None, None), (2, "", "old")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    got = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert got == sorted([(1, "<p>x y</p>", "x y")] * 2 + [(None, None, ""), (2, "", "")], key=str)
    assert extract_text(pages.limit(0)).count() == 0


def test_every_page_has_its_article(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()
    got = page_texts(spark, f"{data_root}/odd").collect()
    assert len(got) == len(pages)
    html = {p["page_id"]: p["html"] for p in pages}
    for row in got:
        assert row["n_chars"] == len(row["text"])
        assert row["text"].count("\n") == (html[row["page_id"]] or "").split("<article>")[-1].split("</article>")[0].count("<p>")
