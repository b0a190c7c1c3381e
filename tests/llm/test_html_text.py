"""Main text of web pages; every page here is made up for the test."""

import pytest

from voltaic.llm.html_text import extract_text, main_text

PARAGRAPH = "A sentence that goes on for a while, with a comma; and one more. "


@pytest.mark.parametrize("page,text", [
    (None, ""),
    ("", ""),
    ("no markup, only words", "no markup, only words"),
    ("<article></article><p>Beside an empty article.", ""),
    ("<article><h1> A&amp;B\n\n c </h1><p>x<br>y<p>z <b>b<p>&lt;p&gt;</article><p>after", "A&B c\nx y\nz b\n<p>"),
    ("<body><article><header><h1>T</h1></header><p>x</p><footer>f</footer></article></body>", "T\nx"),
    ("<main><p>x</p><script>if (a < b) '</p>'</script><style>p{}</style><!-- <p>no</p> --><p hidden>h</p><p>y</main>", "x\ny"),
    ("<article><p>x</p></article><article class='comment'><p>Not so!</p></article>", "x"),
    ("</div></p><article><p>x</p></i></div><p>y</p>", "x\ny"),
    ("<article><p>x <span", "x"),
])
def test_marked_up_articles(page, text):
    assert main_text(page) == text


def test_paths_of_a_page_without_an_article_element():
    body = "".join(f"<p>{PARAGRAPH}</p>" for _ in range(4))
    page = f"""<html><head><title>t</title></head><body class="has-sidebar"><div class="top"><ul><li><a>Home</a><li><a>About</a>
    <li><a>Contact</a></ul></div><div class="x"><h2>Title</h2>{body}<ul><li>one<li>two</ul></div>
    <div class="y"><span>More</span></div><div class="z"><span>Links</span></div><div id="cookie-notice">{PARAGRAPH}</div>
    <div class="reader comments"><p>{PARAGRAPH * 9}</p></div><form>{PARAGRAPH}</form></body></html>"""
    assert main_text(page) == "\n".join(["Title", *[PARAGRAPH.strip()] * 4, "one", "two"])


def test_every_row_keeps_its_columns(spark):
    long = "<article>" + f"<p>{PARAGRAPH}</p>" * 40_000 + "</article>"
    rows = [(1, "<p>x</p>", "old", 5), (1, "<p>x</p>", "old", 5), (None, None, None, None), (2, long, "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, path int")
    found = extract_text(pages)
    assert found.columns == ["page_id", "html", "path", "text"]
    assert sorted((r.page_id or 0, r.path or 0, len(r.text)) for r in found.collect()) == [(0, 0, 0), (1, 5, 1), (1, 5, 1), (2, 1, 40_000 * len(PARAGRAPH) - 1)]
    assert extract_text(pages.limit(0)).count() == 0
