"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

from tripflow.llm.main_text import extract_pages, follow_neighbours, main_blocks

SENTENCE = "This is the text of the article, and it goes on for so long that it can stand on its own."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t = "<p>no</p>";</script></head>
    <body class="with-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div id="cookie-notice">{SENTENCE}</div><div class="topAd">{SENTENCE}</div>
    <main><article><h1><a href="#">Caf&eacute;&nbsp;&amp;lt;</a></h1><p><b>Short.<br><p>{SENTENCE}</p><!-- no <p>no</p> -->
    <p>a  <i>b</i>c\n\td</p><ul><li><a href="1">see</a></li><li>a point</li></ul><form>Your name <input></form><p hidden>no</p>
    </article><aside>{SENTENCE}</aside><section class="comments"><article>{SENTENCE}</article></section></main>
    <footer>&copy; {SENTENCE}</footer>"""
    assert main_blocks(page) == ["Café &lt;", "Short.", SENTENCE, "a bc d", "a point"]


def test_blocks_without_marked_article_follow_their_neighbours():
    page = f"""<div><a href="1">Home</a> <a href="2">News</a></div><p>Menu</p><p><a>More news</a></p>
    <h2>Title</h2><p>{SENTENCE}<p>Short.<div>{"zxcv " * 20}</div><div>Offer</div>"""
    assert main_blocks(page) == ["Title", SENTENCE, "Short."]
    assert follow_neighbours([None, False, None, True, None, None, False]).tolist() == [False, False, True, True, True, False, False]


def test_other_languages_and_broken_markup():
    russian = "Съешь же ещё этих мягких французских булок да выпей чаю " * 2
    assert main_blocks(f"<p>{russian}</p><p>Да</p>") == [russian.strip(), "Да"]
    assert main_blocks("a < b &lt;p&gt; <3") == ["a < b <p> <3"]
    assert main_blocks("<!-->x<!-- y --!> z</div></p>") == ["x z"]
    assert main_blocks("x<script>never closed") == main_blocks("x<!-- never closed") == main_blocks("x<a title='never closed>") == ["x"]
    for text in ("<div>" * 100_000, "<a ='" * 100_000, "<!--" * 100_000, "<" * 100_000 + "p"):
        main_blocks(text)


def test_every_page_has_a_row(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, "", "x"), (2, "v", "<p>日本 🎉</p>", "x"), (3, "w", f"<p>{'a ' * 500_000}</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [(r["page_id"], r["text"][:4], r["n_chars"]) for r in extract_pages(pages).collect()]
    assert got == [(1, "", 0), (1, "", 0), (None, "", 0), (2, "日本 🎉", 4), (3, "a a ", 999_999)]
    assert extract_pages(pages.limit(0)).count() == 0
