"""Main-text extraction on made-up pages and on the pages table."""

import re
from html import unescape

import pytest

from lakekit.llm.html_text import extract_pages, main_text, page_texts

LONG = "This is the text of the article and it has many of the words that are in every text of this kind."


def test_page_furniture_is_left_out():
    page = f"""<!DOCTYPE html><html><head><title>T &amp; T</title><style>p > a {{}}</style></head><body class="has-sidebar">
    <header><a href="/">Home</a> {LONG}</header><nav><ul><li><a href="/a">News</a><li><a href="/b">More</a></ul></nav>
    <div class="cookie-notice">{LONG}</div><div id="sidebar"><p>{LONG}</p></div>
    <article><header><h1>Short title</h1></header><p>{LONG}<p>Ok.<br>Next&nbsp;line &lt;b&gt; 1 < 2<div class='ad'>{LONG}</div>
    <script>document.write("</p><p>{LONG}</p>")</script><ul><li>First of all<li>Second</ul><p>Read <a href="x">the report</a> now</p>
    <form>Name <input name=a> <button>Send</button> {LONG}</form><section id=comments><article class="comment"><p>{LONG}</p></article></section></article>
    <aside>{LONG}</aside><!-- {LONG} --><footer>&copy; {LONG}</footer></body></html>"""
    want = ["Short title", LONG, "Ok. Next line <b> 1 < 2", "First of all", "Second", "Read the report now"]
    assert main_text(page).split("\n\n") == want


def test_pages_without_article_tag():
    page = f"<body><div><a href=1>One</a></div><div><a href=2>Two</a></div><h1>Title</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><p><a href=3>Next page</a></p></body>"
    assert main_text(page).split("\n\n") == ["Title", LONG, "Short.", LONG]


def test_names_of_containers():
    for name in ("layout has-sidebar", "elementor-widget elementor-widget-text-editor", "no-comments search-results", "sidebar", "widget"):
        assert main_text(f"<div class='{name}'><article><p>{LONG}</p></article></div>") == LONG
        assert main_text(f"<div id='{name}'><p>{LONG}</p></div>") == ("" if name in ("sidebar", "widget") else LONG)
    for name in ("cookie-notice", "main-nav", "post sidebar-wrapper", "widget_2", "related-posts"):
        assert main_text(f"<main><p>{LONG}</p><div class='{name}'><article><p>Other. {LONG}</p></article></div></main>") == LONG
    assert main_text(f"<main><p>{LONG}</p></main><div id='comments'><article><p>{LONG}</p></article></div>") == LONG


def test_sources_in_article():
    sources = "".join(f"<li><a href='/{n}'>Source {n}</a></li>" for n in range(5))
    assert main_text(f"<article><p>{LONG}</p><ol>{sources}</ol></article>").split("\n\n") == [LONG, *(f"Source {n}" for n in range(5))]


def test_languages_without_known_stop_words():
    texts = {
        "ru": "Вчера вечером жители города собрались на площади, чтобы обсудить планы строительства нового моста через реку.",
        "pl": "Wczoraj wieczorem mieszkańcy miasta zebrali się przed ratuszem, żeby omówić plany budowy nowego mostu przez rzekę.",
        "zh": "昨天晚上，市民聚集在广场上，讨论在河上修建新桥的计划，市长回答了许多问题。",
    }
    for text in texts.values():
        page = f"<body><nav><a href=1>1</a></nav><div><a href=2>2</a></div><h1>T</h1><p>{text}</p><p>{text}</p><p>{text}</p><footer>{text}</footer></body>"
        assert main_text(page).split("\n\n") == ["T", text, text, text]
    page = f"<body><p>{LONG}</p><p>{LONG}</p><p>{texts['pl']}</p><p>{LONG}</p><p>{texts['ru']}</p></body>"
    assert main_text(page).split("\n\n") == [LONG, LONG, texts["pl"], LONG, texts["ru"]]


def test_code_and_tables_without_article_tag():
    code = "for row in table.rows: total = total + row.price * row.amount; print(row.name, total, row.price)"
    cells = [f"{n}.50" for n in range(12)]
    table = "<table>" + "".join(f"<tr><td>{c}</td></tr>" for c in cells) + "</table>"
    small_print = "Copyright 2020 Example Ltd. Privacy Policy, Imprint, Terms, Contact, Careers, Press, Investors, Partners."
    page = f"<body><p>{LONG}</p><pre>{code}</pre>{table}<div>{small_print}</div><nav>Menu</nav></body>"
    assert main_text(page).split("\n\n") == [LONG, code, *cells]


def test_page_of_short_blocks():
    page = "<body><nav><a href=1>Home</a></nav><p>Roses are red.</p><p>Violets are blue.</p><p><a href=2>More</a></p><footer>2020</footer></body>"
    assert main_text(page) == "Roses are red.\n\nViolets are blue."


def test_broken_markup():
    assert main_text(None) == main_text("") == main_text(" <!-- x -->") == ""
    assert main_text(f"<article><p>{LONG}<b>bold<p title='a>b'>It's</p></b></i><p class=x don't>{LONG}") == f"{LONG}bold\n\nIt's\n\n{LONG}"
    assert main_text(f"<article><p>{LONG}</p><script>never closed {LONG}") == LONG
    assert main_text(f"<article><p>{LONG}</p><!-- never closed {LONG}") == LONG
    assert len(main_text("<article>" + "<b>x <i>" * 50_000 + "<p 'a" * 20_000)) > 99_000


def test_whole_table(spark, small_dir):
    html = {r.page_id: r.html or "" for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    got = page_texts(spark, small_dir).collect()
    assert len(got) == len(html)
    for r in got:
        article = re.search("<article>(.*)</article>", html[r.page_id], re.DOTALL)[1]
        parts = [" ".join(unescape(re.sub("<[^>]*>", " " if "<br" in p else "", p)).split()) for p in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(p for p in parts if p), r.page_id
        assert r.n_chars == len(r.text)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, "u", f"<p>{LONG}</p>", "x"), (None, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(str, extract_pages(pages).collect())) == sorted(f"Row(page_id={i}, url={u!r}, text={t!r})" for i, u, t in [(1, None, ""), (1, "u", LONG), (None, "u", "")])


@pytest.mark.parametrize("name", ["sidebar-left", "ad-slot", "ad-unit", "nav-main", "cookie-message", "newsletter-form", "comment-form", "user-comments", "article-share"])
def test_names_of_other_parts(name):
    assert main_text(f'<div class="{name}"><p>Other {LONG}</p></div><article><p>{LONG}</p><div id="{name}"><p>Other {LONG}</p></div></article>') == LONG


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "with-nav", "without-ads", "sidebar-layout", "shadow", "navigator"])
def test_names_of_layouts(name):
    assert main_text(f'<div class="{name}"><p>{LONG}</p></div>') == LONG
