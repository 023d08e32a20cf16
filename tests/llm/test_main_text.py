from __future__ import annotations

import re

import pytest

from screenwise.llm import queries
from screenwise.llm.main_text import main_text, page_text

TAG = re.compile(r"<[^>]*>")


def of_article(source):
    """The blocks of the pages in the test tables: all text between the article's tags."""
    inner = re.search(r"<article>(.*?)(</article>|$)", source or "", re.S)
    if not inner:
        return None
    import html
    parts = re.split(r"</?(?:p|h1)>", inner[1])
    parts = [" ".join(html.unescape(TAG.sub(" " if "<br>" in p else "", p)).split()) for p in parts]
    return "\n".join(p for p in parts if p)


def test_all_pages(spark, folder):
    got = {r.page_id: r for r in queries.page_texts(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(got) == len(rows)
    for r in rows:
        assert got[r.page_id].n_chars == len(got[r.page_id].text)
        want = of_article(r.html)
        if want is not None:
            assert got[r.page_id].text == want


#: Made-up page whose parts besides the story must go, whatever marks them.
PAGE = """<!DOCTYPE html><html><head><title>T</title><meta charset=utf-8></head><body class="has-sidebar">
<header><h1>My site</h1></header><div id="cookie-notice">We use cookies</div><ul class='main-menu'><li>Home<li>News</ul>
<div class="page"><p>Daily slogan</p><h2>Story {i}</h2><p>One &amp; <b>two</b>&nbsp;three<br>four {i}</p>
<!-- <p>gone</p> --><script>if (a < b) document.write("<p>no</p>")</script>
<p>5 < 6 and <a href="/x?a>b">link</a>s {i}</div><div class="ad-box">Buy</div>
<form><p>Name <input name=a></p></form><section id="comments"><p>I said {i}</p></section><aside>More</aside>
<footer>Imprint</footer></body></html>"""


def test_parts_and_template(spark):
    pages = [(i, f"http://a.example/{i}", PAGE.replace("{i}", str(i)), 1) for i in range(12)]
    pages += [(50, None, None, 1), (51, "x", "", 1), (52, "x", "plain &lt;text&gt;\n here", 1), (53, "http://b", "<p>a<p>b", 1)]
    pages += [(100 + i, "http://same.example/", "<h1>Always</h1><p>the same</p>", 1) for i in range(12)]
    got = {r.page_id: r.text for r in main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string, host int")).collect()}
    assert all(got[i] == f"Story {i}\nOne & two three four {i}\n5 < 6 and links {i}" for i in range(12))
    assert got[100] == "Always\nthe same"
    assert (got[50], got[51], got[52], got[53]) == ("", "", "plain <text> here", "a\nb")


def test_long_page_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", "<p>word " * 100_000 + "<" * 1000 + "<a href='" * 1000)],
                                  "page_id long, url string, html string")
    assert main_text(pages).first().text.startswith("word\nword")
    assert main_text(pages.limit(0)).count() == 0


def test_template_text_inside_articles(spark):
    pages = [(i, f"http://a.example/{i}", f"<article><h1>Story {i}</h1><p>Support us</p><p>Text {i}</p></article>")
             for i in range(12)]
    got = main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story {r.page_id}\nText {r.page_id}" for r in got)


STORY = "<h1>Title</h1><p>A long first paragraph of the story.</p><p>And a second one, as long.</p>"
STORY_TEXT = "Title\nA long first paragraph of the story.\nAnd a second one, as long."


@pytest.mark.parametrize("wrapped", [
    '<div class="site has-sidebar"><article>{}</article><div class="sidebar">Buy</div></div>',
    '<div class="site sidebar-right"><article>{}</article><nav>Home</nav></div>',
    '<div style="overflow:hidden"><article>{}</article></div>',
    '<div aria-hidden="false" data-hidden="1"><div>{}</div></div>',
    '<form id="page" action="/"><article>{}</article></form>',
    '<form><div class="menu-layout"><div>{}</div></div><div class="menu"><a href="/">Home</a></div></form>',
    '<div class="post comments-open">{}<div id="comments"><p>I said so.</p></div></div>',
    '<div>{}</div><section id="comments"><p>' + "Much longer than the story. " * 20 + "</p></section>",
    '<article>{}</article><p hidden>Not shown</p><div hidden="hidden"><p>Nor this</p></div>',
])
def test_wrappers_keep_the_story(wrapped):
    assert page_text(f"<html><body>{wrapped.format(STORY)}</body></html>") == STORY_TEXT


def test_an_article_keeps_its_own_sections():
    page = """<body><article><h1>Leaving a job</h1><section class="notice"><p>Notice period is three months.</p></section>
    <section id="social-history"><p>Smokes <a href="/x">rarely</a>, lives alone.</p></section>
    <div class="related"><a href="/1">Other story</a> <a href="/2">And one more</a></div><div class="ad">Buy</div>
    </article><div class="notice">We moved.</div></body>"""
    assert page_text(page) == "Leaving a job\nNotice period is three months.\nSmokes rarely, lives alone."


def test_teaser_articles_beside_the_story():
    teasers = "".join(f"<article><h2>Teaser {i}</h2><p>Read it</p></article>" for i in range(9))
    for page in (f"<div class='story'>{STORY}</div><div>{teasers}</div>",
                 f"<main><div>{STORY}</div>{teasers}</main>",
                 f"<div>{STORY}</div><section class='related'>{teasers}</section>"):
        assert page_text(page) == STORY_TEXT
    assert page_text(teasers).count("Teaser") == 9


def test_template_inside_articles_despite_odd_pages(spark):
    def page(i, slogan):
        return (f"<body><article><h1>Story {i}</h1><p>{slogan}</p><p>Text of {i}</p><p>More of {i}</p>"
                f"<table><tr><td>no {i}</td></tr>{'<tr><td>yes</td></tr>' * (i % 3 + 1)}</table></article></body>")

    pages = [(i, f"http://a.example/{i}", page(i, "Support us")) for i in range(4)]
    pages += [(10, "http://a.example/null", None), (11, "http://a.example/empty", ""),
              (12, "http://a.example/error", "<body><h1>Not found</h1></body>")]
    # Another layout of the same host, and copies of one page, which have no template.
    pages += [(20 + i, f"http://a.example/b{i}", f"<body><div><p>Shop</p><p>Item {i}</p></div></body>") for i in range(4)]
    pages += [(30 + i, f"http://b.example/{i}", page(0, "Support us")) for i in range(4)]
    got = {r.page_id: r.text for r in main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[i] == "\n".join([f"Story {i}", f"Text of {i}", f"More of {i}", f"no {i}", *["yes"] * (i % 3 + 1)])
               for i in range(4))
    assert (got[10], got[11], got[12]) == ("", "", "Not found")
    assert all(got[20 + i] == f"Item {i}" for i in range(4))
    assert all("Support us" in got[30 + i] for i in range(4))
