"""Main texts of made-up pages, and hosts whose pages agree on a container."""

import pytest

from docketflow.llm.html_extraction import Page, extract, winning_paths

BLOG = """<html><body class="single postid-12 has-sidebar"><header class="site-header"><h2>My site</h2></header>
<div class="content-sidebar-wrap"><main><article class="post-12 post"><header><h1>Title &amp; more</h1></header>
<div class="entry"><p>First para<wbr>graph is <em>h</em>ere.<p>Second&nbsp;one,
with a <a href="x">link</a>.</div><footer>Posted in x</footer></article>
<section id="comments"><article><p>I disagree. </p></article></section></main>
<aside>About me</aside></div><div class="cookie-notice">We use cookies</div><footer>&copy;</footer></body></html>"""

PAGES = {
    BLOG: "Title & more First paragraph is here. Second one, with a link.",
    BLOG.replace("I disagree.", "I disagree. " * 100): "Title & more First paragraph is here. Second one, with a link.",
    '<form id="aspnetForm"><div class="menu"><a href=1>A</a></div><h1>T</h1><div>Body<br>next</div><input value=z></form>': "T Body next",
    "<body><div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a> <a href=4>Four</a></div><p title=it's>It's <b>bold</p> tail": "It's bold tail",
    "<p>a<script>var x = '</p><p>no';</script>b<style>p{}</style><p>c<!-- d --><p>e<!-- f": "ab c e",
    "a < b &lt;x&gt; <a hre": "a < b <x>",
    "<ul><li>one<li>two</ul><table><tr><td>3<td>4</table>": "one two 3 4",
    "<nav>only a menu</nav>": "", "": "", "<p>": "",
    "<div>" * 20_000 + "deep" + "<b class=x>" * 20_000: "deep",
}


@pytest.mark.parametrize("html", PAGES, ids=range(len(PAGES)))
def test_text_of_one_page(html):
    page = Page(html)
    assert page.words([page.container()]) == PAGES[html]


def test_pages_follow_the_container_of_their_host(spark):
    # The remarks below the short article have no telling name; only the other pages show that they are not the text.
    page = lambda article, remarks: f'<body><div class="story s{len(article)}"><p>{article}</div><div class="below"><p>{remarks}</div>'
    rows = [(k, f"https://News.example.com/{k}", page(f"long story {k} " * 50, "short"), "clash") for k in range(8)]
    rows += [(8, "https://news.example.com/8", page("brief", "many remarks " * 90), ""), (9, "https://other.example.com/", page("brief", "many remarks " * 90), "")]
    rows += [(10, "https://news.example.com/10", "<body><p>another layout", ""), (11, None, None, None), (12, "::", "", ""), (9, "https://other.example.com/", "<p>again", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    votes = {r["host"]: [(p["path"], p["votes"]) for p in r["paths"]] for r in winning_paths(pages).collect()}
    assert votes["news.example.com"] == [("body/div.s0.story", 8), ("body/div.below", 1)]
    got = sorted((r["page_id"], r["text"].strip()[:12]) for r in extract(pages).collect())
    assert got[:8] == [(k, f"long story {k}") for k in range(8)]
    assert got[8:] == [(8, "brief"), (9, "again"), (9, "many remarks"), (10, "another layo"), (11, ""), (12, "")]
    assert extract(pages.limit(0)).isEmpty()
