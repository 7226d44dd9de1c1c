"""Main text: an article between all kinds of other things, and pages that are hardly pages."""

from __future__ import annotations

import pytest

from ledgerloom.llm.main_text import extract, extract_pages, fit, learn_weights

ARTICLE = ("<h1>Head&shy;line</h1><p>First <b>par</b>agraph with\n  <a href=x>a link</a> &amp; more words for a test.</p>"
           "<ul><li>one item<li>two item</ul><p>Second paragraph<br>ends here with several words as well.</p>")
TEXT = ("Head\xadline First paragraph with a link & more words for a test. one item two item "
        "Second paragraph ends here with several words as well.")
AROUND = ('<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header><p>Site name</p></header>'
          '<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies to improve all</div>'
          '<{0}>{1}<div class="ad">Buy this great product today</div></{0}><aside>Read also</aside><form><label>Mail</label>'
          '<input></form><section class="comments"><p>Nice post, I wrote a long comment about it, thanks a lot for '
          'all of that.</p></section><script>var t="</p>";</script><footer>&copy; all of us</footer></body></html>')


@pytest.fixture(scope="module")
def weights():
    return learn_weights([AROUND.format("article", ARTICLE)] * 20)


def test_the_article_alone_is_left(weights):
    assert extract(AROUND.format("article", ARTICLE), weights) == TEXT
    assert extract(AROUND.format("div", ARTICLE), weights) == TEXT


@pytest.mark.parametrize("tag", ["article", "div"])
def test_nothing_inside_an_article_parts_it(weights, tag):
    """Opening and closing words are fewer than those of the advert, form and links between them."""
    between = ('<div class="ad">' + "buy this now " * 20 + "</div><form>" + "your mail " * 20 + "</form>"
               "<figure><picture><source><source><img></picture></figure>")
    links = "<ul>" + "".join(f"<li><a href=x>{word}</a></li>" for word in "alpha beta gamma delta".split()) + "</ul>"
    article = f"<h1>Headline</h1>{between}<p>Opening words.</p>{links}{between}<p>The end.</p>{links}"
    assert extract(AROUND.format(tag, article), weights) == (
        "Headline Opening words. alpha beta gamma delta The end. alpha beta gamma delta")


def test_menus_without_a_mark_stay_outside(weights):
    menu = "<ul>" + "<li><a href=x>Some other page</a></li>" * 5 + "</ul>"
    page = f"<body>{menu}<div>{menu}</div><div><p>The text of the page.</p></div><div>{menu}</div></body>"
    assert extract(page, weights) == "The text of the page."


@pytest.mark.parametrize("page", [
    "<form><nav>Menu</nav><h1>Title</h1><p>All of the text.</p></form>",
    "<h1>Title</h1><form><nav>Menu</nav><p>All of the text.</p></form>",
    '<div class="with-sidebar"><h1>Title</h1><p>All of the text.</p><div class="sidebar">More</div></div>',
    '<div class="widget"><article><h1>Title</h1><p>All of the text.</p></article></div>',
    '<aside>Read also<main>Title<p>All of the text.</main>Read also</aside>',
    "<article><h1>Title</h1><form><input><p>All of the text.</p></article>",
    '<h1>Title</h1><p class="notice">We use cookies<p>All of the text.</p>',
    "<head><title>T</title><body><h1>Title</h1><p>All of the text.</p>"])
def test_what_holds_the_article_is_no_aside(weights, page):
    assert extract(page, weights) == "Title All of the text."


def test_long_comments_and_teasers_stay_outside(weights):
    comments = '<div class="comments"><article class="comment-body">' + "I think so too. " * 50 + "</article></div>"
    teasers = '<div class="related"><article>Read this</article><article>Or that</article></div>'
    text = "The text of the page has some more words than a teaser."
    assert extract(f"<h1>Title</h1><p>{text}</p>{comments}", weights) == f"Title {text}"
    assert extract(f"<article><h1>Title</h1><p>{text}</p></article>{teasers}{comments}", weights) == f"Title {text}"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>", ""), ("<p>x<!-- y", "x"), ("<script>never closed", ""),
    ("<p>a</i></p></div><p>b", "a b"), ("<nav>menu only</nav>", ""), ("1 < 2 &lt; 3", "1 < 2 < 3"),
    ('<p>a<svg class="x" href="a>b"/>b</p><p>c<svg><text>no</text></svg>d</p>', "ab cd"), ("<p>a<math/>b</p>", "a b"),
    ("<p>As <math><semantics><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>\\frac12</annotation></semantics></math> is</p>",
     "As 1 2 is")])
def test_odd_pages(weights, page, text):
    assert extract(page, weights) == text


def test_tables(spark):
    pages = spark.createDataFrame([(1, AROUND.format("article", ARTICLE), "x"), (2, None, "y"), (2, "", "z")],
                                  "page_id long, html string, n_chars string")
    rows = extract_pages(pages, fit(pages))
    assert rows.columns == ["page_id", "n_chars", "text"]
    assert sorted((r.page_id, r.text) for r in rows.collect()) == [(1, TEXT), (2, ""), (2, "")]
    assert extract_pages(pages.filter("false"), fit(pages.filter("false"))).count() == 0
