"""Main text of made-up pages, and laws of inferred wrappers."""

import json
import random
import re

import pytest
import regex

from eventflow.llm.html import expression, extract_main_text, fold, infer_wrapper, main_text, page_tokens, slot_places
from eventflow.sources.tables import read_table

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="<p>no</p>";</script></head>
<body class="with-sidebar"><header>No</header><nav><ul><li><a href="/">No</a></ul></nav><!-- <p>no</p> --><div class="ad">No</div>
<article><header><h1>A &amp; B</h1></header><p>one <b>t</b>wo<br>three\n\t  four<p>five&nbsp;&lt;six&gt; <a href="x>y">seven</a>
<form>No<input></form><aside>no</aside><div id="comments"><p>No</div><ul><li>eight<li>nine</ul></article>
<div class="cookie-notice">No</div><footer>&copy; no"""


def plain(spark, pages):
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    return [r.text for r in extract_main_text(frame).orderBy("page_id").collect()]


def test_article_without_noise(spark):
    pages = [("http://a.b/1", ARTICLE), ("http://a.b/2", None), (None, ""), ("http://a.b/1", ARTICLE), ("x", "only text")]
    assert plain(spark, pages) == ["A & B one two three four five <six> seven eight nine", "", "", "A & B one two three four five <six> seven eight nine", "only text"]


@pytest.mark.parametrize("start, end", [
    ('<div class="layout has-sidebar">', "</div>"), ("<form action=x>", "</form>"), ('<div id="header-and-content">', "</div>"),
    ('<form><section class="no-comments">', "</section></form>"),
])
def test_layout_around_articles(start, end):
    other = '<div class="related"><article>No</article></div>'
    page = f"<body>{start}<p>No</p><article><p>one</p><div id=comments><article>No</article></div></article><article>two</article>{other}{end}{other}</body>"
    assert main_text(page, None, None) == "one two"
    assert main_text(f"<div hidden>{page}</div><aside><article>No</article></aside>", None, None) == ""


def test_class_words_do_not_cut_articles():
    page = """<article><h2 id="related-work">Related work</h2><table class="ad-hoc"><tr><td>cell</table>
    <p class="notice-period">notice</p><div class="ad-slot">No</div><div class="share-buttons">No</div><p id=sidebar>No</p></article>"""
    assert main_text(page, None, None) == "Related work cell notice"


def test_matching_always_finishes():
    """Many optional groups that all fit the same tokens, and an end that doesn't or does."""
    wrapper = ["@00000000", *[["?", ["<p>", "@"]]] * 60, ["+", [["+", ["<p>", "@"]]]], "<hr>"]
    page = "<div>same</div>" + "".join(f"<p>text {i}</p>" for i in range(60))
    tokens = ["@00000000", *["<p>", "@00000001"] * 60]
    assert slot_places(json.dumps(wrapper), tokens) is None
    assert slot_places(json.dumps(wrapper), [*tokens, "<hr>"]) == set(range(2, 121, 2))
    shape = page_tokens(page)[0]
    slow = [*shape[:3], *[["?", ["<p>", "@"]]] * 60, *[["?", ["@", "<p>"]]] * 60, ["+", [["?", ["<p>"]], ["?", ["@"]]]]]
    assert main_text(page, json.dumps(slow), 2) == " ".join(f"text {i}" for i in range(60))


def test_template_text_outside_articles(spark):
    page = "<body><div>Welcome to our site</div><div class=x><h2>{}</h2>{}</div><div>All rights kept</div></body>"
    texts = [(f"Title {i}", [f"line {i} {k}" for k in range(i % 4)]) for i in range(9)]
    pages = [("http://h.x/", page.format(t, "".join(f"<p>{x}</p>" for x in lines))) for t, lines in texts]
    assert plain(spark, pages) == [" ".join([t, *lines]) for t, lines in texts]
    assert plain(spark, pages[:1]) == ["Welcome to our site Title 0 All rights kept"]


@pytest.mark.parametrize("seed", range(20))
def test_wrapper_matches_all_its_pages(seed):
    rng = random.Random(seed)

    def page():
        body = ["<h1>", f"@{rng.randrange(16**8):08x}", "</h1>"]
        body += ["<p>", "#"] * rng.randint(0, 5)
        if rng.random() < 0.5:
            body += ["<table>", *["<tr>", "#", "</tr>"] * rng.randint(1, 3), "</table>"]
        return ["<body>", "@00000000", *body, "</body>"]

    pages = [page() for _ in range(8)]
    folded = [fold(p) for p in pages]
    halves = [json.loads(json.dumps(infer_wrapper(part))) for part in (folded[:4], folded[4:])]
    for wrapper in (infer_wrapper(folded), infer_wrapper(halves)):
        for p in pages:
            match = regex.fullmatch(expression(wrapper), "".join(p))
            assert match and len(match.starts("slot")) == sum(t[0] in "#@" for t in p) - 1
            starts = {sum(map(len, p[:i])): i for i in range(len(p))}
            assert slot_places(json.dumps(wrapper), p) == {starts[m] for m in match.starts("slot")}


def test_pages_table_keeps_article_text(spark, odd):
    for r in extract_main_text(read_table(spark, odd, "pages")).where("html is not null").collect():
        inside = re.search(r"<article>(.*?)</article>", r.html, re.S)
        assert r.text == " ".join(page_tokens(inside[1])[1]) if inside else True
