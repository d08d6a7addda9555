"""The main text of pages in several layouts. All pages are made up for the tests."""

import itertools

import pytest

from hinterland.llm.html_text import Page, extract_main_text

BODY = "The river rose by a metre in one night. " * 12
PARTS = ["The title", "A short introduction.", BODY.strip(), "A last remark."]
AROUND = (
    "<html><head><title>t</title></head><body><nav><a href=/>home</a></nav><div class='cookie-bar'><p>We use cookies.</p></div>{}"
    "<div class=comment-list><article class=comment><p>" + BODY * 2 + "</p></article></div><footer><p>Imprint</p></footer></body></html>"
)
LAYOUTS = {
    "article": "<article><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></article>",
    "inner body": "<div class=post><h1>{0}</h1><p>{1}</p><div class=body><p>{2}</p></div><p>{3}</p></div>",
    "three parts": "<div class=post><div class=post-header><h1>{0}</h1></div><div>{1}</div><div class=body><p>{2}</p><p>{3}</p></div></div>",
    "entry header": "<div class=post><header class=entry-header><h1>{0}</h1></header><div><p>{1}</p><p>{2}</p><p>{3}</p></div></div>",
    "beside the body": "<h1>{0}</h1><p>{1}</p><div class=body><p>{2}</p><p>{3}</p></div>",
    "aside word in a block": "<article><h1>{0}</h1><p>{1}</p><div class=search-results-analysis><p>{2}</p></div><p>{3}</p></article>",
}
WRAPPERS = ["{}", "<div class='content no-sidebar'>{}</div>", "<div id=page class='has-menu search'>{}</div>"]


@pytest.mark.parametrize("layout,wrapper", list(itertools.product(LAYOUTS, WRAPPERS)))
def test_whole_article_and_nothing_else(layout, wrapper):
    page = Page(AROUND.format(wrapper.format(LAYOUTS[layout].format(*PARTS))))
    assert page.text(page.best()) == "\n\n".join(PARTS)


def test_pages_without_an_article():
    assert Page("").text(0) == ""
    only_notice = Page("<body><div class=cookie-notice><p>We use cookies.</p></div><nav>home</nav></body>")
    assert only_notice.text(only_notice.best()) == ""


def test_deep_and_long_pages():
    deep = Page("<div>" * 5000 + BODY + "</div>" * 5000)
    assert deep.text(deep.best()) == BODY.strip()
    long = Page("<article>" + "<p>one two</p>" * 50_000 + "</article>")
    assert long.text(long.best()).count("one two") == 50_000


def test_every_layout_of_a_host_is_found(spark):
    # More layouts than one host usually has, each with its own class.
    layouts = "abcdefgh"
    rows = [
        (i, "http://a.example/", AROUND.format(f"<div class=wrap-{x}><h1>{x}</h1><p>{BODY}</p></div>"))
        for i, x in enumerate(layouts * 3)
    ]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"{x}\n\n{BODY.strip()}" for i, x in enumerate(layouts * 3)}
