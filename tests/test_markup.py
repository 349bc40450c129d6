"""Compare the page parser with the standard library's HTML parser on synthetic malformed HTML."""

import random
import time

import pytest

from shelfline.web import markup
from tests.brute_force import HtmlTree
from tests.support import get_data_dir, read_table_rows

HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<P>",
    "</p>",
    "<p/>",
    "<p class=a/>",
    "<p class='a b' />",
    "</P >",
    '<ul class="a">',
    "</ul>",
    "<li>",
    '<LI Class="b\na">',
    "</li>",
    "<br>",
    "</br>",
    "<img x>",
    "<a href>",
    "<a HREF = x.html>",
    '<a href="1" href="2">',
    "</a>",
    "<a title='>' href=\"&lt;'\">",
    "<a it's href='x'>",
    '<a\nhref="x"title="y">',
    "<!-- <a> -->",
    "<!DOCTYPE html>",
    "<script>a<b; '<a>'</SCRIPT>",
    "<style media='a>b'>p>a{}</style >",
    "<script src=x />",
    "<scripted>",
    "<?php ?>",
    " text ",
    "1 < 2",
    "a > b",
    "&amp;",
    "&#163;",
    "&nbsp; ",
    "R&D ",
    "\n",
]
SELECTOR_PATHS = {"a": ".//a", "p": ".//p", "ul.a li a": ".//ul[@is-a]//li//a"}


def test_elements_nesting_attributes_and_text_match_reference_parser():
    rng = random.Random(1)
    for _ in range(3_000):
        html = "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(25)))
        page, tree = markup.Page(html), HtmlTree(html).root
        for selector, xpath in SELECTOR_PATHS.items():
            nodes = [node for node in tree.iter() if node in tree.findall(xpath)]
            expected = [(node.get("href"), "".join(node.itertext())) for node in nodes]
            actual = [
                (page.attributes(e).get("href"), page.text(e))
                for e in page.select(selector)
            ]
            assert actual == expected, html


@pytest.mark.parametrize(
    "ending", ["<!-- <a href=no>", "<script><a href=no>", "<", "<b cla"]
)
def test_truncated_page_keeps_preceding_links(ending):
    assert markup.hrefs(markup.Page(f"<a href=yes>{ending}")) == ["yes"]


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<a b='", "<script>", "<li class=next>", "</a>", "&#"]
)
def test_pathological_input_parses_in_linear_time(piece):
    start_time = time.process_time()
    page = markup.Page(piece * 100_000)
    markup.hrefs(page), markup.next_href(page)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("mark", ["product_pod", "table-striped"])
def test_page_truncated_at_any_offset_matches_reference_parser(mark):
    pages = (
        page["html"] or ""
        for page in read_table_rows(get_data_dir("sf0.01"), "web_pages")
    )
    html = min((page for page in pages if mark in page and "</html>" in page), key=len)
    for end in range(len(html)):
        page, tree = markup.Page(html[:end]), HtmlTree(html[:end]).root
        for tag in ("a", "article", "p", "tr", "td"):
            actual = [
                page.attributes(element).get("href") for element in page.select(tag)
            ]
            assert actual == [node.get("href") for node in tree.iter(tag)], html[:end]
