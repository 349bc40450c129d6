"""Extraction of raw strings from HTML, the only scraping step that needs Python.

Trimming, casting, link resolution and validation of these strings happen in ``web.pages``.
This step dominates the cost of every web job, so pages are tokenized with a single regular
expression, and attributes and entities are decoded lazily.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

from shelfline.functions.text import WHITESPACE_CHARS

# The HTML elements that have no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+"""

# Groups: the tag name (including the slash of an end tag) and its attributes. Both are None
# for scripts, styles, comments, declarations, and a tag truncated at the end of the page.
MARKUP = re.compile(
    rf"""<(?:
        (?i:script) (?=[\s>]) {INSIDE_TAG} (?<!/)> (?:[^<]++|<(?!/(?i:script)[\s/>]))*+
      | (?i:style) (?=[\s>]) {INSIDE_TAG} (?<!/)> (?:[^<]++|<(?!/(?i:style)[\s/>]))*+
      | (/?[a-zA-Z][^\s/>]*+) ({INSIDE_TAG}) >
      | /?[a-zA-Z] .*
      | !-- .*? (?:-->|\Z)
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)

# Groups: the attribute name and its double-quoted, single-quoted or unquoted value.
ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)

# A numeric entity far outside Unicode. Python refuses to convert one with thousands of digits.
OVERLONG_ENTITY = re.compile("&#[0-9]{100,};?")

ROOT_ELEMENT = 0


class Page:
    """A parsed HTML page. Elements are identified by the 1-based position of their start tag.

    An unclosed element ends with its parent or the page, and an unmatched end tag is ignored.
    """

    def __init__(self, html: str):
        tokens = [None, "", *MARKUP.split(html)]
        self._tags = [tag and tag.lower() for tag in tokens[::3]]
        self._attributes = tokens[1::3]
        self._texts = tokens[2::3]
        self.parents = [ROOT_ELEMENT] * len(self._tags)
        self._ends = [len(self._tags)] * len(self._tags)
        self._by_tag = defaultdict(list)

        current = ROOT_ELEMENT
        open_tags = defaultdict(list)
        for index, tag in enumerate(self._tags):
            if tag and tag[0] != "/":
                self._by_tag[tag].append(index)
                self.parents[index] = current
                raw_attrs = self._attributes[index]
                if tag in VOID_TAGS or (
                    raw_attrs[-1:] == "/" and ATTRIBUTE.sub("", raw_attrs)[-1:] == "/"
                ):
                    self._ends[index] = index
                else:
                    open_tags[tag].append(current := index)
            elif tag and (open_stack := open_tags[tag[1:]]):
                matching_start = open_stack[-1]
                while current >= matching_start:
                    self._ends[open_tags[self._tags[current]].pop()] = index
                    current = self.parents[current]

    def select(self, selector: str, within: int = ROOT_ELEMENT) -> Iterator[int]:
        """Yield the elements matching a ``tag.class`` descendant selector, e.g. ``li.next a``."""
        step, _, remaining_steps = selector.partition(" ")
        tag, *classes = step.split(".")
        candidates = self._by_tag[tag]
        searched_to = ROOT_ELEMENT
        for index in range(
            bisect_right(candidates, within),
            bisect_right(candidates, self._ends[within]),
        ):
            element = candidates[index]
            if element < searched_to or (
                classes and set(classes) - set(self.classes(element))
            ):
                continue
            if remaining_steps:
                yield from self.select(remaining_steps, element)
                searched_to = self._ends[element]
            else:
                yield element

    def first(self, selector: str, within: int = ROOT_ELEMENT) -> int | None:
        """Return the first element matching ``selector``, if any."""
        return next(self.select(selector, within), None)

    def with_id(self, element_id: str) -> int | None:
        """Return the first element whose ``id`` is ``element_id``, if any."""
        for element, raw_attrs in enumerate(self._attributes):
            if (
                raw_attrs
                and (element_id in raw_attrs or "&" in raw_attrs)
                and self.attributes(element).get("id") == element_id
            ):
                return element
        return None

    def attributes(self, element: int) -> dict[str, str]:
        """Return an element's attributes keyed by lowercase name; a missing value is ``''``."""
        matches = ATTRIBUTE.findall(self._attributes[element])
        return {
            name.lower(): decode_entities("".join(value)) for name, *value in matches
        }

    def classes(self, element: int) -> list[str]:
        """Return an element's CSS classes."""
        return self.attributes(element).get("class", "").split()

    def text(self, element: int | None, strip_chars: str = "") -> str | None:
        """Concatenate an element's text fragments, stripping ``strip_chars`` from each."""
        if element is None:
            return None
        fragments = self._texts[element : self._ends[element]]
        return "".join(
            [decode_entities(fragment).strip(strip_chars) for fragment in fragments]
        )


def cards(page: Page) -> list[tuple]:
    """Extract the title, link, price label, rating classes and stock label of each product card."""
    records = []
    for card in page.select("article.product_pod"):
        link = page.first("h3 a", card)
        rating = page.first("p.star-rating", card)
        link_attrs = {"href": "", **page.attributes(link)} if link else {}
        records.append(
            (
                link_attrs.get("title"),
                link_attrs.get("href"),
                page.text(page.first("p.price_color", card)),
                rating and page.classes(rating),
                page.text(page.first("p.instock.availability", card)),
            )
        )
    return records


def attribute_table(page: Page) -> tuple[list[tuple[str, str]], bool]:
    """Return the name and last value of each attribute, and whether every row has both cells."""
    rows = [
        [page.text(page.first(cell, row), WHITESPACE_CHARS) for cell in ("th", "td")]
        for row in page.select("table.table.table-striped tr")
    ]
    complete_rows = [row for row in rows if None not in row]
    return list(dict(complete_rows).items()), len(complete_rows) == len(rows)


def description(page: Page) -> str | None:
    """Return the text of the first sibling paragraph after the description heading."""
    heading = page.with_id("product_description")
    if heading is None:
        return None
    parent = page.parents[heading]
    siblings = (
        p for p in page.select("p", parent) if p > heading and page.parents[p] == parent
    )
    return page.text(next(siblings, None), WHITESPACE_CHARS)


def crumbs(page: Page) -> list[str]:
    """Return the text of each breadcrumb link."""
    return [
        page.text(link, WHITESPACE_CHARS) for link in page.select("ul.breadcrumb li a")
    ]


def hrefs(page: Page) -> list[str | None]:
    """Return the ``href`` of every ``a`` element."""
    return [page.attributes(link).get("href") for link in page.select("a")]


def next_href(page: Page) -> str | None:
    """Return the ``href`` of the next-page link, if any."""
    link = page.first("li.next a")
    return link and page.attributes(link).get("href")


def decode_entities(text: str) -> str:
    """Decode the HTML character references in ``text``."""
    return (
        unescape(OVERLONG_ENTITY.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
