"""Brute-force, standard-library reference implementations of jobs that SQL cannot express."""

import csv
import io
import re
import unicodedata
from datetime import timedelta
from html.parser import HTMLParser
from itertools import filterfalse
from urllib.parse import urljoin
from xml.etree import ElementTree

from shelfline.archive.deliveries import ARCHIVE_HEADERS
from tests.support import read_table_rows


class HtmlTree(HTMLParser):
    """Parse HTML into an element tree with text nodes and an ``is-NAME`` attribute per CSS class."""

    def __init__(self, html: str | None):
        super().__init__()
        self.root = ElementTree.Element("page")
        self.path, self.text = [self.root], None
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        node = ElementTree.SubElement(
            self.path[-1], tag, {k: v or "" for k, v in attrs}
        )
        node.attrib |= {f"is-{name}": "" for name in node.get("class", "").split()}
        self.path += [] if tag in ("br", "hr", "img", "link", "meta") else [node]
        self.text = None

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        self.path, self.text = self.path[: max(depths, default=None)], None

    def handle_comment(self, data):
        self.text = None

    def handle_decl(self, decl):
        self.text = None

    def handle_data(self, data):
        if self.path[-1].tag in ("script", "style"):
            return
        if self.text is None:
            self.text = ElementTree.SubElement(self.path[-1], "text-node")
        self.text.text = (self.text.text or "") + data


def resolve_url(base_url: str, href: str | None) -> str | None:
    try:
        return urljoin(base_url, href or "")
    except ValueError:
        return None


def amount(label: str) -> float | None:
    try:
        return float("".join(c for c in label if c in "0123456789."))
    except ValueError:
        return None


def int64_or_none(number: int) -> int | None:
    return number if -(2**63) <= number < 2**63 else None


def parse_stock_count(label: str | None) -> int | None:
    matches = re.findall(r"\(([0-9]+)\s+available\)", label or "")
    return int64_or_none(int(matches[0])) if matches else None


def normalize_title(text: str | None) -> str:
    chars = (
        c if unicodedata.category(c)[0] in "LN" else " " for c in (text or "").lower()
    )
    return " ".join("".join(chars).split())


def _extract_stripped_text(node: ElementTree.Element) -> str:
    return "".join(fragment.strip() for fragment in node.itertext())


class StoredWeb:
    """Reference scraper over the sites and stored pages in a data directory."""

    def __init__(self, data_dir: str):
        self.sites = read_table_rows(data_dir, "catalog_sites")
        self.pages = {
            page["url"]: page for page in read_table_rows(data_dir, "web_pages")
        }
        self.trees = {
            u: HtmlTree(p["html"]).root
            for u, p in self.pages.items()
            if p["status"] == 200
        }

    def status(self, url: str) -> int | None:
        return self.pages.get(url, {}).get("status")

    def cards(self, url: str) -> list[tuple]:
        """Return each card's page, position, title, price, rating, stock label, link and validity."""

        def extract_field(card, xpath, parse):
            node = card.find(xpath)
            return None if node is None else parse(node)

        def get_text(node):
            return "".join(node.itertext()).strip()

        def parse_rating(node):
            ratings = ("One", "Two", "Three", "Four", "Five")
            return next(
                (c for c in node.get("class").split() if c in ratings), "Unknown"
            )

        rows = []
        for position, card in enumerate(
            self.trees[url].findall(".//article[@is-product_pod]"), 1
        ):
            fields = (
                extract_field(
                    card,
                    ".//h3//a",
                    lambda a: a.get("title") and a.get("title").strip(),
                ),
                extract_field(
                    card, ".//p[@is-price_color]", lambda p: amount(get_text(p))
                ),
                extract_field(card, ".//p[@is-star-rating]", parse_rating),
                extract_field(card, ".//p[@is-instock][@is-availability]", get_text),
                extract_field(
                    card, ".//h3//a", lambda a: resolve_url(url, a.get("href"))
                ),
            )
            rows.append((url, position, *fields, None not in fields))
        return rows

    def attribute_cells(self, url: str) -> list[tuple]:
        rows = self.trees[url].findall(".//table[@is-table][@is-table-striped]//tr")
        return [(row.find(".//th"), row.find(".//td")) for row in rows]

    def attributes(self, url: str) -> dict[str, str]:
        complete_pairs = (
            cells for cells in self.attribute_cells(url) if None not in cells
        )
        return {
            _extract_stripped_text(name): _extract_stripped_text(value)
            for name, value in complete_pairs
        }

    def typed_attributes(self, url: str) -> tuple:
        """Return the UPC, type, prices, tax, review count, stock label, stock count and validity."""
        attrs = self.attributes(url)
        reviews_label = attrs.get("Number of reviews", "0")
        amount_labels = (
            attrs.get(n, "0") for n in ("Price (excl. tax)", "Price (incl. tax)", "Tax")
        )
        review_count = (
            int64_or_none(int(reviews_label))
            if re.fullmatch("[+-]?[0-9]+", reviews_label)
            else None
        )
        numeric_values = [*map(amount, amount_labels), review_count]
        is_valid = all(
            None not in values
            for values in [numeric_values, *self.attribute_cells(url)]
        )
        availability = attrs.get("Availability")
        text_values = attrs.get("UPC", ""), attrs.get("Product Type", "")
        return (
            *text_values,
            *numeric_values,
            availability,
            parse_stock_count(availability),
            is_valid,
        )

    def description_and_category(self, url: str) -> tuple[str, str]:
        tree = self.trees[url]
        heading = tree.find(".//*[@id='product_description']")
        siblings = next(
            (list(node) for node in tree.iter() if heading in list(node)), [heading]
        )
        paragraphs = [
            node for node in siblings[siblings.index(heading) + 1 :] if node.tag == "p"
        ]
        breadcrumb_links = tree.findall(".//ul[@is-breadcrumb]//li//a")
        breadcrumbs = [
            _extract_stripped_text(link)
            for link in tree.iter("a")
            if link in breadcrumb_links
        ]
        return _extract_stripped_text(paragraphs[0]) if paragraphs else "", (
            breadcrumbs[-1] if breadcrumbs else "Unknown"
        )

    def links(self, url: str) -> list[tuple]:
        hrefs = (
            [a.get("href") for a in self.trees[url].iter("a")]
            if url in self.trees
            else []
        )
        return [
            (url, position, href, resolve_url(url, href))
            for position, href in enumerate(hrefs, 1)
        ]

    def targets(self, url: str) -> set[str]:
        return {
            target.split("#")[0] for *_, target in self.links(url) if target is not None
        }

    def listing_urls(self) -> list[str]:
        return [
            f"page-{page_index + 1}.html".join(site["base_url"].split("page-1.html"))
            for site in self.sites
            for page_index in range(
                3 if site["max_pages"] is None else site["max_pages"]
            )
        ]

    def card_fault(self, card: tuple) -> tuple | None:
        """Return the card's rejection reason and HTTP status, or None if it yields a product."""
        *_, detail_url, is_valid = card
        if not is_valid:
            return "bad_card", None
        if detail_url not in self.trees:
            reason = (
                "detail_http_error" if detail_url in self.pages else "detail_missing"
            )
            return reason, self.status(detail_url)
        return None if self.typed_attributes(detail_url)[-1] else ("bad_detail", None)

    def products(self) -> list[tuple]:
        cards = [
            c
            for url in self.listing_urls()
            if url in self.trees
            for c in self.cards(url)
        ]
        rows = []
        for (
            source_page,
            _,
            title,
            price,
            rating,
            card_availability,
            detail_url,
            _,
        ) in filterfalse(self.card_fault, cards):
            *attrs, availability, _, _ = self.typed_attributes(detail_url)
            availability = card_availability if availability is None else availability
            description, category = self.description_and_category(detail_url)
            rows.append(
                (
                    title,
                    price,
                    rating,
                    availability,
                    parse_stock_count(availability),
                    category,
                    *attrs,
                    description,
                    detail_url,
                    source_page,
                )
            )
        return rows

    def cards_with_pages(self) -> list[tuple]:
        """Return valid cards whose product and listing pages were fetched at most an hour apart."""
        fetched_at = {url: self.pages[url]["fetched_at"] for url in self.trees}
        return [
            (
                *card[:4],
                detail_url,
                self.attributes(detail_url).get("UPC", ""),
                fetched_at[url],
                fetched_at[detail_url],
            )
            for url in self.trees
            for *card, detail_url, is_valid in self.cards(url)
            if is_valid
            and detail_url in fetched_at
            and abs(fetched_at[detail_url] - fetched_at[url]) <= timedelta(hours=1)
        ]


def parse_archived_csv_files(
    data_dir: str,
) -> list[tuple[dict, list[str], list[list[str]]]]:
    """Return each archived CSV file with its parsed header and data records."""
    files = []
    for file in read_table_rows(data_dir, "archive_csv_files"):
        buffer = io.StringIO(file["content"].encode().decode("utf-8-sig"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        files.append((file, header, records))
    return files


def read_archived_books(data_dir: str) -> list[tuple]:
    return [
        (
            file["file_name"],
            *(dict(zip(header, record)).get(name) or None for name in ARCHIVE_HEADERS),
            file["ingestion_date"],
        )
        for file, header, records in parse_archived_csv_files(data_dir)
        for record in records
        if len(record) <= len(header)
    ]


def find_similar_pairs(
    left: list[str], right: list[str], threshold: float
) -> set[tuple]:
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in [*left, *right]
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in set(left)
        for b in set(right)
        if trigrams[a] and trigrams[b]
    )
    return {pair for pair in scored_pairs if pair[2] >= threshold}
