"""Compare extraction, scraping and link analysis with brute-force reference implementations."""

from collections import Counter, defaultdict, deque

import pytest

from shelfline.schemas import CATALOG_SITE, WEB_PAGE
from shelfline.sources.tables import load_table
from shelfline.web import pages, queries
from shelfline.web.fetch import stored_pages
from shelfline.web.scrape import PAGES_PER_CHUNK, listing_urls, scrape
from tests.brute_force import StoredWeb, resolve_url
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def web(data_dir) -> StoredWeb:
    return StoredWeb(data_dir)


def create_page_df(spark, html: str):
    page = {"url": "https://s.example/a/b.html", "status": 200, "html": html}
    return create_df(spark, WEB_PAGE, [page])


def test_extracts_listing_cards(spark, data_dir, web):
    expected = [card for url in web.trees for card in web.cards(url)]
    assert_rows_equal(queries.extract_listings(spark, data_dir), expected)


def test_extracts_attribute_pairs(spark, data_dir, web):
    expected = [
        (url, *pair) for url in web.trees for pair in web.attributes(url).items()
    ]
    assert_rows_equal(queries.extract_attributes(spark, data_dir), expected)


def test_extracts_typed_attributes(spark, data_dir, web):
    expected = [(url, *web.typed_attributes(url)) for url in web.trees]
    assert_rows_equal(queries.attribute_columns(spark, data_dir), expected)


def test_extracts_description_and_category(spark, data_dir, web):
    expected = [(url, *web.description_and_category(url)) for url in web.trees]
    assert_rows_equal(queries.extract_description_category(spark, data_dir), expected)


def test_resolves_links(spark, data_dir, web):
    expected = [link for url in web.trees for link in web.links(url)]
    assert_rows_equal(queries.resolve_links(spark, data_dir), expected)


def test_scrapes_products(spark, data_dir, web):
    source = stored_pages(load_table(spark, data_dir, "web_pages"))
    scraped = scrape(load_table(spark, data_dir, "catalog_sites"), source)
    assert_rows_equal(scraped.products, web.products())


def test_scrape_error_report(spark, data_dir, web):
    expected = []
    for url in set(web.listing_urls()):
        if url in web.trees:
            card_errors = ((card, web.card_fault(card)) for card in web.cards(url))
            expected += [
                (url, card[1], card[-2], *error) for card, error in card_errors if error
            ]
        else:
            reason = "listing_http_error" if url in web.pages else "listing_missing"
            expected.append((url, 0, None, reason, web.status(url)))
    assert_rows_equal(queries.scrape_error_report(spark, data_dir), expected)


def test_crawl_coverage(spark, data_dir, web):
    cards = [
        card
        for url in web.listing_urls()
        if url in web.trees
        for card in web.cards(url)
    ]
    listed_urls = {target for *_, target, is_valid in cards if is_valid}
    flags_by_host = defaultdict(list)
    for url in web.pages:
        host = url.split("://", 1)[1].split("/")[0] if "://" in url else None
        is_product = url in web.trees and bool(web.attributes(url))
        is_listed = is_product and url in listed_urls
        flags_by_host[host].append(
            (
                1,
                url not in web.trees,
                is_product,
                is_listed,
                is_product and not is_listed,
            )
        )
    expected = [(host, *map(sum, zip(*flags))) for host, flags in flags_by_host.items()]
    assert_rows_equal(queries.crawl_coverage(spark, data_dir), expected)


def test_broken_links(spark, data_dir, web):
    referrers = defaultdict(list)
    for url in web.trees:
        for target in web.targets(url) - web.trees.keys():
            if target.startswith(("http://", "https://")):
                referrers[target].append(url)
    expected = [
        (target, len(urls), min(urls), web.status(target))
        for target, urls in referrers.items()
    ]
    assert_rows_equal(queries.broken_links(spark, data_dir), expected)


def test_crawl_depth(spark, data_dir, web):
    depths = {site["base_url"]: 0 for site in web.sites}
    queue = deque(depths)
    while queue:
        url = queue.popleft()
        for target in web.targets(url) - depths.keys():
            if target.startswith(("http://", "https://")):
                depths[target] = depths[url] + 1
                queue.append(target)
    expected = [(url, depth, web.status(url)) for url, depth in depths.items()]
    assert_rows_equal(queries.crawl_depth(spark, data_dir), expected)


def test_pagination(spark, data_dir, web):
    def follow_next_links(url):
        visited = []
        while url in web.trees and url not in visited:
            visited.append(url)
            link = web.trees[url].find(".//li[@is-next]//a")
            if link is None or link.get("href") is None:
                return visited, "last_page"
            url = resolve_url(url, link.get("href"))
        if url in visited:
            return visited, "loop"
        return visited, "http_error" if url in web.pages else "missing"

    expected = []
    for site in web.sites:
        visited, stop_reason = follow_next_links(site["base_url"])
        max_pages = 3 if site["max_pages"] is None else max(site["max_pages"], 0)
        last_url = visited[-1] if visited else None
        expected.append(
            (
                site["site_id"],
                len(visited),
                last_url,
                stop_reason,
                max(len(visited) - max_pages, 0),
            )
        )
    assert_rows_equal(queries.follow_pagination(spark, data_dir), expected)


def test_crawl_priority_matches_pagerank(spark, data_dir, web):
    outlinks = {url: (web.targets(url) & web.pages.keys()) - {url} for url in web.pages}
    num_pages = len(outlinks)
    ranks = {url: 1 / num_pages for url in outlinks}
    for _ in range(20):
        dangling_mass = sum(ranks[url] for url in outlinks if not outlinks[url])
        contributions = {url: dangling_mass / num_pages for url in outlinks}
        for url, targets in outlinks.items():
            for target in targets:
                contributions[target] += ranks[url] / len(targets)
        ranks = {url: 0.15 / num_pages + 0.85 * contributions[url] for url in outlinks}
    in_degrees = Counter(target for targets in outlinks.values() for target in targets)
    expected = [
        (url, in_degrees[url], len(outlinks[url]), ranks[url]) for url in outlinks
    ]
    assert_rows_equal(queries.crawl_priority_rank(spark, data_dir), expected)


def test_parses_all_listing_card_fields(spark):
    html = """<article class="product_pod"><p class="star-rating big Two"></p>
        <h3><a href="../../../x/./y.html" title=" Fish &amp; Ships ">Fish...</a></h3>
        <p class="price_color">£1,020.50</p>
        <p class="availability instock"> In <b>stock</b> </p></article>"""
    cards = pages.extract_listing_cards(create_page_df(spark, html)).drop("source_page")
    expected_url = "https://s.example/x/y.html"
    assert_rows_equal(
        cards, [(1, "Fish & Ships", 1020.5, "Two", "In stock", expected_url, True)]
    )


@pytest.mark.parametrize(
    "noise",
    # Synthetic malformed markup that makes naive parsers fail or run very slowly.
    [
        "<![bogus[ x ]]>",
        "<![ >",
        "<div>" * 20_000,
        "</p>" * 20_000,
        "<?xml ?>",
        f"&#{'9' * 5000};",
    ],
    ids=["section", "nameless", "deep", "stray", "instruction", "huge_entity"],
)
def test_extracts_links_after_malformed_markup(spark, noise):
    links = pages.extract_page_links(
        create_page_df(spark, f'{noise}<a href="c.html">c</a>')
    )
    assert_rows_equal(links.select("target_url"), [("https://s.example/a/c.html",)])


def test_listing_urls_include_each_page_once_across_chunks(spark):
    num_pages = 2 * PAGES_PER_CHUNK + 1
    site = {
        "site_id": 1,
        "base_url": "https://s.example/page-1.html",
        "max_pages": num_pages,
    }
    expected = [
        (1, n, f"https://s.example/page-{n}.html") for n in range(1, num_pages + 1)
    ]
    assert_rows_equal(listing_urls(create_df(spark, CATALOG_SITE, [site])), expected)
