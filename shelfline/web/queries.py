"""Web job queries over a directory of input tables, using stored pages instead of live requests."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.http import ResponseSource
from shelfline.sources.tables import load_table, store
from shelfline.web import crawl, fetch, pages
from shelfline.web.scrape import listing_urls, scrape


def catalog_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the listing page URLs for each site, up to its page limit."""
    return listing_urls(_load_sites(spark, data_dir))


def page_fetch(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    strict: bool = False,
    source: ResponseSource | None = None,
) -> DataFrame:
    """Write the page table from the recorded responses, or fetch from ``source`` if given."""
    responses_df = load_table(spark, data_dir, "http_responses")
    if source:
        return fetch.fetch_pages(responses_df, source, table, strict)
    return fetch.store_pages(responses_df, table, strict)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all product cards from the stored pages."""
    return pages.extract_listing_cards(_pages(spark, data_dir))


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name-value pairs from each page's attribute table."""
    return pages.extract_attribute_pairs(_pages(spark, data_dir))


def attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's standard attributes into typed columns with a validity flag."""
    return pages.typed_attributes(_pages(spark, data_dir))


def extract_description_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's product description and breadcrumb category."""
    return pages.extract_descriptions(_pages(spark, data_dir))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the stored pages and resolve them to absolute URLs."""
    return pages.extract_page_links(_pages(spark, data_dir))


def scrape_error_report(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write every page and card that would fail a strict scrape, with the failure reason."""
    page_source = fetch.stored_pages(_pages(spark, data_dir))
    return store(scrape(_load_sites(spark, data_dir), page_source).faults, table)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-host coverage of the stored product pages by the configured listings."""
    return crawl.coverage_by_host(_load_sites(spark, data_dir), _pages(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked URLs that are missing or failed to load, with their referring pages."""
    return crawl.find_broken_links(_pages(spark, data_dir))


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link depth of every URL reachable from the catalogs."""
    return crawl.compute_link_depths(
        _load_sites(spark, data_dir), _pages(spark, data_dir)
    )


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog's actual page count and how many pages its page limit skips."""
    return crawl.compute_catalog_lengths(
        _load_sites(spark, data_dir), _pages(spark, data_dir)
    )


def crawl_priority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of the stored pages to prioritize recrawling."""
    return crawl.rank_pages(_pages(spark, data_dir))


def _load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "catalog_sites")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "web_pages", spread=True)
