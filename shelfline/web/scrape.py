"""Scraping as two joins: catalogs to their listing pages, and cards to their product pages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.shop import stock_count
from shelfline.operators.skew import salted_join
from shelfline.schemas import INGESTION_DATE, PRODUCT
from shelfline.web.fetch import PageSource
from shelfline.web.pages import (
    HTTP_OK,
    LISTING_PARTS,
    PRODUCT_PARTS,
    explode_cards,
    extract_product_details,
    typed_cards,
)
from shelfline.workspace import materialize, materialize_with_stats

# Default listing page limit per site, and the file name of the first page.
DEFAULT_MAX_PAGES = 3
FIRST_PAGE = "page-1.html"

PAGES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class ScrapeResult:
    """Output of a scrape. Each card appears in either ``products`` or ``faults``."""

    products: DataFrame
    faults: DataFrame


def page_limit() -> Column:
    """Return a site's listing page limit: ``max_pages`` (default 3), with a minimum of 0."""
    return F.greatest(F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES)), F.lit(0))


def listing_urls(sites_df: DataFrame) -> DataFrame:
    """Generate a ``url`` per ``site_id`` and ``page_number`` by renumbering ``page-1.html``.

    Page numbers are generated in chunks to distribute a very large catalog across tasks.
    """
    chunks_df = (
        sites_df.select("site_id", "base_url", page_limit().cast("long").alias("pages"))
        .filter("pages > 0")
        .withColumn(
            "first", F.expr(f"explode(sequence(1L, pages, {PAGES_PER_CHUNK}L))")
        )
        .repartition(
            sites_df.sparkSession.sparkContext.defaultParallelism, "site_id", "first"
        )
    )
    page_numbers_sql = (
        f"explode(sequence(first, least(first + {PAGES_PER_CHUNK - 1}, pages)))"
    )
    page_name = F.concat(F.lit("page-"), F.col("number").cast("string"), F.lit(".html"))
    return chunks_df.withColumn("number", F.expr(page_numbers_sql)).select(
        "site_id",
        F.col("number").cast("int").alias("page_number"),
        F.replace("base_url", F.lit(FIRST_PAGE), page_name).alias("url"),
    )


def scrape(sites_df: DataFrame, page_source: PageSource) -> ScrapeResult:
    """Scrape the catalogs in ``sites_df``.

    Each URL is fetched and parsed once, but duplicate listing URLs and cards still produce
    duplicate products. HTML is parsed into fields before cards are joined to product pages.
    """
    listings_df = materialize_with_stats(listing_urls(sites_df).select("url"))
    scraped_df = materialize(
        _scrape_product_pages(
            _scrape_listing_pages(listings_df.distinct(), page_source), page_source
        )
    )
    products_df = scraped_df.filter(F.isnull("reason")).withColumn(
        "availability", F.coalesce("availability", "card_availability")
    )
    products_df = products_df.withColumns(
        {
            "availability_count": stock_count("availability"),
            "product_page_url": F.col("detail_url"),
        }
    )
    listing_products_df = salted_join(
        listings_df.toDF("source_page"), products_df, ["source_page"]
    )
    faults_df = scraped_df.filter(F.isnotnull("reason")).select(
        "source_page",
        F.zeroifnull("position").alias("position"),
        "detail_url",
        "reason",
        F.when(F.col("reason") == "listing_http_error", F.col("listing_status"))
        .when(F.col("reason") == "detail_http_error", F.col("detail_status"))
        .alias("status"),
    )
    return ScrapeResult(
        listing_products_df.select(
            [name for name in PRODUCT.names if name != INGESTION_DATE]
        ),
        faults_df,
    )


def _scrape_listing_pages(urls_df: DataFrame, page_source: PageSource) -> DataFrame:
    """Return one row per card, plus a row with a null position for each failed listing page."""
    pages_df = urls_df.join(page_source(urls_df, LISTING_PARTS), "url", "left")
    cards_df = explode_cards(pages_df, typed_cards(), "status", outer=True).filter(
        f"position IS NOT NULL OR status IS DISTINCT FROM {HTTP_OK}"
    )
    column_renames = {
        "status": "listing_status",
        "valid": "valid_card",
        "availability": "card_availability",
    }
    return materialize(cards_df.withColumnsRenamed(column_renames))


def _scrape_product_pages(cards_df: DataFrame, page_source: PageSource) -> DataFrame:
    """Join cards to their product page fields, setting ``reason`` on rows that yield no product."""
    detail_urls_df = (
        cards_df.filter("valid_card")
        .select(F.col("detail_url").alias("url"))
        .distinct()
    )
    details_df = extract_product_details(
        page_source(detail_urls_df, PRODUCT_PARTS)
    ).withColumnsRenamed(
        {"url": "detail_url", "status": "detail_status", "valid": "valid_detail"}
    )
    reason = (
        F.when(F.isnull("listing_status"), "listing_missing")
        .when(F.col("listing_status") != HTTP_OK, "listing_http_error")
        .when(~F.col("valid_card"), "bad_card")
        .when(F.isnull("detail_status"), "detail_missing")
        .when(F.col("detail_status") != HTTP_OK, "detail_http_error")
        .when(~F.col("valid_detail"), "bad_detail")
    )
    return salted_join(cards_df, details_df, ["detail_url"], "left").withColumn(
        "reason", reason
    )
