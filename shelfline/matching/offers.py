"""Combine all three sources into one table of books with their best current shop offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.shop import is_in_stock, is_priced
from shelfline.matching.titles import with_title_match
from shelfline.products.current import URL, get_current_products
from shelfline.schemas import CURATED, INGESTION_DATE, PRODUCT

OFFER_COLUMNS = [
    name for name in PRODUCT.names if name not in ("title", INGESTION_DATE)
]


def with_best_offers(
    books: DataFrame, scraped: DataFrame, export: DataFrame
) -> DataFrame:
    """Enrich curated ``books`` with the columns of their best offer and an ``offer_count``.

    An offer is a product in the latest scrape whose title matches exactly one ISBN in
    ``export``. Offers are ranked in-stock first, then by lowest price, then by URL. Books
    without an offer keep their placeholder values.
    """
    latest_date = scraped.agg(F.max(INGESTION_DATE)).first()[0]
    current_products = get_current_products(
        scraped.filter(F.col(INGESTION_DATE) == latest_date)
    )
    offers = with_title_match(current_products, export).filter(F.isnotnull("isbn"))
    sort_key = F.struct(
        ~F.coalesce(is_in_stock(), F.lit(False)),
        F.when(is_priced(), F.col("price_gbp")).otherwise(float("inf")),
        URL,
        F.struct(*OFFER_COLUMNS).alias("offer"),
    )
    best_offers = offers.groupBy("isbn").agg(
        F.min(sort_key)["offer"].alias("offer"), F.count("*").alias("offers")
    )
    offer_exprs = {
        name: F.when(F.isnull("offer"), F.col(name)).otherwise(F.col("offer")[name])
        for name in OFFER_COLUMNS
    }
    joined = books.join(best_offers, "isbn", "left").withColumns(offer_exprs)
    return joined.select(*CURATED.names, F.zeroifnull("offers").alias("offer_count"))
