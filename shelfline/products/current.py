"""Current product records, keyed by exact product page URL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import is_non_empty
from shelfline.operators.ranking import latest_per_key
from shelfline.schemas import INGESTION_DATE, PRODUCT

URL = "product_page_url"


def filter_identified_products(products: DataFrame) -> DataFrame:
    """Return the scraped rows that have a non-empty product URL."""
    return products.filter(is_non_empty(URL))


def get_current_products(products: DataFrame, *columns: str) -> DataFrame:
    """Return the URL and ``columns`` (all by default) of each product's latest record.

    Ties are broken from left to right, so columns after the last requested one cannot affect
    the result. They are pruned, which usually avoids reading the long descriptions.
    """
    output_columns = [URL, *columns] if columns else PRODUCT.names
    last_index = max(map(PRODUCT.names.index, columns or output_columns))
    input_columns = dict.fromkeys(
        [*PRODUCT.names[: last_index + 1], URL, INGESTION_DATE]
    )
    return latest_per_key(
        filter_identified_products(products).select(*input_columns), URL
    ).select(output_columns)


def build_latest_catalog(products: DataFrame) -> DataFrame:
    """Return each product's latest record with ``first_seen``, ``days_seen`` and ``still_listed``.

    ``still_listed`` is true if the product appeared in the most recent scrape.
    """
    history_stats = (
        filter_identified_products(products)
        .groupBy(URL)
        .agg(
            F.min(INGESTION_DATE).alias("first_seen"),
            F.count_distinct(INGESTION_DATE).alias("days_seen"),
        )
    )
    last_scrape_date = products.agg(F.max(INGESTION_DATE)).scalar()
    return (
        get_current_products(products)
        .join(history_stats, URL)
        .select(
            *PRODUCT.names,
            "first_seen",
            "days_seen",
            (F.col(INGESTION_DATE) == last_scrape_date).alias("still_listed")
        )
    )
