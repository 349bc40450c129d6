"""Price history and cross-shop price comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.shop import is_priced
from shelfline.functions.text import is_non_empty
from shelfline.operators.skew import with_group_aggregates
from shelfline.products.current import URL, filter_identified_products
from shelfline.schemas import INGESTION_DATE


def find_price_changes(scraped_df: DataFrame) -> DataFrame:
    """Find changes in each product's daily minimum price since its previous day with a price."""
    product_window = Window.partitionBy(URL).orderBy(INGESTION_DATE)
    price_history_df = _get_min_prices(scraped_df, URL, INGESTION_DATE).select(
        URL,
        INGESTION_DATE,
        F.lag(INGESTION_DATE).over(product_window).alias("previous_date"),
        F.lag("price_gbp").over(product_window).alias("previous_price_gbp"),
        "price_gbp",
    )
    return price_history_df.filter("price_gbp != previous_price_gbp").withColumn(
        "change_ratio", F.col("price_gbp") / F.col("previous_price_gbp") - 1
    )


def find_competing_offers(scraped_df: DataFrame) -> DataFrame:
    """Return daily price statistics and the cheapest URL for UPCs listed on multiple pages."""
    offers_df = _get_min_prices(
        scraped_df.filter(is_non_empty("upc")), "upc", INGESTION_DATE, URL
    )
    offer_stats_df = offers_df.groupBy("upc", INGESTION_DATE).agg(
        F.count("*").alias("offer_count"),
        F.min("price_gbp").alias("lowest_price_gbp"),
        F.max("price_gbp").alias("highest_price_gbp"),
        F.avg("price_gbp").alias("mean_price_gbp"),
        F.min(F.struct("price_gbp", URL))[URL].alias("cheapest_url"),
    )
    return offer_stats_df.filter("offer_count > 1")


def find_missing_decimal_separators(scraped_df: DataFrame) -> DataFrame:
    """Find listing prices that are about 10 or 100 times too high and suggest a correction.

    A label such as ``12,50`` is parsed as 1250, and ``12,5`` as 125. The reference price is the
    gross price on the product's page that day, falling back to its all-time lowest listing price.
    """
    gross_price = F.when(is_priced("price_incl_tax_gbp"), F.col("price_incl_tax_gbp"))
    grouped_listings = (
        filter_identified_products(scraped_df)
        .filter(is_priced())
        .groupBy(URL, INGESTION_DATE, "price_gbp")
    )
    with_reference_df = with_group_aggregates(
        grouped_listings.agg(F.min(gross_price).alias("gross")),
        [URL],
        F.min("price_gbp").alias("lowest"),
    ).select(
        URL,
        INGESTION_DATE,
        "price_gbp",
        F.coalesce("gross", "lowest").alias("yardstick_gbp"),
    )
    candidate_prices = (F.col("price_gbp") / factor for factor in (10, 100))
    plausible_prices = (
        F.when((p / F.col("yardstick_gbp")).between(0.5, 2), p)
        for p in candidate_prices
    )
    return with_reference_df.withColumn(
        "likely_price_gbp", F.coalesce(*plausible_prices)
    ).dropna()


def price_state(scraped_df: DataFrame) -> DataFrame:
    """Return each product's current, lowest and highest price, flagging drops to an all-time low.

    Uses a single aggregation unaffected by row order or duplicates, so it also supports streaming.
    """
    # Order by date, breaking ties in favor of the lowest price.
    sort_key = F.struct(INGESTION_DATE, F.negative("price_gbp").alias("negated_price"))
    price_stats_df = (
        filter_identified_products(scraped_df)
        .filter(is_priced())
        .groupBy(URL)
        .agg(
            F.max(sort_key).alias("latest"),
            F.min("price_gbp").alias("lowest_price_gbp"),
            F.max("price_gbp").alias("highest_price_gbp"),
        )
    )
    current_price = F.negative("latest.negated_price")
    is_at_low = (current_price == F.col("lowest_price_gbp")) & (
        current_price < F.col("highest_price_gbp")
    )
    return price_stats_df.select(
        URL,
        F.col(f"latest.{INGESTION_DATE}").alias("last_date"),
        current_price.alias("current_price_gbp"),
        "lowest_price_gbp",
        "highest_price_gbp",
        is_at_low.alias("at_low"),
    )


def _get_min_prices(scraped_df: DataFrame, *keys: str) -> DataFrame:
    priced_df = filter_identified_products(scraped_df).filter(is_priced())
    return priced_df.groupBy(*keys).agg(F.min("price_gbp").alias("price_gbp"))
