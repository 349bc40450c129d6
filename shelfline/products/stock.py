"""Stock history. Input is aggregated to one row per product and day before windowing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.shop import OUT_OF_STOCK
from shelfline.products.current import URL, filter_identified_products
from shelfline.schemas import INGESTION_DATE


def aggregate_stock_movements(scraped_df: DataFrame) -> DataFrame:
    """Infer units sold and restocked per product from changes in its daily stock count."""
    daily_stock_df = (
        filter_identified_products(scraped_df)
        .filter(F.isnotnull("availability_count"))
        .groupBy(URL, INGESTION_DATE)
        .agg(F.min("availability_count").alias("stock"))
    )
    stock_change = F.col("stock") - F.lag("stock").over(
        Window.partitionBy(URL).orderBy(INGESTION_DATE)
    )
    return (
        daily_stock_df.withColumn("change", stock_change)
        .groupBy(URL)
        .agg(
            F.count("*").alias("days_counted"),
            F.min_by("stock", INGESTION_DATE).alias("first_stock"),
            F.max_by("stock", INGESTION_DATE).alias("last_stock"),
            F.sum(F.greatest(F.negative("change"), F.lit(0))).alias("units_out"),
            F.sum(F.greatest("change", F.lit(0))).alias("units_in"),
            F.count_if(F.col("change") > 0).alias("restocks"),
        )
    )


def find_out_of_stock_periods(scraped_df: DataFrame) -> DataFrame:
    """Find each product's runs of consecutive out-of-stock observations and their restock dates."""
    daily_status_df = (
        filter_identified_products(scraped_df)
        .filter(F.isnotnull("availability"))
        .groupBy(URL, INGESTION_DATE)
        .agg(F.bool_and(F.col("availability").startswith(OUT_OF_STOCK)).alias("is_out"))
    )
    product_window = Window.partitionBy(URL).orderBy(INGESTION_DATE)
    # Gaps and islands: the running count of in-stock days is constant within an out-of-stock period.
    with_period_id_df = daily_status_df.withColumns(
        {
            "spell": F.count_if(~F.col("is_out")).over(product_window),
            "next_day": F.lead(INGESTION_DATE).over(product_window),
        }
    )
    return (
        with_period_id_df.filter("is_out")
        .groupBy(URL, "spell")
        .agg(
            F.min(INGESTION_DATE).alias("first_day"),
            F.max(INGESTION_DATE).alias("last_day"),
            F.count("*").alias("days_observed"),
            F.max_by("next_day", INGESTION_DATE).alias("back_on"),
        )
        .drop("spell")
    )
