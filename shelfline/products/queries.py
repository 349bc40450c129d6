"""Query entry points that run the product jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.products import churn, current, prices, repair, stock
from shelfline.schemas import INGESTION_DATE
from shelfline.sources.tables import load_table, store


def web_catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each product, including when it was first and last seen."""
    return current.build_latest_catalog(load_table(spark, data_dir, "bronze_web"))


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and temporarily missing products per shop and day."""
    return churn.churn_by_shop(load_table(spark, data_dir, "bronze_web"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a product's listing price between scrapes."""
    return prices.find_price_changes(load_table(spark, data_dir, "bronze_web"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing prices with a missing decimal separator and suggest a correction."""
    return prices.find_missing_decimal_separators(
        load_table(spark, data_dir, "bronze_web")
    )


def cross_shop_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price statistics and the cheapest URL for items listed on multiple pages."""
    return prices.find_competing_offers(load_table(spark, data_dir, "bronze_web"))


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold and restocked for each product."""
    return stock.aggregate_stock_movements(load_table(spark, data_dir, "bronze_web"))


def stock_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-stock periods for each product."""
    return stock.find_out_of_stock_periods(load_table(spark, data_dir, "bronze_web"))


def misdecoded_text_repair(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Fix misdecoded titles and descriptions and write a date-partitioned copy of the web data."""
    return store(
        repair.repair_texts(load_table(spark, data_dir, "bronze_web")),
        table,
        INGESTION_DATE,
    )
