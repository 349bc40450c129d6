"""Model queries over a directory of input tables. Each trains a model and returns predictions."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.learning import categories, linkage, prices, segments
from shelfline.sources.tables import load_table


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its title and description."""
    return categories.predict_categories(load_table(spark, data_dir, "bronze_web"))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's price from its category, type and rating."""
    return prices.expected_prices(load_table(spark, data_dir, "bronze_web"))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster priced products into eight segments by price, popularity and stock."""
    return segments.segment_products(load_table(spark, data_dir, "bronze_web"))


def learned_book_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each product to its most likely catalog book."""
    return linkage.link_products(
        load_table(spark, data_dir, "bronze_web"),
        load_table(spark, data_dir, "bronze_books"),
    )
