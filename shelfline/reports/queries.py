"""Query entry points that run the summaries and estimates on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.books.cleaning import clean_books
from shelfline.books.publishers import latest_origins, with_origin
from shelfline.reports import estimates, summaries
from shelfline.sources.tables import DEFAULT_RUN_DATE, load_table


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, ratings and stock value by category and product type, with subtotals."""
    return summaries.price_rollup(load_table(spark, data_dir, "bronze_web"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated in-stock products in each category."""
    return summaries.best_rated_products(load_table(spark, data_dir, "bronze_web"))


def books_by_origin_cube(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count books, authors and publishers over a cube of country, language and decade."""
    return summaries.origin_cube(_load_enriched_books(spark, data_dir, run_date))


def top_publishers_by_country(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top ten publishers in each country by book count."""
    return summaries.largest_publishers(_load_enriched_books(spark, data_dir, run_date))


def approx_distinct_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct book counts across all snapshots, per publisher and overall."""
    return estimates.estimate_distinct_books(
        load_table(spark, data_dir, "bronze_books")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the 95th percentile for each category."""
    return estimates.estimate_price_quantiles(load_table(spark, data_dir, "bronze_web"))


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors that appear in at least 0.5% of snapshot rows and estimate their row counts."""
    return estimates.estimate_frequent_authors(
        load_table(spark, data_dir, "bronze_books")
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of ISBNs shared by each pair of export and database snapshots."""
    return estimates.estimate_snapshot_overlap(
        load_table(spark, data_dir, "bronze_books"),
        load_table(spark, data_dir, "bronze_lookup"),
    )


def _load_enriched_books(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    books_df = clean_books(
        load_table(spark, data_dir, "bronze_books"), run_date, covers=False
    )
    return with_origin(
        books_df, latest_origins(load_table(spark, data_dir, "bronze_lookup"))
    )
