"""Query entry points that run the matching jobs on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.curated.tables import BOOKS_TABLE, curate_all_tables
from shelfline.functions.text import person_key
from shelfline.matching import identity, names, offers, titles
from shelfline.sources.tables import DEFAULT_RUN_DATE, load_table, store


def publisher_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each publisher name variant to its canonical name."""
    return names.find_canonical_spellings(
        load_table(spark, data_dir, "bronze_books"), "publisher"
    )


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each author name variant to its canonical name, ignoring word order."""
    books = load_table(spark, data_dir, "bronze_books")
    return names.find_canonical_spellings(books, "book_author", person_key)


def publisher_from_isbn_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a publisher for each exported book that is missing one."""
    return names.suggest_publishers(load_table(spark, data_dir, "source_books"))


def web_book_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match scraped products to catalog books by normalized title."""
    return titles.match_exact_titles(
        load_table(spark, data_dir, "bronze_web"),
        load_table(spark, data_dir, "source_books"),
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy matches between scraped titles and catalog titles."""
    return titles.match_similar_titles(
        load_table(spark, data_dir, "bronze_web"),
        load_table(spark, data_dir, "source_books"),
    )


def edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ISBNs that are editions of the same work."""
    return identity.group_isbns_into_works(load_table(spark, data_dir, "bronze_books"))


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an item ID that is stable across shops, URLs and UPCs."""
    return identity.items(load_table(spark, data_dir, "bronze_web"))


def unified_catalog(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str | None = None,
) -> DataFrame:
    """Write every curated book with the price, stock and description of its best shop offer."""
    books = curate_all_tables(spark, data_dir, run_date)[BOOKS_TABLE]
    scraped, export = (
        load_table(spark, data_dir, name) for name in ("bronze_web", "source_books")
    )
    return store(offers.with_best_offers(books, scraped, export), table)
