"""Query entry points that run the data quality audits on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.curated.tables import curate_all_tables
from shelfline.quality import books, sources, values
from shelfline.sources.snapshots import BOOKS_CSV, BOOKS_SQL, BOOKS_WEB
from shelfline.sources.tables import DEFAULT_RUN_DATE, load_table


def isbn_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISBNs with conflicting rows within a single snapshot."""
    return books.find_conflicting_rows(load_table(spark, data_dir, "bronze_books"))


def isbn_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and ISBN-13 form of each ISBN."""
    return books.validate_isbns(load_table(spark, data_dir, "bronze_books"))


def year_rejections(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the publication years rejected during cleaning, with the rejection reason."""
    return books.find_rejected_years(
        load_table(spark, data_dir, "bronze_books"), run_date
    )


def safe_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's path-safe partition name and the number of publishers sharing it."""
    return books.find_partition_collisions(
        load_table(spark, data_dir, "bronze_books"), "publisher"
    )


def publisher_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the database for unmatched, unused and duplicate publisher join keys."""
    return sources.audit_publisher_join_keys(
        load_table(spark, data_dir, "books_metadata"),
        load_table(spark, data_dir, "publisher_metadata"),
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the current export against the database and return mismatched ISBNs."""
    return sources.find_source_mismatches(
        load_table(spark, data_dir, "source_books"),
        load_table(spark, data_dir, "books_metadata"),
    )


def enrichment_gaps(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count curated books with an unknown country by publisher and cause."""
    return sources.diagnose_unknown_countries(
        load_table(spark, data_dir, "bronze_books"),
        load_table(spark, data_dir, "bronze_lookup"),
        run_date,
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing snapshots and row count changes for each source and day."""
    return sources.build_ingestion_calendar(
        {
            BOOKS_CSV.name: load_table(spark, data_dir, "bronze_books"),
            BOOKS_SQL.name: load_table(spark, data_dir, "bronze_lookup"),
            BOOKS_WEB.name: load_table(spark, data_dir, "bronze_web"),
        }
    )


def price_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scraped rows whose listing price, net price, tax and gross price are inconsistent."""
    return values.find_inconsistent_prices(load_table(spark, data_dir, "bronze_web"))


def curated_column_profile(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count nulls, placeholders and distinct values for every column of both curated tables."""
    return values.profile_columns(curate_all_tables(spark, data_dir, run_date))
