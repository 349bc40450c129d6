"""Book jobs exposed as queries over a directory of input tables.

Queries that write a table take its path as ``table`` and default to the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.archive.deliveries import union_by_header
from shelfline.books import cleaning, history, merging, publishers
from shelfline.schemas import INGESTION_DATE
from shelfline.session import run_concurrently
from shelfline.sources.tables import (
    DEFAULT_RUN_DATE,
    rebalance_for_write,
    load_table,
    store,
)
from shelfline.workspace import new_scratch_path


def clean_books(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return one cleaned row per ISBN, from the latest snapshot that contains it."""
    return cleaning.clean_books(load_table(spark, data_dir, "bronze_books"), run_date)


def publisher_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct publishers in today's export, with placeholder country and language."""
    books = publishers.select_books_with_publisher(
        load_table(spark, data_dir, "source_books")
    )
    return publishers.build_publisher_dimension(books)


def publisher_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the database's books to their publisher's country and language, without landing them."""
    return publishers.join_publishers(
        load_table(spark, data_dir, "books_metadata"),
        load_table(spark, data_dir, "publisher_metadata"),
    )


def dedup_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ISBN's country and language from the latest database snapshot that contains it."""
    return publishers.latest_origins(load_table(spark, data_dir, "bronze_lookup"))


def book_snapshot_diff(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the books added, removed and changed between consecutive snapshots."""
    return history.build_change_feed(
        load_table(spark, data_dir, "bronze_books"), run_date
    )


def book_version_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str | None = None,
) -> DataFrame:
    """Write the SCD Type 2 history table: one row per book version, with its validity period."""
    snapshots = load_table(spark, data_dir, "bronze_books")
    return store(history.build_version_history(snapshots, run_date), table)


def books_as_of_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str | None = None,
) -> DataFrame:
    """Write every historical snapshot, enriched with the country and language as of its date."""
    enriched = history.with_origin_as_of(
        load_table(spark, data_dir, "bronze_books"),
        load_table(spark, data_dir, "bronze_lookup"),
        run_date,
    )
    return store(rebalance_for_write(enriched, INGESTION_DATE), table, INGESTION_DATE)


def books_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str | None = None,
) -> DataFrame:
    """Build the book table from earlier snapshots, then upsert today's export into it."""
    book_table = merging.get_book_table(
        spark, table or new_scratch_path(spark, "books")
    )
    prior_snapshots = load_table(spark, data_dir, "bronze_books").filter(
        F.col(INGESTION_DATE) < run_date
    )
    merging.rebuild(book_table, prior_snapshots, run_date)
    merging.upsert_export(
        book_table, load_table(spark, data_dir, "source_books"), run_date
    )
    return book_table.read().drop("origin")


def archive_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Build the book table from the snapshots, then merge the archived CSV deliveries into it."""
    book_table = merging.get_book_table(
        spark, table or new_scratch_path(spark, "books")
    )
    _, archived = run_concurrently(
        spark,
        lambda: merging.rebuild(
            book_table, load_table(spark, data_dir, "bronze_books"), run_date
        ),
        lambda: union_by_header(
            load_table(spark, data_dir, "archive_csv_files"), quarantine
        ),
    )
    merging.backfill(book_table, archived, run_date)
    return book_table.read().drop("action")
