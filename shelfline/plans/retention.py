"""Bronze retention: delete old rows that have been superseded by a later snapshot."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.skew import lookup_join
from shelfline.schemas import INGESTION_DATE
from shelfline.session import run_concurrently
from shelfline.sources import files
from shelfline.sources.snapshots import (
    BOOKS_ALL_COLUMNS,
    BOOKS_CSV,
    BOOKS_SQL,
    SnapshotTable,
)
from shelfline.sources.tables import rebalance_for_write
from shelfline.workspace import materialize_with_stats

DEFAULT_RETENTION_DAYS = 7


def expire(
    spark: SparkSession, bronze: str, run_date: date, days: int = DEFAULT_RETENTION_DAYS
) -> None:
    """Delete export and database snapshot rows older than ``days`` whose ISBN has a later row.

    The latest rows for each ISBN are retained, so the curated book table is unaffected. Only
    partitions with expired rows are rewritten, and an interrupted run never loses retained rows.
    """
    if days < 0:
        raise ValueError(f"A retention of {days} days lies in the future")
    files.require_paths(spark, BOOKS_CSV.folder(bronze), BOOKS_SQL.folder(bronze))
    cutoff_date = run_date - timedelta(days)

    def expire_source(source: SnapshotTable, *related_tables: SnapshotTable) -> None:
        by_book = _with_book_key(source.read(spark, bronze)).groupBy("book")
        latest_dates = materialize_with_stats(
            by_book.agg(F.max(INGESTION_DATE).alias("newest"))
        )
        for table in (source, *related_tables):
            if files.exists(spark, table.folder(bronze)):
                _drop_superseded(table, bronze, latest_dates, cutoff_date)

    run_concurrently(
        spark,
        partial(expire_source, BOOKS_CSV, BOOKS_ALL_COLUMNS),
        partial(expire_source, BOOKS_SQL),
    )


def _with_book_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping the ISBN in a struct."""
    return df.withColumn("book", F.struct("isbn"))


def _drop_superseded(
    table: SnapshotTable, bronze: str, latest_dates: DataFrame, cutoff_date: date
) -> None:
    old_rows = _with_book_key(table.read(latest_dates.sparkSession, bronze)).filter(
        F.col(INGESTION_DATE) < cutoff_date
    )
    # Only books no longer in the catalog retain old rows, so this lookup is small.
    delisted_books = latest_dates.filter(F.col("newest") < cutoff_date)
    joined = lookup_join(old_rows, delisted_books, ["book"], "left")
    is_latest = F.col(INGESTION_DATE).eqNullSafe(F.col("newest"))
    if (
        affected_dates := joined.filter(~is_latest)
        .agg(F.collect_set(INGESTION_DATE))
        .first()[0]
    ):
        retained_rows = joined.filter(
            is_latest & F.col(INGESTION_DATE).isin(affected_dates)
        )
        table.rewrite_days(
            rebalance_for_write(retained_rows, INGESTION_DATE), bronze, affected_dates
        )
