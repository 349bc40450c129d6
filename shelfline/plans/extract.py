"""Extract stage: ingest each source into bronze as a snapshot for the run date.

Rerunning a date overwrites only that date's partitions.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline import schemas
from shelfline.books.publishers import join_publishers
from shelfline.errors import FaultyInputError, fail_on_invalid_rows
from shelfline.operators.conform import union_tables
from shelfline.products.current import URL
from shelfline.schemas import INGESTION_DATE
from shelfline.session import run_concurrently
from shelfline.sources import csv_files, files
from shelfline.sources.database import Database
from shelfline.sources.snapshots import (
    BOOKS_ALL_COLUMNS,
    BOOKS_CSV,
    BOOKS_SQL,
    BOOKS_WEB,
)
from shelfline.sources.tables import write_parquet
from shelfline.web.fetch import PageSource
from shelfline.web.scrape import scrape
from shelfline.workspace import materialize_with_stats

BOOKS_METADATA_TABLE = "books_metadata"
PUBLISHER_METADATA_TABLE = "publisher_metadata"
SCRAPE_ERRORS_TABLE = "scrape_faults"


@dataclass(frozen=True)
class Sources:
    """Configuration for the three data sources.

    ``export`` is a CSV file or directory, ``sites`` is a table of catalogs to scrape, and
    ``web`` fetches their pages. ``strict`` fails the run on any scrape error.
    ``multi_line`` allows line breaks within the export's values.
    """

    export: str
    database: Database
    sites: DataFrame
    web: PageSource
    strict: bool = False
    multi_line: bool = True


def extract(spark: SparkSession, sources: Sources, bronze: str, run_date: date) -> None:
    """Ingest all three sources concurrently. The stage fails if any of them cannot be read."""
    run_concurrently(
        spark,
        lambda: extract_export(
            spark, sources.export, bronze, run_date, sources.multi_line
        ),
        lambda: extract_database(spark, sources.database, bronze, run_date),
        lambda: extract_web(
            sources.sites, sources.web, bronze, run_date, sources.strict
        ),
    )


def read_export(
    spark: SparkSession, export_path: str, multi_line: bool = True
) -> DataFrame:
    """Read the export's eight columns as strings, by header name. Missing columns are null."""
    records, _ = _read_export_records(spark, export_path, multi_line)
    return records.select(csv_files.named_columns(schemas.EXPORT_HEADERS))


def extract_export(
    spark: SparkSession,
    export_path: str,
    bronze: str,
    run_date: date,
    multi_line: bool = True,
) -> None:
    """Ingest the CSV export without modifying its values.

    An export with undeclared columns is also written in full to ``books_all_columns``.
    """
    records, headers = _read_export_records(spark, export_path, multi_line)
    declared_columns = csv_files.named_columns(schemas.EXPORT_HEADERS)
    books = records.select(declared_columns)
    if files.exists(spark, BOOKS_CSV.day_folder(bronze, run_date)):
        # Force a full read first so that a corrupt export cannot destroy the existing snapshot.
        books.write.format("noop").mode("append").save()
    BOOKS_CSV.write_day(books, bronze, run_date)
    known_headers = {*schemas.EXPORT_HEADERS, INGESTION_DATE}
    if headers - known_headers or run_date in BOOKS_ALL_COLUMNS.days(spark, bronze):
        full_records = records.select(
            *declared_columns, *csv_files.extra_columns(known_headers)
        )
        BOOKS_ALL_COLUMNS.write_day(full_records, bronze, run_date)


def extract_database(
    spark: SparkSession, database: Database, bronze: str, run_date: date
) -> None:
    """Ingest books from the database, enriched with their publisher's country and language."""
    books, publishers = run_concurrently(
        spark,
        lambda: _copy_table(
            spark, database, BOOKS_METADATA_TABLE, schemas.BOOKS_METADATA.names
        ),
        lambda: _copy_table(
            spark, database, PUBLISHER_METADATA_TABLE, schemas.PUBLISHER_METADATA.names
        ),
    )
    BOOKS_SQL.write_day(join_publishers(books, publishers), bronze, run_date)


def extract_web(
    sites: DataFrame,
    page_source: PageSource,
    bronze: str,
    run_date: date,
    strict: bool = False,
) -> None:
    """Ingest scraped products and record failed pages and product cards in ``scrape_faults``.

    With ``strict``, any scrape error fails the run before the snapshot is written.
    """
    result = scrape(sites, page_source)
    write_parquet(
        result.faults,
        f"{bronze}/{SCRAPE_ERRORS_TABLE}/{INGESTION_DATE}={run_date.isoformat()}",
    )
    if strict:
        fail_on_invalid_rows(result.faults, "Pages or cards could not be scraped")
    BOOKS_WEB.write_day(result.products, bronze, run_date)


def count_ingested_keys(spark: SparkSession, bronze: str, run_date: date) -> DataFrame:
    """Count rows per ISBN or product URL in each source's snapshot for ``run_date``."""
    keys_by_source = {
        source.name: source.read(spark, bronze).select(
            F.col(key).alias("record_key"), INGESTION_DATE
        )
        for source, key in ((BOOKS_CSV, "isbn"), (BOOKS_SQL, "isbn"), (BOOKS_WEB, URL))
    }
    return (
        union_tables(keys_by_source, "source")
        .filter(F.col(INGESTION_DATE) == run_date)
        .groupBy("source", "record_key")
        .agg(F.count("*").alias("row_count"), F.lit(run_date).alias(INGESTION_DATE))
    )


def _read_export_records(
    spark: SparkSession, export_path: str, multi_line: bool
) -> tuple[DataFrame, set]:
    """Return the export's records and the set of header names across all of its files."""
    layouts = csv_files.group_files_by_layout(spark, export_path)
    for header, _ in layouts:
        if "ISBN" not in header:
            raise FaultyInputError(
                f"{export_path} is not a catalog export: {header} lacks ISBN"
            )
    records = csv_files.fail_on_extra_fields(
        csv_files.read_csv_records(spark, layouts, multi_line)
    )
    return records, {name for layout in layouts for name in layout.header}


def _copy_table(
    spark: SparkSession, database: Database, table: str, columns: list[str]
) -> DataFrame:
    """Materialize a database table so it is queried only once, even if the join rescans it."""
    return materialize_with_stats(database.read(spark, table, columns))
