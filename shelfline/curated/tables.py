"""Build, write and read the two curated tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.books.cleaning import clean_books
from shelfline.books.publishers import latest_origins, with_origin
from shelfline.operators.conform import conform_to_schema
from shelfline.schemas import CURATED, INGESTION_DATE, IMAGE_COLUMNS, UNKNOWN
from shelfline.sources.replacing import replace_parquet
from shelfline.sources.tables import load_table, read_parquet

BOOKS_TABLE = "books_curated"
WEB_TABLE = "web_catalog_curated"
CURATED_TABLES = (BOOKS_TABLE, WEB_TABLE)


def curate_books(
    snapshots_df: DataFrame, lookup_df: DataFrame, run_date: date
) -> DataFrame:
    """Return one cleaned row per ISBN in the curated schema, with publisher country and language.

    Each input is shuffled once, by ISBN, and all processing runs in the JVM.
    """
    return conform_to_curated_schema(
        with_origin(clean_books(snapshots_df, run_date), latest_origins(lookup_df))
    )


def conform_to_curated_schema(books_df: DataFrame) -> DataFrame:
    """Conform enriched books to the curated schema, with placeholders for web-only columns."""
    return conform_to_schema(
        books_df.fillna("", IMAGE_COLUMNS),
        CURATED,
        record_source="csv_sql",
        category=UNKNOWN,
    )


def curate_products(products_df: DataFrame) -> DataFrame:
    """Conform all scraped rows to the curated schema, with placeholders for book-only columns."""
    return conform_to_schema(products_df, CURATED, record_source="web")


def curate_all_tables(
    spark: SparkSession, data_dir: str, run_date: date
) -> dict[str, DataFrame]:
    """Build both curated tables from the bronze tables in ``data_dir``, keyed by table name."""
    books_df, lookup_df, web_df = (
        load_table(spark, data_dir, name)
        for name in ("bronze_books", "bronze_lookup", "bronze_web")
    )
    return {
        BOOKS_TABLE: curate_books(books_df, lookup_df, run_date),
        WEB_TABLE: curate_products(web_df),
    }


def write_curated(rows: DataFrame, root: str, table: str) -> None:
    """Overwrite ``root/table`` with ``rows``, as Parquet partitioned by ingestion date.

    If reading or writing ``rows`` fails, the existing table is left unchanged.
    """
    replace_parquet(rows, f"{root}/{table}", INGESTION_DATE)


def read_curated(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the curated table at ``root/table``."""
    return read_parquet(spark, f"{root}/{table}", CURATED)
