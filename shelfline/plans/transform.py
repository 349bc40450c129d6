"""Transform stage: full refresh of the curated silver tables from bronze."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.archive.json_lines import conform_lines
from shelfline.curated.tables import (
    BOOKS_TABLE,
    WEB_TABLE,
    curate_books,
    curate_products,
    write_curated,
)
from shelfline.schemas import INGESTION_DATE
from shelfline.session import run_concurrently
from shelfline.sources import files
from shelfline.sources.snapshots import (
    ALL_SOURCES,
    BOOKS_CSV,
    BOOKS_SQL,
    BOOKS_WEB,
    SET_ASIDE,
)
from shelfline.sources.tables import rebalance_for_write


def transform(
    spark: SparkSession,
    bronze: str,
    silver: str,
    run_date: date,
    fill_absent: bool = False,
) -> None:
    """Rebuild both curated tables. Nothing is written if a bronze directory is missing."""
    files.require_paths(spark, *(source.folder(bronze) for source in ALL_SOURCES))
    run_concurrently(
        spark,
        lambda: transform_books(spark, bronze, silver, run_date),
        lambda: transform_web(spark, bronze, silver, fill_absent),
    )


def transform_books(
    spark: SparkSession, bronze: str, silver: str, run_date: date
) -> None:
    """Rebuild the curated book table from the export and database snapshots."""
    books = curate_books(
        BOOKS_CSV.read(spark, bronze), BOOKS_SQL.read(spark, bronze), run_date
    )
    write_curated(rebalance_for_write(books, INGESTION_DATE), silver, BOOKS_TABLE)


def transform_web(
    spark: SparkSession, bronze: str, silver: str, fill_absent: bool = False
) -> None:
    """Rebuild the curated web table. Snapshots are partitioned by date, so no shuffle is needed.

    Set ``fill_absent`` for snapshots from other scrapers. Fields missing from every line then get
    their placeholder instead of null, and lines that are not JSON objects are quarantined in
    ``bronze/set_aside``.
    """
    products = (
        _read_sparse_products(spark, bronze)
        if fill_absent
        else BOOKS_WEB.read(spark, bronze)
    )
    write_curated(curate_products(products), silver, WEB_TABLE)


def _read_sparse_products(spark: SparkSession, bronze: str) -> DataFrame:
    """Read loosely typed product JSON lines, preferring the partition date to the record's date."""
    text = spark.read.text(
        BOOKS_WEB.folder(bronze), lineSep="\n", recursiveFileLookup=True
    )
    lines = text.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path AS file_name",
        "value AS line_text",
    )
    products = conform_lines(lines, f"{bronze}/{SET_ASIDE}/{WEB_TABLE}", per_file=False)
    partition_date = F.regexp_extract(
        "file_name", f"/{INGESTION_DATE}=([^/]*)/[^/]*$", 1
    ).try_cast("date")
    return products.withColumn(
        INGESTION_DATE, F.coalesce(partition_date, INGESTION_DATE)
    )
