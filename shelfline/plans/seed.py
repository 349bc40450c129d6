"""Seed stage: populate the source database for a new installation."""

from pyspark.sql import SparkSession

from shelfline.books.publishers import (
    select_books_with_publisher,
    build_publisher_dimension,
)
from shelfline.plans.extract import (
    BOOKS_METADATA_TABLE,
    PUBLISHER_METADATA_TABLE,
    read_export,
)
from shelfline.sources.database import Database
from shelfline.workspace import materialize


def seed_database(
    spark: SparkSession, export_path: str, database: Database, multi_line: bool = True
) -> None:
    """Overwrite the database's book and publisher tables with data from the CSV export.

    The export is read in full first, so a corrupt file leaves the database unchanged.
    """
    books = materialize(
        select_books_with_publisher(read_export(spark, export_path, multi_line))
    )
    database.replace(books, BOOKS_METADATA_TABLE)
    database.replace(build_publisher_dimension(books), PUBLISHER_METADATA_TABLE)
