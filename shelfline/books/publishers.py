"""Populate the publisher database from an export and use it to enrich books."""

from pyspark.sql import DataFrame

from shelfline.functions.text import is_non_empty
from shelfline.operators.conform import conform_to_schema, empty_as_null
from shelfline.operators.ranking import latest_per_key
from shelfline.operators.skew import lookup_join
from shelfline.schemas import INGESTION_DATE, LOOKUP, PUBLISHER_METADATA, UNKNOWN

ORIGIN_COLUMNS = ["publisher_country", "language"]

# Default language for new publishers.
PLACEHOLDER_LANGUAGE = "EN"


def select_books_with_publisher(export: DataFrame) -> DataFrame:
    """Select ``isbn`` and ``publisher`` from export rows that have both, keeping duplicates."""
    return export.select("isbn", "publisher").filter(
        is_non_empty("isbn") & is_non_empty("publisher")
    )


def build_publisher_dimension(books: DataFrame) -> DataFrame:
    """Return one row per publisher, with placeholder country and language pending manual entry."""
    publisher_names = books.select("publisher").distinct()
    return conform_to_schema(
        publisher_names,
        PUBLISHER_METADATA,
        publisher_country=UNKNOWN,
        language=PLACEHOLDER_LANGUAGE,
    )


def join_publishers(books: DataFrame, publishers: DataFrame) -> DataFrame:
    """Left join each book to all matching publisher rows, with nulls where there is no match."""
    return lookup_join(books, publishers, ["publisher"], "left").select(LOOKUP.names)


def select_origins(lookup: DataFrame) -> DataFrame:
    """Select the country, language and ingestion date of lookup rows that have an ISBN."""
    return empty_as_null(
        lookup.filter(is_non_empty("isbn")).select(
            "isbn", *ORIGIN_COLUMNS, INGESTION_DATE
        )
    )


def latest_origins(lookup: DataFrame) -> DataFrame:
    """Return the country and language from the latest lookup row for each ISBN."""
    return latest_per_key(select_origins(lookup), "isbn").drop(INGESTION_DATE)


def with_origin(books: DataFrame, origins: DataFrame) -> DataFrame:
    """Add country and language to books, defaulting to ``Unknown`` where the lookup has none.

    Both sides have one row per ISBN. When they come directly from deduplication, they are
    already partitioned and sorted by the join key, so the join adds no shuffle.
    """
    return books.join(origins, "isbn", "left").fillna(UNKNOWN, ORIGIN_COLUMNS)
