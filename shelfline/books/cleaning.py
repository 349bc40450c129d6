"""Clean raw export rows and deduplicate them to one row per book."""

from datetime import date

from pyspark.sql import DataFrame

from shelfline.functions.numbers import clean_year
from shelfline.functions.text import null_if_empty, unknown_if_empty
from shelfline.operators.ranking import latest_per_key
from shelfline.schemas import CLEAN_BOOK, INGESTION_DATE, IMAGE_COLUMNS

# Book attributes: every column except the key and the ingestion date.
BOOK_VALUE_COLUMNS = [
    name for name in CLEAN_BOOK.names if name not in ("isbn", INGESTION_DATE)
]


def max_publication_year(run_date: date) -> int:
    """Return the year after ``run_date``, since books are announced before publication."""
    return run_date.year + 1


def clean_rows(raw_books: DataFrame, run_date: date, covers: bool = True) -> DataFrame:
    """Clean dated export rows: rename columns, validate the year and fill in missing publishers.

    Empty strings become null; all other text is unchanged. Cover URLs are only the final
    tie-breakers in deduplication, so jobs that do not output them can pass ``covers=False`` to
    read fewer columns.
    """
    return raw_books.select(
        null_if_empty("isbn").alias("isbn"),
        null_if_empty("book_title").alias("title"),
        null_if_empty("book_author").alias("author"),
        clean_year("year_of_publication", max_publication_year(run_date)).alias("year"),
        unknown_if_empty("publisher").alias("publisher"),
        *(null_if_empty(name).alias(name) for name in IMAGE_COLUMNS if covers),
        INGESTION_DATE,
    )


def clean_books(raw_books: DataFrame, run_date: date, covers: bool = True) -> DataFrame:
    """Return the latest cleaned row per ISBN. Rows without an ISBN are treated as one book."""
    return latest_per_key(clean_rows(raw_books, run_date, covers), "isbn")
