"""Derive each book's change history from the daily full snapshots.

Every job first deduplicates the snapshots to one row per book and day. Downstream window
partitions therefore hold at most one row per day, regardless of how many duplicates a book has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.books.cleaning import BOOK_VALUE_COLUMNS, clean_rows
from shelfline.books.publishers import ORIGIN_COLUMNS, select_origins
from shelfline.functions.text import is_non_empty
from shelfline.operators.conform import matching_condition_names
from shelfline.operators.ranking import latest_per_key
from shelfline.schemas import INGESTION_DATE, UNKNOWN


def build_change_feed(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return the books ``added``, ``removed`` or ``changed`` between consecutive snapshots."""
    isbn_window = Window.partitionBy("isbn").orderBy(INGESTION_DATE)
    books = _get_daily_books(snapshots, run_date).withColumns(
        {
            "was_listed": F.lag(INGESTION_DATE)
            .over(isbn_window)
            .eqNullSafe(F.col("previous_day")),
            "stays_listed": F.lead(INGESTION_DATE)
            .over(isbn_window)
            .eqNullSafe(F.col("next_day")),
            "before": F.lag(F.struct(*BOOK_VALUE_COLUMNS)).over(isbn_window),
        }
    )
    changed_columns = matching_condition_names(
        {name: ~F.equal_null(name, f"before.{name}") for name in BOOK_VALUE_COLUMNS}
    )
    empty_array = F.array().cast("array<string>")
    upsert_event = F.struct(
        INGESTION_DATE,
        F.col("previous_day").alias("previous_date"),
        F.when(~F.col("was_listed"), "added")
        .when(F.col("before").isNotNull() & (F.size("differing") > 0), "changed")
        .alias("change_type"),
        F.when(F.col("was_listed"), F.col("differing"))
        .otherwise(empty_array)
        .alias("changed_columns"),
    )
    delete_event = F.struct(
        F.col("next_day").alias(INGESTION_DATE),
        F.col(INGESTION_DATE).alias("previous_date"),
        F.when(~F.col("stays_listed"), "removed").alias("change_type"),
        empty_array.alias("changed_columns"),
    )
    changes = books.withColumn("differing", changed_columns).select(
        "isbn", F.inline(F.array(upsert_event, delete_event))
    )
    return changes.filter(F.col("change_type").isNotNull())


def build_version_history(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive snapshots where a book is unchanged.

    ``valid_to`` is the first snapshot date after the run, or null for the current version.
    """
    isbn_window = Window.partitionBy("isbn").orderBy(INGESTION_DATE)
    values = F.struct(*BOOK_VALUE_COLUMNS)
    is_same_version = F.equal_null(
        F.lag(INGESTION_DATE).over(isbn_window), "previous_day"
    ) & F.equal_null(F.lag(values).over(isbn_window), values)
    versioned_books = (
        _get_daily_books(snapshots, run_date)
        .withColumn("starts", ~is_same_version)
        .withColumns(
            {
                "version_number": F.count_if("starts").over(isbn_window).cast("int"),
                "valid_from": F.max(
                    F.when(F.col("starts"), F.col(INGESTION_DATE))
                ).over(isbn_window),
                "ends": F.lead("starts", 1, True).over(isbn_window),
            }
        )
    )
    return versioned_books.filter("ends").select(
        "isbn",
        "version_number",
        *BOOK_VALUE_COLUMNS,
        "valid_from",
        F.col("next_day").alias("valid_to"),
    )


def with_origin_as_of(
    snapshots: DataFrame, lookup: DataFrame, run_date: date
) -> DataFrame:
    """Enrich each day's books with the lookup's country and language as of that day.

    This as-of join unions both sides, orders them by date and forward-fills the latest lookup row,
    which avoids a many-to-many join between each book's snapshot dates and lookup dates.
    """
    books = clean_rows(snapshots.filter(is_non_empty("isbn")), run_date, covers=False)
    origins = latest_per_key(select_origins(lookup), "isbn", INGESTION_DATE).select(
        "isbn",
        INGESTION_DATE,
        F.struct(*ORIGIN_COLUMNS, F.col(INGESTION_DATE).alias("lookup_date")).alias(
            "origin"
        ),
    )
    timeline = latest_per_key(books, "isbn", INGESTION_DATE).unionByName(
        origins, allowMissingColumns=True
    )
    is_book = F.col("origin").isNull()
    fill_window = Window.partitionBy("isbn").orderBy(INGESTION_DATE, is_book)
    fill_window = fill_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.withColumn(
            "known", F.last("origin", ignorenulls=True).over(fill_window)
        )
        .filter(is_book)
        .select(
            "isbn", INGESTION_DATE, "title", "author", "year", "publisher", "known.*"
        )
        .fillna(UNKNOWN, ORIGIN_COLUMNS)
    )


def _get_daily_books(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return one cleaned row per ISBN and day, with the previous and next snapshot dates."""
    snapshot_dates = snapshots.agg(
        F.sort_array(F.collect_set(INGESTION_DATE)).alias("days")
    )
    calendar = snapshot_dates.select(
        "days", F.posexplode("days").alias("place", INGESTION_DATE)
    ).selectExpr(
        INGESTION_DATE,
        "get(days, place - 1) AS previous_day",
        "get(days, place + 1) AS next_day",
    )
    books = latest_per_key(
        clean_rows(snapshots.filter(is_non_empty("isbn")), run_date),
        "isbn",
        INGESTION_DATE,
    )
    # Safe to broadcast: the calendar has at most 366 rows of three dates per year of snapshots.
    return books.join(F.broadcast(calendar), INGESTION_DATE)
