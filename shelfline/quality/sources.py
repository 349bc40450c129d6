"""Cross-source consistency audits.

Sources are compared with a union and an aggregation instead of a row-level join, so skewed
publisher or ISBN keys are reduced by map-side partial aggregation.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.books.cleaning import clean_books
from shelfline.books.publishers import latest_origins
from shelfline.functions.text import is_non_empty
from shelfline.schemas import INGESTION_DATE, UNKNOWN
from shelfline.sources.snapshots import count_rows_per_day
from shelfline.workspace import materialize


def audit_publisher_join_keys(
    books_df: DataFrame, publishers_df: DataFrame
) -> DataFrame:
    """Report the match status and left join cardinality of each ``publisher`` join key."""
    book_counts_df = books_df.groupBy("publisher").agg(F.count("*").alias("books"))
    publisher_counts_df = publishers_df.groupBy(
        "publisher", "publisher_country", "language"
    ).agg(F.count("*").alias("entries"))
    key_counts_df = (
        book_counts_df.unionByName(publisher_counts_df, allowMissingColumns=True)
        .groupBy("publisher")
        .agg(
            F.zeroifnull(F.sum("books")).alias("book_rows"),
            F.zeroifnull(F.sum("entries")).alias("publisher_rows"),
            F.count("entries").alias("variants"),
        )
    )
    book_rows = F.col("book_rows")
    publisher_rows = F.col("publisher_rows")
    match_count = F.when(F.isnotnull("publisher"), publisher_rows)
    return key_counts_df.select(
        "publisher",
        book_rows,
        publisher_rows,
        (book_rows * F.greatest(match_count, F.lit(1))).alias("joined_rows"),
        F.when(F.isnull("publisher"), "null_key")
        .when(book_rows == 0, "unused")
        .when(publisher_rows == 0, "unmatched")
        .when(F.col("variants") > 1, "conflicting")
        .when(publisher_rows > 1, "repeated")
        .otherwise("ok")
        .alias("verdict"),
    )


def find_source_mismatches(export_df: DataFrame, database_df: DataFrame) -> DataFrame:
    """Find ISBNs that exist in only one source or whose publisher sets differ between sources."""

    def tag_source(df: DataFrame, is_export: bool) -> DataFrame:
        with_isbn_df = df.filter(is_non_empty("isbn"))
        return with_isbn_df.select(
            "isbn", "publisher", F.lit(is_export).alias("exported")
        )

    def collect_publishers(source_filter: Column) -> Column:
        publisher = F.when(
            source_filter & is_non_empty("publisher"), F.col("publisher")
        )
        return F.sort_array(F.collect_set(publisher))

    is_export = F.col("exported")
    comparison_df = (
        tag_source(export_df, True)
        .unionByName(tag_source(database_df, False))
        .groupBy("isbn")
        .agg(
            F.when(F.bool_and(is_export), "only_in_export")
            .when(F.bool_and(~is_export), "only_in_database")
            .otherwise("publisher_differs")
            .alias("finding"),
            collect_publishers(is_export).alias("export_publishers"),
            collect_publishers(~is_export).alias("database_publishers"),
        )
    )
    return comparison_df.filter(
        "finding != 'publisher_differs' OR export_publishers != database_publishers"
    )


def diagnose_unknown_countries(
    raw_df: DataFrame, lookup_df: DataFrame, run_date: date
) -> DataFrame:
    """Count each publisher's books by country lookup result: unmatched, null, placeholder or known."""
    books_df = clean_books(raw_df, run_date, covers=False)
    origins_df = latest_origins(lookup_df).withColumn("found", F.lit(True))
    country = F.col("publisher_country")
    return (
        books_df.join(origins_df, "isbn", "left")
        .groupBy("publisher")
        .agg(
            F.count("*").alias("book_count"),
            F.count_if(F.isnull("found")).alias("no_lookup"),
            F.count_if(F.col("found") & country.isNull()).alias("null_country"),
            F.count_if(country == UNKNOWN).alias("placeholder_country"),
            F.count_if(country != UNKNOWN).alias("known_country"),
        )
    )


def build_ingestion_calendar(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the row count for each source and calendar day with that of the previous snapshot."""
    counts_df = materialize(
        count_rows_per_day(sources).toDF("source", INGESTION_DATE, "count")
    )
    calendar_df = (
        counts_df.agg(
            F.sequence(F.min(INGESTION_DATE), F.max(INGESTION_DATE)).alias("days")
        )
        .select(F.explode("days").alias(INGESTION_DATE))
        .withColumn("source", F.explode(F.lit(list(sources))))
    )
    preceding_window = (
        Window.partitionBy("source")
        .orderBy(INGESTION_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = F.zeroifnull("count")
    return calendar_df.join(counts_df, ["source", INGESTION_DATE], "left").select(
        "source",
        INGESTION_DATE,
        row_count.alias("row_count"),
        F.isnull("count").alias("missing"),
        F.max(F.when(F.isnotnull("count"), F.col(INGESTION_DATE)))
        .over(preceding_window)
        .alias("previous_date"),
        (row_count / F.last("count", ignorenulls=True).over(preceding_window)).alias(
            "size_ratio"
        ),
    )
