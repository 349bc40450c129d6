"""Audits of the raw book snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.books.cleaning import max_publication_year
from shelfline.functions.isbn import normalize_isbn_code, isbn_status, to_isbn13
from shelfline.functions.numbers import clean_year, extract_integer_text
from shelfline.functions.text import is_non_empty, null_if_empty, safe_folder_name
from shelfline.operators.conform import empty_as_null, matching_condition_names
from shelfline.operators.skew import with_group_aggregates
from shelfline.schemas import INGESTION_DATE, EXPORT


def find_conflicting_rows(raw_df: DataFrame) -> DataFrame:
    """Find each ISBN and ingestion date with conflicting rows and list the columns that differ."""
    value_columns = [name for name in EXPORT.names if name != "isbn"]
    # Shuffle 64-bit hashes instead of full strings. Collisions are negligible because values are
    # only compared within one ISBN and day. A column conflicts if its min and max hashes differ.
    hashes = [F.xxhash64(name).alias(name) for name in value_columns]
    variants_df = (
        raw_df.fillna("", EXPORT.names).groupBy("isbn", INGESTION_DATE, *hashes).count()
    )
    conflicting_columns = matching_condition_names(
        {name: F.min(name) != F.max(name) for name in value_columns}
    )
    summary_df = variants_df.groupBy(
        null_if_empty("isbn").alias("isbn"), INGESTION_DATE
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variant_count"),
        conflicting_columns.alias("conflicting_columns"),
    )
    return summary_df.filter("variant_count > 1")


def find_rejected_years(raw_df: DataFrame, run_date: date) -> DataFrame:
    """Return year values that cleaning sets to null, with the reason and row and ISBN counts."""
    year_column = "year_of_publication"
    rejected_df = empty_as_null(raw_df.select(year_column, "isbn")).filter(
        clean_year(year_column, max_publication_year(run_date)).isNull()
    )
    reason = (
        F.when(F.isnull(year_column), "missing")
        .when(extract_integer_text(year_column) == "", "not_integer")
        .when(extract_integer_text(year_column).rlike(r"\A\+?0*[1-9]"), "too_large")
        .otherwise("too_small")
    )
    return (
        rejected_df.groupBy(year_column)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("isbn").alias("isbn_count"),
        )
        .select(year_column, reason.alias("reason"), "row_count", "isbn_count")
    )


def validate_isbns(raw_df: DataFrame) -> DataFrame:
    """Return each distinct ``isbn`` with its validation ``status`` and, if valid, its ``isbn13``."""
    isbns_df = raw_df.filter(is_non_empty("isbn")).select("isbn").distinct()
    code = F.col("code")
    validated_df = isbns_df.withColumn("code", normalize_isbn_code("isbn")).withColumn(
        "status", isbn_status(code)
    )
    isbn13 = F.when(F.col("status") == "valid", to_isbn13(code))
    return validated_df.select("isbn", "status", isbn13.alias("isbn13"))


def find_partition_collisions(df: DataFrame, column: str) -> DataFrame:
    """Map each value of ``column`` to a path-safe partition name and count the values sharing it."""
    counts_df = df.groupBy(null_if_empty(column).alias(column)).count()
    sanitized_df = counts_df.select(
        column,
        safe_folder_name(column).alias("safe_value"),
        F.col("count").alias("row_count"),
    )
    collision_counts_df = with_group_aggregates(
        sanitized_df, ["safe_value"], F.count("*").alias("names_sharing")
    )
    return collision_counts_df.select(*sanitized_df.columns, "names_sharing")
