"""Canonicalize publisher and author names, and infer missing publishers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.isbn import isbn_publisher_prefix
from shelfline.functions.text import (
    is_non_empty,
    match_key,
    null_if_empty,
    unknown_if_empty,
)
from shelfline.operators.skew import salted_join, with_group_aggregates
from shelfline.schemas import UNKNOWN
from shelfline.workspace import materialize


def find_canonical_spellings(
    raw: DataFrame, column: str, key_fn: Callable[[str], Column] = match_key
) -> DataFrame:
    """Map each spelling in ``column`` to the variant used by the most books for its match key."""
    spellings = (
        raw.filter(is_non_empty(column))
        .groupBy(column)
        .agg(F.count_distinct(null_if_empty("isbn")).alias("book_count"))
        .select(column, key_fn(column).alias("name_key"), "book_count")
    )
    canonicalized = with_group_aggregates(
        spellings,
        ["name_key"],
        _most_frequent(column, "book_count").alias("preferred_name"),
        F.count("*").alias("variant_count"),
    )
    return canonicalized.filter(is_non_empty("name_key")).select(
        *spellings.columns, "preferred_name", "variant_count"
    )


def suggest_publishers(export: DataFrame) -> DataFrame:
    """For each ISBN with no known publisher, suggest the most frequent one for its prefix."""
    books = export.filter(is_non_empty("isbn"))
    has_publisher = unknown_if_empty("publisher") != UNKNOWN
    publisher_counts = (
        books.filter(has_publisher)
        .groupBy(isbn_publisher_prefix("isbn").alias("block"), "publisher")
        .agg(F.count_distinct("isbn").alias("isbns"))
    )
    top_publishers = publisher_counts.groupBy("block").agg(
        _most_frequent("publisher", "isbns").alias("suggested_publisher"),
        F.max("isbns").alias("votes"),
        F.sum("isbns").alias("block_votes"),
    )
    missing_publisher = (
        books.groupBy("isbn")
        .agg(F.bool_or(has_publisher).alias("known"))
        .filter("NOT known")
    )
    missing_publisher = materialize(
        missing_publisher.select("isbn", isbn_publisher_prefix("isbn").alias("block"))
    )
    return (
        salted_join(missing_publisher, top_publishers, ["block"], "left")
        .drop("block")
        .fillna(0)
    )


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Return the group's value with the highest count, breaking ties by the smallest value."""
    return F.min(F.struct(F.negative(count_col), value_col))[value_col]
