"""Incrementally update the stored table of clean books without rereading all snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.books.cleaning import BOOK_VALUE_COLUMNS, clean_books
from shelfline.operators.conform import conform_to_schema
from shelfline.schemas import CLEAN_BOOK, INGESTION_DATE, text_schema
from shelfline.sources.updatable import UpdatableTable

# `origin` records the row's source, and `action` records the outcome of the last merge.
STORED_BOOK_SCHEMA = StructType([*CLEAN_BOOK, *text_schema("origin", "action")])


def get_book_table(spark: SparkSession, path: str) -> UpdatableTable:
    """Return the table of clean books stored at ``path``."""
    return UpdatableTable(spark, path, STORED_BOOK_SCHEMA)


def rebuild(table: UpdatableTable, snapshots: DataFrame, run_date: date) -> None:
    """Fully rebuild the table from raw snapshots."""
    books = clean_books(snapshots, run_date)
    table.write(
        conform_to_schema(books, STORED_BOOK_SCHEMA, origin="bronze", action="inserted")
    )


def upsert_export(table: UpdatableTable, export: DataFrame, run_date: date) -> None:
    """Upsert the export for ``run_date``, replacing matched rows in full.

    Books are marked ``inserted``, ``updated`` or ``unchanged``. Books missing from the export, or
    already stored with a later ingestion date, are marked ``retained``.
    """
    updates = clean_books(export.withColumn(INGESTION_DATE, F.lit(run_date)), run_date)
    is_unchanged = F.equal_null(
        *(
            F.struct([f"{side}.{name}" for name in BOOK_VALUE_COLUMNS])
            for side in ("old", "new")
        )
    )
    should_upsert = F.expr(
        f"old IS NULL OR new.{INGESTION_DATE} >= old.{INGESTION_DATE}"
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(should_upsert & is_unchanged, "unchanged")
        .when(should_upsert, "updated")
        .otherwise("retained")
    )
    table.update(
        lambda target: _merge(target, updates, should_upsert, "bronze", action)
    )


def backfill(table: UpdatableTable, archived: DataFrame, run_date: date) -> None:
    """Merge dated rows from archived deliveries. They replace a stored row only if strictly newer."""
    updates = clean_books(archived, run_date)
    should_upsert = F.expr(
        f"old IS NULL OR new.{INGESTION_DATE} > old.{INGESTION_DATE}"
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(should_upsert, "updated")
        .otherwise(F.col("action"))
    )
    table.update(
        lambda target: _merge(target, updates, should_upsert, "archive", action)
    )


def _merge(
    target: DataFrame,
    updates: DataFrame,
    should_upsert: Column,
    origin: str,
    action: Column,
) -> DataFrame:
    """Full outer join on ISBN (null-safe), keeping ``new`` if ``should_upsert`` and ``old`` otherwise."""
    payload = F.struct(*BOOK_VALUE_COLUMNS, INGESTION_DATE)
    old = target.select("isbn", payload.alias("old"), "origin", "action")
    new = updates.select(F.col("isbn").alias("new_isbn"), payload.alias("new"))
    merged = old.join(new, F.col("isbn").eqNullSafe(F.col("new_isbn")), "full").select(
        F.coalesce("isbn", "new_isbn").alias("isbn"),
        F.when(should_upsert, F.col("new")).otherwise(F.col("old")).alias("kept"),
        F.when(should_upsert, origin).otherwise(F.col("origin")).alias("origin"),
        action.alias("action"),
    )
    return merged.select("isbn", "kept.*", "origin", "action")
