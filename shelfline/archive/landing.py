"""Land archived flat files as dated bronze snapshots so the transform stage can process them.

Dates that already exist in bronze are rejected unless ``replace`` is set. Other dates are left
unchanged. Malformed and undated records are quarantined under ``bronze/set_aside``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.archive.deliveries import parse_csv_records, filter_valid_records
from shelfline.archive.json_lines import conform_lines
from shelfline.errors import FaultyInputError
from shelfline.schemas import INGESTION_DATE
from shelfline.sources import csv_files, files
from shelfline.sources.snapshots import (
    ALL_SOURCES,
    BOOKS_CSV,
    BOOKS_SQL,
    BOOKS_WEB,
    SET_ASIDE,
    SnapshotTable,
    store_extra_columns,
)
from shelfline.sources.tables import rebalance_for_write, write_parquet


def land_flat_files(
    spark: SparkSession, root: str, bronze: str, replace: bool = False
) -> None:
    """Land flat files from one directory per source, e.g. ``books_csv/books_2026-05-01.csv``."""
    if files.qualify_path(spark, root) == files.qualify_path(spark, bronze):
        raise ValueError(f"Flat files and dated snapshots cannot share {root}")
    files.require_paths(spark, *(source.folder(root) for source in ALL_SOURCES))
    batches = []
    for source in (BOOKS_CSV, BOOKS_SQL):
        layouts = csv_files.group_files_by_layout(spark, source.folder(root))
        records = csv_files.read_csv_records(spark, layouts).withColumn(
            INGESTION_DATE, _extract_file_date()
        )
        batches.append((source, _conform_csv_records(records, source, bronze)))
    lines = spark.read.text(BOOKS_WEB.folder(root)).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS line_text",
    )
    _write_snapshots(
        [*batches, (BOOKS_WEB, _conform_product_lines(lines, bronze))], bronze, replace
    )


def land_deliveries(
    deliveries: DataFrame, source: SnapshotTable, bronze: str, replace: bool = False
) -> None:
    """Land dated CSV deliveries as snapshots of ``source``, matching columns by header name."""
    _write_snapshots(
        [(source, _conform_csv_records(parse_csv_records(deliveries), source, bronze))],
        bronze,
        replace,
    )


def land_lines(lines: DataFrame, bronze: str, replace: bool = False) -> None:
    """Land product JSON lines by the date in the file name, falling back to their ingestion date."""
    _write_snapshots(
        [(BOOKS_WEB, _conform_product_lines(lines, bronze))], bronze, replace
    )


def _conform_csv_records(
    records: DataFrame, source: SnapshotTable, bronze: str
) -> DataFrame:
    column_mapping = source.headers or {
        name: name for name in source.schema.names if name != INGESTION_DATE
    }
    value_columns = [
        *csv_files.named_columns(column_mapping),
        *csv_files.extra_columns([*column_mapping, INGESTION_DATE]),
    ]
    return filter_valid_records(
        records, value_columns, f"{bronze}/{SET_ASIDE}/{source.name}"
    )


def _conform_product_lines(lines: DataFrame, bronze: str) -> DataFrame:
    products = conform_lines(lines, f"{bronze}/{SET_ASIDE}/{BOOKS_WEB.name}")
    return products.withColumn(
        INGESTION_DATE, F.coalesce(_extract_file_date(), INGESTION_DATE)
    )


def _write_snapshots(
    batches: list[tuple[SnapshotTable, DataFrame]], bronze: str, replace: bool
) -> None:
    """Write the snapshots, first checking every batch for date conflicts unless ``replace`` is set."""
    for source, df in () if replace else batches:
        existing_dates = source.days(df.sparkSession, bronze)
        if existing_dates and (
            conflicts := existing_dates
            & set(df.agg(F.collect_set(INGESTION_DATE)).first()[0])
        ):
            formatted_dates = ", ".join(map(str, sorted(conflicts)))
            raise FaultyInputError(
                f"{source.folder(bronze)} already holds {formatted_dates}"
            )
    for source, df in batches:
        write_parquet(
            df.filter(F.isnull(INGESTION_DATE)),
            f"{bronze}/{SET_ASIDE}/{source.name}_undated",
        )
        dated_rows = rebalance_for_write(
            df.filter(F.isnotnull(INGESTION_DATE)), INGESTION_DATE
        )
        source.write_days(dated_rows, bronze)
        if source is BOOKS_CSV:
            store_extra_columns(dated_rows, bronze)


def _extract_file_date() -> Column:
    return F.regexp_extract("file_name", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
