"""Archive jobs exposed as queries over a directory of input tables.

Rejected records are written to the table at ``quarantine``, or to the shared directory by default.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfline.archive import deliveries, json_lines, landing
from shelfline.session import run_concurrently
from shelfline.sources.snapshots import (
    BOOKS_CSV,
    BOOKS_WEB,
    read_all_columns,
    count_rows_per_day,
)
from shelfline.sources.tables import load_table
from shelfline.workspace import new_scratch_path


def union_snapshots(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Union the records of all CSV deliveries, matching columns by header name."""
    return deliveries.union_by_header(_load_csv_files(spark, data_dir), quarantine)


def csv_record_quarantine(
    spark: SparkSession,
    data_dir: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine CSV records whose field count does not match their header."""
    malformed = deliveries.quarantine_records(
        _load_csv_files(spark, data_dir), quarantine, strict
    )
    return malformed.drop("fields")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's header against the expected header."""
    return deliveries.check_headers(_load_csv_files(spark, data_dir))


def conform_web_lines(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Conform the archived product JSON lines to the 16-field product schema."""
    return json_lines.conform_lines(_load_web_lines(spark, data_dir), quarantine).drop(
        "file_name"
    )


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the stock and review counts in the archived product JSON lines to integers."""
    return json_lines.extract_integer_counts(_load_web_lines(spark, data_dir))


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types found in the archived product JSON lines."""
    return json_lines.profile_field_types(_load_web_lines(spark, data_dir))


def archive_landing(
    spark: SparkSession, data_dir: str, bronze: str | None = None
) -> DataFrame:
    """Land the archived files as dated bronze snapshots, and count each snapshot's rows."""
    bronze = bronze or new_scratch_path(spark, "bronze")
    run_concurrently(
        spark,
        lambda: landing.land_deliveries(
            _load_csv_files(spark, data_dir), BOOKS_CSV, bronze
        ),
        lambda: landing.land_lines(_load_web_lines(spark, data_dir), bronze),
    )
    return count_rows_per_day(
        {source.name: source.read(spark, bronze) for source in (BOOKS_CSV, BOOKS_WEB)}
    )


def land_all_columns(
    spark: SparkSession, data_dir: str, bronze: str | None = None
) -> DataFrame:
    """Land the CSV deliveries with all their columns, and read them back."""
    bronze = bronze or new_scratch_path(spark, "bronze")
    landing.land_deliveries(_load_csv_files(spark, data_dir), BOOKS_CSV, bronze)
    return read_all_columns(spark, bronze)


def _load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "archive_csv_files")


def _load_web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "archive_web_lines")
