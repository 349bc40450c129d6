"""Parquet I/O for the catalog's input tables (by name) and result tables (by path)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline import schemas
from shelfline.sources import files
from shelfline.workspace import new_scratch_path

# The as-of date assumed for a data directory when a query has no run date.
DEFAULT_RUN_DATE = date(2026, 5, 6)

INPUT_TABLES = {
    "source_books": schemas.EXPORT,
    "books_metadata": schemas.BOOKS_METADATA,
    "publisher_metadata": schemas.PUBLISHER_METADATA,
    "catalog_sites": schemas.CATALOG_SITE,
    "web_pages": schemas.WEB_PAGE,
    "http_responses": schemas.HTTP_RESPONSE,
    "bronze_books": schemas.with_ingestion_date_field(schemas.EXPORT),
    "bronze_lookup": schemas.with_ingestion_date_field(schemas.LOOKUP),
    "bronze_web": schemas.PRODUCT,
    "archive_csv_files": schemas.CSV_DELIVERY,
    "archive_web_lines": schemas.JSON_LINE,
}

REPARTITION_THRESHOLD_BYTES_PER_CORE = 32 * 2**20
MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Load the input table ``name`` from the file or directory ``name.parquet`` in ``data_dir``.

    Set ``spread`` for jobs with expensive per-row work. It repartitions a table across all cores
    if it is too small to provide one row group per core. Large tables are never repartitioned.
    """
    path = f"{data_dir}/{name}.parquet"
    df = read_parquet(spark, path, INPUT_TABLES[name])
    num_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and files.size_in_bytes(spark, path)
        < num_cores * REPARTITION_THRESHOLD_BYTES_PER_CORE
    ):
        return df.repartition(num_cores)
    return df


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the types and column order of ``schema``, even if it has no data files."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, keep_other_partitions: bool = False
) -> None:
    """Overwrite the table at ``path``, or optionally only the partitions present in ``df``."""
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.option(MARK_SUCCESS_SETTING, True).partitionBy(*partition_by).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by output partition before a write to avoid producing many small files.

    Spark splits oversized partitions across tasks, so skewed partition values are safe.
    """
    return df.hint("rebalance", *partition_by)


def store(df: DataFrame, path: str | None, *partition_by: str) -> DataFrame:
    """Write a result table and read it back, using shared scratch space if ``path`` is unset."""
    path = path or new_scratch_path(df.sparkSession, "result")
    write_parquet(df, path, *partition_by)
    return read_parquet(df.sparkSession, path, df.schema)
