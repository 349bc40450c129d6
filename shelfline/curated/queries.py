"""CSV export queries over a folder of input tables.

Each query writes to ``table`` (default: a shared scratch path) and returns the data read back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfline.curated.exports import export_partitioned_csv, export_curated
from shelfline.curated.tables import curate_all_tables
from shelfline.schemas import INGESTION_DATE
from shelfline.sources.tables import DEFAULT_RUN_DATE, load_table
from shelfline.workspace import new_scratch_path


def csv_partitioned_export(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Export the scraped products as CSV, partitioned by date and category."""
    products_df = load_table(spark, data_dir, "bronze_web")
    return export_partitioned_csv(
        products_df,
        table or new_scratch_path(spark, "products"),
        [INGESTION_DATE, "category"],
    )


def curated_csv_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    table: str | None = None,
) -> DataFrame:
    """Export both curated tables as CSV, partitioned by date."""
    output_path = table or new_scratch_path(spark, "curated")
    return export_curated(curate_all_tables(spark, data_dir, run_date), output_path)
