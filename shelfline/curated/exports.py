"""CSV exports for consumers that cannot read Parquet."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import safe_folder_name
from shelfline.operators.conform import union_tables
from shelfline.schemas import COUNT_COLUMNS, INGESTION_DATE
from shelfline.session import run_concurrently
from shelfline.sources.csv_files import read_csv, write_csv
from shelfline.sources.tables import rebalance_for_write, write_parquet

log = logging.getLogger(__name__)

# File systems limit a folder name to 255 bytes, including the "column=" prefix.
MAX_FOLDER_NAME_LENGTH = 255
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FOLDER_MAPPING_DIR = "_stand_in_folders"

# Characters that Spark percent-encodes in partition paths. Each takes three bytes, e.g. %23.
ESCAPED_CHAR_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def export_partitioned_csv(
    df: DataFrame, output_path: str, partition_keys: Sequence[str]
) -> DataFrame:
    """Overwrite ``output_path`` with Hive-partitioned CSV, including headers, and read it back.

    A string key such as ``category`` is partitioned by a path-safe ``category_folder`` column.
    The original value stays in the files, so nothing is lost when sanitized values collide.

    Values that are still invalid as folder names are hashed, and a warning is logged. The Parquet
    table ``output_path/_stand_in_folders`` maps each such ``name`` to its hashed ``folder``.
    The returned rows contain the unhashed names.
    """
    dtypes = dict(df.dtypes)
    folder_cols = {
        key: f"{key}_folder" for key in partition_keys if dtypes[key] == "string"
    }
    partition_cols = [folder_cols.get(key, key) for key in partition_keys]
    folder_exprs = {
        column: safe_folder_name(key) for key, column in folder_cols.items()
    }
    sanitized_df = df.withColumns(folder_exprs)
    output_df = sanitized_df.withColumns(
        {column: _safe_partition_value(column) for column in folder_exprs}
    )
    write_csv(
        rebalance_for_write(output_df, *partition_cols), output_path, *partition_cols
    )
    exported_df = read_csv(df.sparkSession, output_path, output_df.schema)
    if (
        not folder_exprs
        or (mapping_df := _build_folder_mapping(sanitized_df, folder_exprs)).isEmpty()
    ):
        return exported_df
    write_parquet(mapping_df, f"{output_path}/{FOLDER_MAPPING_DIR}")
    log.warning(
        "Some names fit no folder; %s/%s lists where their rows are",
        output_path,
        FOLDER_MAPPING_DIR,
    )
    return exported_df.withColumns(folder_exprs)


def export_curated(tables: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Deliver curated tables as ``target/name/ingestion_date=…`` and read them back as one.

    Plain readers want whole numbers in count columns, so null counts become 0. The placeholder
    year 0 of scraped products becomes null, since such readers would take it for a year.
    """

    def export_table(name: str, df: DataFrame) -> DataFrame:
        output_df = df.fillna(0, COUNT_COLUMNS).withColumn("year", F.nullifzero("year"))
        return export_partitioned_csv(
            output_df, f"{output_path}/{name}", [INGESTION_DATE]
        )

    spark = next(iter(tables.values())).sparkSession
    exported_dfs = run_concurrently(
        spark, *(partial(export_table, *item) for item in tables.items())
    )
    return union_tables(dict(zip(tables, exported_dfs)), "table").drop("table")


def _safe_partition_value(column: str) -> Column:
    """Return the value of ``column``, hashed if it is reserved, too long or contains a NUL."""
    value = F.col(column)
    num_bytes = (
        len(f"{column}=")
        + F.octet_length(value)
        + 2 * F.regexp_count(value, F.lit(ESCAPED_CHAR_PATTERN))
    )
    is_valid = (
        (num_bytes <= MAX_FOLDER_NAME_LENGTH)
        & (value != HIVE_DEFAULT_PARTITION)
        & ~value.contains("\0")
    )
    return F.when(is_valid, value).otherwise(F.concat(F.lit("~"), F.sha2(value, 256)))


def _build_folder_mapping(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    def build_column_mapping(column: str) -> DataFrame:
        distinct_df = df.select(column).distinct()
        return distinct_df.select(
            F.col(column).alias("name"), _safe_partition_value(column).alias("folder")
        )

    return union_tables(
        {column: build_column_mapping(column) for column in columns}, "key"
    ).filter("name != folder")
