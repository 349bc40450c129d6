"""Load stage: publish the silver tables to a target store."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.curated.tables import CURATED_TABLES, read_curated, write_curated
from shelfline.operators.conform import conform_to_schema, union_tables
from shelfline.schemas import AMOUNT_COLUMNS, CURATED, INGESTION_DATE
from shelfline.session import run_concurrently
from shelfline.sources import files
from shelfline.sources.snapshots import count_rows_per_day
from shelfline.sources.tables import is_complete


@dataclass(frozen=True)
class Store:
    """Storage location for published tables.

    ``address`` is a directory containing buckets, or a bare URI scheme such as ``s3a://``. Object
    store endpoints and credentials are configured through Spark's ``spark.hadoop.fs.*`` settings.
    """

    address: str
    bucket: str = "lakehouse"
    prefix: str = "curated"

    def __post_init__(self) -> None:
        if (
            not self.address
            or not self.bucket.strip("/")
            or ".." in self.folder.split("/")
        ):
            raise ValueError(f"Not a usable store: {self}")

    @property
    def folder(self) -> str:
        """The ``bucket/prefix`` path of the tables, relative to ``address``."""
        return "/".join(
            part for part in f"{self.bucket}/{self.prefix}".split("/") if part
        )

    @property
    def root(self) -> str:
        """The full path or URI of :attr:`folder`."""
        separator = "" if self.address.endswith("/") else "/"
        return f"{self.address}{separator}{self.folder}"


def publish(spark: SparkSession, silver: str, store: Store) -> None:
    """Copy both curated tables to ``store`` on the executors, preserving their date partitions.

    Each table directory is overwritten, so no stale rows remain from a previous publish.
    Other paths under the prefix are untouched, and a failed copy leaves the existing table intact.
    """
    if files.qualify_path(spark, silver) == files.qualify_path(spark, store.root):
        raise ValueError(f"Cannot publish {silver} onto itself")
    incomplete_tables = [
        table for table in CURATED_TABLES if not is_complete(spark, f"{silver}/{table}")
    ]
    if incomplete_tables:
        raise FileNotFoundError(
            f"Missing or half written in {silver}: {', '.join(incomplete_tables)}"
        )
    copy_tasks = (
        partial(write_curated, read_curated(spark, silver, table), store.root, table)
        for table in CURATED_TABLES
    )
    run_concurrently(spark, *copy_tasks)


def list_published_partitions(spark: SparkSession, store: Store) -> DataFrame:
    """List the non-empty date partitions in ``store`` with their row counts."""
    tables = {table: read_curated(spark, store.root, table) for table in CURATED_TABLES}
    counts = count_rows_per_day(tables).withColumnRenamed("dataset", "table_name")
    partition_name = F.concat(
        F.lit(f"{INGESTION_DATE}="), F.col(INGESTION_DATE).cast("string")
    )
    partition_path = F.concat_ws("/", F.lit(store.folder), "table_name", partition_name)
    return counts.select(
        "table_name", INGESTION_DATE, partition_path.alias("folder"), "row_count"
    )


def audit(spark: SparkSession, silver: str, store: Store) -> DataFrame:
    """Reconcile the rows in ``store`` with ``silver`` per table and date, without modifying either.

    Rows are ``missing`` if absent from the store, ``stale`` if no longer in silver, or ``doubled``
    if the store has extra duplicates. Only the SHA-256 hash of each row is shuffled.
    """

    def hash_rows(root: str) -> DataFrame:
        tables = {
            table: (
                read_curated(spark, root, table)
                if files.exists(spark, f"{root}/{table}")
                else conform_to_schema(spark.range(0), CURATED)
            )
            for table in CURATED_TABLES
        }
        # Add zero to normalize -0.0 to 0.0, so that equal values have the same hash.
        values = [
            F.col(name) + 0 if name in AMOUNT_COLUMNS else F.col(name)
            for name in CURATED.names
        ]
        digest = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
        return union_tables(tables, "table_name").select(
            "table_name", INGESTION_DATE, digest.alias("digest")
        )

    files.require_paths(spark, *(f"{silver}/{table}" for table in CURATED_TABLES))
    row_hashes = union_tables(
        {"silver": hash_rows(silver), "store": hash_rows(store.root)}, "side"
    )
    hash_counts = row_hashes.groupBy("table_name", INGESTION_DATE, "digest").agg(
        F.expr("count_if(side = 'silver') AS wanted"),
        F.expr("count_if(side = 'store') AS held"),
    )
    return hash_counts.groupBy("table_name", INGESTION_DATE).agg(
        F.sum("wanted").alias("silver_rows"),
        F.sum("held").alias("store_rows"),
        F.expr("sum(greatest(wanted - held, 0)) AS missing_rows"),
        F.expr("sum(if(wanted = 0, held, 0)) AS stale_rows"),
        F.expr("sum(if(wanted > 0, greatest(held - wanted, 0), 0)) AS doubled_rows"),
    )
