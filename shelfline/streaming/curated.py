"""Incremental updates to the curated tables as snapshots land, avoiding full rebuilds."""

from collections.abc import Callable
from datetime import date, datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfline.books.cleaning import clean_rows
from shelfline.books.publishers import latest_origins, with_origin
from shelfline.curated.tables import curate_products, conform_to_curated_schema
from shelfline.operators.conform import empty_as_null
from shelfline.operators.ranking import latest_per_key
from shelfline.schemas import CLEAN_BOOK, CURATED, INGESTION_DATE, PRODUCT
from shelfline.sources import files
from shelfline.sources.tables import (
    rebalance_for_write,
    read_parquet,
    store,
    write_parquet,
)
from shelfline.sources.updatable import UpdatableTable
from shelfline.streaming.running import start, cache_until_files_change


def maintain_curated_books(
    snapshots: DataFrame,
    read_lookup: Callable[[], DataFrame],
    table: str,
    checkpoint: str,
    run_date: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming export rows into the curated book table.

    Existing and incoming rows are deduplicated with the same ordering as in a full rebuild. The
    result does not depend on when or how often rows arrive, so late rows need no watermark and
    replayed batches need no tracking.

    A snapshot lists nearly every book, so each batch rewrites the table and no streaming state
    is kept. The deduplicated lookup is cached until a batch finds that its files have changed.
    Without ``run_date``, publication years are validated against the UTC processing date.
    """
    books_table = UpdatableTable(snapshots.sparkSession, table, CURATED, INGESTION_DATE)
    get_origins = cache_until_files_change(read_lookup, latest_origins)

    def merge_batch(batch: DataFrame, _: int) -> None:
        updates = clean_rows(batch, run_date or datetime.now(timezone.utc).date())

        def apply_updates(existing: DataFrame) -> DataFrame:
            combined = empty_as_null(existing.select(CLEAN_BOOK.names)).unionByName(
                updates
            )
            books = with_origin(latest_per_key(combined, "isbn"), get_origins())
            return rebalance_for_write(conform_to_curated_schema(books), INGESTION_DATE)

        books_table.update(apply_updates)

    return start(snapshots.writeStream.foreachBatch(merge_batch), checkpoint, interval)


def append_curated_products(
    scraped: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append incoming product snapshots to the curated web table, partitioned by ingestion date.

    A manifest under ``checkpoint`` tracks the ingested snapshot files. A missing file means that
    its date was rerun, so that partition is overwritten instead of appended to. The partitions
    of a replayed batch are also overwritten, as its rows may already have been appended. A rerun
    that produces no rows for a date triggers no batch and is not detected.
    """
    spark = scraped.sparkSession
    manifest = f"{checkpoint}/taken_files"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_replay = files.exists(spark, f"{manifest}/batch={batch_id}")
        batch_files = store(
            batch.select(INGESTION_DATE, "file").distinct(),
            f"{manifest}/batch={batch_id}",
        )
        same_date_files = read_parquet(spark, manifest, batch_files.schema).join(
            batch_files, INGESTION_DATE, "left_semi"
        )
        ingested_paths = {
            unquote(row.file) for row in same_date_files.select("file").collect()
        }
        folders = {path.rpartition("/")[0] for path in ingested_paths}
        existing_paths = ingested_paths & {
            f"{folder}/{name}"
            for folder in folders
            for name in files.names(spark, folder)
        }
        if existing_paths and (is_replay or existing_paths != ingested_paths):
            reader = spark.read.schema(PRODUCT).option(
                "basePath", min(folders).rpartition("/")[0]
            )
            products = curate_products(
                reader.json(sorted(existing_paths), mode="FAILFAST")
            )
            write_parquet(products, table, INGESTION_DATE, keep_other_partitions=True)
            files.write_marker(spark, f"{table}/_SUCCESS")
        else:
            curate_products(batch).write.mode("append").partitionBy(
                INGESTION_DATE
            ).parquet(table)

    with_source_file = scraped.withColumn("file", F.col("_metadata.file_path"))
    return start(
        with_source_file.writeStream.foreachBatch(write_batch), checkpoint, interval
    )
