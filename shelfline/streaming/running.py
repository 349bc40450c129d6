"""Streaming helpers. All jobs take a checkpoint location and an optional trigger interval."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfline.sources.updatable import UpdatableTable
from shelfline.workspace import materialize


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, picking up new files as they land."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query.

    With an ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it processes
    the available data and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def upsert_into(
    table: UpdatableTable, keys: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` sink that upserts an aggregation's changed rows."""
    return lambda updates, _: table.upsert(materialize(updates), keys)


def cache_until_files_change(
    read: Callable[[], DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a function that caches ``transform(read())`` until the input file paths change.

    Comparing paths works because Spark gives every file it writes a new name. Changes cannot be
    detected for a DataFrame that is not backed by files, so it is recomputed on every call.
    """
    cached_paths, cached_df = set(), None

    def get_or_refresh() -> DataFrame:
        nonlocal cached_paths, cached_df
        df = read()
        paths = set(df.inputFiles())
        if not paths or paths != cached_paths:
            cached_paths, cached_df = paths, materialize(transform(df))
        return cached_df

    return get_or_refresh
