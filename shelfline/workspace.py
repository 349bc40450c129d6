"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ITERATIONS_PER_TABLE = 4


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. When a small input expands, such as URLs
    into pages, that estimate is far too low and Spark would broadcast the result at any size.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of an iterative algorithm's state; ``iteration`` is 1-based.

    Every self-join squares the inherited size estimate, until planning takes longer than
    execution. A periodic round trip through Parquet resets the estimate.
    """
    return (
        materialize(df)
        if iteration % ITERATIONS_PER_TABLE
        else materialize_with_stats(df)
    )
