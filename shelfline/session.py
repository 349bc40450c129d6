"""Create a Spark session and share it between independent jobs."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these settings, so any existing session works too.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 5_000_000

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, holding a lock until they are restored."""
    with _settings_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def fixed_partitioning(rows: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield ``rows`` with AQE disabled, for an iterative algorithm over about ``size`` rows.

    Each iteration runs as a single job and its checkpoint preserves partitioning, which avoids
    a shuffle in the next iteration. The caller must handle skewed keys. An auxiliary session
    isolates these settings from other jobs; use :func:`rebind_to_session` to move the result back.
    """
    spark = rows.sparkSession
    parallelism = min(spark.sparkContext.defaultParallelism, size // MIN_ROWS_PER_TASK)
    settings = {
        "spark.sql.shuffle.partitions": max(parallelism, size // MAX_ROWS_PER_TASK, 2),
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with _settings_lock:
        aux_session = _get_auxiliary_session(spark)
        inherited_settings = dict(
            spark.conf.getAll.items() - aux_session.conf.getAll.items()
        )
        with changed_settings(aux_session, inherited_settings | settings):
            yield rebind_to_session(aux_session, rows)


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` from another session in the same application so ``spark`` plans it."""
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=1)
def _get_auxiliary_session(spark: SparkSession) -> SparkSession:
    """Return an auxiliary session, cached because each new session recompiles generated code."""
    return spark.newSession()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently to make use of idle cores.

    Returns their results in order. If one fails, the others finish before its error is
    raised, so no write is still in progress when the caller retries.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
