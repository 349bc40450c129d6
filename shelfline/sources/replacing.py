"""Staged overwrites of a table or its partitions, committed only once fully written.

New files are written once to a sibling staging directory and then moved into place. A failed
write leaves the table unchanged. A failed move is recovered by :func:`finish_replacement`,
which runs before every replacement. Concurrent writes to the same table are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import run_concurrently
from shelfline.sources import files
from shelfline.sources.tables import MARK_SUCCESS_SETTING, write_parquet

SUCCESS_MARKER = "_SUCCESS"
WHOLE_TABLE_MARKER = "_WHOLE_TABLE"
PARTITION_CONCURRENCY = 16


def replace_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the entire Parquet table at ``path``. ``df`` may be derived from that table."""
    replace(
        df.sparkSession, path, lambda target: write_parquet(df, target, *partition_by)
    )


def replace(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    emptied: Sequence[str] = (WHOLE_TABLE_MARKER,),
) -> None:
    """Overwrite ``path`` with the output of ``write_fn``, which takes a target directory.

    Each partition written replaces the existing partition of the same name. Partitions in
    ``emptied`` (all by default) are cleared even if they receive no new data.
    """
    finish_replacement(spark, path)
    if not files.exists(spark, path):
        write_fn(path)
        return
    staging_root = _staging_root(path)
    staging_dir = f"{staging_root}/{uuid.uuid4().hex}"
    cleanup_dir = staging_dir if files.exists(spark, staging_root) else staging_root
    try:
        write_fn(f"{staging_dir}/new")
        for partition in emptied:
            files.write_marker(spark, f"{staging_dir}/empty/{partition}")
    except Exception:
        files.remove_work_dir(spark, cleanup_dir)
        raise
    files.write_marker(spark, f"{staging_dir}/_STAGED")
    _commit_staging(spark, staging_dir, path)
    files.remove_work_dir(spark, cleanup_dir)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Commit any replacement of ``path`` that was fully staged but not applied."""
    staging_root = _staging_root(path)
    for name in files.names(spark, staging_root):
        markers = files.names(spark, f"{staging_root}/{name}")
        if "_STAGED" in markers and "_APPLIED" not in markers:
            _commit_staging(spark, f"{staging_root}/{name}", path)


def _commit_staging(spark: SparkSession, staging_dir: str, path: str) -> None:
    staged_names = files.names(spark, f"{staging_dir}/new")
    if not files.exists(spark, f"{staging_dir}/_CLEARED"):
        to_clear = set(files.names(spark, f"{staging_dir}/empty"))
        to_replace = to_clear.union(staged_names).intersection(
            files.names(spark, path)
        ) - {SUCCESS_MARKER}
        targets = (
            [path]
            if WHOLE_TABLE_MARKER in to_clear
            else [f"{path}/{name}" for name in sorted(to_replace)]
        )
        clear_jobs = [
            partial(_overwrite_with_empty, spark, target) for target in targets
        ]
        for start in range(0, len(clear_jobs), PARTITION_CONCURRENCY):
            run_concurrently(spark, *clear_jobs[start : start + PARTITION_CONCURRENCY])
        files.write_marker(spark, f"{staging_dir}/_CLEARED")
    for name in sorted(set(staged_names) - {SUCCESS_MARKER}):
        files.move_into(spark, f"{staging_dir}/new", name, path)
    files.write_marker(spark, f"{path}/{SUCCESS_MARKER}")
    files.write_marker(spark, f"{staging_dir}/_APPLIED")


def _staging_root(path: str) -> str:
    return f"{path.rstrip('/')}.staging"


def _overwrite_with_empty(spark: SparkSession, path: str) -> None:
    """Clear ``path`` with an empty partitioned write, which produces no files."""
    empty_writer = (
        spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
    )
    options = {MARK_SUCCESS_SETTING: False, "partitionOverwriteMode": "static"}
    empty_writer.mode("overwrite").options(**options).parquet(path)
