"""Directory listing and marker file utilities for any file system Spark supports.

These helpers only handle file metadata and markers. Row data always goes through Spark's
readers and writers.
"""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileNotFoundError`` listing any ``paths`` that do not exist."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Input not found: {', '.join(missing)}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so equivalent paths compare equal."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    return list(modification_times(spark, folder)) if exists(spark, folder) else []


def modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Map each entry name in ``folder`` to its modification time in epoch seconds."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return {
        entry.getPath().getName(): entry.getModificationTime() / 1000
        for entry in file_system.listStatus(hadoop_path)
    }


def read_head(spark: SparkSession, path: str, size: int = 65_536) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file, creating parent directories as needed."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move_into(spark: SparkSession, folder: str, name: str, target: str) -> None:
    """Move ``name`` from ``folder`` into ``target``, merging directories with the same name."""
    file_system, source = _get_fs_and_path(spark, f"{folder}/{name}")
    _, destination = _get_fs_and_path(spark, f"{target}/{name}")
    if file_system.isDirectory(destination):
        for child in names(spark, f"{folder}/{name}"):
            move_into(spark, f"{folder}/{name}", child, f"{target}/{name}")
    elif not file_system.rename(source, destination):
        raise OSError(f"Could not move {folder}/{name} into {target}")


def remove_work_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory. The caller must have created it in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
