"""Relational database sources. Executors read and write the tables; joins run in Spark."""

import math
import sqlite3
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Protocol
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.schemas import text_schema
from shelfline.workspace import materialize

JDBC_CONNECTIONS = 16

# Minimum SQLite row size, used to bound the row count from the file size without a scan.
MIN_ROW_BYTES = 8


class Database(Protocol):
    """Interface for reading and overwriting database tables with string columns."""

    def read(self, spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
        """Read ``columns`` from ``table`` as strings."""

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``df``, creating the table if needed."""


def isbn_split_points(num_ranges: int) -> list[str]:
    """Return split points for ``num_ranges`` key ranges: half over all digits, half under 978."""
    isbn10_ranges = (num_ranges + 1) // 2
    isbn13_ranges = num_ranges // 2
    points = [f"{i * 10**6 // isbn10_ranges:06}" for i in range(1, isbn10_ranges)]
    return sorted(
        points + [f"978{i * 10**6 // isbn13_ranges:06}" for i in range(isbn13_ranges)]
    )


def open_database(
    location: str, connections: int = JDBC_CONNECTIONS, **jdbc_options: str
) -> Database:
    """Return a JDBC database for a ``jdbc:`` URL, or a SQLite database for a file path."""
    if location.startswith("jdbc:derby:"):
        # Spark stores strings as CLOB columns, which Derby cannot compare.
        jdbc_options.setdefault("pushDownPredicate", "false")
    if location.startswith("jdbc:"):
        return JdbcDatabase(location, jdbc_options, isbn_split_points(connections))
    parsed_url = urlsplit(location)
    if parsed_url.scheme not in ("", "file"):
        raise ValueError(
            f"SQLite needs a mounted file system, which {location} is not on"
        )
    return SqliteDatabase(
        Path(parsed_url.path if parsed_url.scheme else location).absolute()
    )


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC; ``options`` are Spark's JDBC options.

    Tables with the string column ``split_column`` are read with one connection per key range,
    as defined by the ascending ``split_points``. Each range can use a regular index on that column.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_points: Sequence[str] = ()
    split_column: str = "isbn"

    def read(self, spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
        """Read ``columns`` from ``table`` as strings."""
        df = spark.read.jdbc(self.url, table, properties=dict(self.options))
        df = df.select(*columns)
        if self.split_points and dict(df.dtypes).get(self.split_column) == "string":
            key = F.col(self.split_column)
            bounds = self.split_points
            inner_predicates = [
                (key >= low) & (key < high) for low, high in pairwise(bounds)
            ]
            predicates = [
                key.isNull() | (key < bounds[0]),
                *inner_predicates,
                key >= bounds[-1],
            ]
            df = reduce(lambda a, b: a.union(b), map(df.where, predicates))
        return df.select([F.col(name).cast("string") for name in columns])

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``df``, creating the table if needed.

        A task lost just after committing is retried and inserts duplicate rows. JDBC cannot
        prevent this, so the row count is validated and the job fails on a mismatch.
        """
        df.write.jdbc(self.url, table, mode="overwrite", properties=dict(self.options))
        reader = df.sparkSession.read.format("jdbc").options(
            url=self.url, **self.options
        )
        actual_count = (
            reader.option("query", f"SELECT COUNT(*) AS n FROM {table}")
            .load()
            .first()[0]
        )
        expected_count = df.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"{table} holds {actual_count} rows after writing {expected_count}"
            )


@dataclass(frozen=True)
class SqliteDatabase:
    """A SQLite database. Its file system must be mounted on every executor and support locking."""

    path: Path
    rows_per_task: int = 250_000
    batch_rows: int = 10_000
    lock_wait_seconds: float = 600

    def read(self, spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
        """Read ``columns`` from ``table`` as strings, with one rowid range per task."""
        if not self.path.is_file():
            raise FileNotFoundError(f"Input not found: {self.path}")
        quoted_table = _quote_identifier(table)
        with closing(self._connect("ro")) as connection:
            min_id, max_id = (
                connection.execute(
                    f"SELECT {agg}(rowid) FROM {quoted_table}"
                ).fetchone()[0]
                or 0
                for agg in ("min", "max")
            )
        max_rows = min(max_id - min_id + 1, self.path.stat().st_size // MIN_ROW_BYTES)
        num_tasks = max(1, math.ceil(max_rows / self.rows_per_task))
        stride = (max_id - min_id) // num_tasks + 1
        select_list = ", ".join(
            f"CAST({quoted_table}.{_quote_identifier(name)} AS TEXT)"
            for name in columns
        )
        query = f"SELECT {select_list} FROM {quoted_table} WHERE rowid BETWEEN ? AND ?"

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            starts = [
                min_id + task * stride
                for batch in batches
                for task in batch[0].to_pylist()
            ]
            with closing(self._connect("ro")) as connection:
                for start in starts:
                    cursor = connection.execute(
                        query, (start, min(start + stride - 1, max_id))
                    )
                    while rows := cursor.fetchmany(self.batch_rows):
                        arrays = [
                            pa.array(column, pa.string()) for column in zip(*rows)
                        ]
                        yield pa.record_batch(arrays, columns)

        return spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
            read_ranges, text_schema(*columns)
        )

    def replace(self, df: DataFrame, table: str) -> None:
        """Atomically overwrite ``table`` with ``df``.

        Tasks write to a staging table, acquiring the write lock for each batch. Each task has
        its own rowid range, which makes retries idempotent. The staging table is renamed to
        ``table`` only after all tasks succeed.
        """
        staging_table = _quote_identifier(f"{table}_{uuid.uuid4().hex}")
        column_list = ", ".join(map(_quote_identifier, df.columns))
        column_defs = ", ".join(
            f"{_quote_identifier(name)} TEXT" for name in df.columns
        )
        upsert_sql = f"REPLACE INTO {staging_table} (rowid, {column_list}) VALUES (?{', ?' * len(df.columns)})"
        df = materialize(df)
        partition_sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
        start_ids = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_id = start_ids.get(TaskContext.get().partitionId())
            with closing(self._connect("rw")) as connection:
                for batch in batches:
                    row_ids = range(next_id, next_id := next_id + batch.num_rows)
                    values = zip(
                        row_ids, *(column.to_pylist() for column in batch.columns)
                    )
                    with connection:
                        connection.execute("BEGIN IMMEDIATE")
                        connection.executemany(upsert_sql, values)
            return iter(())

        self.path.parent.mkdir(parents=True, exist_ok=True)
        with closing(self._connect("rwc")) as connection:
            connection.execute(f"CREATE TABLE {staging_table} ({column_defs})")
            try:
                write_df = df.mapInArrow(write_partition, "written long")
                write_df.write.format("noop").mode("append").save()
                with connection:
                    connection.execute("BEGIN IMMEDIATE")
                    connection.execute(
                        f"DROP TABLE IF EXISTS {_quote_identifier(table)}"
                    )
                    # Views that reference the dropped table would otherwise block the rename.
                    connection.execute("PRAGMA legacy_alter_table = ON")
                    connection.execute(
                        f"ALTER TABLE {staging_table} RENAME TO {_quote_identifier(table)}"
                    )
            finally:
                connection.execute(f"DROP TABLE IF EXISTS {staging_table}")

    def _connect(self, mode: str) -> sqlite3.Connection:
        return sqlite3.connect(
            f"{self.path.absolute().as_uri()}?mode={mode}",
            uri=True,
            timeout=self.lock_wait_seconds,
            isolation_level=None,
        )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
