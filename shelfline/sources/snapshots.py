"""The bronze layer: one directory per source, with one raw snapshot per day."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfline import schemas
from shelfline.operators.conform import union_tables
from shelfline.schemas import INGESTION_DATE
from shelfline.sources import csv_files, files
from shelfline.sources.replacing import finish_replacement, replace

READ_OPTIONS = {"csv": csv_files.READ_OPTIONS, "json": {}, "parquet": {}}
WRITE_OPTIONS = {
    "csv": csv_files.WRITE_OPTIONS,
    "json": {"ignoreNullFields": False},
    "parquet": {},
}

# Compressed text files are not splittable, so file size determines the minimum task size.
COMPRESSED_FILE_ROWS = 250_000

# Quarantine directory in the bronze layer for unreadable data.
SET_ASIDE = "set_aside"


@dataclass(frozen=True)
class SnapshotTable:
    """The snapshots of one source, stored as ``bronze/name/ingestion_date=yyyy-MM-dd``.

    Rows go in and come out under the column names of ``schema``. ``headers`` maps the names
    in the files to those, where they differ. CSV snapshots give empty strings back as null.
    """

    name: str
    file_format: str
    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)

    def folder(self, bronze_dir: str) -> str:
        """Return the root directory of this source's snapshots."""
        return f"{bronze_dir}/{self.name}"

    def day_folder(self, bronze_dir: str, day: date) -> str:
        """Return the partition directory for ``day``."""
        return f"{self.folder(bronze_dir)}/{INGESTION_DATE}={day.isoformat()}"

    def days(self, spark: SparkSession, bronze_dir: str) -> set[date]:
        """Return the dates of all snapshots, including empty ones."""
        partitions = (
            name.partition("=") for name in files.names(spark, self.folder(bronze_dir))
        )
        return {
            date.fromisoformat(value)
            for column, _, value in partitions
            if column == INGESTION_DATE
        }

    def write_day(self, df: DataFrame, bronze_dir: str, day: date) -> None:
        """Overwrite only the partition for ``day``, even if ``df`` is empty."""
        data_df = df.selectExpr(
            *(name for name in self.schema.names if name != INGESTION_DATE)
        )
        self._writer(data_df).save(self.day_folder(bronze_dir, day))

    def write_days(
        self, df: DataFrame, bronze_dir: str, compression: str | None = None
    ) -> None:
        """Overwrite the date partitions present in ``df`` in a single pass.

        ``compression`` is the codec name. Compressed and uncompressed partitions can coexist.
        """
        writer = self._writer(df.selectExpr(*self.schema.names)).partitionBy(
            INGESTION_DATE
        )
        if compression:
            writer = writer.options(
                compression=compression, maxRecordsPerFile=COMPRESSED_FILE_ROWS
            )
        writer.option("partitionOverwriteMode", "dynamic").save(self.folder(bronze_dir))

    def rewrite_days(
        self, df: DataFrame, bronze_dir: str, days: Iterable[date]
    ) -> None:
        """Replace the partitions for ``days`` with ``df``, which may be derived from this table."""
        writer = self._writer(df.selectExpr(*self.schema.names)).partitionBy(
            INGESTION_DATE
        )
        partitions = [f"{INGESTION_DATE}={day.isoformat()}" for day in days]
        replace(df.sparkSession, self.folder(bronze_dir), writer.save, partitions)

    def read(self, spark: SparkSession, bronze_dir: str) -> DataFrame:
        """Read all snapshots. A malformed record or mismatched CSV header fails the job."""
        files.require_paths(spark, self.folder(bronze_dir))
        finish_replacement(spark, self.folder(bronze_dir))
        return self._load(spark.read, bronze_dir)

    def read_stream(
        self, spark: SparkSession, bronze_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the snapshots as a stream that picks up new files as they arrive."""
        reader = spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader, bronze_dir)

    @property
    def _header_of(self) -> dict[str, str]:
        return {column: header for header, column in self.headers.items()}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.withColumnsRenamed(self._header_of).write.format(self.file_format)
        return writer.mode("overwrite").options(**WRITE_OPTIONS[self.file_format])

    def _load(self, reader, bronze_dir: str) -> DataFrame:
        file_schema = StructType(
            [
                StructField(self._header_of.get(c.name, c.name), c.dataType)
                for c in self.schema
            ]
        )
        reader = reader.format(self.file_format).schema(file_schema)
        reader = reader.options(**READ_OPTIONS[self.file_format], mode="FAILFAST")
        return reader.load(self.folder(bronze_dir)).toDF(*self.schema.names)


BOOKS_CSV = SnapshotTable(
    "books_csv",
    "csv",
    schemas.with_ingestion_date_field(schemas.EXPORT),
    schemas.EXPORT_HEADERS,
)
BOOKS_SQL = SnapshotTable(
    "books_sql", "csv", schemas.with_ingestion_date_field(schemas.LOOKUP)
)
BOOKS_WEB = SnapshotTable("books_web", "json", schemas.PRODUCT)
ALL_SOURCES = (BOOKS_CSV, BOOKS_SQL, BOOKS_WEB)

# Full copies of the export snapshots that had columns outside the declared schema.
BOOKS_ALL_COLUMNS = SnapshotTable(
    "books_all_columns",
    "parquet",
    schemas.with_ingestion_date_field(schemas.FULL_EXPORT),
)


def store_extra_columns(df: DataFrame, bronze_dir: str) -> None:
    """Write export partitions that have extra column values, or had them in a previous load."""
    extra_counts = (
        df.groupBy(INGESTION_DATE).agg(F.max(F.size("extra_headers"))).collect()
    )
    existing_days = BOOKS_ALL_COLUMNS.days(df.sparkSession, bronze_dir)
    if days_to_write := [
        day for day, count in extra_counts if count or day in existing_days
    ]:
        BOOKS_ALL_COLUMNS.write_days(
            df.filter(F.col(INGESTION_DATE).isin(days_to_write)), bronze_dir
        )


def read_all_columns(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read the export snapshots, including ``extra_headers`` and ``extra_values``."""
    days_with_extras = BOOKS_ALL_COLUMNS.days(spark, bronze_dir)
    empty_extras = {
        column.name: F.array().cast(column.dataType) for column in schemas.EXTRAS
    }
    base_df = (
        BOOKS_CSV.read(spark, bronze_dir)
        .filter(~F.col(INGESTION_DATE).isin(days_with_extras))
        .withColumns(empty_extras)
    )
    base_df = base_df.select(BOOKS_ALL_COLUMNS.schema.names)
    return (
        base_df.union(BOOKS_ALL_COLUMNS.read(spark, bronze_dir))
        if days_with_extras
        else base_df
    )


def count_rows_per_day(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``dataset`` and ingestion date, omitting dates with no rows."""
    dates_df = union_tables(
        {name: df.select(INGESTION_DATE) for name, df in datasets.items()}, "dataset"
    )
    return (
        dates_df.groupBy("dataset", INGESTION_DATE)
        .count()
        .withColumnRenamed("count", "row_count")
    )
