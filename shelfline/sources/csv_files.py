"""RFC 4180 CSV I/O that preserves quotes, backslashes, line breaks and surrounding whitespace."""

import csv
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.text import null_if_empty
from shelfline.schemas import text_schema
from shelfline.sources import files

# Spark's defaults escape with a backslash, trim values and end a record at any line break.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "enforceSchema": False,
}
READ_OPTIONS = {**DIALECT, "lineSep": "\n"}

# Multiline CSV files are not splittable, so file size determines task size.
WRITE_OPTIONS = {
    **READ_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 500_000,
}

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
RAW_RECORD = "_raw_record"
LONG_RECORD = "long_record"
HEADER_READ_CONCURRENCY = 32


class CsvLayout(NamedTuple):
    """A file's header names and line ending (``None`` if undetectable, e.g. when compressed)."""

    header: tuple[str, ...]
    ending: str | None


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite ``path`` with CSV, writing nulls as empty fields and empty strings as ``""``."""
    writer = df.write.mode("overwrite").options(
        **WRITE_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, distinguishing nulls from empty strings.

    The explicit schema also prevents partition values like ``007`` from being inferred as numbers.
    """
    # Spark reads "" as null by default, so set nullValue to a sentinel that no file contains.
    reader = spark.read.schema(schema).options(
        **READ_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path).selectExpr(*schema.names)


def read_external_csv(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Read an external CSV file or directory into string columns named after the headers.

    Empty and missing fields become null. A record with too many fields fails the job.
    """
    layouts = group_files_by_layout(spark, path)
    df = fail_on_extra_fields(read_csv_records(spark, layouts, multi_line))
    return df.select(
        named_columns({name: name for layout in layouts for name in layout.header})
    )


def group_files_by_layout(spark: SparkSession, path: str) -> dict[CsvLayout, list[str]]:
    """Group the files at ``path`` (a file or directory) by CSV layout, skipping empty files."""
    files.require_paths(spark, path)
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    files_by_layout = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READ_CONCURRENCY) as pool:
        for file, layout in zip(paths, pool.map(partial(_detect_layout, spark), paths)):
            if layout.header:
                files_by_layout[layout].append(file)
    if not files_by_layout:
        raise ValueError(f"No CSV header found in {path}")
    return files_by_layout


def read_csv_records(
    spark: SparkSession, layouts: Mapping[CsvLayout, list[str]], multi_line: bool = True
) -> DataFrame:
    """Read records as ``file_name``, ``header`` and ``fields``, with empty fields as null.

    Files that share a layout are read in one CSV scan. If a record has more fields than its
    header, its raw text is kept in ``long_record``. If no value contains a line break, use
    ``multi_line=False`` to let Spark split large files across tasks.
    """
    scans = (
        _scan_layout(spark, layout, paths, multi_line)
        for layout, paths in layouts.items()
    )
    return reduce(lambda a, b: a.union(b), scans)


def fail_on_extra_fields(df: DataFrame) -> DataFrame:
    """Fail the job on a record with too many fields, whose values may have slipped."""
    message = F.format_string(
        "%s has a record of too many fields: %s", "file_name", LONG_RECORD
    )
    return df.filter(
        F.when(F.isnull(LONG_RECORD), True).otherwise(F.raise_error(message))
    )


def named_columns(column_map: Mapping[str, str]) -> list[Column]:
    """Extract values from ``fields`` by ``header`` name, aliased according to ``column_map``."""
    indices = {
        name: F.array_position("header", header) - 1
        for header, name in column_map.items()
    }
    return [
        null_if_empty(F.get("fields", i.cast("int"))).alias(name)
        for name, i in indices.items()
    ]


def extra_columns(known_headers: Collection[str]) -> list[Column]:
    """Return non-empty unknown fields as sorted ``extra_headers`` and matching ``extra_values``."""
    pairs = F.arrays_zip("header", "fields")
    extras = F.filter(
        pairs,
        lambda pair: ~pair["header"].isin(*known_headers) & (pair["fields"] != ""),
    )
    sorted_extras = F.sort_array(extras)
    return [
        sorted_extras["header"].alias("extra_headers"),
        sorted_extras["fields"].alias("extra_values"),
    ]


def _detect_layout(spark: SparkSession, file: str) -> CsvLayout:
    """Detect the header and line ending, as Spark's auto-detection rewrites quoted line breaks."""
    head = files.read_head(spark, file).decode("utf-8-sig", "replace").lstrip("\r\n")
    line, line_feed, _ = head.partition("\n")
    header = line.removesuffix("\r")
    if line_feed and header.count('"') % 2 == 0 and min(header, default="") >= " ":
        return CsvLayout(
            tuple(next(csv.reader([header]))), "\n" if header == line else "\r\n"
        )
    return CsvLayout(
        tuple(spark.read.options(**DIALECT).csv(_escape_glob(file)).columns), None
    )


def _escape_glob(file: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in file)


def _scan_layout(
    spark: SparkSession, layout: CsvLayout, paths: list[str], multi_line: bool
) -> DataFrame:
    header, line_ending = layout
    options = {
        **DIALECT,
        "multiLine": multi_line,
        "columnPruning": False,
        "enforceSchema": True,
    }
    if multi_line and line_ending:
        options["lineSep"] = line_ending
    field_names = [f"field_{index}" for index in range(len(header))]
    reader = spark.read.schema(text_schema(*field_names, RAW_RECORD))
    reader = reader.options(**options, columnNameOfCorruptRecord=RAW_RECORD)
    # Spark populates the corrupt record column only for records with too many or too few fields.
    without_quoted_fields = F.regexp_replace(
        RAW_RECORD, rf"(?<![^,\r\n]){QUOTED_FIELD}", ""
    )
    has_extra_fields = F.regexp_count(without_quoted_fields, F.lit(",")) >= len(header)
    return reader.csv([*map(_escape_glob, paths)]).select(
        "_metadata.file_name",
        F.lit(list(header)).alias("header"),
        F.array(*field_names).alias("fields"),
        F.when(has_extra_fields, F.col(RAW_RECORD)).alias(LONG_RECORD),
    )
