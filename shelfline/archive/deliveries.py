"""Parse CSV deliveries stored as one file per row, each with its own header.

Spark's CSV reader applies one schema to all files, so these are split into records and fields
with regular expressions in the JVM. The patterns never backtrack, so they run in linear time on
fields of any length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.errors import fail_on_invalid_rows
from shelfline.schemas import INGESTION_DATE, EXPORT_HEADERS
from shelfline.sources.csv_files import LONG_RECORD, QUOTED_FIELD, named_columns
from shelfline.sources.tables import store
from shelfline.workspace import materialize_with_stats

ARCHIVE_HEADERS = {**EXPORT_HEADERS, "Shelf-Mark": "shelf_mark"}

LARGE_FILE_BYTES = 2**20

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
FIELD_PATTERN = rf"(?:{QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
RECORD_PATTERN = (
    rf"(?!\A{BYTE_ORDER_MARK}|\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
)


def parse_csv_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per data record, with its ``record_number``, ``fields`` and file ``header``.

    Records from large files are repartitioned across the cluster before being split into fields.
    """
    exploded_records = F.posexplode(F.slice("records", 2, F.size("records"))).alias(
        "index", "record"
    )
    is_large_file = F.octet_length("content") > LARGE_FILE_BYTES
    small_file_records, large_file_records = (
        _split_records(deliveries.filter(size_filter)).select(
            "file_name", INGESTION_DATE, "header", exploded_records
        )
        for size_filter in (~is_large_file, is_large_file)
    )
    return small_file_records.union(
        large_file_records.repartition("file_name", "index")
    ).select(
        "file_name",
        INGESTION_DATE,
        "header",
        (F.col("index").cast("long") + 1).alias("record_number"),
        # explode() stops predicate pushdown from moving the field parsing before the shuffle.
        F.explode(F.array(_parse_fields(F.col("record")))).alias("fields"),
    )


def faulty_records(records: DataFrame) -> DataFrame:
    """Return :func:`parse_csv_records` rows with ``too_few`` or ``too_many`` fields for their header."""
    expected_count = F.size("header")
    actual_count = F.size("fields")
    return records.filter(actual_count != expected_count).select(
        "file_name",
        "record_number",
        expected_count.alias("expected_fields"),
        actual_count.alias("found_fields"),
        F.when(actual_count < expected_count, "too_few")
        .otherwise("too_many")
        .alias("problem"),
        *named_columns({"ISBN": "isbn"}),
        "fields",
    )


def quarantine_records(
    deliveries: DataFrame, table: str | None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed records with all their fields. With ``strict``, raise if there are any."""
    malformed = store(faulty_records(parse_csv_records(deliveries)), table)
    if strict:
        fail_on_invalid_rows(
            malformed.drop("fields"), "Records do not fit their header"
        )
    return malformed


def union_by_header(
    deliveries: DataFrame,
    quarantine: str | None,
    columns: Mapping[str, str] = ARCHIVE_HEADERS,
) -> DataFrame:
    """Union all records into one table, using ``columns`` to map header names to column names.

    Missing headers, missing trailing fields and empty fields yield null. Records with too many
    fields are unreliable, so they are written to the ``quarantine`` table instead.
    """
    return filter_valid_records(
        parse_csv_records(deliveries), named_columns(columns), quarantine
    )


def filter_valid_records(
    records: DataFrame, value_columns: Sequence[Column], quarantine: str | None
) -> DataFrame:
    """The ``values`` of dated records. Those with too many fields go to ``quarantine`` instead.

    Both kinds are stored together first, so that every record is parsed once.
    """
    if LONG_RECORD in records.columns:
        has_extra_fields = F.isnotnull(LONG_RECORD)
        to_quarantine_rows = lambda df: df
    else:
        has_extra_fields = F.size("fields") > F.size("header")
        to_quarantine_rows = faulty_records
    malformed_record = F.when(has_extra_fields, F.struct("*")).alias("_fault")
    parsed = materialize_with_stats(
        records.select("file_name", *value_columns, INGESTION_DATE, malformed_record)
    )
    store(
        to_quarantine_rows(parsed.filter(F.isnotnull("_fault")).select("_fault.*")),
        quarantine,
    )
    return parsed.filter(F.isnull("_fault")).drop("_fault")


def check_headers(
    deliveries: DataFrame, expected_headers: Sequence[str] = tuple(EXPORT_HEADERS)
) -> DataFrame:
    """Return each file's header ``verdict`` (``ok``, ``reordered``, ``mismatch`` or ``empty``) with details."""
    expected = F.lit(list(expected_headers))
    return _split_records(deliveries).select(
        "file_name",
        F.when(F.size("records") == 0, "empty")
        .when(F.col("header") == expected, "ok")
        .when(F.sort_array("header") == F.sort_array(expected), "reordered")
        .otherwise("mismatch")
        .alias("verdict"),
        F.array_except(expected, "header").alias("missing_headers"),
        F.filter("header", lambda name: ~name.isin(*expected_headers)).alias(
            "extra_headers"
        ),
        F.greatest(F.size("records") - 1, F.lit(0)).cast("long").alias("record_count"),
    )


def _split_records(deliveries: DataFrame) -> DataFrame:
    """Add each file's raw ``records``, skipping empty lines, and its parsed ``header``."""
    with_records = deliveries.withColumn(
        "records", F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 0)
    )
    return with_records.withColumn(
        "header", F.coalesce(_parse_fields(F.get("records", 0)), F.array())
    )


def _parse_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.transform(raw_fields, unquote)
