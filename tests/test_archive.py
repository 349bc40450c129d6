"""Test the archive readers against the standard library's CSV and JSON parsers."""

import json
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.archive import queries
from shelfline.archive.deliveries import ARCHIVE_HEADERS, union_by_header
from shelfline.archive.landing import land_deliveries
from shelfline.books.queries import archive_backfill
from shelfline.books.sql import BACKFILLED_BOOKS
from shelfline.errors import FaultyInputError
from shelfline.schemas import (
    CSV_DELIVERY,
    DATE,
    DOUBLE,
    EXPORT_HEADERS,
    LONG,
    PRODUCT,
    TEXT,
    with_ingestion_date_field,
    text_schema,
)
from shelfline.sources.snapshots import BOOKS_CSV, read_all_columns
from tests.brute_force import (
    read_archived_books,
    parse_archived_csv_files,
    int64_or_none,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    may_date,
    read_table_rows,
)


def parse_json_lines(data_dir: str) -> list[tuple[dict, dict | None]]:
    """Pair each line with its parsed JSON object, or None if it is not a valid JSON object."""

    def parse_object(text):
        try:
            value = json.loads(text, parse_float=Decimal, parse_constant=int)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    return [
        (line, parse_object(line["line_text"]))
        for line in read_table_rows(data_dir, "archive_web_lines")
    ]


def read_json_objects(data_dir: str) -> list[tuple[dict, dict]]:
    return [
        (line, record)
        for line, record in parse_json_lines(data_dir)
        if record is not None
    ]


def find_malformed_records(data_dir: str) -> list[tuple]:
    return [
        (
            file["file_name"],
            record_number,
            len(header),
            len(record),
            "too_few" if len(record) < len(header) else "too_many",
            dict(zip(header, record)).get("ISBN") or None,
            record,
        )
        for file, header, records in parse_archived_csv_files(data_dir)
        for record_number, record in enumerate(records, 1)
        if len(record) != len(header)
    ]


def test_csv_files_are_unioned_by_header_name(spark, data_dir, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    assert_rows_equal(
        queries.union_snapshots(spark, data_dir, quarantine_path),
        read_archived_books(data_dir),
    )
    expected_quarantined = [
        record for record in find_malformed_records(data_dir) if "too_many" in record
    ]
    assert_rows_equal(spark.read.parquet(quarantine_path), expected_quarantined)


def test_malformed_records_are_quarantined_with_raw_fields(spark, data_dir, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    expected = find_malformed_records(data_dir)
    actual_df = queries.csv_record_quarantine(spark, data_dir, quarantine_path)
    assert_rows_equal(actual_df, [record[:-1] for record in expected])
    assert_rows_equal(spark.read.parquet(quarantine_path), expected)


def test_strict_mode_raises_on_malformed_records(spark, odd_dir, empty_dir):
    with pytest.raises(FaultyInputError):
        queries.csv_record_quarantine(spark, odd_dir, strict=True)
    assert queries.csv_record_quarantine(spark, empty_dir, strict=True).isEmpty()


def test_csv_headers_are_validated(spark, data_dir):
    expected_header = list(EXPORT_HEADERS)
    expected = []
    for file, header, records in parse_archived_csv_files(data_dir):
        status = (
            "reordered" if sorted(header) == sorted(expected_header) else "mismatch"
        )
        status = (
            "empty" if not header else "ok" if header == expected_header else status
        )
        missing = [name for name in expected_header if name not in header]
        extra = [name for name in header if name not in expected_header]
        expected.append((file["file_name"], status, missing, extra, len(records)))
    assert_rows_equal(queries.csv_header_check(spark, data_dir), expected)


def test_long_quoted_field_is_not_truncated(spark):
    title = 'a "quoted", long\nline ' * 50_000
    content = 'ISBN,Book-Title\n1,"' + title.replace('"', '""') + '"\n2,5" disk\n3,last'
    file = {"file_name": "long.csv", "ingestion_date": may_date(1), "content": content}
    books_df = union_by_header(create_df(spark, CSV_DELIVERY, [file]), None)
    assert_rows_equal(
        books_df.select("isbn", "book_title"),
        [("1", title), ("2", '5" disk'), ("3", "last")],
    )


def test_archive_landing_partitions_by_file_date(spark, data_dir):
    expected = Counter(
        ("books_csv", book[-1]) for book in read_archived_books(data_dir)
    )
    for line, _ in read_json_objects(data_dir):
        [file_date] = re.findall(r"\d{4}-\d\d-\d\d", line["file_name"])
        expected["books_web", date.fromisoformat(file_date)] += 1
    assert_rows_equal(
        queries.archive_landing(spark, data_dir), [(*k, n) for k, n in expected.items()]
    )


def test_backfill_overwrites_only_with_newer_archive_rows(spark, data_dir):
    schema = to_arrow_schema(
        with_ingestion_date_field(text_schema("file_name", *ARCHIVE_HEADERS.values()))
    )
    rows = [dict(zip(schema.names, row)) for row in read_archived_books(data_dir)]
    merged_df = archive_backfill(spark, data_dir)
    archived = pa.Table.from_pylist(rows, schema)
    assert_matches_sql(merged_df, data_dir, BACKFILLED_BOOKS, archived=archived)


def conform_product_fields(record: dict, known_keys: set[str]) -> list:
    """Conform a record to the product schema, using defaults for fields not in ``known_keys``."""

    def cast_or_none(value, data_type):
        if (
            data_type == DATE
            and isinstance(value, str)
            and re.fullmatch(r"\d{4}-\d\d-\d\d", value)
        ):
            try:
                return date.fromisoformat(value)
            except ValueError:
                return None
        if data_type == DOUBLE and type(value) in (int, Decimal):
            return float(value)
        if data_type == LONG and type(value) is int:
            return int64_or_none(value)
        return value if data_type == TEXT and isinstance(value, str) else None

    defaults = {TEXT: "", DOUBLE: 0.0, LONG: 0, DATE: None}
    return [
        (
            cast_or_none(record.get(c.name), c.dataType)
            if c.name in known_keys
            else defaults[c.dataType]
        )
        for c in PRODUCT
    ]


def test_json_lines_are_conformed_to_schema_per_file(spark, data_dir, tmp_path):
    keys_by_file = defaultdict(set)
    for line, record in read_json_objects(data_dir):
        keys_by_file[line["file_name"]] |= record.keys()
    expected = [
        [
            line["line_id"],
            *conform_product_fields(record, keys_by_file[line["file_name"]]),
        ]
        for line, record in read_json_objects(data_dir)
    ]
    quarantine_path = str(tmp_path / "quarantine")
    assert_rows_equal(
        queries.conform_web_lines(spark, data_dir, quarantine_path), expected
    )
    unparsed_lines = (
        line for line, record in parse_json_lines(data_dir) if record is None
    )
    expected_quarantined = [line for line in unparsed_lines if line["line_text"]]
    assert_rows_equal(
        spark.read.parquet(quarantine_path),
        [tuple(line.values()) for line in expected_quarantined],
    )


def test_counts_are_coerced(spark, data_dir):
    def coerce_count(value):
        decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
        if isinstance(value, str) and re.fullmatch(decimal_pattern, value):
            value = Decimal(value)
        return (int64_or_none(int(value)) or 0) if type(value) in (int, Decimal) else 0

    expected = [
        (
            line["line_id"],
            coerce_count(record.get("availability_count")),
            coerce_count(record.get("num_reviews")),
        )
        for line, record in read_json_objects(data_dir)
    ]
    assert_rows_equal(queries.coerce_counts(spark, data_dir), expected)


def test_schema_drift_reports_field_types(spark, data_dir):
    json_types = {str: "string", int: "integer", Decimal: "float", bool: "boolean"}
    json_types |= {type(None): "null", list: "array", dict: "object"}
    files_by_field_type = defaultdict(list)
    for line, record in read_json_objects(data_dir):
        for name in {*record, *PRODUCT.names}:
            json_type = json_types[type(record[name])] if name in record else "absent"
            files_by_field_type[name, json_type].append(line["file_name"])
    expected = [
        (
            name,
            json_type,
            name in PRODUCT.names,
            len(file_names),
            len(set(file_names)),
            min(file_names),
        )
        for (name, json_type), file_names in files_by_field_type.items()
    ]
    assert_rows_equal(queries.json_schema_drift(spark, data_dir), expected)


def test_landing_preserves_all_columns(spark, data_dir):
    expected = []
    known_columns = {*EXPORT_HEADERS, "ingestion_date"}
    for file, header, records in parse_archived_csv_files(data_dir):
        for fields in (dict(zip(header, r)) for r in records if len(r) <= len(header)):
            extra_columns = sorted(
                name
                for name, value in fields.items()
                if value and name not in known_columns
            )
            export_values = [fields.get(name) or None for name in EXPORT_HEADERS]
            expected.append(
                (
                    *export_values,
                    extra_columns,
                    [*map(fields.get, extra_columns)],
                    file["ingestion_date"],
                )
            )
    assert_rows_equal(queries.land_all_columns(spark, data_dir), expected)


def test_landing_overwrites_existing_partition_only_when_replace_is_set(
    spark, tmp_path
):
    def land_csv(content: str, **options) -> None:
        file = {"file_name": "a.csv", "ingestion_date": may_date(1), "content": content}
        land_deliveries(
            create_df(spark, CSV_DELIVERY, [file]), BOOKS_CSV, str(tmp_path), **options
        )

    def read_landed_rows():
        return read_all_columns(spark, str(tmp_path)).select("isbn", "extra_values")

    land_csv("ISBN,isbn\n1,x\n2,\n")
    with pytest.raises(FaultyInputError, match="already holds 2026-05-01"):
        land_csv("ISBN\n3\n")
    assert_rows_equal(read_landed_rows(), [("1", ["x"]), ("2", [])])
    land_csv("ISBN\n3\n", replace=True)
    assert_rows_equal(read_landed_rows(), [("3", [])])
