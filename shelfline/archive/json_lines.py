"""Parse loosely typed JSON Lines product snapshots, stored as one line per row.

Spark's JSON readers are lenient: they treat 3.0 as 3, coerce numbers to strings, ignore trailing
text after the object and cannot distinguish a missing key from a null. These jobs report exactly
those differences, so Python's strict decoder parses each line into keys, JSON types and text
values. All further processing uses Spark expressions.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import MapType, StructField, StructType

from shelfline.functions.numbers import truncated_integer
from shelfline.functions.text import is_non_empty, replace_lone_surrogates
from shelfline.operators.conform import default_for_type
from shelfline.operators.skew import lookup_join
from shelfline.schemas import (
    COUNT_COLUMNS,
    DATE,
    DOUBLE,
    LONG,
    PRODUCT,
    TEXT,
    schema_of,
)
from shelfline.sources.tables import store
from shelfline.workspace import materialize

MEMBERS_TYPE = MapType(TEXT, schema_of(kind=TEXT, text=TEXT))

# The JSON types accepted for each Spark column type.
ACCEPTED_JSON_TYPES = {
    TEXT: ["string"],
    DATE: ["string"],
    LONG: ["integer"],
    DOUBLE: ["integer", "float"],
}
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

JSON_TYPES_WITHOUT_TEXT = {
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``members``, a map from each top-level key to its value's JSON type (``kind``) and ``text``.

    If the line is not exactly one well-formed object, ``members`` is null and ``line_text`` is
    kept; otherwise ``line_text`` is set to null. For duplicate keys the last value is used.
    Numbers keep their original text.
    """
    members_type = to_arrow_type(MEMBERS_TYPE)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(
            parse_int=lambda text: ("integer", text),
            parse_float=lambda text: ("float", text),
            parse_constant=_reject_constant,
        )
        for batch in batches:
            texts = batch["line_text"].to_pylist()
            members = [_parse_members(decoder, text) for text in texts]
            unparsed = [
                text if parsed is None else None for text, parsed in zip(texts, members)
            ]
            yield (
                batch.drop_columns(["line_text"])
                .append_column("line_text", pa.array(unparsed, pa.string()))
                .append_column("members", pa.array(members, members_type))
            )

    lines = lines.select("line_id", "file_name", "line_text")
    return lines.mapInArrow(
        parse_batches, StructType([*lines.schema, *schema_of(members=MEMBERS_TYPE)])
    )


def conform_lines(
    lines: DataFrame,
    quarantine: str | None,
    schema: StructType = PRODUCT,
    per_file: bool = True,
) -> DataFrame:
    """Return each JSON object's ``line_id`` and ``file_name``, followed by the ``schema`` columns.

    Non-empty lines that are not JSON objects are written to the ``quarantine`` table.

    A key missing from an entire file gets its type's default value, since that file's scraper did
    not support the field. A key missing from only some lines is null, as is a value of the wrong
    type. If ``per_file`` is false, all files are treated as a single file.
    """
    key_bitmask = sum(
        F.map_contains_key("members", name).cast("long") * 2**bit_index
        for bit_index, name in enumerate(schema.names)
    )
    typed_lines = materialize(
        parse_lines(lines).select(
            "line_id",
            "file_name",
            "line_text",
            key_bitmask.alias("key_bits"),
            *map(_cast_member, schema),
        )
    )
    unparsed = typed_lines.where(is_non_empty("line_text"))
    store(unparsed.select("line_id", "file_name", "line_text"), quarantine)

    scope = F.col("file_name") if per_file else F.lit("")
    objects = typed_lines.where(F.isnotnull("key_bits")).withColumn("scope", scope)
    file_bitmasks = objects.groupBy("scope").agg(
        F.bit_or("key_bits").alias("file_bits")
    )
    columns = [
        F.when(F.bit_get("file_bits", F.lit(bit_index)) == 1, F.col(column.name))
        .otherwise(default_for_type(column.dataType))
        .alias(column.name)
        for bit_index, column in enumerate(schema)
    ]
    with_file_bitmask = lookup_join(objects, materialize(file_bitmasks), ["scope"])
    return with_file_bitmask.select("line_id", "file_name", *columns)


def extract_integer_counts(lines: DataFrame) -> DataFrame:
    """Return each object's stock and review counts truncated to integers, or 0 if non-numeric."""
    counts = [
        F.zeroifnull(truncated_integer(_get_member(name)["text"])).alias(name)
        for name in COUNT_COLUMNS
    ]
    return parse_lines(lines).where(F.isnotnull("members")).select("line_id", *counts)


def profile_field_types(lines: DataFrame, schema: StructType = PRODUCT) -> DataFrame:
    """Count lines and files per field and JSON type, reporting missing schema fields as ``absent``."""
    # A file has few distinct key/type combinations, so pre-aggregating leaves few rows to explode.
    schema_counts = (
        parse_lines(lines)
        .where(F.isnotnull("members"))
        .groupBy(
            "file_name",
            F.map_keys("members").alias("names"),
            F.map_values("members")["kind"].alias("kinds"),
        )
        .count()
    )
    field_types = F.arrays_zip(F.array_union("names", F.lit(schema.names)), "kinds")
    counts_per_file = (
        schema_counts.select(
            "file_name", "count", F.inline(field_types).alias("field_name", "json_type")
        )
        .fillna({"json_type": "absent"})
        .groupBy("field_name", "json_type", "file_name")
        .agg(F.sum("count").alias("count"))
    )
    is_declared = F.col("field_name").isin(schema.names).alias("declared")
    return counts_per_file.groupBy("field_name", "json_type", is_declared).agg(
        F.sum("count").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )


def _get_member(name: str) -> Column:
    return F.try_element_at("members", F.lit(name))


def _cast_member(column: StructField) -> Column:
    member = _get_member(column.name)
    text = F.when(
        member["kind"].isin(ACCEPTED_JSON_TYPES[column.dataType]), member["text"]
    )
    if column.dataType == DATE:
        text = F.regexp_extract(text, ISO_DATE_PATTERN, 0)
    return text.try_cast(column.dataType).alias(column.name)


def _parse_members(decoder: json.JSONDecoder, line: str | None) -> list[tuple] | None:
    try:
        value = decoder.decode(line or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return list(
        {
            replace_lone_surrogates(key): _get_type_and_text(item)
            for key, item in value.items()
        }.items()
    )


def _get_type_and_text(value: object) -> tuple[str, str | None]:
    if isinstance(value, str):
        return "string", replace_lone_surrogates(value)
    return (
        value
        if isinstance(value, tuple)
        else (JSON_TYPES_WITHOUT_TEXT[type(value)], None)
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
