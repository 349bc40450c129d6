"""Conform DataFrames to a common schema and report which columns differ between rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from shelfline.functions.text import null_if_empty


def default_for_type(dtype: DataType) -> str | int | None:
    """Return a missing column's default: ``''`` for strings, 0 for numbers, otherwise null."""
    if isinstance(dtype, StringType):
        return ""
    return 0 if isinstance(dtype, NumericType) else None


def conform_to_schema(
    df: DataFrame, schema: StructType, **constants: object
) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``.

    ``constants`` set columns to literal values. Other missing columns get their type's default,
    columns not in the schema are dropped, and nulls in existing columns are preserved.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, dtype: DataType) -> Column | str:
        if name in constants or name not in source_types:
            return (
                F.lit(constants.get(name, default_for_type(dtype)))
                .cast(dtype)
                .alias(name)
            )
        return (
            name
            if source_types[name] == dtype
            else F.col(name).try_cast(dtype).alias(name)
        )

    return df.select([conform_column(field.name, field.dataType) for field in schema])


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in all string columns."""
    return df.withColumns(
        {name: null_if_empty(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union ``tables`` by column name, recording each row's source table in ``source_col``."""
    labelled = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    names = F.array(
        [
            F.when(condition, name).otherwise("")
            for name, condition in conditions.items()
        ]
    )
    return F.array_remove(names, "")
