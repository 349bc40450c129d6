"""Hot key detection and skew-resistant joins."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfline.workspace import materialize

HOT_KEY_ROWS_SETTING = "spark.shelfline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

BROADCAST_BYTES_SETTING = "spark.shelfline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000
SALTS_PER_PARTITION = 4

SKETCH_ITEMS = 10_000
SKETCH_MERGE_TASKS = 256


def frequent_items(df: DataFrame, column: Column, top: int) -> DataFrame:
    """Return the ``top`` most frequent values as ``item`` and ``count``, plus the row ``total``.

    ``total`` is exact. Counts are approximate, with an error of at most about 0.02% of the total.
    Only fixed-size sketches are shuffled, and they are merged in two stages so that no single
    task receives all of them.
    """
    partial_sketches = (
        df.select(column.alias("item"))
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {SKETCH_ITEMS}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty input, which has no sketches to combine, yields no rows.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS}) AS sketch"),
        F.sum("total").alias("total"),
    )
    return merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top}))", "total"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check if its estimated size is within ``spark.shelfline.broadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(row_bytes + 8)).first()[0] or 0) <= max_bytes


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, broadcasting a small lookup to avoid shuffling ``df``.

    ``lookup`` is read first to estimate its size, so it should be a plain scan or materialized.
    Falls back to :func:`salted_join` if it is too large to broadcast.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    left_rows: int | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left`` to spread them across tasks.

    Equivalent to ``left.join(right, on, how)``. Hot keys are detected by scanning the join keys;
    only their rows are salted, and only the matching right rows are replicated. Spark's built-in
    skew join optimization does not apply when a side has just been aggregated by the join key.

    ``left`` is read twice, so it should be a plain scan or materialized. Detection is skipped if
    it is too small to have a hot key; ``left_rows`` is an optional upper bound on its row count.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched right rows"
        )
    keys = list(on)
    salt_counts = _get_hot_key_salt_counts(left, keys, left_rows)
    if salt_counts is None:
        return left.join(right, keys, how)

    def with_salt_counts(df: DataFrame) -> DataFrame:
        # The broadcast side has at most MAX_SALTED_KEYS rows of two integers.
        tagged = df.withColumn("_key", F.xxhash64(*keys)).join(
            F.broadcast(salt_counts), "_key", "left"
        )
        return tagged.fillna({"_salts": 1}).drop("_key")

    # Adding the partition id spreads duplicate rows across salts. Unlike a random salt, it
    # stays the same when a failed task is retried.
    row_hash = F.hash(*_get_hashable_columns(left)).cast("long")
    hashed_left = left.withColumn("_salt", row_hash + F.spark_partition_id())
    salted_left = with_salt_counts(hashed_left).withColumn(
        "_salt", F.pmod("_salt", "_salts")
    )
    replicated_right = with_salt_counts(right).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    return (
        salted_left.drop("_salts")
        .join(replicated_right.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The keys must not be null.

    Uses a salted join because a window would process each group in a single task.
    """
    df = materialize(df)
    return salted_join(df, df.groupBy(*keys).agg(*aggregates), keys)


def _get_hot_key_salt_counts(
    df: DataFrame, keys: list[str], max_rows: int | None
) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys."""
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    is_small = (
        df.offset(threshold).isEmpty() if max_rows is None else max_rows <= threshold
    )
    if is_small:
        return None
    top_keys = frequent_items(df, F.xxhash64(*keys), MAX_SALTED_KEYS)
    hot_keys = top_keys.filter(F.col("count") > threshold).collect()
    if not hot_keys:
        return None
    max_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = [
        min(math.ceil(key["count"] / threshold), max_salts) for key in hot_keys
    ]
    return spark.createDataFrame(
        pa.table({"_key": [key.item for key in hot_keys], "_salts": salt_counts})
    )


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if "map<" not in data_type]


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of each value in ``column``, in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(16),
        )
    if isinstance(data_type, ArrayType | MapType):
        return _estimate_bytes(F.to_json(column), StringType()) + 16
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    return F.lit(8)
