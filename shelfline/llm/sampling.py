"""Deterministic fold assignment and stratified sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.skew import lookup_join
from shelfline.workspace import materialize_with_stats


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, mod ``num_folds``, is ``fold``. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_per_label(
    df: DataFrame, label_col: str, sample_size: int, *keys: str
) -> DataFrame:
    """Sample about ``sample_size`` rows per label, keeping labels at or below that size in full.

    Sampling is deterministic, based on a hash of ``keys``. Rows with a null label are dropped.
    """
    counts = materialize_with_stats(
        df.groupBy(label_col).agg(F.count("*").alias("label_rows"))
    )
    joined = lookup_join(df, counts, [label_col])
    return joined.filter(F.pmod(F.xxhash64(*keys), "label_rows") < sample_size).drop(
        "label_rows"
    )
