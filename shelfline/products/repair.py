"""Repair mojibake caused by earlier scrapes decoding text with the wrong character encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import repair_misdecoded


def repair_texts(
    scraped_df: DataFrame, columns: Sequence[str] = ("title", "description")
) -> DataFrame:
    """Fix mojibake in each of ``columns`` independently and flag changed rows as ``repaired``."""
    text_struct = F.struct(*columns)
    return (
        scraped_df.withColumn("_before", text_struct)
        .withColumns({name: repair_misdecoded(name) for name in columns})
        .withColumn("repaired", text_struct != F.col("_before"))
        .drop("_before")
    )
