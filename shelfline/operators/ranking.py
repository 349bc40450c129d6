"""Window-based ranking for deduplication and top-N queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.schemas import INGESTION_DATE


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``position`` column.

    This is safe for skewed keys. Spark applies the limit in every map task before the shuffle
    (``WindowGroupLimit``), so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(F.col(position) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all columns. Null keys form one group."""
    return top_n_per_group(df, keys, order_by, 1, position="_position").drop(
        "_position"
    )


def latest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row from the latest snapshot.

    Ties are broken by the remaining columns from left to right, ascending with nulls last.
    The result is therefore independent of row order and partitioning, and dropping trailing
    columns does not change the values selected for the others.
    """
    tiebreak_columns = [
        name for name in df.columns if name not in (*keys, INGESTION_DATE)
    ]
    return first_per_group(
        df, keys, [F.desc(INGESTION_DATE), *map(F.asc_nulls_last, tiebreak_columns)]
    )
