"""Value-level audits of scraped and curated data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from shelfline.functions.numbers import is_finite
from shelfline.operators.conform import matching_condition_names, union_tables
from shelfline.schemas import AMOUNT_COLUMNS, INGESTION_DATE, UNKNOWN

PRICE_TOLERANCE_GBP = 0.005


def find_inconsistent_prices(scraped_df: DataFrame) -> DataFrame:
    """Validate the four amount columns and return one row per input row and violated ``rule``."""
    listing_price, net_price, gross_price, tax = map(F.col, AMOUNT_COLUMNS)
    all_finite = reduce(lambda a, b: a & b, map(is_finite, AMOUNT_COLUMNS))
    has_valid_amounts = F.coalesce(
        all_finite & (listing_price > 0) & (gross_price > 0), F.lit(False)
    )
    violations = matching_condition_names(
        {
            "missing_amount": ~has_valid_amounts,
            "tax_sum": has_valid_amounts
            & (F.abs(net_price + tax - gross_price) > PRICE_TOLERANCE_GBP),
            "listing_differs": has_valid_amounts
            & (F.abs(listing_price - gross_price) > PRICE_TOLERANCE_GBP),
        }
    )
    return scraped_df.select(
        "product_page_url",
        INGESTION_DATE,
        F.explode(violations).alias("rule"),
        *AMOUNT_COLUMNS
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, placeholder and exact distinct counts for every column in ``tables``.

    Each table is scanned once. Rows are aggregated by value before being rolled up per column,
    so the shuffle is keyed by value and a constant column reduces to one row per task.
    """
    row_count = F.col("rows")
    return (
        union_tables(
            {name: _value_counts(df) for name, df in tables.items()}, "table_name"
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), row_count).otherwise(0)).alias(
                "null_count"
            ),
            F.sum(F.when(F.col("is_placeholder"), row_count).otherwise(0)).alias(
                "placeholder_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count rows per column and value, adding zero-count rows so empty tables are still profiled."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    # Adding zero normalizes -0.0 to 0.0.
    string_exprs = [
        (F.col(name) + 0 if name in numeric_columns else F.col(name))
        .cast("string")
        .alias(name)
        for name in df.columns
    ]
    name, value = F.col("column_name"), F.col("value")
    is_placeholder = F.when(name.isin(string_columns), value.isin("", UNKNOWN)).when(
        name.isin(numeric_columns), value.try_cast("double") == 0
    )
    counts_df = (
        df.select(string_exprs)
        .unpivot([], df.columns, "column_name", "value")
        .groupBy(name, value)
        .agg(F.count("*").alias("rows"), is_placeholder.alias("is_placeholder"))
    )
    column_names_df = df.sparkSession.tvf.explode(F.lit(df.columns))
    zero_counts_df = column_names_df.selectExpr("col AS column_name", "0L AS rows")
    return counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
