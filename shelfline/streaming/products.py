"""Streaming aggregations over scraped products. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.functions.shop import is_in_stock
from shelfline.functions.text import unknown_if_empty
from shelfline.products.current import URL, filter_identified_products
from shelfline.products.prices import price_state
from shelfline.schemas import (
    BOOLEAN,
    DATE,
    INGESTION_DATE,
    DOUBLE,
    LONG,
    TEXT,
    schema_of,
)
from shelfline.sources.tables import rebalance_for_write, read_parquet, write_parquet
from shelfline.sources.updatable import UpdatableTable
from shelfline.streaming.running import start, upsert_into
from shelfline.workspace import materialize

PRICE_STATE = schema_of(
    product_page_url=TEXT,
    last_date=DATE,
    current_price_gbp=DOUBLE,
    lowest_price_gbp=DOUBLE,
    highest_price_gbp=DOUBLE,
    at_low=BOOLEAN,
)
PRICE_BUCKETS = 16

CATEGORY_DAY = schema_of(
    ingestion_date=DATE, category=TEXT, product_count=LONG, in_stock_count=LONG
)


def maintain_price_state(
    scraped: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    buckets: int = PRICE_BUCKETS,
) -> StreamingQuery:
    """Maintain each product's current, lowest and highest price in ``table``.

    The state holds four values per product, however often it is scraped. The table is
    hash-partitioned by URL into ``buckets`` partitions, and a batch rewrites only those it
    affects. Choose the bucket count for the catalog size; it is fixed once the table exists.
    """
    schema = StructType([*PRICE_STATE, *schema_of(bucket=LONG)])
    prices_table = UpdatableTable(
        scraped.sparkSession, table, schema, "bucket", fixed_partitions=True
    )
    bucketed = price_state(scraped).withColumn(
        "bucket", F.pmod(F.xxhash64(URL), F.lit(buckets))
    )
    writer = bucketed.writeStream.outputMode("update")
    return start(
        writer.foreachBatch(upsert_into(prices_table, [URL])), checkpoint, interval
    )


def maintain_category_counts(
    scraped: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily distinct product counts, total and in stock, per category.

    Exact counts with unbounded lateness require retaining every product for every day. This
    history is stored in a date-partitioned table under ``checkpoint`` rather than in executor
    state, so a batch reads only the affected dates. A replayed batch appends duplicates to the
    history, but they are counted only once.
    """
    spark = scraped.sparkSession
    seen_table = f"{checkpoint}/seen_products"

    def recompute_counts(batch: DataFrame, _: int) -> None:
        products = materialize(
            filter_identified_products(batch).select(
                unknown_if_empty("category").alias("category"),
                URL,
                is_in_stock().alias("in_stock"),
                INGESTION_DATE,
            )
        )
        products.write.mode("append").partitionBy(INGESTION_DATE).parquet(seen_table)
        affected_dates = products.agg(F.collect_set(INGESTION_DATE)).first()[0]
        counts = (
            read_parquet(spark, seen_table, products.schema)
            .filter(F.col(INGESTION_DATE).isin(affected_dates))
            .groupBy(INGESTION_DATE, "category", URL)
            .agg(F.bool_or("in_stock").alias("in_stock"))
            .groupBy(INGESTION_DATE, "category")
            .agg(
                F.count("*").alias("product_count"),
                F.count_if("in_stock").alias("in_stock_count"),
            )
        )
        write_parquet(
            rebalance_for_write(counts, INGESTION_DATE),
            table,
            INGESTION_DATE,
            keep_other_partitions=True,
        )

    return start(
        scraped.writeStream.foreachBatch(recompute_counts), checkpoint, interval
    )
