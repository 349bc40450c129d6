"""Streaming jobs that process a crawl's pages and responses as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfline.functions.urls import host_of
from shelfline.operators.skew import lookup_join, salted_join
from shelfline.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema_of
from shelfline.sources.http import attempt_error
from shelfline.sources.tables import read_parquet, store, write_parquet
from shelfline.sources.updatable import UpdatableTable
from shelfline.streaming.running import start
from shelfline.web.pages import (
    get_attribute,
    explode_cards,
    parse_pages,
    filter_successful,
    typed_cards,
)
from shelfline.workspace import materialize

CARD_PAIR = schema_of(
    source_page=TEXT,
    position=INT,
    title=TEXT,
    price_gbp=DOUBLE,
    product_page_url=TEXT,
    upc=TEXT,
    listed_at=TIMESTAMP,
    detail_at=TIMESTAMP,
)
FETCH_WINDOW = schema_of(
    host=TEXT,
    window_start=TIMESTAMP,
    request_count=LONG,
    timeouts=LONG,
    connection_errors=LONG,
    http_errors=LONG,
    mean_elapsed_ms=DOUBLE,
    max_elapsed_ms=INT,
)
WINDOW_SUM_COLUMNS = [
    "request_count",
    "timeouts",
    "connection_errors",
    "http_errors",
    "total_elapsed_ms",
]
STORED_WINDOW = StructType(
    [*FETCH_WINDOW, *schema_of(total_elapsed_ms=LONG, batch=LONG, day=DATE)]
)

MAX_JOIN_INTERVAL = "INTERVAL 1 HOUR"
WINDOW_DURATION = "10 minutes"


def pair_cards_with_pages(
    pages: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Join each valid card to its product page, if fetched within an hour of it, and append.

    Either page may arrive first, and arbitrarily late. A stream-stream join would have to keep
    every page in executor state, and heavily linked pages would cause skew. Instead, parsed
    pages are stored in a table under ``checkpoint``, and each batch joins only its own pages to
    those within the join interval. Each batch overwrites its own ``batch=N`` partitions, so
    replays are idempotent.
    """
    spark = pages.sparkSession
    seen_table = f"{checkpoint}/seen_pages"
    parsed = parse_pages(
        filter_successful(pages).select("url", "fetched_at", "status", "html"),
        "cards",
        "attributes",
    ).select(
        "url",
        "fetched_at",
        typed_cards().alias("cards"),
        get_attribute("UPC", "").alias("upc"),
    )
    seen_schema = StructType([*parsed.schema, *schema_of(batch=LONG)])

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        new_pages = store(batch, f"{seen_table}/batch={batch_id}")
        micros = F.unix_micros("fetched_at")
        min_ts, max_ts = (
            F.timestamp_micros(F.lit(bound).cast("long"))
            for bound in new_pages.agg(F.min(micros), F.max(micros)).first()
        )
        pages_in_range = read_parquet(spark, seen_table, seen_schema).filter(
            F.col("fetched_at").between(
                min_ts - F.expr(MAX_JOIN_INTERVAL), max_ts + F.expr(MAX_JOIN_INTERVAL)
            )
        )
        write_parquet(
            _join_new_card_pairs(pages_in_range, batch_id), f"{table}/batch={batch_id}"
        )

    return start(parsed.writeStream.foreachBatch(join_batch), checkpoint, interval)


def fetch_health(responses: DataFrame) -> DataFrame:
    """Aggregate requests, failures and response times per host and ten-minute window."""
    error = attempt_error()
    metrics = responses.groupBy(
        host_of("url").alias("host"), F.window("requested_at", WINDOW_DURATION)
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(error == "timeout").alias("timeouts"),
        F.count_if(error == "connection").alias("connection_errors"),
        F.count_if(error == "http_error").alias("http_errors"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
        F.sum("elapsed_ms").alias("total_elapsed_ms"),
    )
    with_window_start = metrics.withColumn("window_start", F.col("window.start"))
    return with_window_start.select(*FETCH_WINDOW.names, "total_elapsed_ms")


def maintain_fetch_health(
    responses: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`fetch_health` in ``table``, rewriting only the affected UTC day partitions.

    Running totals are stored in the table rather than in executor state, so rows may arrive
    arbitrarily late. Each window records the last ``batch`` merged into it, which makes replays
    idempotent. As a result, a new checkpoint requires a new table.
    """
    spark = responses.sparkSession
    health_table = UpdatableTable(
        spark, table, STORED_WINDOW, "day", fixed_partitions=True
    )
    utc_day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(window_start) / 86400)))"
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        metadata_columns = {"batch": F.lit(batch_id).cast("long"), "day": utc_day}
        updates = materialize(fetch_health(batch).withColumns(metadata_columns))
        health_table.merge(
            updates,
            lambda existing: _merge_window_aggregates(existing, updates, batch_id),
        )

    return start(responses.writeStream.foreachBatch(merge_batch), checkpoint, interval)


def _merge_window_aggregates(
    existing: DataFrame, updates: DataFrame, batch_id: int
) -> DataFrame:
    window_key = F.struct("host", "window_start").alias("period")
    already_merged = existing.filter(F.col("batch") >= batch_id).select(window_key)
    pending = (
        updates.select("*", window_key)
        .join(already_merged, "period", "anti")
        .drop("period")
    )
    totals = (
        existing.unionByName(pending)
        .groupBy("host", "window_start", "day")
        .agg(
            *(F.sum(name).alias(name) for name in WINDOW_SUM_COLUMNS),
            *(F.max(name).alias(name) for name in ("max_elapsed_ms", "batch")),
        )
    )
    return totals.withColumn(
        "mean_elapsed_ms", F.col("total_elapsed_ms") / F.col("request_count")
    )


def _join_new_card_pairs(seen_pages: DataFrame, batch_id: int) -> DataFrame:
    """Join the cards of ``batch_id`` to all pages, and older cards to that batch's pages."""
    cards = explode_cards(seen_pages, F.col("cards"), "fetched_at", "batch").filter(
        "valid"
    )
    cards = cards.withColumnsRenamed(
        {"detail_url": "product_page_url", "fetched_at": "listed_at"}
    )
    is_new = F.col("batch") == batch_id
    fields = ["url AS product_page_url", "upc"]
    details, new_details = (
        pages.selectExpr(*fields, "fetched_at AS detail_at")
        for pages in (seen_pages, seen_pages.filter(is_new))
    )
    return (
        salted_join(cards.filter(is_new), details, ["product_page_url"])
        .unionByName(
            lookup_join(cards.filter(~is_new), new_details, ["product_page_url"])
        )
        .filter(
            f"detail_at BETWEEN listed_at - {MAX_JOIN_INTERVAL} AND listed_at + {MAX_JOIN_INTERVAL}"
        )
        .select(CARD_PAIR.names)
    )
