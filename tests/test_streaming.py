"""Test streaming jobs with out-of-order input, a restart between batches and a replayed batch."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from shelfline.curated.sql import CURATED_BOOKS, CURATED_PRODUCTS
from shelfline.products.sql import PRICE_STATE
from shelfline.schemas import CURATED, PRODUCT
from shelfline.session import changed_settings
from shelfline.sources.snapshots import BOOKS_CSV, BOOKS_WEB
from shelfline.sources.tables import INPUT_TABLES, load_table, read_parquet
from shelfline.streaming import crawl, curated, products
from shelfline.streaming.running import read_parquet_stream, cache_until_files_change
from shelfline.streaming.sql import CATEGORY_DAY_COUNTS, FETCH_HEALTH
from tests.brute_force import StoredWeb
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    may_date,
    read_table_rows,
)

SNAPSHOTS = {"bronze_books": BOOKS_CSV, "bronze_web": BOOKS_WEB}
NUM_BATCHES = 3


@pytest.fixture
def drain(spark, odd_dir, tmp_path, hot_keys):
    input_dir, table, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "table", "checkpoint")
    )

    def add_input_batch(source_name: str, rows: list[dict], batch_id: int) -> DataFrame:
        batch_df = create_df(spark, INPUT_TABLES[source_name], rows).coalesce(2)
        if source_name not in SNAPSHOTS:
            batch_df.write.mode("append").parquet(input_dir)
            return read_parquet_stream(spark, input_dir, INPUT_TABLES[source_name])
        staging_dir = tmp_path / f"dock-{batch_id}"
        SNAPSHOTS[source_name].write_days(batch_df, str(staging_dir))
        for file in staging_dir.rglob("part-*"):
            target_path = input_dir / file.relative_to(staging_dir)
            target_path.parent.mkdir(parents=True, exist_ok=True)
            target_path.write_bytes(file.read_bytes())
        return SNAPSHOTS[source_name].read_stream(spark, input_dir)

    def run_job(job, source_name: str, schema) -> DataFrame:
        rows = read_table_rows(odd_dir, source_name)
        random.Random(1).shuffle(rows)
        for batch_id in range(NUM_BATCHES):
            stream = add_input_batch(source_name, rows[batch_id::NUM_BATCHES], batch_id)
            job(stream, table=table, checkpoint=checkpoint).awaitTermination()
            if batch_id == 1:
                # Simulate a crash between writing the output and committing to the checkpoint.
                for commit_file in ("1", ".1.crc"):
                    Path(checkpoint, "commits", commit_file).unlink()
        return read_parquet(spark, table, schema)

    return run_job


def test_curated_books(spark, odd_dir, drain):
    job = partial(
        curated.maintain_curated_books,
        read_lookup=lambda: load_table(spark, odd_dir, "bronze_lookup"),
        run_date=may_date(6),
    )
    assert_matches_sql(drain(job, "bronze_books", CURATED), odd_dir, CURATED_BOOKS)


def test_lookup_cache_refreshes_only_when_files_change(spark, tmp_path):
    lookup_dir = str(tmp_path / "lookup")
    spark.range(2).write.parquet(lookup_dir)
    get_lookup = cache_until_files_change(
        lambda: spark.read.parquet(lookup_dir), lambda df: df.distinct()
    )
    assert get_lookup() is get_lookup()
    spark.range(3).write.mode("append").parquet(lookup_dir)
    assert_rows_equal(get_lookup(), [(0,), (1,), (2,)])
    spark.range(1).write.mode("overwrite").parquet(lookup_dir)
    assert_rows_equal(get_lookup(), [(0,)])


def test_curated_products(odd_dir, drain):
    actual = drain(curated.append_curated_products, "bronze_web", CURATED)
    assert_matches_sql(actual, odd_dir, CURATED_PRODUCTS)


def test_price_state(odd_dir, drain):
    actual = drain(products.maintain_price_state, "bronze_web", products.PRICE_STATE)
    assert_matches_sql(actual, odd_dir, PRICE_STATE)


def test_category_counts(odd_dir, drain):
    actual = drain(
        products.maintain_category_counts, "bronze_web", products.CATEGORY_DAY
    )
    assert_matches_sql(actual, odd_dir, CATEGORY_DAY_COUNTS)


def test_fetch_health_with_non_utc_session_timezone(spark, odd_dir, drain):
    with changed_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = drain(
            crawl.maintain_fetch_health, "http_responses", crawl.FETCH_WINDOW
        )
        assert_matches_sql(actual, odd_dir, FETCH_HEALTH)


def test_fetch_health_has_no_stateful_operators(spark, odd_dir, tmp_path):
    input_dir, table, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "table", "checkpoint")
    )
    load_table(spark, odd_dir, "http_responses").repartition(2).write.parquet(input_dir)
    responses = read_parquet_stream(
        spark, input_dir, INPUT_TABLES["http_responses"], files_per_batch=1
    )
    query = crawl.maintain_fetch_health(responses, table, checkpoint)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert_matches_sql(
        read_parquet(spark, table, crawl.FETCH_WINDOW), odd_dir, FETCH_HEALTH
    )


def test_rerun_overwrites_its_partition_in_curated_products(spark, tmp_path):
    bronze, table, checkpoint = (
        str(tmp_path / name) for name in ("my bronze", "table", "check")
    )
    for day, titles in [
        (may_date(1), "ab"),
        (may_date(2), "cd"),
        (may_date(2), "ce"),
        (may_date(3), "f"),
    ]:
        BOOKS_WEB.write_day(
            create_df(spark, PRODUCT, [{"title": t} for t in titles]), bronze, day
        )
        stream = BOOKS_WEB.read_stream(spark, bronze)
        curated.append_curated_products(stream, table, checkpoint).awaitTermination()
    assert_rows_equal(read_parquet(spark, table, CURATED).select("title"), zip("abcef"))


def test_single_price_update_rewrites_one_file(spark, tmp_path):
    input_dir, table, checkpoint = (
        str(tmp_path / name) for name in ("inbox", "table", "checkpoint")
    )

    def ingest_and_list_files(urls: range, price: float) -> set[Path]:
        base_row = {"price_gbp": price, "ingestion_date": may_date(1)}
        batch_df = create_df(
            spark, PRODUCT, [base_row | {"product_page_url": str(url)} for url in urls]
        )
        batch_df.write.mode("append").parquet(input_dir)
        stream = read_parquet_stream(spark, input_dir, PRODUCT)
        products.maintain_price_state(stream, table, checkpoint).awaitTermination()
        return set(Path(table).rglob("*.parquet"))

    before = ingest_and_list_files(range(200), 5.0)
    after = ingest_and_list_files(range(1), 4.0)
    assert len(before) == products.PRICE_BUCKETS
    assert len(before - after) == len(after - before) == 1
    actual = read_parquet(spark, table, products.PRICE_STATE)
    assert_rows_equal(actual.groupBy("current_price_gbp").count(), [(5, 199), (4, 1)])


def test_cards_are_joined_to_pages_exactly_once(odd_dir, drain):
    expected = StoredWeb(odd_dir).cards_with_pages()
    assert expected
    assert_rows_equal(
        drain(crawl.pair_cards_with_pages, "web_pages", crawl.CARD_PAIR), expected
    )
