"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from shelfline.archive import queries as archive
from shelfline.archive.deliveries import parse_csv_records, faulty_records
from shelfline.books import queries as books
from shelfline.curated.tables import BOOKS_TABLE, WEB_TABLE, curate_all_tables
from shelfline.operators.skew import BROADCAST_BYTES_SETTING
from shelfline.products import queries as products
from shelfline.reports import queries as reports
from shelfline.session import changed_settings
from shelfline.sources.tables import load_table
from shelfline.web import queries as web
from shelfline.web.fetch import stored_pages
from shelfline.web.pages import LISTING_PARTS, PRODUCT_PARTS
from shelfline.web.scrape import scrape
from shelfline.workspace import materialize_with_stats
from tests.brute_force import StoredWeb
from tests.support import assert_rows_equal, may_date, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 2_000,
    }
    with changed_settings(spark, conf):
        yield


def test_curating_books_shuffles_each_input_once_and_stays_in_the_jvm(spark, odd_dir):
    plan = get_physical_plan(
        curate_all_tables(spark, odd_dir, may_date(6))[BOOKS_TABLE]
    )
    assert plan.count("Exchange") == 2
    assert "Python" not in plan


def test_curating_products_does_not_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(
        curate_all_tables(spark, odd_dir, may_date(6))[WEB_TABLE]
    )


@pytest.mark.parametrize(
    "query", [books.clean_books, reports.top_products_per_category]
)
def test_partial_window_group_limit_precedes_every_shuffle(spark, odd_dir, query):
    shuffle_inputs = re.findall(
        r"Exchange.*\n(.*)", get_physical_plan(query(spark, odd_dir))
    )
    assert shuffle_inputs
    assert all(re.search("WindowGroupLimit.*Partial", node) for node in shuffle_inputs)


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (reports.category_price_rollup, "description"),
        (reports.books_by_origin_cube, "image_url"),
        (reports.approx_frequent_authors, "book_title"),
        (reports.approx_snapshot_overlap, "publisher"),
        (products.price_changes, "title"),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, query, unread):
    assert unread not in get_physical_plan(query(spark, odd_dir))


def test_exploded_rows_are_broadcast_only_below_size_threshold(spark):
    def is_broadcast(row_count: int) -> bool:
        exploded_df = spark.range(1).selectExpr(
            f"explode(sequence(1L, {row_count}L)) AS id"
        )
        joined_df = spark.range(10**9).join(materialize_with_stats(exploded_df), "id")
        return "Broadcast" in get_physical_plan(joined_df)

    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 10_000}):
        assert is_broadcast(10)
        assert not is_broadcast(100_000)


def test_status_filter_is_pushed_down_and_pages_are_parsed_once(spark, odd_dir):
    plan = get_physical_plan(web.extract_listings(spark, odd_dir).filter("valid"))
    assert "EqualTo(status,200)" in plan
    assert plan.count("MapInArrow") == 1


def test_csv_parsing_stays_in_the_jvm_and_shuffles_only_oversized_files(spark, odd_dir):
    csv_files_df = load_table(spark, odd_dir, "archive_csv_files")
    plan = get_physical_plan(faulty_records(parse_csv_records(csv_files_df)))
    _, shuffle_subplan = plan.split("Exchange")
    assert not re.search("Python|Arrow", plan)
    assert shuffle_subplan.count("FileScan") == 1
    assert "concat(record#" in plan.removesuffix(shuffle_subplan)
    assert "concat(record#" not in shuffle_subplan
    assert re.search(r"octet_length\(content#\d+\) >", shuffle_subplan)


def test_union_snapshots_does_not_reparse_files_after_quarantine(spark, odd_dir):
    assert "content" not in get_physical_plan(archive.union_snapshots(spark, odd_dir))


def test_skewed_publisher_join_does_not_shuffle_books(spark, odd_dir, hot_keys):
    plan = get_physical_plan(books.publisher_left_join(spark, odd_dir))
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]


def test_stored_html_is_never_shuffled_and_is_parsed_once(spark, odd_dir):
    pages_df = load_table(spark, odd_dir, "web_pages")
    page_source = stored_pages(pages_df)
    urls_df = pages_df.select("url")
    broadcast_plan = get_physical_plan(page_source(urls_df, LISTING_PARTS))
    assert re.findall(r"\w*Exchange", broadcast_plan) == ["BroadcastExchange"]
    with changed_settings(spark, {BROADCAST_BYTES_SETTING: -1}):
        listings_df = page_source(urls_df, LISTING_PARTS)
        details_df = page_source(urls_df, PRODUCT_PARTS)
        assert "html" not in get_physical_plan(listings_df) + get_physical_plan(
            details_df
        )
        assert sorted(listings_df.inputFiles()) == sorted(details_df.inputFiles())
        result = scrape(load_table(spark, odd_dir, "catalog_sites"), page_source)
        assert_rows_equal(result.products, StoredWeb(odd_dir).products())
