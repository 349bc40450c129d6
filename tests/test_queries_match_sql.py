"""Compare each query expressible in SQL with its reference SQL run in DuckDB."""

import pytest

from shelfline.books import queries as books
from shelfline.books import sql as books_sql
from shelfline.curated import queries as curated
from shelfline.curated import sql as curated_sql
from shelfline.curated.tables import BOOKS_TABLE, WEB_TABLE, curate_all_tables
from shelfline.matching import queries as matching
from shelfline.matching import sql as matching_sql
from shelfline.products import queries as products
from shelfline.products import sql as products_sql
from shelfline.quality import queries as quality
from shelfline.quality import sql as quality_sql
from shelfline.reports import queries as reports
from shelfline.reports import sql as reports_sql
from shelfline.sources.tables import DEFAULT_RUN_DATE
from shelfline.web import queries as web
from shelfline.web import sql as web_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    books.clean_books: books_sql.CLEAN_BOOKS,
    books.publisher_dimension: books_sql.PUBLISHER_DIMENSION,
    books.publisher_left_join: books_sql.BOOKS_WITH_PUBLISHERS,
    books.dedup_lookup: books_sql.LATEST_ORIGINS,
    books.book_snapshot_diff: books_sql.SNAPSHOT_CHANGES,
    books.book_version_history: books_sql.VERSION_HISTORY,
    books.books_as_of_backfill: books_sql.BOOKS_WITH_ORIGIN_AS_OF,
    books.books_incremental_upsert: books_sql.UPSERTED_BOOKS,
    curated.csv_partitioned_export: curated_sql.PRODUCTS_WITH_FOLDER,
    curated.curated_csv_export: curated_sql.CURATED_ROWS_FOR_CSV,
    web.catalog_urls: web_sql.LISTING_URLS,
    products.web_catalog_latest: products_sql.LATEST_CATALOG,
    products.catalog_churn: products_sql.SHOP_CHURN,
    products.price_changes: products_sql.PRICE_CHANGES,
    products.price_outliers: products_sql.MISSING_DECIMAL_SEPARATORS,
    products.cross_shop_offers: products_sql.COMPETING_OFFERS,
    products.stock_movements: products_sql.STOCK_MOVEMENTS,
    products.stock_out_spells: products_sql.OUT_OF_STOCK_PERIODS,
    quality.isbn_conflicts: quality_sql.CONFLICTING_ROWS,
    quality.isbn_validation: quality_sql.VALIDATED_ISBNS,
    quality.year_rejections: quality_sql.REJECTED_YEARS,
    quality.safe_partition_values: quality_sql.PUBLISHER_PARTITIONS,
    quality.publisher_join_audit: quality_sql.PUBLISHER_KEY_AUDIT,
    quality.source_reconciliation: quality_sql.SOURCE_MISMATCHES,
    quality.enrichment_gaps: quality_sql.UNKNOWN_COUNTRY_CAUSES,
    quality.snapshot_calendar: quality_sql.INGESTION_CALENDAR,
    quality.price_consistency: quality_sql.INCONSISTENT_PRICES,
    quality.curated_column_profile: quality_sql.COLUMN_PROFILES,
    reports.category_price_rollup: reports_sql.PRICE_ROLLUP,
    reports.top_products_per_category: reports_sql.BEST_RATED_PRODUCTS,
    reports.books_by_origin_cube: reports_sql.ORIGIN_CUBE,
    reports.top_publishers_by_country: reports_sql.LARGEST_PUBLISHERS,
    matching.publisher_name_variants: matching_sql.PUBLISHER_SPELLINGS,
    matching.author_name_variants: matching_sql.AUTHOR_SPELLINGS,
    matching.publisher_from_isbn_prefix: matching_sql.SUGGESTED_PUBLISHERS,
    matching.web_book_match: matching_sql.EXACT_TITLE_MATCHES,
    matching.unified_catalog: matching_sql.BOOKS_WITH_BEST_OFFER,
    matching.edition_clusters: matching_sql.WORKS,
    matching.product_identity: matching_sql.ITEMS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


def test_curated_tables_match_reference_sql(spark, data_dir):
    tables = curate_all_tables(spark, data_dir, DEFAULT_RUN_DATE)
    assert_matches_sql(tables[BOOKS_TABLE], data_dir, curated_sql.CURATED_BOOKS)
    assert_matches_sql(tables[WEB_TABLE], data_dir, curated_sql.CURATED_PRODUCTS)
