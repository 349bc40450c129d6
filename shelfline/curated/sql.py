"""DuckDB SQL equivalents of the curated tables and their CSV exports."""

from shelfline.books.sql import latest_books_sql, latest_origins_sql, trim_sql


def curated_books_sql(snapshots_table: str, lookup_table: str) -> str:
    """Build the query for the curated books table from the snapshot and lookup relations."""
    return f"""
    SELECT 'csv_sql' AS record_source, title, b.isbn, author, year, publisher,
           coalesce(publisher_country, 'Unknown') AS publisher_country,
           coalesce(language, 'Unknown') AS language, 'Unknown' AS category, '' AS upc,
           '' AS product_type, 0::DOUBLE AS price_gbp, 0::DOUBLE AS price_excl_tax_gbp,
           0::DOUBLE AS price_incl_tax_gbp, 0::DOUBLE AS tax_gbp, '' AS rating, '' AS availability,
           0::BIGINT AS availability_count, 0::BIGINT AS num_reviews, '' AS description,
           '' AS product_page_url, '' AS source_page, coalesce(image_url_s, '') AS image_url_s,
           coalesce(image_url_m, '') AS image_url_m, coalesce(image_url_l, '') AS image_url_l,
           b.ingestion_date
    FROM ({latest_books_sql(snapshots_table)}) b LEFT JOIN ({latest_origins_sql(lookup_table)}) o ON b.isbn = o.isbn
    """


def curated_products_sql(scraped_table: str) -> str:
    """Build the query for the curated web table from the scraped products relation."""
    return f"""
    SELECT 'web' AS record_source, title, '' AS isbn, '' AS author, 0 AS year, '' AS publisher,
           '' AS publisher_country, '' AS language, category, upc, product_type, price_gbp,
           price_excl_tax_gbp, price_incl_tax_gbp, tax_gbp, rating, availability,
           availability_count, num_reviews, description, product_page_url, source_page,
           '' AS image_url_s, '' AS image_url_m, '' AS image_url_l, ingestion_date
    FROM {scraped_table}
    """


def folder_name_sql(text: str) -> str:
    """Build a SQL expression that sanitizes ``text`` for use as a folder name."""
    replaced = rf"""regexp_replace({text}, '[<>:"/\\|?*]+', '_', 'g')"""
    return f"coalesce(nullif(rtrim({trim_sql(replaced)}, '.'), ''), 'Unknown')"


CURATED_BOOKS = curated_books_sql("bronze_books", "bronze_lookup")

CURATED_PRODUCTS = curated_products_sql("bronze_web")

CURATED_ROWS = f"({CURATED_BOOKS}) UNION ALL ({CURATED_PRODUCTS})"

CURATED_ROWS_FOR_CSV = f"""
({CURATED_BOOKS}) UNION ALL
SELECT * REPLACE (NULL::INTEGER AS year, coalesce(availability_count, 0) AS availability_count,
                  coalesce(num_reviews, 0) AS num_reviews)
FROM ({CURATED_PRODUCTS})
"""

PRODUCTS_WITH_FOLDER = (
    f"SELECT *, {folder_name_sql('category')} AS category_folder FROM bronze_web"
)
