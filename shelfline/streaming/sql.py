"""DuckDB queries for the expected contents of the streaming tables once all input has arrived."""

CATEGORY_DAY_COUNTS = """
SELECT ingestion_date, coalesce(nullif(category, ''), 'Unknown') AS category,
       count(DISTINCT product_page_url) AS product_count,
       count(DISTINCT product_page_url) FILTER (starts_with(availability, 'In stock'))
           AS in_stock_count
FROM bronze_web WHERE product_page_url <> '' GROUP BY 1, 2
"""

FETCH_HEALTH = """
SELECT CASE WHEN contains(url, '://') THEN regexp_extract(url, '://([^/]*)', 1) END AS host,
       make_timestamp(epoch_us(requested_at) // 600000000 * 600000000) AS window_start,
       count(*) AS request_count, count(*) FILTER (elapsed_ms > 20000) AS timeouts,
       count(*) FILTER (elapsed_ms <= 20000 AND status IS NULL) AS connection_errors,
       count(*) FILTER (elapsed_ms <= 20000 AND status BETWEEN 400 AND 599) AS http_errors,
       avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM http_responses GROUP BY 1, 2
"""
