"""DuckDB reference SQL for the product queries."""

IS_PRICED = "(isfinite(price_gbp) AND price_gbp > 0)"

CURRENT_PRODUCTS = """
SELECT * FROM bronze_web WHERE product_page_url <> ''
QUALIFY row_number() OVER (
    PARTITION BY product_page_url
    ORDER BY ingestion_date DESC, title, price_gbp, rating, availability, availability_count,
             category, upc, product_type, price_excl_tax_gbp, price_incl_tax_gbp, tax_gbp,
             num_reviews, description, source_page) = 1
"""

LATEST_CATALOG = f"""
SELECT p.*, first_seen, days_seen,
       ingestion_date = (SELECT max(ingestion_date) FROM bronze_web) AS still_listed
FROM ({CURRENT_PRODUCTS}) p
JOIN (SELECT product_page_url, min(ingestion_date) AS first_seen,
             count(DISTINCT ingestion_date) AS days_seen
      FROM bronze_web GROUP BY ALL) USING (product_page_url)
"""

DAILY_PRICES = f"""
SELECT product_page_url, ingestion_date, min(price_gbp) AS price_gbp
FROM bronze_web WHERE product_page_url <> '' AND {IS_PRICED} GROUP BY ALL
"""

PRICE_CHANGES = f"""
SELECT b.product_page_url, b.ingestion_date, a.ingestion_date AS previous_date,
       a.price_gbp AS previous_price_gbp, b.price_gbp, b.price_gbp / a.price_gbp - 1 AS change_ratio
FROM ({DAILY_PRICES}) b ASOF JOIN ({DAILY_PRICES}) a
  ON a.product_page_url = b.product_page_url AND b.ingestion_date > a.ingestion_date
WHERE a.price_gbp <> b.price_gbp
"""

PRICE_STATE = f"""
SELECT e.product_page_url, last_date, d.price_gbp AS current_price_gbp, lowest_price_gbp,
       highest_price_gbp,
       d.price_gbp = lowest_price_gbp AND d.price_gbp < highest_price_gbp AS at_low
FROM (SELECT product_page_url, max(ingestion_date) AS last_date, min(price_gbp) AS lowest_price_gbp,
             max(price_gbp) AS highest_price_gbp
      FROM bronze_web WHERE {IS_PRICED} GROUP BY ALL) e
JOIN ({DAILY_PRICES}) d ON d.product_page_url = e.product_page_url AND d.ingestion_date = last_date
"""

MISSING_DECIMAL_SEPARATORS = f"""
SELECT product_page_url, ingestion_date, price_gbp,
       coalesce(min(gross) FILTER (isfinite(gross) AND gross > 0),
                min(price_gbp) OVER (PARTITION BY product_page_url)) AS yardstick_gbp,
       price_gbp / if(price_gbp / yardstick_gbp < 30, 10, 100) AS likely_price_gbp
FROM (SELECT *, price_incl_tax_gbp AS gross FROM bronze_web)
WHERE product_page_url <> '' AND {IS_PRICED} GROUP BY product_page_url, ingestion_date, price_gbp
QUALIFY likely_price_gbp / yardstick_gbp BETWEEN 0.5 AND 2
"""

COMPETING_OFFERS = f"""
SELECT upc, ingestion_date, count(*) AS offer_count, min(price) AS lowest_price_gbp,
       max(price) AS highest_price_gbp, avg(price) AS mean_price_gbp,
       first(product_page_url ORDER BY price, product_page_url) AS cheapest_url
FROM (SELECT upc, ingestion_date, product_page_url, min(price_gbp) AS price
      FROM bronze_web WHERE upc <> '' AND product_page_url <> '' AND {IS_PRICED} GROUP BY ALL)
GROUP BY ALL HAVING count(*) > 1
"""

STOCK_MOVEMENTS = """
WITH daily AS (
    SELECT product_page_url, ingestion_date, min(availability_count) AS stock
    FROM bronze_web WHERE product_page_url <> '' AND availability_count IS NOT NULL GROUP BY ALL),
moves AS (
    SELECT *, stock - lag(stock) OVER (PARTITION BY product_page_url ORDER BY ingestion_date) AS d
    FROM daily)
SELECT product_page_url, count(*) AS days_counted, arg_min(stock, ingestion_date) AS first_stock,
       arg_max(stock, ingestion_date) AS last_stock,
       coalesce(sum(-d) FILTER (d < 0), 0)::BIGINT AS units_out,
       coalesce(sum(d) FILTER (d > 0), 0)::BIGINT AS units_in, count(*) FILTER (d > 0) AS restocks
FROM moves GROUP BY ALL
"""

OUT_OF_STOCK_PERIODS = """
WITH daily AS (
    SELECT product_page_url, ingestion_date,
           bool_and(starts_with(availability, 'Out of stock')) AS is_out,
           row_number() OVER (PARTITION BY product_page_url ORDER BY ingestion_date) AS n
    FROM bronze_web WHERE product_page_url <> '' AND availability IS NOT NULL
    GROUP BY product_page_url, ingestion_date),
spells AS (
    SELECT product_page_url, min(ingestion_date) AS first_day, max(ingestion_date) AS last_day,
           count(*) AS days_observed, max(n) AS last_n
    FROM (SELECT *, n - row_number() OVER (PARTITION BY product_page_url ORDER BY n) AS island
          FROM daily WHERE is_out)
    GROUP BY product_page_url, island)
SELECT s.product_page_url, first_day, last_day, days_observed, d.ingestion_date AS back_on
FROM spells s LEFT JOIN daily d ON d.product_page_url = s.product_page_url AND d.n = last_n + 1
"""

SHOP_CHURN = """
WITH days AS (
    SELECT ingestion_date AS today, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS before
    FROM (SELECT DISTINCT ingestion_date FROM bronze_web)),
products AS (
    SELECT regexp_replace(min(source_page) FILTER (source_page LIKE '%/%'), '[^/]*$', '') AS shop,
           list(ingestion_date) AS seen, min(ingestion_date) AS born, max(ingestion_date) AS died
    FROM bronze_web WHERE product_page_url <> '' GROUP BY product_page_url),
states AS (
    SELECT *, list_contains(seen, today) AS here, list_contains(seen, before) IS TRUE AS was
    FROM products JOIN days ON today >= born)
SELECT shop, today AS ingestion_date, before AS previous_date,
       count(*) FILTER (here) AS product_count, count(*) FILTER (here AND NOT was) AS appeared,
       count(*) FILTER (today = born) AS brand_new, count(*) FILTER (was AND NOT here) AS vanished,
       count(*) FILTER (before = died) AS gone,
       count(*) FILTER (NOT here AND today < died) AS missed
FROM states GROUP BY ALL
"""
