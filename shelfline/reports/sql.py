"""DuckDB reference SQL for the exact summaries, assuming the default run date."""

from shelfline.curated.sql import CURATED_BOOKS
from shelfline.products.sql import CURRENT_PRODUCTS, IS_PRICED

_RATED_PRODUCTS = f"""
SELECT * REPLACE (coalesce(nullif(category, ''), 'Unknown') AS category,
                  coalesce(nullif(product_type, ''), 'Unknown') AS product_type),
       list_position(['One', 'Two', 'Three', 'Four', 'Five'], rating)::INTEGER AS stars,
       CASE WHEN {IS_PRICED} THEN price_gbp END AS price
FROM ({CURRENT_PRODUCTS})
"""

PRICE_ROLLUP = f"""
SELECT CASE grouping(category, product_type) WHEN 0 THEN 'type' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       category, product_type, count(*) AS product_count, min(price) AS min_price_gbp,
       avg(price) AS mean_price_gbp, max(price) AS max_price_gbp, avg(stars) AS mean_rating,
       coalesce(sum(price * availability_count) FILTER (availability_count > 0), 0)
           AS stock_value_gbp
FROM ({_RATED_PRODUCTS}) GROUP BY ROLLUP (category, product_type) HAVING count(*) > 0
"""

BEST_RATED_PRODUCTS = f"""
SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY stars DESC, num_reviews DESC NULLS LAST, product_page_url
                         )::INTEGER AS position,
       product_page_url, title, stars, num_reviews, price_gbp
FROM ({_RATED_PRODUCTS}) WHERE starts_with(availability, 'In stock') AND stars IS NOT NULL
QUALIFY position <= 10
"""

ORIGIN_CUBE = f"""
SELECT publisher_country, language, decade, count(*) AS book_count,
       count(DISTINCT author) AS author_count, count(DISTINCT publisher) AS publisher_count
FROM (SELECT *, coalesce(year // 10 * 10, -1) AS decade FROM ({CURATED_BOOKS}))
GROUP BY CUBE (publisher_country, language, decade) HAVING count(*) > 0
"""

LARGEST_PUBLISHERS = f"""
SELECT publisher_country,
       row_number() OVER (PARTITION BY publisher_country ORDER BY count(*) DESC, publisher
                         )::INTEGER AS position,
       publisher, count(*) AS book_count,
       count(*) / sum(count(*)) OVER (PARTITION BY publisher_country) AS share,
       min(year) AS first_year, max(year) AS last_year
FROM ({CURATED_BOOKS}) WHERE publisher <> 'Unknown' GROUP BY publisher_country, publisher
QUALIFY position <= 10
"""
