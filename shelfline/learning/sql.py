"""DuckDB SQL equivalents of the model queries' non-prediction columns."""

from shelfline.products.sql import CURRENT_PRODUCTS, IS_PRICED

_SPLIT = "if(upc[1] IN ('0', '1', '2'), 'holdout', 'train')"

CATEGORY_SPLITS = f"""
SELECT product_page_url, if(category NOT IN ('', 'Unknown'), {_SPLIT}, 'unlabelled') AS role,
       category
FROM ({CURRENT_PRODUCTS})
"""

PRICE_SPLITS = f"""
SELECT product_page_url, if({IS_PRICED}, {_SPLIT}, 'unpriced') AS role, price_gbp
FROM ({CURRENT_PRODUCTS})
"""

SEGMENT_FEATURES = f"""
SELECT product_page_url, ln(price_gbp) AS log_price,
       ln(1 + greatest(num_reviews, 0)) AS log_reviews,
       ln(1 + greatest(availability_count, 0)) AS log_stock
FROM ({CURRENT_PRODUCTS}) WHERE {IS_PRICED}
"""

PRODUCT_TITLES = f"SELECT product_page_url, title FROM ({CURRENT_PRODUCTS})"
