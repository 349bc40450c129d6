"""DuckDB SQL for generating listing URLs. Jobs that parse HTML have no SQL equivalent."""

LISTING_URLS = """
SELECT site_id, n::INTEGER AS page_number,
       replace(base_url, 'page-1.html', 'page-' || n || '.html') AS url
FROM (SELECT *, unnest(generate_series(1, coalesce(max_pages, 3))) AS n FROM catalog_sites)
"""
