"""DuckDB reference queries that define the expected output of the exact matching jobs."""

from shelfline.curated.sql import CURATED_BOOKS
from shelfline.matching.offers import OFFER_COLUMNS
from shelfline.products.sql import CURRENT_PRODUCTS, IS_PRICED, LATEST_CATALOG
from shelfline.quality.sql import VALIDATED_ISBNS


def _key(expr: str) -> str:
    return rf"nullif(trim(regexp_replace(lower({expr}), '[^\p{{L}}\p{{N}}]+', ' ', 'g')), '')"


def _canonical_spellings_sql(column: str, key_expr: str) -> str:
    return f"""
    SELECT *, first({column}) OVER (PARTITION BY name_key ORDER BY book_count DESC, {column})
                  AS preferred_name,
           count(*) OVER (PARTITION BY name_key) AS variant_count
    FROM (SELECT {column}, {key_expr} AS name_key, count(DISTINCT nullif(isbn, '')) AS book_count
          FROM bronze_books GROUP BY {column})
    WHERE name_key IS NOT NULL
    """


PUBLISHER_SPELLINGS = _canonical_spellings_sql("publisher", _key("publisher"))

AUTHOR_SPELLINGS = _canonical_spellings_sql(
    "book_author",
    f"array_to_string(list_sort(string_split({_key('book_author')}, ' ')), ' ')",
)

SUGGESTED_PUBLISHERS = """
WITH books AS (
    SELECT isbn, nullif(nullif(publisher, ''), 'Unknown') AS known,
           CASE WHEN code = '0000000000' THEN NULL WHEN length(code) = 10 THEN code[1:7]
                WHEN length(code) = 13 THEN code[4:10] END AS block
    FROM (SELECT *, replace(replace(isbn, '-', ''), ' ', '') AS code FROM source_books)
    WHERE isbn <> ''),
winners AS (
    SELECT *, sum(votes) OVER (PARTITION BY block) AS block_votes
    FROM (SELECT block, known, count(DISTINCT isbn) AS votes
          FROM books WHERE known IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY votes DESC, known) = 1)
SELECT isbn, known AS suggested_publisher, coalesce(votes, 0) AS votes,
       coalesce(block_votes, 0)::BIGINT AS block_votes
FROM (SELECT isbn, block FROM books GROUP BY ALL HAVING count(known) = 0)
LEFT JOIN winners USING (block)
"""

EXACT_TITLE_MATCHES = f"""
SELECT product_page_url, title, count(DISTINCT b.isbn) AS candidate_count,
       CASE count(DISTINCT b.isbn) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched'
            ELSE 'ambiguous' END AS outcome,
       CASE WHEN count(DISTINCT b.isbn) = 1 THEN min(b.isbn) END AS isbn
FROM ({CURRENT_PRODUCTS}) p
LEFT JOIN (SELECT * FROM source_books WHERE isbn <> '') b ON {_key("title")} = {_key("book_title")}
GROUP BY product_page_url, title
"""

WORKS = f"""
WITH RECURSIVE isbns AS (SELECT * FROM ({VALIDATED_ISBNS}) WHERE isbn <> '0000000000'),
named AS (
    SELECT DISTINCT isbn, {_key("book_title")} AS title, {_key("book_author")} AS author
    FROM bronze_books SEMI JOIN isbns USING (isbn)),
links AS (
    SELECT a.isbn AS a, b.isbn AS b FROM isbns a JOIN isbns b USING (isbn13)
    UNION SELECT a.isbn, b.isbn FROM named a JOIN named b USING (title, author)),
reach AS (
    SELECT isbn, isbn AS other FROM isbns
    UNION SELECT isbn, b FROM reach JOIN links ON other = a)
SELECT isbn, min(other) AS work_id, count(*) AS work_size FROM reach GROUP BY isbn
"""

ITEMS = """
WITH RECURSIVE seen AS (
    SELECT product_page_url AS url, nullif(upc, '') AS upc, min(ingestion_date) AS day
    FROM bronze_web WHERE product_page_url <> '' GROUP BY 1, 2),
links AS (SELECT DISTINCT a.url AS a, b.url AS b FROM seen a JOIN seen b USING (upc)),
reach AS (
    SELECT DISTINCT url, url AS other FROM seen
    UNION SELECT url, b FROM reach JOIN links ON other = a)
SELECT reach.url AS product_page_url, min(other) AS item_id, count(DISTINCT other) AS url_count,
       count(DISTINCT upc) AS upc_count, min(day) AS first_seen
FROM reach JOIN seen ON seen.url = other GROUP BY reach.url
"""

_OFFER_SELECT_LIST = ", ".join(
    f"if(o.isbn IS NULL, b.{name}, o.{name}) AS {name}" for name in OFFER_COLUMNS
)

BOOKS_WITH_BEST_OFFER = f"""
SELECT b.* REPLACE ({_OFFER_SELECT_LIST}), coalesce(offers, 0) AS offer_count
FROM ({CURATED_BOOKS}) b LEFT JOIN (
    SELECT p.*, isbn, count(*) OVER (PARTITION BY isbn) AS offers
    FROM ({LATEST_CATALOG}) p JOIN ({EXACT_TITLE_MATCHES}) USING (product_page_url)
    WHERE still_listed AND outcome = 'matched'
    QUALIFY row_number() OVER (
        PARTITION BY isbn ORDER BY starts_with(availability, 'In stock') IS NOT TRUE,
                                   if({IS_PRICED}, price_gbp, NULL), product_page_url) = 1
) o ON b.isbn = o.isbn
"""
