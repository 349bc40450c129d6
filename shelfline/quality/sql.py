"""DuckDB reference SQL for the data quality audits, assuming the default run date."""

from shelfline.books.sql import CLEAN_BOOKS, LATEST_ORIGINS, trim_sql
from shelfline.curated.sql import CURATED_BOOKS, CURATED_PRODUCTS, folder_name_sql
from shelfline.schemas import CURATED, DATE, EXPORT, TEXT

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in EXPORT.names[1:]
)

CONFLICTING_ROWS = f"""
SELECT isbn, ingestion_date, count(*) AS row_count,
       count(DISTINCT [{", ".join(EXPORT.names)}]) AS variant_count,
       list_filter([{_CONFLICTING_COLUMN_EXPRS}], lambda c: c IS NOT NULL) AS conflicting_columns
FROM (SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in EXPORT.names)}, ingestion_date
      FROM bronze_books)
GROUP BY isbn, ingestion_date HAVING variant_count > 1
"""

REJECTED_YEARS = f"""
SELECT nullif(year_of_publication, '') AS year_of_publication, reason, count(*) AS row_count,
       count(DISTINCT nullif(isbn, '')) AS isbn_count
FROM (SELECT *, CASE WHEN coalesce(year_of_publication, '') = '' THEN 'missing'
                     WHEN NOT regexp_full_match(digits, '[+-]?[0-9]+') THEN 'not_integer'
                     WHEN digits::DOUBLE < 1 THEN 'too_small'
                     WHEN digits::DOUBLE > 2027 THEN 'too_large' END AS reason
      FROM (SELECT *, {trim_sql("year_of_publication")} AS digits FROM bronze_books))
WHERE reason IS NOT NULL GROUP BY 1, 2
"""

VALIDATED_ISBNS = """
WITH codes AS (
    SELECT DISTINCT isbn, replace(replace(replace(isbn, '-', ''), ' ', ''), 'x', 'X') AS code
    FROM bronze_books WHERE isbn <> ''),
sums AS (
    SELECT *,
        list_sum([(11 - i) * if(code[i] = 'X', 10, ascii(code[i]) - 48)
                  FOR i IN range(1, 11)]) AS s10,
        list_sum([(3 - 2 * (i % 2)) * (ascii(code[i]) - 48) FOR i IN range(1, 14)]) AS s13,
        list_sum([(3 - 2 * (i % 2)) * (ascii(('978' || code)[i]) - 48)
                  FOR i IN range(1, 13)]) AS s12
    FROM codes),
checked AS (
    SELECT *, CASE WHEN code = '0000000000' THEN 'placeholder'
                   WHEN regexp_full_match(code, '[0-9]{9}[0-9X]')
                        THEN if(s10 % 11 = 0, 'valid', 'bad_check')
                   WHEN regexp_full_match(code, '97[89][0-9]{10}')
                        THEN if(s13 % 10 = 0, 'valid', 'bad_check')
                   ELSE 'bad_format' END AS status
    FROM sums)
SELECT isbn, status,
       CASE WHEN status <> 'valid' THEN NULL WHEN length(code) = 13 THEN code
            ELSE '978' || code[1:9] || (10 - s12 % 10) % 10 END AS isbn13
FROM checked
"""

PUBLISHER_PARTITIONS = f"""
SELECT *, count(*) OVER (PARTITION BY safe_value) AS names_sharing
FROM (SELECT nullif(publisher, '') AS publisher, {folder_name_sql("b.publisher")} AS safe_value,
             count(*) AS row_count
      FROM bronze_books b GROUP BY 1, 2)
"""

PUBLISHER_KEY_AUDIT = """
WITH names AS (SELECT publisher FROM books_metadata UNION SELECT publisher FROM publisher_metadata),
counted AS (
    SELECT n.publisher,
        (SELECT count(*) FROM books_metadata b
         WHERE b.publisher IS NOT DISTINCT FROM n.publisher) AS book_rows,
        (SELECT count(*) FROM publisher_metadata p
         WHERE p.publisher IS NOT DISTINCT FROM n.publisher) AS publisher_rows,
        (SELECT count(*) FROM books_metadata b LEFT JOIN publisher_metadata p USING (publisher)
         WHERE b.publisher IS NOT DISTINCT FROM n.publisher) AS joined_rows,
        (SELECT count(DISTINCT [publisher_country, language]) FROM publisher_metadata p
         WHERE p.publisher = n.publisher) AS variants
    FROM names n)
SELECT * EXCLUDE (variants),
       CASE WHEN publisher IS NULL THEN 'null_key' WHEN book_rows = 0 THEN 'unused'
            WHEN publisher_rows = 0 THEN 'unmatched' WHEN variants > 1 THEN 'conflicting'
            WHEN publisher_rows > 1 THEN 'repeated' ELSE 'ok' END AS verdict
FROM counted
"""

_PUBLISHER_SETS = """
SELECT isbn, list(DISTINCT publisher ORDER BY publisher) FILTER (publisher <> '') AS names
FROM {table} WHERE isbn <> '' GROUP BY isbn
"""

SOURCE_MISMATCHES = f"""
SELECT coalesce(e.isbn, d.isbn) AS isbn,
       CASE WHEN d.isbn IS NULL THEN 'only_in_export' WHEN e.isbn IS NULL THEN 'only_in_database'
            ELSE 'publisher_differs' END AS finding,
       coalesce(e.names, []) AS export_publishers, coalesce(d.names, []) AS database_publishers
FROM ({_PUBLISHER_SETS.format(table="source_books")}) e
FULL JOIN ({_PUBLISHER_SETS.format(table="books_metadata")}) d ON e.isbn = d.isbn
WHERE finding <> 'publisher_differs' OR export_publishers <> database_publishers
"""

UNKNOWN_COUNTRY_CAUSES = f"""
SELECT publisher, count(*) AS book_count, count(*) FILTER (o.isbn IS NULL) AS no_lookup,
       count(o.isbn) FILTER (publisher_country IS NULL) AS null_country,
       count(*) FILTER (publisher_country = 'Unknown') AS placeholder_country,
       count(*) FILTER (publisher_country <> 'Unknown') AS known_country
FROM ({CLEAN_BOOKS}) b LEFT JOIN ({LATEST_ORIGINS}) o ON b.isbn = o.isbn GROUP BY publisher
"""

INGESTION_CALENDAR = """
WITH landed AS (
    SELECT 'books_csv' AS source, ingestion_date, count(*) AS n FROM bronze_books GROUP BY 2
    UNION ALL SELECT 'books_sql', ingestion_date, count(*) FROM bronze_lookup GROUP BY 2
    UNION ALL SELECT 'books_web', ingestion_date, count(*) FROM bronze_web GROUP BY 2),
calendar AS (
    SELECT unnest(['books_csv', 'books_sql', 'books_web']) AS source, day::DATE AS ingestion_date
    FROM (SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))
                 AS day FROM landed))
SELECT c.source, c.ingestion_date, coalesce(own.n, 0) AS row_count, own.n IS NULL AS missing,
       earlier.ingestion_date AS previous_date, coalesce(own.n, 0) / earlier.n AS size_ratio
FROM calendar c
LEFT JOIN landed own ON own.source = c.source AND own.ingestion_date = c.ingestion_date
ASOF LEFT JOIN landed earlier
  ON earlier.source = c.source AND c.ingestion_date > earlier.ingestion_date
"""

INCONSISTENT_PRICES = """
SELECT product_page_url, ingestion_date, rule, price_gbp, price_excl_tax_gbp, price_incl_tax_gbp,
       tax_gbp
FROM (SELECT *, unnest(
          CASE WHEN isfinite(price_gbp) AND isfinite(price_excl_tax_gbp) AND isfinite(tax_gbp)
                AND isfinite(price_incl_tax_gbp) AND price_gbp > 0 AND price_incl_tax_gbp > 0
          THEN [if(abs(price_excl_tax_gbp + tax_gbp - price_incl_tax_gbp) > 0.005, 'tax_sum', NULL),
                if(abs(price_gbp - price_incl_tax_gbp) > 0.005, 'listing_differs', NULL)]
          ELSE ['missing_amount'] END) AS rule
      FROM bronze_web)
WHERE rule IS NOT NULL
"""

_PLACEHOLDER_PREDICATES = {TEXT: "IN ('', 'Unknown')", DATE: "IN (NULL)"}

COLUMN_PROFILES = (
    f"WITH books_curated AS ({CURATED_BOOKS}), web_catalog_curated AS ({CURATED_PRODUCTS}) "
) + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
               count(*) - count({column.name}) AS null_count,
               count(*) FILTER ({column.name} {_PLACEHOLDER_PREDICATES.get(column.dataType, "= 0")})
                   AS placeholder_count,
               count(DISTINCT {column.name}) AS distinct_count
        FROM {table}"""
    for table in ("books_curated", "web_catalog_curated")
    for column in CURATED
)
