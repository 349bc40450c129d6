"""DuckDB reference SQL for the book queries, using the default run date."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

BOOK_VALUE_COLUMNS = (
    "title, author, year, publisher, image_url_s, image_url_m, image_url_l"
)


def trim_sql(expr: str) -> str:
    """Return a SQL expression that trims leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_rows_sql(snapshots: str) -> str:
    """Return SQL that cleans every row of the ``snapshots`` relation."""
    return f"""
    SELECT nullif(isbn, '') AS isbn, nullif(book_title, '') AS title,
           nullif(book_author, '') AS author,
           CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]+')
                 AND try_cast(year_text AS INTEGER) BETWEEN 1 AND 2027
                THEN try_cast(year_text AS INTEGER) END AS year,
           coalesce(nullif(publisher, ''), 'Unknown') AS publisher,
           nullif(image_url_s, '') AS image_url_s, nullif(image_url_m, '') AS image_url_m,
           nullif(image_url_l, '') AS image_url_l, ingestion_date
    FROM (SELECT *, {trim_sql("year_of_publication")} AS year_text FROM {snapshots})
    """


def latest_books_sql(snapshots: str, key: str = "isbn") -> str:
    """Return SQL that selects the latest cleaned row per ``key`` from ``snapshots``."""
    return f"""
    SELECT * FROM ({clean_rows_sql(snapshots)})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingestion_date DESC, {BOOK_VALUE_COLUMNS}) = 1
    """


def latest_origins_sql(lookup: str, key: str = "isbn") -> str:
    """Return SQL that selects the latest country, language and date per ``key`` from ``lookup``."""
    return f"""
    SELECT * FROM (
        SELECT isbn, nullif(publisher_country, '') AS publisher_country,
               nullif(language, '') AS language, ingestion_date
        FROM {lookup} WHERE isbn <> '')
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY ingestion_date DESC, publisher_country, language) = 1
    """


CLEAN_BOOKS = latest_books_sql("bronze_books")

LATEST_ORIGINS = (
    f"SELECT * EXCLUDE (ingestion_date) FROM ({latest_origins_sql('bronze_lookup')})"
)

PUBLISHER_DIMENSION = """
SELECT DISTINCT publisher, 'Unknown' AS publisher_country, 'EN' AS language
FROM source_books WHERE isbn <> '' AND publisher <> ''
"""

BOOKS_WITH_PUBLISHERS = """
SELECT b.isbn, b.publisher, p.publisher_country, p.language
FROM books_metadata b LEFT JOIN publisher_metadata p ON b.publisher = p.publisher
"""

DAILY_BOOKS = f"""
SELECT * FROM ({latest_books_sql("bronze_books", "isbn, ingestion_date")}) WHERE isbn IS NOT NULL
"""

SNAPSHOT_DAYS = """
SELECT ingestion_date, row_number() OVER (ORDER BY ingestion_date) AS n
FROM (SELECT DISTINCT ingestion_date FROM bronze_books)
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in BOOK_VALUE_COLUMNS.split(", ")
)

SNAPSHOT_CHANGES = f"""
WITH days AS ({SNAPSHOT_DAYS}),
books AS (SELECT * FROM ({DAILY_BOOKS}) JOIN days USING (ingestion_date)),
compared AS (
    SELECT coalesce(a.isbn, b.isbn) AS isbn, coalesce(b.n, a.n + 1) AS n,
           CASE WHEN a.isbn IS NULL THEN 'added' WHEN b.isbn IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           list_filter([{_CHANGED_COLUMN_EXPRS}], lambda c: c IS NOT NULL AND a.isbn = b.isbn)
               AS changed_columns
    FROM books a FULL JOIN books b ON a.isbn = b.isbn AND a.n + 1 = b.n)
SELECT isbn, later.ingestion_date, earlier.ingestion_date AS previous_date, change_type,
       changed_columns
FROM compared c JOIN days later ON later.n = c.n JOIN days earlier ON earlier.n = c.n - 1
WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""

VERSION_HISTORY = f"""
WITH days AS ({SNAPSHOT_DAYS}),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY isbn, {BOOK_VALUE_COLUMNS} ORDER BY n) AS island
    FROM ({DAILY_BOOKS}) JOIN days USING (ingestion_date)),
versions AS (
    SELECT isbn, {BOOK_VALUE_COLUMNS}, min(ingestion_date) AS valid_from, max(n) AS last_n
    FROM islands GROUP BY isbn, {BOOK_VALUE_COLUMNS}, island)
SELECT isbn, row_number() OVER (PARTITION BY isbn ORDER BY valid_from)::INTEGER AS version_number,
       {BOOK_VALUE_COLUMNS}, valid_from, days.ingestion_date AS valid_to
FROM versions LEFT JOIN days ON days.n = last_n + 1
"""

BOOKS_WITH_ORIGIN_AS_OF = f"""
SELECT b.isbn, b.ingestion_date, title, author, year, publisher,
       coalesce(publisher_country, 'Unknown') AS publisher_country,
       coalesce(language, 'Unknown') AS language, o.ingestion_date AS lookup_date
FROM ({DAILY_BOOKS}) b
ASOF LEFT JOIN ({latest_origins_sql("bronze_lookup", "isbn, ingestion_date")}) o
  ON b.isbn = o.isbn AND b.ingestion_date >= o.ingestion_date
"""

UPSERTED_BOOKS = f"""
WITH earlier AS (SELECT * FROM bronze_books WHERE ingestion_date < DATE '2026-05-06'),
together AS (SELECT * FROM earlier UNION ALL SELECT *, DATE '2026-05-06' FROM source_books)
SELECT b.*,
       CASE WHEN a.ingestion_date IS NULL THEN 'inserted'
            WHEN b.ingestion_date = a.ingestion_date THEN 'retained'
            WHEN coalesce({_CHANGED_COLUMN_EXPRS}) IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM ({latest_books_sql("together")}) b
LEFT JOIN ({latest_books_sql("earlier")}) a ON a.isbn IS NOT DISTINCT FROM b.isbn
"""

# Requires the archived delivery records to be available as the `archived` relation.
BACKFILLED_BOOKS = f"""
SELECT * FROM (SELECT *, 'bronze' AS origin FROM ({CLEAN_BOOKS})
               UNION ALL SELECT *, 'archive' FROM ({latest_books_sql("archived")}))
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY ingestion_date DESC, origin DESC) = 1
"""
