"""Explicit schemas for every dataset. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

# The snapshot date column and the placeholder for missing names.
INGESTION_DATE = "ingestion_date"
UNKNOWN = "Unknown"


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build a schema of string columns."""
    return StructType([StructField(name, TEXT) for name in names])


def with_ingestion_date_field(schema: StructType) -> StructType:
    """Return ``schema`` with the ingestion date field appended."""
    return StructType([*schema, StructField(INGESTION_DATE, DATE)])


# Maps catalog export headers to column names, in file order.
EXPORT_HEADERS = {
    "ISBN": "isbn",
    "Book-Title": "book_title",
    "Book-Author": "book_author",
    "Year-Of-Publication": "year_of_publication",
    "Publisher": "publisher",
    "Image-URL-S": "image_url_s",
    "Image-URL-M": "image_url_m",
    "Image-URL-L": "image_url_l",
}
IMAGE_COLUMNS = ["image_url_s", "image_url_m", "image_url_l"]
AMOUNT_COLUMNS = ["price_gbp", "price_excl_tax_gbp", "price_incl_tax_gbp", "tax_gbp"]
COUNT_COLUMNS = ["availability_count", "num_reviews"]

EXPORT = text_schema(*EXPORT_HEADERS.values())
EXTRAS = schema_of(extra_headers=ArrayType(TEXT), extra_values=ArrayType(TEXT))
FULL_EXPORT = StructType([*EXPORT, *EXTRAS])
BOOKS_METADATA = text_schema("isbn", "publisher")
PUBLISHER_METADATA = text_schema("publisher", "publisher_country", "language")
LOOKUP = text_schema("isbn", "publisher", "publisher_country", "language")

CATALOG_SITE = schema_of(site_id=LONG, base_url=TEXT, max_pages=INT)
WEB_PAGE = schema_of(url=TEXT, fetched_at=TIMESTAMP, status=INT, html=TEXT)
HTTP_RESPONSE = schema_of(
    response_id=LONG,
    url=TEXT,
    requested_at=TIMESTAMP,
    elapsed_ms=INT,
    status=INT,
    content_type=TEXT,
    body=BinaryType(),
)

CSV_DELIVERY = schema_of(file_name=TEXT, ingestion_date=DATE, content=TEXT)
JSON_LINE = schema_of(line_id=LONG, file_name=TEXT, line_text=TEXT)

CLEAN_BOOK = schema_of(
    isbn=TEXT,
    title=TEXT,
    author=TEXT,
    year=INT,
    publisher=TEXT,
    image_url_s=TEXT,
    image_url_m=TEXT,
    image_url_l=TEXT,
    ingestion_date=DATE,
)

# One scraped product, combining fields from its listing card and product page.
PRODUCT = schema_of(
    title=TEXT,
    price_gbp=DOUBLE,
    rating=TEXT,
    availability=TEXT,
    availability_count=LONG,
    category=TEXT,
    upc=TEXT,
    product_type=TEXT,
    price_excl_tax_gbp=DOUBLE,
    price_incl_tax_gbp=DOUBLE,
    tax_gbp=DOUBLE,
    num_reviews=LONG,
    description=TEXT,
    product_page_url=TEXT,
    source_page=TEXT,
    ingestion_date=DATE,
)

# Columns shared by both curated tables, in the order downstream consumers expect.
CURATED = schema_of(
    record_source=TEXT,
    title=TEXT,
    isbn=TEXT,
    author=TEXT,
    year=INT,
    publisher=TEXT,
    publisher_country=TEXT,
    language=TEXT,
    category=TEXT,
    upc=TEXT,
    product_type=TEXT,
    price_gbp=DOUBLE,
    price_excl_tax_gbp=DOUBLE,
    price_incl_tax_gbp=DOUBLE,
    tax_gbp=DOUBLE,
    rating=TEXT,
    availability=TEXT,
    availability_count=LONG,
    num_reviews=LONG,
    description=TEXT,
    product_page_url=TEXT,
    source_page=TEXT,
    image_url_s=TEXT,
    image_url_m=TEXT,
    image_url_l=TEXT,
    ingestion_date=DATE,
)
