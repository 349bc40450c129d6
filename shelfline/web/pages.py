"""Tables extracted from pages. Pages are rows with ``url``, ``status`` and ``html``."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, MapType, StructType

from shelfline.functions.numbers import clean_currency, strict_integer
from shelfline.functions.shop import extract_rating_label, stock_count
from shelfline.functions.text import strip_text
from shelfline.functions.urls import resolve_url, strip_fragment
from shelfline.schemas import BOOLEAN, TEXT, UNKNOWN, schema_of
from shelfline.web import markup

HTTP_OK = 200

RAW_CARD = schema_of(
    title=TEXT, href=TEXT, price=TEXT, rating=ArrayType(TEXT), availability=TEXT
)

# The extractable parts of a page: output column name -> (extractor, column type).
PAGE_PARTS = {
    "cards": (markup.cards, ArrayType(RAW_CARD)),
    "attributes": (
        markup.attribute_table,
        schema_of(by_name=MapType(TEXT, TEXT), complete=BOOLEAN),
    ),
    "description": (markup.description, TEXT),
    "crumbs": (markup.crumbs, ArrayType(TEXT)),
    "hrefs": (markup.hrefs, ArrayType(TEXT)),
    "next_href": (markup.next_href, TEXT),
}
LISTING_PARTS = ["cards"]
PRODUCT_PARTS = ["attributes", "description", "crumbs"]

CARD_COLUMNS = ["title", "price_gbp", "rating", "availability", "detail_url"]


def filter_successful(pages: DataFrame) -> DataFrame:
    """Keep only pages with status 200, since error pages can look like real ones."""
    return pages.where(F.col("status") == HTTP_OK)


def parse_pages(pages: DataFrame, *parts: str) -> DataFrame:
    """Replace ``html`` with the requested :data:`PAGE_PARTS`, parsing each page only once.

    A page with no HTML or a status other than 200 is treated as empty. All other columns pass
    through Python, so select only the needed ones first.
    """
    masked_pages = pages.withColumn(
        "html", F.when(F.col("status") == HTTP_OK, F.col("html"))
    )
    extractors = {
        name: (PAGE_PARTS[name][0], to_arrow_type(PAGE_PARTS[name][1]))
        for name in parts
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extracted = {name: [] for name in extractors}
            for html in batch["html"]:
                page = markup.Page(html.as_py() or "")
                for name, (extract, _) in extractors.items():
                    extracted[name].append(extract(page))
            parsed = batch.drop_columns(["html"])
            for name, (_, arrow_type) in extractors.items():
                parsed = parsed.append_column(
                    name, pa.array(extracted[name], arrow_type)
                )
            yield parsed

    passthrough_fields = [
        field for field in masked_pages.schema if field.name != "html"
    ]
    parts_schema = schema_of(**{name: PAGE_PARTS[name][1] for name in parts})
    return masked_pages.mapInArrow(
        parse_batches, StructType([*passthrough_fields, *parts_schema])
    )


def typed_cards() -> Column:
    """Return the parsed ``cards`` column with trimmed, typed fields and absolute URLs."""

    def clean_card(raw: Column) -> Column:
        detail_url = F.when(
            raw["href"].isNotNull(), resolve_url(F.col("url"), raw["href"])
        )
        return F.struct(
            strip_text(raw["title"]).alias("title"),
            clean_currency(raw["price"]).alias("price_gbp"),
            extract_rating_label(raw["rating"]).alias("rating"),
            strip_text(raw["availability"]).alias("availability"),
            detail_url.alias("detail_url"),
        )

    return F.transform("cards", clean_card)


def explode_cards(
    parsed: DataFrame, cards_column: Column, *extra_columns: str, outer: bool = False
) -> DataFrame:
    """Explode a :func:`typed_cards` column into one row per card, keeping ``extra_columns``.

    A missing card field is null and sets ``valid`` to false. With ``outer``, a page without
    cards produces one row with a null ``position``.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = explode(cards_column).alias("index", "card")
    cards = parsed.select("url", *extra_columns, exploded).selectExpr(
        "url AS source_page", "index + 1 AS position", "card.*", *extra_columns
    )
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in CARD_COLUMNS)
    return cards.withColumn("valid", F.expr(is_complete))


def get_attribute(name: str, default: str | None = None) -> Column:
    """Look up ``name`` in the parsed ``attributes`` column, falling back to ``default``."""
    return F.coalesce(
        F.try_element_at("attributes.by_name", F.lit(name)), F.lit(default)
    )


def extract_listing_cards(pages: DataFrame) -> DataFrame:
    """Extract every product card with its price, rating, stock label and absolute URL."""
    return explode_cards(_parse_successful(pages, "cards"), typed_cards())


def extract_attribute_pairs(pages: DataFrame) -> DataFrame:
    """Return one row per page and attribute name, keeping the last value for duplicate names."""
    pairs = F.explode("attributes.by_name").alias("attribute_name", "attribute_value")
    return _parse_successful(pages, "attributes").select("url", pairs)


def typed_attributes(pages: DataFrame) -> DataFrame:
    """Extract the seven standard attributes of each page as typed columns.

    A missing attribute gets its default, and an unparseable one is null. ``valid`` is false if
    an attribute is unparseable or a table row is missing a cell.
    """
    return _cast_attributes(_parse_successful(pages, "attributes")).drop("status")


def extract_descriptions(pages: DataFrame) -> DataFrame:
    """Extract each page's product description and category (its last breadcrumb link)."""
    return _with_description_and_category(
        _parse_successful(pages, "description", "crumbs")
    ).drop("status")


def extract_product_details(parsed: DataFrame) -> DataFrame:
    """Extract typed attributes, description and category from parsed :data:`PRODUCT_PARTS`."""
    return _with_description_and_category(_cast_attributes(parsed))


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract every link with its ``position`` on the page, ``href`` and ``target_url``."""
    links = _parse_successful(pages, "hrefs").select(
        "url", F.posexplode("hrefs").alias("index", "href")
    )
    return links.select(
        "url",
        (F.col("index") + 1).alias("position"),
        "href",
        resolve_url(F.col("url"), F.col("href")).alias("target_url"),
    )


def extract_link_targets(pages: DataFrame) -> DataFrame:
    """Extract each page's distinct ``target`` URLs, without fragments. No shuffle is needed."""
    targets = F.transform(
        "hrefs", lambda href: strip_fragment(resolve_url(F.col("url"), href))
    )
    parsed = _parse_successful(pages, "hrefs")
    return parsed.select("url", F.explode(F.array_distinct(targets)).alias("target"))


def _parse_successful(pages: DataFrame, *parts: str) -> DataFrame:
    return parse_pages(filter_successful(pages).select("url", "status", "html"), *parts)


def _cast_attributes(parsed: DataFrame) -> DataFrame:
    numeric_columns = {
        "price_excl_tax_gbp": clean_currency(get_attribute("Price (excl. tax)", "0")),
        "price_incl_tax_gbp": clean_currency(get_attribute("Price (incl. tax)", "0")),
        "tax_gbp": clean_currency(get_attribute("Tax", "0")),
        "num_reviews": strict_integer(get_attribute("Number of reviews", "0")),
    }
    typed = parsed.withColumns(
        {
            "upc": get_attribute("UPC", ""),
            "product_type": get_attribute("Product Type", ""),
            **numeric_columns,
            "availability": get_attribute("Availability"),
            "availability_count": stock_count(get_attribute("Availability")),
        }
    )
    numerics_valid = " AND ".join(f"{name} IS NOT NULL" for name in numeric_columns)
    return typed.withColumn(
        "valid", F.expr(f"attributes.complete AND {numerics_valid}")
    ).drop("attributes")


def _with_description_and_category(parsed: DataFrame) -> DataFrame:
    return parsed.withColumns(
        {
            "description": F.coalesce("description", F.lit("")),
            "category": F.coalesce(
                F.try_element_at("crumbs", F.lit(-1)), F.lit(UNKNOWN)
            ),
        }
    ).drop("crumbs")
