"""Column expressions for shop data: star ratings, stock availability and price validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.schemas import UNKNOWN

# Rating labels that the shops use for one to five stars.
RATINGS = ["One", "Two", "Three", "Four", "Five"]

# Availability label prefixes, and the pattern that captures the stock count.
IN_STOCK = "In stock"
OUT_OF_STOCK = "Out of stock"
STOCK_COUNT_PATTERN = r"\(([0-9]++)\p{IsWhite_Space}++available\)"


def extract_rating_label(css_classes: Column | str) -> Column:
    """Return the first rating label in a CSS class array: ``Unknown`` if none, null if null."""
    ratings = F.filter(css_classes, lambda css_class: css_class.isin(RATINGS))
    return F.get(F.array_append(ratings, UNKNOWN), 0)


def stars(rating: Column | str) -> Column:
    """Map a rating label to an integer from 1 to 5, or null if it is not recognized."""
    stars_by_label = F.map_from_arrays(
        F.lit(RATINGS), F.sequence(F.lit(1), F.lit(len(RATINGS)))
    )
    return F.try_element_at(stars_by_label, rating)


def stock_count(availability: Column | str) -> Column:
    """Extract N from the first ``(N available)`` in an availability label, or null if absent."""
    return F.regexp_extract(availability, STOCK_COUNT_PATTERN, 1).try_cast("long")


def is_in_stock(availability: str = "availability") -> Column:
    """Check whether the availability label in the given column starts with ``In stock``."""
    return F.col(availability).startswith(IN_STOCK)


def is_priced(price_col: str = "price_gbp") -> Column:
    """Check whether ``price_col`` is positive and finite, which excludes the placeholder 0."""
    return (F.col(price_col) > 0) & (F.col(price_col) < float("inf"))
