"""ISBN validation and conversion to ISBN-13 (ISO 2108)."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACEHOLDER_ISBN = "0000000000"

ISBN10_PATTERN = r"\A[0-9]{9}[0-9X]\z"
ISBN13_PATTERN = r"\A97[89][0-9]{10}\z"
ISBN10_WEIGHTS = range(10, 0, -1)
ISBN13_WEIGHTS = [1, 3] * 6 + [1]


def strip_isbn_separators(isbn: Column | str) -> Column:
    """Remove hyphens and spaces from ``isbn``."""
    return F.translate(isbn, "- ", "")


def normalize_isbn_code(isbn: Column | str) -> Column:
    """Remove hyphens and spaces from ``isbn`` and uppercase the check character ``x``."""
    return F.translate(isbn, "x- ", "X")


def isbn_status(code: Column) -> Column:
    """Classify a normalized ISBN as ``placeholder``, ``bad_format``, ``bad_check`` or ``valid``."""
    remainder = F.when(
        code.rlike(ISBN10_PATTERN), _weighted_sum(code, ISBN10_WEIGHTS) % 11
    ).when(code.rlike(ISBN13_PATTERN), _weighted_sum(code, ISBN13_WEIGHTS) % 10)
    checksum_status = F.try_element_at(
        F.lit(["valid", "bad_check"]), (remainder > 0).cast("int") + 1
    )
    return F.when(code == PLACEHOLDER_ISBN, "placeholder").otherwise(
        F.coalesce(checksum_status, F.lit("bad_format"))
    )


def to_isbn13(code: Column) -> Column:
    """Convert a valid ISBN, as returned by :func:`normalize_isbn_code`, to ISBN-13."""
    base_digits = F.concat(F.lit("978"), F.substring(code, 1, 9))
    check_digit = F.pmod(-_weighted_sum(base_digits, ISBN13_WEIGHTS[:-1]), 10)
    return F.when(F.length(code) == 13, code).otherwise(
        F.concat(base_digits, check_digit.cast("string"))
    )


def isbn_publisher_prefix(isbn: Column | str) -> Column:
    """Extract an approximate, seven-character publisher prefix from an ISBN-10 or ISBN-13."""
    code = strip_isbn_separators(isbn)
    return (
        F.when(code == PLACEHOLDER_ISBN, None)
        .when(F.length(code) == 10, F.substring(code, 1, 7))
        .when(F.length(code) == 13, F.substring(code, 4, 7))
    )


def _weighted_sum(code: Column, weights: Iterable[int]) -> Column:
    # A character's 1-based position is its value. "0" is absent, so instr returns 0 for it.
    digit_lookup = F.lit("123456789X")
    return sum(
        F.instr(digit_lookup, F.substring(code, position, 1)) * weight
        for position, weight in enumerate(weights, start=1)
    )
