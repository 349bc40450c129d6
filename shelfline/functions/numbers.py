"""Parse numbers from dirty text. Unparseable values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDED_INTEGER_PATTERN = r"\A\p{IsWhite_Space}*+([+-]?[0-9]++)\p{IsWhite_Space}*+\z"

# Groups: sign, integer digits, fraction digits, exponent.
PADDED_DECIMAL_PATTERN = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)

MAX_LONG_DIGITS = 19


def extract_integer_text(text: Column | str) -> Column:
    """Return the trimmed ``text`` if it is an optionally signed ASCII integer, else ``''``."""
    return F.regexp_extract(text, PADDED_INTEGER_PATTERN, 1)


def strict_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer, accepting ``+7`` and ``007`` but not ``7.0`` or ``1e3``."""
    return extract_integer_text(text).try_cast("long")


def clean_year(text: Column | str, max_year: int) -> Column:
    """Parse a publication year, returning null unless it is between 1 and ``max_year``."""
    year = extract_integer_text(text).try_cast("int")
    return F.when(year.between(1, max_year), year)


def clean_currency(text: Column | str) -> Column:
    """Parse a price string after removing everything except digits and dots.

    Signs and commas are also removed, so ``-5`` becomes 5 and ``12,50`` becomes 1250.
    """
    return F.regexp_replace(text, "[^0-9.]+", "").try_cast("double")


def truncated_integer(text: Column | str) -> Column:
    """Parse a decimal with an optional exponent and truncate it toward zero to a 64-bit integer.

    The decimal point is shifted with string operations because casting to double would lose
    precision for large counts.
    """
    sign, integer_part, fraction_part, exponent = (
        F.regexp_extract(text, PADDED_DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fraction_part), F.lit("0"))
    shift = F.when(exponent == "", 0.0).otherwise(exponent.try_cast("double"))
    integer_length = F.length(digits) - F.length(fraction_part) + shift
    shifted = F.concat(sign, F.rpad(digits, integer_length.try_cast("int"), "0"))
    return F.coalesce(
        F.regexp_extract(text, r"\A-?[0-9]++\z", 0).try_cast("long"),
        F.when(~F.rlike(text, F.lit(PADDED_DECIMAL_PATTERN)), None)
        .when((digits == "") | (integer_length <= 0), 0)
        .when(integer_length <= MAX_LONG_DIGITS, shifted.try_cast("long")),
    )


def is_finite(amount: Column | str) -> Column:
    """Check that ``amount`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(amount) < float("inf")
