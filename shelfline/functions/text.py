"""Text cleaning and matching helpers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.schemas import UNKNOWN

# Characters with the Unicode White_Space property. By default, Spark's trim only removes spaces.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# One or more characters that some file systems forbid in folder names.
PATH_UNSAFE_PATTERN = r'[<>:"/\\|?*]+'

# Text that can be encoded as ISO-8859-1 and is not plain ASCII.
EIGHT_BIT_TEXT_PATTERN = r"\A[\x00-\x7f]*+[\x80-\xff][\x00-\xff]*+\z"

LONE_SURROGATE_PATTERN = re.compile(f"[{chr(0xD800)}-{chr(0xDFFF)}]")


def replace_lone_surrogates(text: str) -> str:
    """Replace surrogates in a Python string with U+FFFD, since UTF-8 cannot encode them."""
    return (
        text
        if text.isascii()
        else LONE_SURROGATE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings, which represent missing values in CSV, to null."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that ``text`` is neither null nor empty. Supports predicate pushdown."""
    return (F.col(text) if isinstance(text, str) else text) != ""


def unknown_if_empty(text: Column | str) -> Column:
    """Replace null or empty ``text`` with ``Unknown``."""
    return F.coalesce(null_if_empty(text), F.lit(UNKNOWN))


def match_key(text: Column | str) -> Column:
    """Normalize ``text`` to a match key of lowercase words separated by single spaces.

    A word is a sequence of Unicode letters and digits. Accents are preserved.
    """
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into an array of lowercase words, as defined by :func:`match_key`."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def person_key(name: Column | str) -> Column:
    """Build a :func:`match_key` with sorted words, so ``Last, First`` matches ``First Last``."""
    return F.array_join(F.sort_array(words(name)), " ")


def trigrams(text: Column | str) -> Column:
    """Extract the distinct character trigrams of ``text`` in a single pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def safe_folder_name(text: Column | str) -> Column:
    """Sanitize ``text`` into a portable folder name, or ``Unknown`` if the result is empty.

    Replaces each run of unsafe characters with ``_``, trims whitespace, then strips trailing dots.
    """
    return unknown_if_empty(
        F.rtrim(
            strip_text(F.regexp_replace(text, PATH_UNSAFE_PATTERN, "_")), F.lit(".")
        )
    )


def repair_misdecoded(text: Column | str) -> Column:
    """Fix mojibake from decoding UTF-8 as ISO-8859-1: ``Â£5`` becomes ``£5``.

    Text whose ISO-8859-1 bytes are not entirely valid UTF-8, such as ``café``, is unchanged.
    """
    repaired = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(
        F.when(F.rlike(text, F.lit(EIGHT_BIT_TEXT_PATTERN)), repaired), text
    )
