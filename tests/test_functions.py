"""Tests for column functions on hand-picked values. The corrupted strings are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfline.functions import isbn, numbers, shop, text, urls
from shelfline.schemas import text_schema
from tests.odd_rows import NBSP
from tests.support import create_df, collect_rows

# Reference resolution examples from RFC 3986, section 5.4, relative to BASE_URL.
BASE_URL = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x",
    "": BASE_URL,
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
}

CASES = {
    "strip": (
        text.strip_text,
        {f"{NBSP}\t a b \n": "a b", "": "", None: None, " ": ""},
    ),
    "key": (
        text.match_key,
        {
            " The  SEA, Vol.2! ": "the sea vol 2",
            "Émile_Ψ": "émile ψ",
            "?!": "",
            None: None,
        },
    ),
    "trigrams": (
        text.trigrams,
        {"ababa": ["aba", "bab"], "a📘 b": ["a📘 ", "📘 b"], "ab": []},
    ),
    "folder": (
        text.safe_folder_name,
        {
            'a<>:"b/\\|?*': "a_b_",
            " x.. ": "x",
            "x .": "x ",
            "...": "Unknown",
            None: "Unknown",
        },
    ),
    "repair": (
        text.repair_misdecoded,
        {
            "Â£5": "£5",
            "ð\x9f\x93\x98": "📘",
            "Ã\x83Â©": "Ã©",
            **{
                value: value for value in ("café", "Â£5 €", "í\xa0\x80", "À¯", "", None)
            },
        },
    ),
    "year": (
        lambda col: numbers.clean_year(col, 2027),
        {
            **{"1": 1, "2027": 2027, " +2001\n": 2001, "01987": 1987},
            **dict.fromkeys(
                ["0", "-5", "2028", "2000.0", "1e3", "2_000", "9" * 12, "", None]
            ),
        },
    ),
    "currency": (
        numbers.clean_currency,
        {
            **{
                "Â£43.10": 43.1,
                "£1,234.50": 1234.5,
                "-5": 5.0,
                "12,50": 1250.0,
                ".5": 0.5,
            },
            **dict.fromkeys(["N/A", "1.2.3", ".", "", None]),
        },
    ),
    "integer": (
        numbers.strict_integer,
        {
            "+7": 7,
            "-007": -7,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
            "3.0": None,
            "": None,
        },
    ),
    "truncated": (
        numbers.truncated_integer,
        {
            **{
                " 7.9 ": 7,
                "-2.6": -2,
                "1e3": 1000,
                "5.": 5,
                "0.0012E+4": 12,
                "129e-1": 12,
            },
            **{f"{2**63 - 1}.9": 2**63 - 1, f"-{2**63}.9": -(2**63)},
            **dict.fromkeys(["-.9", "0e99", "1e-" + "9" * 30], 0),
            **dict.fromkeys([str(2**63), "1e19", "1e" + "9" * 30]),
            **dict.fromkeys(["5d", "1,200", ".", "e5", "7\n", ""]),
        },
    ),
    "stock": (
        shop.stock_count,
        {
            **{"In stock (14 available)": 14, f"(3{NBSP} available) (4 available)": 3},
            **dict.fromkeys(
                ["In stock", "(3 Available)", "(3available)", f"({2**63} available)"]
            ),
        },
    ),
    "rating": (
        lambda col: shop.extract_rating_label(F.split(col, " ")),
        {"star-rating Two": "Two", "Five One": "Five", "three": "Unknown", None: None},
    ),
    "stars": (
        shop.stars,
        {"One": 1, "Five": 5, "five": None, "Unknown": None, None: None},
    ),
    "isbn_status": (
        lambda col: isbn.isbn_status(isbn.normalize_isbn_code(col)),
        {
            **dict.fromkeys(["0-306-40615-2", "080442957x", "978 0306406157"], "valid"),
            **dict.fromkeys(["0306406153", "9780306406158"], "bad_check"),
            **dict.fromkeys(["306406152", "9770306406157", "X306406152"], "bad_format"),
            "00000-00000": "placeholder",
        },
    ),
    "isbn13": (
        isbn.to_isbn13,
        {
            "0306406152": "9780306406157",
            "080442957X": "9780804429573",
            "9791090636071": "9791090636071",
        },
    ),
    "host": (
        urls.host_of,
        {
            "https://A.example:80/x://y": "A.example:80",
            "a://b?c": "b?c",
            "a:///": "",
            "a/b": None,
        },
    ),
    "rfc_3986": (lambda href: urls.resolve_url(F.lit(BASE_URL), href), RFC_EXAMPLES),
    "odd_links": (
        lambda href: urls.resolve_url(F.lit("HTTPS://Shop.example#top"), href),
        {
            None: "HTTPS://Shop.example#top",
            " A%2fb//c? ": "HTTPS://Shop.example/A%2fb//c?",
            "#": "HTTPS://Shop.example#",
            "https://o.example/a/../b": "https://o.example/b",
            "ftp://o.example/a/../b": "ftp://o.example/a/../b",
            "//[::1]:80/./a": "HTTPS://[::1]:80/a",
            "//[::1/a": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    input_df = create_df(
        spark, text_schema("value"), [{"value": value} for value in expected]
    )
    # The shuffle stops the optimizer from evaluating the rows locally, so generated code runs.
    result_df = input_df.repartition(2).select("value", function(F.col("value")))
    assert dict(collect_rows(result_df)) == expected
