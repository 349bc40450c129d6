"""Page fetching: retries, error handling and charset decoding."""

import codecs
from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.errors import fail_on_invalid_rows
from shelfline.functions.text import replace_lone_surrogates
from shelfline.operators.ranking import top_n_per_group
from shelfline.operators.skew import fits_broadcast
from shelfline.sources.http import MAX_ATTEMPTS, ResponseSource, attempt_error
from shelfline.sources.tables import store
from shelfline.web.pages import LISTING_PARTS, PRODUCT_PARTS, parse_pages
from shelfline.workspace import materialize_with_stats

# Takes a materialized table of distinct `url` values and the names of the page parts to extract.
# Returns `url`, `status` and those parts for the available pages.
PageSource = Callable[[DataFrame, Sequence[str]], DataFrame]

CHARSET_PARAMETER = r"""(?i);\s*charset\s*=\s*["']?\s*([^\s;"']+)"""

# Python codecs that decode bytes to text but are not character sets.
NON_CHARSET_CODECS = {
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
}


def select_final_attempts(responses: DataFrame) -> DataFrame:
    """Return one row per ``url``: its first success within three attempts, or its last failure.

    The columns are ``url``, ``attempts``, ``status``, ``error`` and ``html``. Only the bodies
    of successful attempts are shuffled, and only one body per URL is decoded.
    """
    classified = responses.withColumn("error", attempt_error()).withColumn(
        "body", F.when(F.isnull("error"), F.col("body"))
    )
    order_by = ["requested_at", "response_id"]
    attempts = top_n_per_group(
        classified, ["url"], order_by, MAX_ATTEMPTS, position="attempts"
    )
    url_window = Window.partitionBy("url")
    first_success = F.min(F.when(F.isnull("error"), F.col("attempts"))).over(url_window)
    with_final_attempt = attempts.withColumn(
        "last", F.coalesce(first_success, F.max("attempts").over(url_window))
    )
    return with_final_attempt.filter("attempts = last").select(
        "url", "attempts", "status", "error", _decoded_body_column().alias("html")
    )


def fetch_pages(
    urls: DataFrame,
    source: ResponseSource,
    page_table: str | None,
    strict: bool = False,
) -> DataFrame:
    """Fetch each distinct ``url`` from ``source`` and save the results via :func:`store_pages`."""
    return store_pages(source(urls.select("url").distinct()), page_table, strict)


def store_pages(
    responses: DataFrame, page_table: str | None, strict: bool = False
) -> DataFrame:
    """Write the final attempt for each URL in ``responses``, including failures.

    With ``strict``, any failure fails the run. The table is written first so that all failures
    can be inspected.
    """
    pages = store(select_final_attempts(responses), page_table)
    if strict:
        fail_on_invalid_rows(
            pages.filter(F.isnotnull("error")).drop("html"), "Fetching failed"
        )
    return pages


def stored_pages(pages: DataFrame) -> PageSource:
    """Return a page source backed by a table with at most one row per ``url``.

    HTML is never shuffled. If the requested URLs are small enough to broadcast, pages are
    filtered during the scan. Otherwise, all pages are parsed during the scan, once for the whole
    scrape, and only the parsed fields are joined.
    """
    pages = pages.select("url", "status", "html")

    @cache
    def parse_all_pages() -> DataFrame:
        return materialize_with_stats(
            parse_pages(pages, *LISTING_PARTS, *PRODUCT_PARTS)
        )

    def get_pages(urls: DataFrame, parts: Sequence[str]) -> DataFrame:
        if fits_broadcast(urls):
            return parse_pages(
                pages.join(F.broadcast(urls), "url", "left_semi"), *parts
            )
        return (
            parse_all_pages()
            .select("url", "status", *parts)
            .join(urls, "url", "left_semi")
        )

    return get_pages


def fetching_page_source(source: ResponseSource) -> PageSource:
    """Return a page source that fetches URLs, omitting those that time out or fail to connect.

    It raises ``ConnectionError`` if no request gets a response. That indicates a problem on our
    side and must not be mistaken for a day without products.
    """

    def fetch(urls: DataFrame, parts: Sequence[str]) -> DataFrame:
        responses = source(urls)
        if (
            responses.filter(F.isnotnull("status")).isEmpty()
            and not responses.isEmpty()
        ):
            raise ConnectionError("No server answered any request")
        pages = select_final_attempts(responses).filter(
            "error IS NULL OR error = 'http_error'"
        )
        return parse_pages(pages.select("url", "status", "html"), *parts)

    return fetch


def _decoded_body_column() -> Column:
    """Decode the body of a successful attempt to text.

    Valid UTF-8 and ISO-8859-1, which cover nearly all pages, are decoded in the JVM. The rest
    fall back to Python, which supports more charsets and replaces malformed bytes according to
    the Unicode rules.
    """
    body = F.when(F.isnull("error"), F.coalesce("body", F.lit(b"")))
    charset = F.coalesce(
        F.regexp_extract("content_type", CHARSET_PARAMETER, 1), F.lit("")
    )
    jvm_decoded = F.when(
        charset.rlike(r"(?i)\A(utf-8)?\z"), F.try_validate_utf8(body.cast("string"))
    ).when(charset.rlike(r"(?i)\Aiso-8859-1\z"), F.decode(body, "ISO-8859-1"))

    @F.arrow_udf("string")
    def decode_fallback(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
        pairs = zip(bodies.to_pylist(), charsets.to_pylist())
        return pa.array([_decode(*pair) for pair in pairs], pa.string())

    return F.coalesce(
        jvm_decoded, decode_fallback(F.when(jvm_decoded.isNull(), body), charset)
    )


def _decode(body: bytes | None, charset: str) -> str | None:
    if body is None:
        return None
    try:
        if codecs.lookup(charset).name not in NON_CHARSET_CODECS:
            return replace_lone_surrogates(body.decode(charset, "replace"))
    except (LookupError, ValueError):
        pass
    return body.decode("utf-8", "replace")
