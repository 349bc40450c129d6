"""URL parsing and link resolution that preserve case and percent-encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*+:"
ORIGIN_PATTERN = rf"(?:{SCHEME_PATTERN})?+(?://[^/?#]*+)?+"

# Groups: scheme and host, path, query and fragment.
URL_PARTS_PATTERN = rf"(?s)\A({ORIGIN_PATTERN})([^?#]*+)(.*+)"
DOT_SEGMENT_PATTERN = rf"\A{ORIGIN_PATTERN}[^?#]*?/\.\.?(?:[/?#]|\z)"

# Matches a host containing a bracket that is not part of an IP literal such as [::1].
INVALID_HOST_PATTERN = (
    rf"\A(?:{SCHEME_PATTERN})?//(?=[^/?#]*[\[\]])"
    r"(?!(?:[^/?#\[\]]*@)?\[(?:[0-9A-Fa-f]*:|[vV])[^/?#\[\]]*\](?::[0-9]*)?(?:[/?#]|\z))"
)


def host_of(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/``; null if ``://`` is absent."""
    return F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, "://([^/]*)", 1))


def strip_fragment(url: Column | str) -> Column:
    """Remove the fragment from ``url``, starting at the first ``#``."""
    return F.substring_index(url, "#", 1)


def is_http_url(url: Column) -> Column:
    """Check whether ``url`` starts with ``http://`` or ``https://``."""
    return url.startswith("http://") | url.startswith("https://")


def resolve_url(page_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``page_url`` to an absolute URL, following RFC 3986.

    A null or empty ``href`` resolves to the page itself, one with a different scheme is returned
    unchanged, and one with a malformed host returns null. As in a browser, whitespace around
    ``href`` is ignored.
    """
    link = F.btrim(F.coalesce(href, F.lit("")), F.lit("\t\n\f\r "))
    link_scheme = F.regexp_extract(link, rf"\A{SCHEME_PATTERN}", 0)
    page_scheme = F.regexp_extract(page_url, rf"\A{SCHEME_PATTERN}", 0)
    origin = F.regexp_extract(page_url, URL_PARTS_PATTERN, 1)
    directory_url = F.regexp_extract(
        page_url, rf"\A({ORIGIN_PATTERN}(?:[^?#]*(?=/))?)", 1
    )
    prefix = (
        F.when(link_scheme != "", "")
        .when(link.startswith("//"), page_scheme)
        .when(link.startswith("/"), origin)
        .otherwise(F.concat(directory_url, F.lit("/")))
    )
    base_url = strip_fragment(page_url)
    return (
        F.when(link == "", page_url)
        .when(link.startswith("#"), F.concat(base_url, link))
        .when(link.startswith("?"), F.concat(F.substring_index(base_url, "?", 1), link))
        .when(link.rlike(INVALID_HOST_PATTERN), None)
        .when((link_scheme != "") & ~_same_scheme(link_scheme, page_scheme), link)
        .otherwise(
            F.transform(F.array(F.concat(prefix, link)), _remove_dot_segments)[0]
        )
    )


def _same_scheme(left: Column, right: Column) -> Column:
    return F.concat(left, right).rlike(r"(?i)\A([^:]*+:)\1\z")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(path, r"/[^/]*+\z", ""))
            .when(segment == ".", path)
            .otherwise(F.concat(path, F.lit("/"), segment))
        )

    origin, path, query_and_fragment = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so keep a trailing slash.
    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    resolved = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), query_and_fragment
    )
    return F.when(
        url.contains("/.") & url.rlike(DOT_SEGMENT_PATTERN), resolved
    ).otherwise(url)
