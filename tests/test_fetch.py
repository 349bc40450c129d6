"""Tests for retries, decoding and pluggable response sources. No test opens a connection."""

from collections import Counter, defaultdict
from contextlib import nullcontext
from email.message import Message
from types import SimpleNamespace

import pytest

from shelfline.errors import FaultyInputError
from shelfline.schemas import CATALOG_SITE, HTTP_RESPONSE, text_schema
from shelfline.sources.http import LiveServers, recorded_response_source
from shelfline.sources.tables import load_table
from shelfline.web import queries
from shelfline.web.fetch import fetch_pages, fetching_page_source, select_final_attempts
from shelfline.web.scrape import scrape
from tests.brute_force import StoredWeb
from tests.support import assert_rows_equal, create_df, read_table_rows


def make_fake_servers(responses_by_url: dict[str, list]) -> LiveServers:
    """Build a fake source that returns each URL's ``(status, text)`` responses in order."""

    def open_session():
        attempts = Counter()

        def get(url, timeout):
            attempts[url] += 1
            if url not in responses_by_url:
                raise ConnectionError(url)
            status, text = responses_by_url[url][
                min(attempts[url], len(responses_by_url[url])) - 1
            ]
            headers = {"Content-Type": "text/html"}
            return SimpleNamespace(
                status_code=status, headers=headers, content=text.encode()
            )

        return nullcontext(SimpleNamespace(get=get))

    return LiveServers(connections=3, retry_pause_seconds=0, open_session=open_session)


def decode_response(response: dict) -> str:
    header = Message()
    header["Content-Type"] = response["content_type"] or ""
    body = response["body"] or b""
    try:
        return body.decode(header.get_content_charset("utf-8"), "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def error_of(response: dict) -> str | None:
    if response["elapsed_ms"] > 20_000:
        return "timeout"
    if response["status"] is None:
        return "connection"
    return "http_error" if 400 <= response["status"] <= 599 else None


def test_recorded_fetch_matches_sequential_retry_logic(spark, data_dir):
    attempts_by_url = defaultdict(list)
    responses = read_table_rows(data_dir, "http_responses")
    for response in sorted(
        responses, key=lambda r: (r["requested_at"], r["response_id"])
    ):
        attempts = attempts_by_url[response["url"]]
        if len(attempts) < 3 and all(map(error_of, attempts)):
            attempts.append(response)
    expected = []
    for url, attempts in attempts_by_url.items():
        last, error = attempts[-1], error_of(attempts[-1])
        expected.append(
            (
                url,
                len(attempts),
                last["status"],
                error,
                None if error else decode_response(last),
            )
        )
    assert_rows_equal(queries.page_fetch(spark, data_dir), expected)


def test_recorded_source_returns_only_requested_urls(spark, odd_dir, hot_keys):
    responses_df = load_table(spark, odd_dir, "http_responses")
    url_filter = "url NOT LIKE '%h1%'"
    pages_df = fetch_pages(
        responses_df.filter(url_filter), recorded_response_source(responses_df), None
    )
    assert_rows_equal(pages_df, queries.page_fetch(spark, odd_dir).filter(url_filter))


def test_live_requests_retry_until_success_or_max_attempts(spark, tmp_path):
    servers = make_fake_servers(
        {
            "steady": [(200, "£5")],
            "flaky": [(503, ""), (200, "back")],
            "gone": [(404, "")],
        }
    )
    urls = ["steady", "steady", "flaky", "gone", "unreachable"]
    urls_df = create_df(spark, text_schema("url"), [{"url": url} for url in urls])
    expected = [
        ("steady", 1, 200, None, "£5"),
        ("flaky", 2, 200, None, "back"),
        ("gone", 3, 404, "http_error", None),
        ("unreachable", 3, None, "connection", None),
    ]
    assert_rows_equal(fetch_pages(urls_df, servers, str(tmp_path / "pages")), expected)


def test_strict_fetch_raises_after_writing_failed_rows(spark, odd_dir, tmp_path):
    with pytest.raises(FaultyInputError, match="Fetching failed"):
        queries.page_fetch(spark, odd_dir, str(tmp_path / "pages"), strict=True)
    assert (
        spark.read.parquet(str(tmp_path / "pages")).filter("error IS NOT NULL").count()
        > 0
    )


def test_live_scrape_matches_stored_page_scrape(spark, odd_dir):
    web = StoredWeb(odd_dir)
    servers = make_fake_servers(
        {u: [(p["status"], p["html"] or "")] for u, p in web.pages.items()}
    )
    result = scrape(
        create_df(spark, CATALOG_SITE, web.sites), fetching_page_source(servers)
    )
    assert web.products()
    assert_rows_equal(result.products, web.products())


def test_live_scrape_raises_when_all_urls_are_unreachable(spark, odd_dir):
    with pytest.raises(ConnectionError):
        scrape(
            load_table(spark, odd_dir, "catalog_sites"),
            fetching_page_source(make_fake_servers({})),
        )


def test_unpaired_surrogate_is_replaced(spark):
    # This synthetic response body is deliberately malformed.
    response = {"url": "u", "elapsed_ms": 1, "status": 200, "body": b"a+2AA-"}
    response["content_type"] = "text/html; charset=utf-7"
    responses_df = create_df(spark, HTTP_RESPONSE, [response])
    assert (
        select_final_attempts(responses_df).first().html == "a\N{REPLACEMENT CHARACTER}"
    )
