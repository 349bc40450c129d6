"""Live and recorded HTTP response sources.

A source takes a DataFrame of distinct ``url`` values and returns one row per attempt, with the
schema ``schemas.HTTP_RESPONSE``. ``web.fetch`` resolves the attempts into a final outcome.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfline.operators.skew import salted_join
from shelfline.schemas import HTTP_RESPONSE
from shelfline.workspace import materialize_with_stats

# Request failure criteria and the attempt limit per URL.
TIMEOUT_MS = 20_000
MAX_ATTEMPTS = 3
ERROR_STATUSES = range(400, 600)

RESPONSES_PER_BATCH = 100

ResponseSource = Callable[[DataFrame], DataFrame]


def attempt_error() -> Column:
    """Classify a failure as ``timeout``, ``connection`` or ``http_error``; null on success."""
    status = F.col("status")
    return (
        F.when(F.col("elapsed_ms") > TIMEOUT_MS, "timeout")
        .when(status.isNull(), "connection")
        .when(status.between(ERROR_STATUSES[0], ERROR_STATUSES[-1]), "http_error")
    )


def recorded_response_source(responses_df: DataFrame) -> ResponseSource:
    """Return a source that replays recorded responses."""
    return partial(salted_join, responses_df, on=["url"], how="left_semi")


def _requests_session():
    import requests

    return requests.Session()


@dataclass(frozen=True)
class LiveServers:
    """A source that sends live HTTP requests from the executors.

    At most ``connections`` requests run concurrently. URLs are hash-partitioned so that a host
    with many URLs is distributed across tasks. Responses are materialized eagerly, so
    downstream actions never resend a request.

    ``open_session`` creates each task's HTTP client; override it to add proxies or headers.
    """

    connections: int = 8
    retry_pause_seconds: float = 1.0
    open_session: Callable = _requests_session

    def __call__(self, urls_df: DataFrame) -> DataFrame:
        partitioned_df = urls_df.select("url").repartition(self.connections, "url")
        return materialize_with_stats(
            partitioned_df.mapInArrow(self._request_all, HTTP_RESPONSE)
        )

    def _request_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(HTTP_RESPONSE)
        urls = (url for batch in batches for url in batch["url"].to_pylist())
        with self.open_session() as session:
            responses = (
                response for url in urls for response in self._attempts(session, url)
            )
            while chunk := list(islice(responses, RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def _attempts(self, session, url: str) -> Iterator[dict]:
        for attempt in range(MAX_ATTEMPTS):
            time.sleep(attempt * self.retry_pause_seconds)
            row = {
                "response_id": attempt,
                "url": url,
                "requested_at": datetime.now(timezone.utc),
            }
            start_time = time.monotonic()
            try:
                response = session.get(url, timeout=TIMEOUT_MS / 1000)
                row["content_type"] = response.headers.get("Content-Type")
                row.update(status=response.status_code, body=response.content)
            except (OSError, ValueError):
                row.update(status=None)
            row["elapsed_ms"] = int((time.monotonic() - start_time) * 1000) + 1
            yield row
            responded_in_time = (
                row["status"] is not None and row["elapsed_ms"] <= TIMEOUT_MS
            )
            if responded_in_time and row["status"] not in ERROR_STATUSES:
                return
