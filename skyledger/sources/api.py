"""Call the weather history API from Spark tasks, or replay recorded responses from a table."""

import http.client
import secrets
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import API_RESPONSES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Retryable HTTP statuses: rate limiting and transient server errors.
RETRY_STATUSES = (429, 500, 502, 503, 504)

_CALLS_PER_BATCH = 100
_ATTEMPT_COLUMNS = (
    "response_id bigint, request_id bigint, config_id bigint, target_date date, attempt int, "
    "fetched_micros bigint, http_status int, elapsed_ms int, body string"
)
_ATTEMPT = pa.schema(
    {
        "response_id": pa.int64(),
        "request_id": pa.int64(),
        "config_id": pa.int64(),
        "target_date": pa.date32(),
        "attempt": pa.int32(),
        "fetched_micros": pa.int64(),
        "http_status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)


class Reply(NamedTuple):
    """An HTTP response and its Retry-After delay."""

    status: int
    body: str
    retry_after_seconds: float = 0


def http_get(url: str, timeout_seconds: float) -> Reply:
    """Send a GET request and return the response, without raising on HTTP error statuses."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        delay = response.headers.get("Retry-After", "")
        return Reply(
            response.status,
            response.read().decode(errors="replace"),
            int(delay) if delay.isdecimal() else 0,
        )


@dataclass(frozen=True)
class HistoryApi:
    """Client for the history endpoint, which returns one weather document per location and date."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 10
    retries: int = 3
    backoff_seconds: float = 1
    connections: int = 8
    get: Callable[[str, float], Reply] = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Call the API for each row's ``location`` and ``target_date``; return one row per HTTP attempt.

        At most ``connections`` requests run concurrently. Every action on the result calls the API
        again, so materialize it before any downstream use.
        """
        return (
            requests_df.select("config_id", "location", "target_date")
            .repartition(self.connections, "config_id", "target_date")
            .mapInArrow(self._fetch_batches, _ATTEMPT_COLUMNS)
            .withColumn(
                "fetched_at", F.timestamp_micros("fetched_micros").cast("timestamp_ntz")
            )
            .select(API_RESPONSES.names)
        )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CALLS_PER_BATCH):
                requests = batch.slice(start, _CALLS_PER_BATCH).to_pylist()
                attempts = [
                    attempt
                    for request in requests
                    for attempt in self._attempts(**request)
                ]
                yield pa.RecordBatch.from_pylist(attempts, _ATTEMPT)

    def _attempts(
        self, config_id: int, location: str, target_date: date
    ) -> Iterator[dict]:
        # Query parameters: API key, location, air quality flag and date.
        query = urllib.parse.urlencode(
            {"key": self.api_key, "q": location, "aqi": "no", "dt": target_date}
        )
        request_fields = {
            "request_id": secrets.randbits(63),
            "config_id": config_id,
            "target_date": target_date,
        }
        for attempt in count(1):
            start_time = time.monotonic()
            reply = self._reply(f"{self.url}?{query}")
            yield request_fields | {
                "response_id": secrets.randbits(63),
                "attempt": attempt,
                "fetched_micros": time.time_ns() // 1000,
                "http_status": reply and reply.status,
                "elapsed_ms": reply and round((time.monotonic() - start_time) * 1000),
                "body": reply and reply.body,
            }
            if attempt > self.retries or (reply and reply.status not in RETRY_STATUSES):
                return
            time.sleep(
                max(
                    self.backoff_seconds * 2 ** (attempt - 1),
                    reply.retry_after_seconds if reply else 0,
                )
            )

    def _reply(self, url: str) -> Reply | None:
        """Send one request and return the response, or None on a timeout or connection error."""
        try:
            reply = self.get(url, self.timeout_seconds)
        except (OSError, http.client.HTTPException):
            return None
        # Error responses often echo the request, so redact the API key before the body is stored.
        return (
            reply._replace(body=reply.body.replace(self.api_key, "<key>"))
            if reply.status >= 400
            else reply
        )


@dataclass(frozen=True)
class RecordedApi:
    """Replays responses from a table keyed by config, date and attempt, such as a provider's bulk export."""

    replies: DataFrame
    timeout_seconds: float = HistoryApi.timeout_seconds
    retries: int = HistoryApi.retries

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return the attempts :meth:`HistoryApi.fetch` would make given the recorded responses.

        A missing response, or one slower than ``timeout_seconds``, counts as a timeout. Responses are
        deduplicated per attempt, keeping the smallest ``reply_id``.
        """
        keys = ["config_id", "target_date"]
        response_cols = ["http_status", "elapsed_ms", "body"]
        is_within_timeout = (
            F.coalesce("elapsed_ms", F.lit(0)) <= 1000 * self.timeout_seconds
        )
        replies_df = self.replies.groupBy(*keys, "attempt").agg(
            F.min_by(
                F.when(is_within_timeout, F.struct(*response_cols)), "reply_id"
            ).alias("reply")
        )
        attempts_df = requests_df.select(
            *keys,
            F.explode(F.sequence(F.lit(1), F.lit(self.retries + 1))).alias("attempt"),
        )
        final_attempt = F.min(
            F.when(~F.col("reply.http_status").isin(*RETRY_STATUSES), F.col("attempt"))
        )
        return (
            attempts_df.join(replies_df, [*keys, "attempt"], "left")
            .withColumn("final", final_attempt.over(Window.partitionBy(*keys)))
            .filter("final IS NULL OR attempt <= final")
            .select("*", "reply.*", F.localtimestamp().alias("fetched_at"))
            .withColumn("request_id", F.xxhash64(*keys, "fetched_at"))
            .withColumn("response_id", F.xxhash64("request_id", "attempt"))
            .select(API_RESPONSES.names)
        )
