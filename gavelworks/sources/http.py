"""Live and recorded transports that fetch responses for a DataFrame of HTTP requests."""

import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    transform,
    when,
)

from gavelworks.functions.errors import RETRYABLE_STATUSES, is_transient
from gavelworks.operators.skew import semi_join, top_k, with_payloads
from gavelworks.session import coalesce_if_small
from gavelworks.sources.calls import call_per_row, describe_error
from gavelworks.sources.catalog import distinct_values
from gavelworks.sources.pacing import HostLimits, paced

REQUEST_KEY_COLUMNS = ["url", "http_method"]

_ATTEMPTS_SCHEMA = (
    "tries array<struct<status_code: int, error_message: string, body: string>>"
)


@dataclass(frozen=True)
class Backoff:
    """Retry policy with capped exponential backoff and jitter."""

    max_attempts: int = 5
    base_ms: int = 500
    max_ms: int = 10_000
    jitter_ms: int = 100

    @property
    def waits_ms(self) -> list[int]:
        """The delay before each attempt, without jitter: zero, then doubling up to `max_ms`."""
        return [
            0,
            *(
                min(self.base_ms << n, self.max_ms)
                for n in range(self.max_attempts - 1)
            ),
        ]


class HttpResponse(NamedTuple):
    """The result of one attempt. `status_code` is None for a network failure."""

    status_code: int | None
    error_message: str | None = None
    body: str | None = None


class Transport(Protocol):
    """Interface for fetching responses to a DataFrame of requests."""

    def send(self, requests_df: DataFrame, backoff: Backoff) -> DataFrame:
        """Add `tries`, the response to each attempt, to rows with `url` and `http_method`."""


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses to test a job or a retry policy offline.

    The nth attempt of a request receives the nth response for its URL and method.
    """

    replies: DataFrame

    def send(self, requests_df: DataFrame, backoff: Backoff) -> DataFrame:
        """Add the recorded `tries`, or null for a request with no recorded response."""
        matched_df = semi_join(self.replies, requests_df, REQUEST_KEY_COLUMNS)
        return requests_df.join(
            get_first_responses(matched_df, backoff.max_attempts),
            REQUEST_KEY_COLUMNS,
            "left",
        )


@dataclass(frozen=True)
class RecordedArchives:
    """Replays recorded crawls: the nth attempt for a page receives its nth recorded response."""

    replies: DataFrame

    def send(self, requests_df: DataFrame, backoff: Backoff) -> DataFrame:
        """Add the recorded `tries`, fetching the body only for each request's final attempt.

        Responses for other page numbers are filtered out at read time, so crawls that advance one
        page at a time do not reshuffle all recorded bodies for every page.
        """
        page_numbers = distinct_values(requests_df, col("page_no"))
        responses_df = self.replies.filter(col("page_no").isin(page_numbers))
        page_keys = ["crawl_id", "page_no"]
        fields = ["reply_id", "status_code", "error_message"]
        matched_df = semi_join(
            coalesce_if_small(responses_df.select(*page_keys, *fields)),
            requests_df,
            page_keys,
        ).distinct()
        first_terminal_id = F.min(
            when(~is_transient(col("status_code")), col("reply_id"))
        )
        grouped_df = (
            top_k(
                matched_df, page_keys, [asc("reply_id")], backoff.max_attempts, "try_no"
            )
            .groupBy(page_keys)
            .agg(
                sort_array(collect_list(struct(*fields))).alias("tries"),
                coalesce(first_terminal_id, F.max("reply_id")).alias("reply_id"),
            )
        )

        def with_body(response: Column) -> Column:
            is_last = response["reply_id"] == col("reply_id")
            return response.withField("body", when(is_last, col("body")))

        with_bodies_df = with_payloads(
            grouped_df, responses_df.select("reply_id", "body"), "reply_id"
        )
        attempts_df = with_bodies_df.select(
            *page_keys, transform("tries", with_body).alias("tries")
        )
        return requests_df.join(attempts_df, page_keys, "left")


def get_first_responses(responses_df: DataFrame, limit: int) -> DataFrame:
    """Collect each request's first `limit` distinct responses, in order, into a `tries` array."""
    fields = ["reply_id", "status_code", "error_message", "n_bytes"]
    distinct_df = coalesce_if_small(
        responses_df.select(*REQUEST_KEY_COLUMNS, *fields)
    ).distinct()
    earliest_df = top_k(
        distinct_df, REQUEST_KEY_COLUMNS, [asc("reply_id")], limit, "try_no"
    )
    sorted_responses = sort_array(collect_list(struct(*fields)))
    return earliest_df.groupBy(REQUEST_KEY_COLUMNS).agg(sorted_responses.alias("tries"))


def urllib_request(request: dict, timeout_seconds: float = 30) -> HttpResponse:
    """Send a request once, with optional `headers` and JSON `payload`."""
    payload = request.get("payload")
    content_type = {} if payload is None else {"Content-Type": "application/json"}
    prepared = urllib.request.Request(
        require_web_url(request["url"]),
        data=None if payload is None else payload.encode(),
        headers=content_type | dict(request.get("headers") or ()),
        method=request["http_method"],
    )
    try:
        with urllib.request.urlopen(prepared, timeout=timeout_seconds) as response:
            charset = response.headers.get_content_charset("utf-8")
            return HttpResponse(
                response.status, body=response.read().decode(charset, "replace")
            )
    except urllib.error.HTTPError as error:
        return HttpResponse(error.code, str(error))


def require_web_url(url: str) -> str:
    """Reject non-HTTP(S) URLs so that scraped links cannot access the executors' local files."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not a web address: {url}")
    return url


@dataclass(frozen=True)
class LiveTransport:
    """Sends requests from `parallelism` tasks, retrying with backoff.

    Every attempt counts toward its host's rate limit, unless `limits` is None.
    """

    request_once: Callable[[dict], HttpResponse] = urllib_request
    sleep: Callable[[float], None] = time.sleep
    parallelism: int | None = None
    limits: HostLimits | None = HostLimits()

    def send(self, requests_df: DataFrame, backoff: Backoff) -> DataFrame:
        """Send the requests and add `tries`. An exception counts as an attempt with no status."""
        request_once = self.request_once
        sleep = self.sleep
        limits = self.limits

        def create_sender() -> Callable[[dict], dict]:
            return partial(
                _request_with_retries, paced(request_once, limits), sleep, backoff
            )

        return call_per_row(
            requests_df, create_sender, _ATTEMPTS_SCHEMA, self.parallelism, limits
        )


def _request_with_retries(
    request_once: Callable[[dict], HttpResponse],
    sleep: Callable[[float], None],
    backoff: Backoff,
    request: dict,
) -> dict:
    attempts = []
    for wait_ms in backoff.waits_ms if request["url"] else ():
        if wait_ms:
            sleep((wait_ms + random.uniform(0, backoff.jitter_ms)) / 1000)
        try:
            response = request_once(request)
        except Exception as error:
            response = HttpResponse(**describe_error(error))
        attempts.append(response._asdict())
        if (
            response.status_code is not None
            and response.status_code not in RETRYABLE_STATUSES
        ):
            break
    return {"tries": attempts}
