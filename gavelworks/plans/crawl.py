"""Fetching the listings of remote archives."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    exists,
    isnull,
    lit,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)

from gavelworks.domain import HOUSE, LANE_KEY, MAX_PAGE_FAILURES, MAX_PAGES, SENATE
from gavelworks.functions.binding import named_struct
from gavelworks.functions.dates import timestamp_literal
from gavelworks.operators import listings
from gavelworks.operators.media import fetch_pages
from gavelworks.plans.sync import PAGE_ERRORS
from gavelworks.sources.catalog import Tables
from gavelworks.sources.folders import materialize_with_metrics
from gavelworks.sources.http import Backoff, Transport
from gavelworks.sources.tables import LISTING_PAGES

ITEMS_PER_PAGE = 50


def create_crawls(lanes: DataFrame, as_of: datetime, days_back: int = 1) -> DataFrame:
    """Create one crawl per lane, starting at `as_of`."""
    crawled_at = timestamp_literal(as_of)
    crawl_id = shiftrightunsigned(xxhash64(*LANE_KEY, crawled_at), 1)
    return lanes.withColumns(
        {"crawl_id": crawl_id, "crawled_at": crawled_at, "days_back": lit(days_back)}
    )


def admit_requests(tables: Tables, requests: DataFrame, lanes: DataFrame) -> DataFrame:
    """Join crawl requests to their lane settings, recording those for unknown lanes as page errors."""
    unmatched = requests.join(lanes, LANE_KEY, "left_anti").withColumn(
        "problem", lit("unknown_lane")
    )
    page_defaults = {
        "page_no": lit(1),
        "status_code": lit(None),
        "error_message": lit(None),
    }
    tables.merge(PAGE_ERRORS, unmatched.withColumns(page_defaults))
    return requests.join(lanes, LANE_KEY)


def crawl_listings(
    crawls: DataFrame, transport: Transport, backoff: Backoff = Backoff()
) -> DataFrame:
    """Fetch the pages of all crawls, including failed pages, in the schema that discovery reads.

    Each iteration fetches the next page of every active crawl. A crawl stops at the first page with
    an `ending`: `single_page` for a house listing (one GET) or, for a senate listing (paginated by
    POST), the lookback `cutoff`, two consecutive `failures` or the `page_limit`. Each page also
    records its `attempts` and the `backoff_ms` waited between them.
    """
    reached_cutoff = exists(
        "items", lambda item: listings.item_time(item) < listings.crawl_cutoff()
    )
    stop_reason = (
        when(col("source") == HOUSE, "single_page")
        .when(reached_cutoff, "cutoff")
        .when(col("n_failures") == MAX_PAGE_FAILURES, "failures")
        .when(col("page_no") == MAX_PAGES, "page_limit")
    )
    response_cols = [
        "page_no",
        "attempts",
        "backoff_ms",
        "status_code",
        "error_message",
        "body",
    ]
    n_failures = when(col("is_good"), 0).otherwise(col("n_failures") + 1)
    content = listings.json_content()
    active_crawls = crawls.withColumn("n_failures", lit(0))
    page_batches = []
    for page_no in range(1, MAX_PAGES + 1):
        responses = (
            fetch_pages(
                _build_page_requests(active_crawls, page_no), transport, backoff
            )
            .select("*", content)
            .withColumn("n_failures", n_failures)
            .select(*active_crawls.columns, *response_cols, stop_reason.alias("ending"))
        )
        pages, metrics = materialize_with_metrics(
            responses, "pages", n_open=count_if(isnull("ending"))
        )
        page_batches.append(
            pages.select(*LISTING_PAGES.columns, "attempts", "backoff_ms", "ending")
        )
        if not metrics["n_open"]:
            break
        active_crawls = pages.filter(isnull("ending")).select(active_crawls.columns)
    return reduce(DataFrame.union, page_batches)


def land_pages(pages: DataFrame, landing_dir: str) -> None:
    """Append pages to a landing directory, keeping each crawl in one file so a stream reads it whole."""
    pages.select(LISTING_PAGES.columns).repartition("crawl_id").write.mode(
        "append"
    ).parquet(landing_dir)


def _build_page_requests(crawls: DataFrame, page_no: int) -> DataFrame:
    is_paginated = col("source") == SENATE
    payload = named_struct(
        _id=col("archive_id"), page=lit(page_no), results=lit(ITEMS_PER_PAGE)
    )
    return crawls.withColumns(
        {
            "page_no": lit(page_no),
            "url": col("listing_url"),
            "http_method": when(is_paginated, "POST").otherwise("GET"),
            "payload": when(is_paginated, to_json(payload)),
        }
    )
