"""Parse and validate saved listing pages.

A page may be saved more than once. Deduplication runs after parsing so that only the extracted
fields are shuffled, rather than full page bodies.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_variant_get,
    when,
)

from gavelworks.domain import (
    HOUSE,
    LANE_KEY,
    MAX_PAGE_FAILURES,
    MAX_PAGES,
    SENATE,
    Lane,
)
from gavelworks.functions.binding import named_struct, unpack
from gavelworks.functions.dates import subtract_days, iso_instant, written_date
from gavelworks.functions.documents import (
    is_object,
    parse_document,
    string_at,
    parse_failure_reason,
)
from gavelworks.functions.errors import is_success
from gavelworks.functions.markup import links
from gavelworks.functions.text import empty_to_null, is_non_empty
from gavelworks.operators.reports import is_in_lanes
from gavelworks.operators.skew import repartition_if_small

# Substring of an href that identifies a link to a recording.
VIDEO_LINK_MARKER = "/VideoArchivePlayer?video="

PAGE_KEY = ["crawl_id", "page_no"]
_PAGE_METADATA_COLUMNS = [*PAGE_KEY, *LANE_KEY, "crawled_at", "days_back"]
_RESPONSE_COLUMNS = ["status_code", "error_message"]


def crawl_cutoff() -> Column:
    """Return the start of the lookback window for a page's crawl."""
    return subtract_days(col("crawled_at"), col("days_back"))


def item_time(item: Column) -> Column:
    """Parse an item's recording time, falling back only if the date is missing, not if malformed."""
    return iso_instant(
        coalesce(empty_to_null(item["date_text"]), item["original_date_text"])
    )


def scan_html_listing(
    pages: DataFrame, href_contains: str = VIDEO_LINK_MARKER
) -> DataFrame:
    """Return one row per matching link with text on fetched House pages, with a 0-based `pos`."""
    fetched_pages = repartition_if_small(pages).filter(_is_fetched(HOUSE))
    return explode_links(
        fetched_pages.withColumn("links", _extract_matching_links(href_contains))
    ).distinct()


def explode_links(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per link, with a 0-based `pos`."""
    exploded = parsed_pages.select(
        *_PAGE_METADATA_COLUMNS, posexplode_outer("links").alias("pos", "link")
    )
    return exploded.filter("pos IS NOT NULL").select(
        *_PAGE_METADATA_COLUMNS, "pos", "link.*"
    )


def extract_link_dates(listing_links: DataFrame) -> DataFrame:
    """Count links per distinct link text and parse the hearing date from the text, if present."""
    text_counts = listing_links.groupBy("link_text").agg(count("*").alias("n_links"))
    return text_counts.withColumn("hearing_date", written_date(col("link_text")))


def json_content(with_items: bool = True) -> Column:
    """Build a `select` expression that parses page bodies into `is_good` and optionally `items`.

    `is_good` is true for a fetched Senate page whose body is a valid JSON object.
    """

    def parse_item(file: Column) -> Column:
        return named_struct(
            item_id=string_at(file, "$._id"),
            date_text=string_at(file, "$.date"),
            original_date_text=string_at(file, "$.original_date"),
            filename=string_at(file, "$.metadata.filename"),
            duration_text=string_at(file, "$.metadata.duration"),
        )

    def extract_fields(document: Column) -> dict[str, Column]:
        fields = {"is_good": is_object(document)}
        if with_items:
            files = try_variant_get(document, "$.allFiles", "array<variant>")
            fields["items"] = transform(files, parse_item)
        return fields

    return unpack(
        parse_document(when(_is_fetched(SENATE), col("body"))), extract_fields
    )


def parse_json_pages(pages: DataFrame, with_items: bool = True) -> DataFrame:
    """Parse and deduplicate Senate pages. `is_good` marks fetched pages that are JSON objects."""
    senate_pages = repartition_if_small(pages).filter(col("source") == SENATE)
    return senate_pages.select(
        *_PAGE_METADATA_COLUMNS, json_content(with_items)
    ).distinct()


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into `links`, `is_good`, `items` and `problem`, and drop its body.

    Persisting the result lets discovery, the page report and lane validation share a single parse.
    """
    video_links = when(
        _is_fetched(HOUSE), _extract_matching_links(VIDEO_LINK_MARKER)
    ).alias("links")
    parsed = repartition_if_small(pages).select("*", json_content())
    return parsed.select(
        *_PAGE_METADATA_COLUMNS,
        *_RESPONSE_COLUMNS,
        _page_error(),
        video_links,
        "is_good",
        "items",
    )


def diagnose_json_pages(pages: DataFrame) -> DataFrame:
    """Return each Senate page's items and the `page_problems` columns from a single parse."""
    parsed = (
        repartition_if_small(pages)
        .filter(col("source") == SENATE)
        .select("*", json_content())
    )
    return parsed.select(
        *_PAGE_METADATA_COLUMNS, _page_error(), *_RESPONSE_COLUMNS, "is_good", "items"
    ).distinct()


def explode_items(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per item, with a 0-based `pos`."""
    page_columns = [name for name in parsed_pages.columns if name != "items"]
    exploded = parsed_pages.select(
        *page_columns, posexplode("items").alias("pos", "item")
    )
    return exploded.select(*page_columns, "pos", "item.*")


def scan_json_listing(pages: DataFrame) -> DataFrame:
    """Return one row per file listed on a valid Senate page. Invalid JSON produces no rows."""
    return explode_items(parse_json_pages(pages))


def apply_circuit_breaker(
    parsed_pages: DataFrame,
    max_failures: int = MAX_PAGE_FAILURES,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Add `page_verdict` (read, failed or unread), stopping a crawl after consecutive failures.

    `ends_crawl` marks a page that completes `max_failures` failures in a row; later pages are unread.
    Pages beyond `max_pages` are always unread. Each of those gets its own `page_group`, so no window
    partition holds more than `max_pages` pages.
    """
    crawl_window = Window.partitionBy("crawl_id", "page_group").orderBy("page_no")
    recent_failures = count_if(~col("is_good")).over(
        crawl_window.rowsBetween(1 - max_failures, 0)
    )
    is_tripped = bool_or("ends_crawl").over(
        crawl_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    page_status = (
        when(is_tripped | (col("page_no") > max_pages), "unread")
        .when(col("is_good"), "read")
        .otherwise("failed")
    )
    return (
        parsed_pages.withColumn("page_group", greatest("page_no", lit(max_pages)))
        .withColumn("ends_crawl", recent_failures == max_failures)
        .withColumn("page_verdict", page_status)
    )


def apply_lookback_cutoff(items: DataFrame) -> DataFrame:
    """Add `item_time` and `verdict` to items from pages classified by `apply_circuit_breaker`.

    Listings are sorted newest first, so the first item older than the cutoff ends the crawl even if
    newer ones follow. `verdict` is null for items on pages that were not read.
    """
    recorded_at = col("item_time")
    cutoff = crawl_cutoff()
    was_read = col("page_verdict") == "read"
    position = struct("page_no", "pos")
    crawl_window = Window.partitionBy("crawl_id", "page_group")
    item_status = (
        when(position == col("_stop"), "stop")
        .when(position > col("_stop"), "after_stop")
        .when(recorded_at.isNull(), "undated")
        .when(recorded_at == cutoff, "at_cutoff")
        .otherwise("kept")
    )
    return (
        items.withColumn(
            "item_time", item_time(struct("date_text", "original_date_text"))
        )
        .withColumn(
            "_stop",
            F.min(when(was_read & (recorded_at < cutoff), position)).over(crawl_window),
        )
        .withColumn("verdict", when(was_read, item_status))
        .drop("_stop")
    )


def classify_json_items(pages: DataFrame) -> DataFrame:
    """Classify every item on the Senate pages by the pagination rules and lookback cutoff."""
    return classify_parsed_items(parse_json_pages(pages))


def classify_parsed_items(parsed_pages: DataFrame) -> DataFrame:
    """Classify items like `classify_json_items`, given parsed and deduplicated Senate pages."""
    return apply_lookback_cutoff(explode_items(apply_circuit_breaker(parsed_pages)))


def validate_crawls(pages: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return one row per crawl, with a `verdict` indicating whether it would fail its lane's run.

    A House listing is a single page, so a page failure is fatal. Senate listings tolerate failed pages.
    """
    is_house = col("source") == HOUSE
    crawl_status = (
        when(col("lane").isNull(), "unknown_lane")
        .when(is_house & (col("n_unfetched") > 0), "fetch_failed")
        .when(is_house & col("is_empty"), "empty_page")
        .otherwise("ok")
    )
    crawl_keys = ["crawl_id", *LANE_KEY, "crawled_at"]
    return (
        pages.select(
            *crawl_keys,
            "page_no",
            is_success(col("status_code")).alias("is_fetched"),
            (~is_non_empty(col("body"))).alias("is_empty"),
        )
        .distinct()
        .groupBy(crawl_keys)
        .agg(
            count("*").alias("n_pages"),
            count_if(~col("is_fetched")).alias("n_unfetched"),
            bool_or("is_empty").alias("is_empty"),
        )
        .join(lanes.select("lane", *LANE_KEY), LANE_KEY, "left")
        .select(*crawl_keys, "n_pages", "n_unfetched", crawl_status.alias("verdict"))
    )


def find_failed_lanes(parsed_pages: DataFrame, lanes: Iterable[Lane]) -> DataFrame:
    """Return lanes whose latest crawl fails the `validate_crawls` rules, with an `error_message`."""
    error = when(~is_in_lanes(lanes), "unknown_lane")
    error = error.when(col("source") == HOUSE, col("problem"))
    sort_key = struct(
        "crawled_at", "crawl_id", error == "fetch_failed", error.alias("problem")
    )
    latest_crawls = parsed_pages.groupBy(LANE_KEY).agg(F.max(sort_key).alias("crawl"))
    message = format_string(
        "Listing crawl %d is unusable: %s", "crawl.crawl_id", "crawl.problem"
    )
    return latest_crawls.filter("crawl.problem IS NOT NULL").select(
        *LANE_KEY, message.alias("error_message")
    )


def page_problems(parsed_pages: DataFrame, lanes: Iterable[Lane]) -> DataFrame:
    """Return one row per page that is unusable or has an unknown lane, with the reason in `problem`."""
    error = when(is_in_lanes(lanes), col("problem")).otherwise("unknown_lane")
    classified_pages = parsed_pages.select(
        *PAGE_KEY, *LANE_KEY, error.alias("problem"), *_RESPONSE_COLUMNS
    )
    return classified_pages.filter(col("problem").isNotNull()).distinct()


def _is_fetched(source: str) -> Column:
    return (col("source") == source) & col("status_code").between(200, 299)


@cache
def _extract_matching_links(marker: str) -> Column:
    """Extract links that have non-empty text and an href containing `marker`.

    Cached because the expression is large and a stream would otherwise rebuild it every micro-batch.
    """
    all_links = links(col("body"))
    return F.filter(
        all_links,
        lambda link: link["href"].contains(marker) & (link["link_text"] != ""),
    )


def _page_error() -> Column:
    is_invalid_json = (col("source") == SENATE) & ~col("is_good")
    return (
        _fetch_error()
        .when(is_invalid_json, parse_failure_reason(col("body")))
        .alias("problem")
    )


def _fetch_error() -> Column:
    http_error = when(~is_success(col("status_code")), "fetch_failed")
    return http_error.when(~is_non_empty(col("body")), "empty_page")
