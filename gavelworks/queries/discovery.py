"""Queries that crawl and parse archive listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gavelworks.domain import HOUSE, LANE_KEY, SENATE
from gavelworks.operators import discovery, listings
from gavelworks.operators.listings import PAGE_KEY
from gavelworks.operators.reports import collect_lanes
from gavelworks.plans import crawl, sync
from gavelworks.sources.archive import Archive
from gavelworks.sources.folders import scratch_path
from gavelworks.sources.http import RecordedArchives, Transport
from gavelworks.sources.tables import (
    ARCHIVE_REPLIES,
    CRAWL_REQUESTS,
    LANES,
    LISTING_PAGES,
    VIDEOS,
)


def live_archive_crawl(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Run each lane's requested crawls with pagination and retries, and land the responses.

    Without a transport, recorded responses are replayed, one per attempt. A request for an
    unconfigured lane has no URL and is reported as a page error.
    """
    archive = Archive(spark, data_dir)
    requests = archive.read(CRAWL_REQUESTS)
    lanes = archive.read(LANES)
    crawls = archive.working_catalog().commit(crawl.admit_requests, requests, lanes)
    transport = transport or RecordedArchives(archive.read(ARCHIVE_REPLIES))
    pages = crawl.crawl_listings(crawls, transport)
    crawl.land_pages(pages, landing_dir or scratch_path(spark, "landing"))
    response_columns = [
        "attempts",
        "backoff_ms",
        "status_code",
        "error_message",
        "body",
    ]
    return pages.select(
        *PAGE_KEY, *LANE_KEY, "crawled_at", "days_back", *response_columns, "ending"
    )


def html_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every video link and its text from the saved HTML pages."""
    pages = Archive(spark, data_dir).read(LISTING_PAGES)
    return listings.scan_html_listing(pages).select(
        *PAGE_KEY, "pos", "href", "link_text"
    )


def link_hearing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hearing date from each link text, returning null where there is none."""
    pages = Archive(spark, data_dir).read(LISTING_PAGES)
    return listings.extract_link_dates(listings.scan_html_listing(pages))


def json_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved JSON pages into items with their listing positions; report page errors."""
    archive = Archive(spark, data_dir)
    items = archive.working_catalog().commit(
        sync.flatten_json_pages, archive.read(LISTING_PAGES)
    )
    return items.select(
        *PAGE_KEY,
        "pos",
        "item_id",
        "date_text",
        "original_date_text",
        "filename",
        "duration_text"
    )


def page_failure_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the page circuit breaker: one failure is skipped, two in a row stop the crawl."""
    pages = Archive(spark, data_dir).read(LISTING_PAGES)
    classified_pages = listings.apply_circuit_breaker(
        listings.parse_json_pages(pages, with_items=False)
    )
    return classified_pages.select(*PAGE_KEY, col("page_verdict").alias("verdict"))


def listing_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item on the successfully read pages against the lookback cutoff."""
    items = listings.classify_json_items(Archive(spark, data_dir).read(LISTING_PAGES))
    read_items = items.filter(col("page_verdict") == "read")
    return read_items.select(*PAGE_KEY, "pos", "item_id", "item_time", "verdict")


def crawl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's lane and whether the crawl would fail that lane's run."""
    archive = Archive(spark, data_dir)
    return listings.validate_crawls(archive.read(LISTING_PAGES), archive.read(LANES))


def discover_house_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos listed in the HTML archives within the lookback window."""
    return _discover(Archive(spark, data_dir), HOUSE)


def discover_senate_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos listed in the paginated JSON archives within the lookback window."""
    return _discover(Archive(spark, data_dir), SENATE)


def discover_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos from all archive types in the catalog's common input schema."""
    archive = Archive(spark, data_dir)
    return discovery.discover(archive.read(LISTING_PAGES), archive.read(LANES))


def listing_page_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved pages that failed, are empty or invalid, or belong to an unknown lane."""
    archive = Archive(spark, data_dir)
    parsed_pages = listings.parse_pages(archive.read(LISTING_PAGES))
    return listings.page_problems(parsed_pages, collect_lanes(archive.read(LANES)))


def missed_by_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backfill candidates: hearings that were listed but never ingested."""
    archive = Archive(spark, data_dir)
    return discovery.find_missed_by_lookback(
        *map(archive.read, (LISTING_PAGES, LANES, VIDEOS))
    )


def _discover(archive: Archive, source: str) -> DataFrame:
    parsed_pages = sync.read_listings(
        archive.read(LISTING_PAGES).filter(col("source") == source)
    )
    lanes = archive.read(LANES)
    archive.working_catalog().commit(
        sync.report_pages, parsed_pages, collect_lanes(lanes)
    )
    return discovery.discover_parsed(parsed_pages, lanes).drop("crawled_at")
