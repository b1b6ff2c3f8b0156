"""Extract videos from listing pages of any format and normalize them to a common schema."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    regexp_extract,
    regexp_replace,
    right,
)

from gavelworks.domain import LANE_KEY, NATURAL_KEY, SENATE
from gavelworks.functions.binding import null_to_false, once
from gavelworks.functions.dates import start_of_day, written_date
from gavelworks.functions.naming import slug
from gavelworks.functions.text import WHITESPACE, empty_to_null
from gavelworks.operators.listings import (
    crawl_cutoff,
    explode_links,
    classify_json_items,
    classify_parsed_items,
    scan_html_listing,
)

# Records are applied to the catalog in this order.
LISTING_ORDER = ["crawled_at", "crawl_id", "page_no", "pos"]
DETAIL_COLUMNS = ["title", "hearing_date", "video_page_url", "original_video_url"]

# An extractor converts the pages it supports into rows with LISTING_ORDER, NATURAL_KEY,
# title, hearing_date, page_path (relative to the lane's page prefix) and in_lookback.
Extractor = Callable[[DataFrame], DataFrame]


def with_slug(records: DataFrame) -> DataFrame:
    """Add each record's `slug`."""
    slug_parts = (col(name) for name in (*LANE_KEY, "title", "hearing_date"))
    return records.withColumn("slug", slug(*slug_parts))


def with_hearing_date(df: DataFrame, text_col: str, timezone: str = "UTC") -> DataFrame:
    """Add `hearing_date`: the date parsed from `text_col` at midnight in `timezone`, or null."""
    return df.select(
        "*", once(start_of_day(written_date(col(text_col)), timezone), "hearing_date")
    )


def normalize_house(links: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Normalize House links into video records. The link text supplies only the date."""
    external_id = regexp_extract("href", f"video=([^&{WHITESPACE}]+)", 1)
    return with_hearing_date(links, "link_text", timezone).select(
        *LISTING_ORDER,
        *LANE_KEY,
        external_id.alias("external_id"),
        _strip_extension(external_id).alias("title"),
        "hearing_date",
        col("href").alias("page_path"),
        null_to_false(col("hearing_date") >= crawl_cutoff()).alias("in_lookback"),
    )


def normalize_senate(items: DataFrame) -> DataFrame:
    """Normalize classified Senate items into video records.

    Items without a filename get a title derived from their id.
    """
    item_id = col("item_id")
    fallback_title = concat(lit("Senate "), right(item_id, lit(6)))
    return items.select(
        *LISTING_ORDER,
        *LANE_KEY,
        item_id.alias("external_id"),
        _strip_extension(
            coalesce(empty_to_null(col("filename")), fallback_title)
        ).alias("title"),
        col("item_time").alias("hearing_date"),
        item_id.alias("page_path"),
        null_to_false(col("verdict") == "kept").alias("in_lookback"),
    )


def extract_house(pages: DataFrame) -> DataFrame:
    """Extract video records from HTML archives."""
    return normalize_house(scan_html_listing(pages))


def extract_senate(pages: DataFrame) -> DataFrame:
    """Extract video records from paginated JSON archives."""
    return normalize_senate(classify_json_items(pages))


EXTRACTORS = (extract_house, extract_senate)


def extract_listed_videos(
    pages: DataFrame, lanes: DataFrame, extractors: Iterable[Extractor] = EXTRACTORS
) -> DataFrame:
    """Extract all videos with a date and id from valid pages of known lanes, regardless of age."""
    listed_videos = reduce(
        DataFrame.unionByName, (extract(pages) for extract in extractors)
    )
    url_cols = {
        "video_page_url": concat("page_prefix", "page_path"),
        "original_video_url": concat("media_prefix", "external_id", "media_suffix"),
    }
    return (
        listed_videos.filter(
            col("hearing_date").isNotNull() & (col("external_id") != "")
        )
        .join(lanes, LANE_KEY)
        .withColumns(url_cols)
        .transform(with_slug)
        .select(*LISTING_ORDER, *NATURAL_KEY, "slug", *DETAIL_COLUMNS, "in_lookback")
    )


def discover(
    pages: DataFrame, lanes: DataFrame, extractors: Iterable[Extractor] = EXTRACTORS
) -> DataFrame:
    """Return the video records to catalog from the lookback window, without deduplicating."""
    return (
        extract_listed_videos(pages, lanes, extractors)
        .filter("in_lookback")
        .drop("in_lookback")
    )


def discover_parsed(parsed_pages: DataFrame, lanes: DataFrame) -> DataFrame:
    """Run `discover` on distinct pages already parsed by `parse_pages`."""
    extractors = (
        lambda pages: normalize_house(explode_links(pages)),
        lambda pages: normalize_senate(
            classify_parsed_items(pages.filter(col("source") == SENATE))
        ),
    )
    return discover(parsed_pages, lanes, extractors)


def find_missed_by_lookback(
    pages: DataFrame, lanes: DataFrame, videos: DataFrame
) -> DataFrame:
    """Find hearings that were listed but never discovered or cataloged, such as late postings."""
    return (
        extract_listed_videos(pages, lanes)
        .groupBy(NATURAL_KEY)
        .agg(
            F.min("hearing_date").alias("hearing_date"),
            F.min("crawled_at").alias("first_listed_at"),
            count_distinct("crawl_id").alias("n_crawls"),
            bool_or("in_lookback").alias("was_discovered"),
        )
        .filter(~col("was_discovered"))
        .drop("was_discovered")
        .join(videos, NATURAL_KEY, "left_anti")
    )


def _strip_extension(filename: Column) -> Column:
    return regexp_replace(filename, r"(?s)\A(.*?)\.mp4", "$1")
