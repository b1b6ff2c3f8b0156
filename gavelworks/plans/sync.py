"""Steps that merge discovered videos into the persisted catalog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    size,
    struct,
    to_json,
    when,
)

from gavelworks.domain import NATURAL_KEY, Lane
from gavelworks.functions.documents import JSON_TIMESTAMP_OPTIONS
from gavelworks.operators import discovery, listings, merging, quality
from gavelworks.operators.discovery import LISTING_ORDER
from gavelworks.operators.reports import collect_lanes
from gavelworks.session import coalesce_if_small
from gavelworks.sources.catalog import Tables
from gavelworks.sources.folders import materialize, materialize_with_metrics
from gavelworks.sources.parts import prefilter_by_keys
from gavelworks.sources.tables import VIDEOS, PartitionSpec, Table, slug_prefix_sql

QUARANTINE = Table(
    "quarantined_records",
    """reason string, origin string, state string, source string, external_id string, slug string,
    title string, hearing_date timestamp, video_page_url string, original_video_url string,
    owner_state string, owner_source string, owner_external_id string, owner_in_catalog boolean""",
    key=("origin",),
    split=PartitionSpec(bucket_by="origin"),
)
PAGE_ERRORS = Table(
    "page_problems",
    """crawl_id bigint, page_no int, state string, source string, problem string, status_code int,
    error_message string""",
    key=("crawl_id", "page_no"),
    split=PartitionSpec(bucket_by="crawl_id"),
)
VIDEO_HISTORY = Table(
    "video_history",
    """state string, source string, external_id string, version_no int, title string,
    hearing_date timestamp, video_page_url string, original_video_url string, first_seq bigint,
    last_seq bigint, n_sightings bigint, valid_from timestamp, valid_to timestamp,
    is_current boolean""",
)

SLUG_TAKEN = "slug_taken"


def read_listings(pages: DataFrame) -> DataFrame:
    """Parse each page once and deduplicate the results."""
    return coalesce_if_small(
        materialize(listings.parse_pages(pages), "pages")
    ).distinct()


def report_pages(
    tables: Tables, parsed_pages: DataFrame, lanes: list[Lane]
) -> DataFrame:
    """Save and return errors for pages that failed, were empty or invalid, or have no known lane."""
    page_errors = listings.page_problems(parsed_pages, lanes)
    tables.merge(PAGE_ERRORS, page_errors)
    return page_errors


def flatten_json_pages(tables: Tables, pages: DataFrame) -> DataFrame:
    """Parse each senate page once, save any page errors, and return the valid pages' items."""
    parsed_pages = materialize(listings.diagnose_json_pages(pages), "pages")
    tables.merge(PAGE_ERRORS, parsed_pages.filter(isnotnull("problem")))
    return listings.explode_items(parsed_pages)


def validate_records(
    records: DataFrame, slug_owners: DataFrame, order: list[str]
) -> DataFrame:
    """Add a rejection `reason` for constraint violations or a slug collision; null if valid."""
    violations = quality.constraint_violations(VIDEOS, records.columns)["rule_name"]
    checked_df = records.withColumn("reason", array_join(violations, ","))
    with_owners = merging.with_slug_owner(
        checked_df.filter("reason = ''"), slug_owners, order
    )
    slug_checked_df = with_owners.withColumn(
        "reason", when(col("collides"), SLUG_TAKEN)
    ).drop("collides")
    return slug_checked_df.unionByName(
        checked_df.filter("reason != ''"), allowMissingColumns=True
    )


def quarantine(tables: Tables, refused: DataFrame, order: list[str]) -> None:
    """Upsert materialized, rejected records into quarantine by `origin`, so reruns are idempotent."""
    tables.merge(
        QUARANTINE,
        refused.withColumn("origin", to_json(struct(*order), JSON_TIMESTAMP_OPTIONS)),
    )


def slug_prefixes(records: DataFrame) -> Column:
    """Return an aggregate of the valid records' distinct slug prefixes, roughly one per lane."""
    is_valid = size(quality.constraint_violations(VIDEOS, records.columns)) == 0
    return collect_set(when(is_valid, expr(slug_prefix_sql("slug"))))


def find_slug_owners(
    tables: Tables, records: DataFrame, prefixes: list[str] | None = None
) -> DataFrame:
    """Return the slug and natural key of every video that could own a valid record's slug.

    Reads only the lanes matching the slug prefixes, plus partitions flagged as containing slugs that
    do not match their lane. For a batch with few slugs, files containing none of them are skipped.
    """
    prefixes = (
        coalesce_if_small(records).agg(slug_prefixes(records)).first()[0]
        if prefixes is None
        else prefixes
    )
    tables.depend_on(VIDEOS, prefixes)
    videos = tables.peek(VIDEOS, {*prefixes, *tables.flagged_parts(VIDEOS)})
    return prefilter_by_keys(videos, records, "slug").select("slug", *NATURAL_KEY)


def quarantine_invalid_records(
    tables: Tables, records: DataFrame, slug_owners: DataFrame, order: list[str]
) -> tuple[DataFrame, set[str]]:
    """Return the valid records and the partitions of the videos table that they belong to.

    Invalid records are quarantined instead of failing the batch.
    """
    is_valid = col("reason").isNull()
    validated_df, metrics = materialize_with_metrics(
        validate_records(coalesce_if_small(records), slug_owners, order),
        "screened",
        n_refused=count("reason"),
        parts=collect_set(when(is_valid, tables.label(VIDEOS))),
    )
    tables.create(QUARANTINE)
    if metrics["n_refused"]:
        quarantine(tables, validated_df.filter(~is_valid), order)
    return coalesce_if_small(validated_df.filter(is_valid)), set(metrics["parts"])


def merge_records(
    tables: Tables, records: DataFrame, order: list[str], as_of: datetime
) -> DataFrame:
    """Upsert deduplicated records with slugs into the videos table and return the changed videos."""
    valid_df, partitions = quarantine_invalid_records(
        tables, records, find_slug_owners(tables, records), order
    )
    changes = merging.compute_video_changes(
        tables.read(VIDEOS, partitions), valid_df, order, as_of
    )
    return tables.upsert(VIDEOS, changes)


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate feed records from external scrapers and add slugs; `seq` defines their order."""
    return materialize(discovery.with_slug(feed.drop("seen_at").distinct()), "records")


def merge_feed(tables: Tables, feed: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert feed records and return the changed videos."""
    return merge_records(tables, normalize_feed(feed), ["seq"], as_of)


def merge_listings(
    tables: Tables, pages: DataFrame, lanes: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the videos found in listing pages, save page errors, and return the changed videos."""
    parsed_pages = read_listings(pages)
    report_pages(tables, parsed_pages, collect_lanes(lanes))
    records = materialize(discovery.discover_parsed(parsed_pages, lanes), "records")
    return merge_records(tables, records, LISTING_ORDER, as_of)


def save_history(tables: Tables, feed: DataFrame) -> DataFrame:
    """Save each video's metadata history (SCD Type 2), since upserts overwrite earlier values."""
    return tables.replace(VIDEO_HISTORY, merging.build_metadata_history(feed))
