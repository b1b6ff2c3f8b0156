"""Queries that set up the catalog and merge discovered videos into it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from gavelworks.domain import NATURAL_KEY
from gavelworks.operators import lifecycle, linking, transcripts
from gavelworks.operators.discovery import DETAIL_COLUMNS, with_slug
from gavelworks.operators.merging import with_change_type
from gavelworks.plans import setup, sync
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.catalog import Catalog
from gavelworks.sources.folders import materialize
from gavelworks.sources.tables import (
    CORE_TABLES,
    LANES,
    LISTING_PAGES,
    MEDIA_OBJECTS,
    RUN_OUTCOMES,
    TRANSCRIPTS,
    VIDEO_FEED,
    VIDEOS,
)


def catalog_setup(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Load the four core tables into a new catalog and profile the stored columns."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog()
    catalog.commit(
        setup.set_up, {table: archive.read(table) for table in CORE_TABLES}, as_of
    )
    return setup.profile_columns(catalog)


def video_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable, URL-safe slug of each feed record."""
    return (
        with_slug(Archive(spark, data_dir).read(VIDEO_FEED))
        .select("seq", "slug")
        .distinct()
    )


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed records whose slug belongs to another video; return them with its key."""
    archive = Archive(spark, data_dir)
    records = sync.normalize_feed(archive.read(VIDEO_FEED))
    validated_df = sync.validate_records(records, archive.read(VIDEOS), ["seq"])
    collisions = materialize(
        validated_df.filter(col("reason") == sync.SLUG_TAKEN), "collisions"
    )
    archive.working_catalog().commit(sync.quarantine, collisions, ["seq"])
    owner_columns = [f"owner_{name}" for name in NATURAL_KEY]
    return collisions.select(
        "seq", "slug", *NATURAL_KEY, *owner_columns, "owner_in_catalog"
    )


def upsert_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Upsert the feed and return all videos. Existing videos keep their processing state."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    return _build_merge_result(
        catalog, catalog.commit(sync.merge_feed, archive.read(VIDEO_FEED), as_of)
    )


def sync_catalog_from_listings(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Upsert the videos found in every lane's listings and return all videos in the catalog."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    pages = archive.read(LISTING_PAGES)
    lanes = archive.read(LANES)
    return _build_merge_result(
        catalog, catalog.commit(sync.merge_listings, pages, lanes, as_of)
    )


def video_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each video's title, hearing date and URLs."""
    archive = Archive(spark, data_dir)
    return archive.working_catalog().commit(sync.save_history, archive.read(VIDEO_FEED))


def lookup_videos_and_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the catalog row and transcript of every video referenced by a run outcome."""
    archive = Archive(spark, data_dir)
    video_ids = archive.read(RUN_OUTCOMES).select("video_id").dropna().distinct()
    video_found = isnotnull("id").alias("video_found")
    videos = lifecycle.lookup_videos(video_ids, archive.read(VIDEOS)).select(
        "video_id", video_found, "slug", "title", "hearing_date", "status"
    )
    return videos.join(
        transcripts.lookup_transcripts(video_ids, archive.read(TRANSCRIPTS)), "video_id"
    )


def linked_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group videos into connected components by shared URL or media checksum."""
    archive = Archive(spark, data_dir)
    return linking.group_linked_recordings(
        archive.read(VIDEOS), archive.read(MEDIA_OBJECTS)
    )


def _build_merge_result(catalog: Catalog, changes: DataFrame) -> DataFrame:
    progress_columns = ["status", "retry_count", "created_at", "updated_at"]
    videos = with_change_type(catalog.read(VIDEOS), changes, "id")
    return videos.select(
        *NATURAL_KEY, "id", "slug", *DETAIL_COLUMNS, *progress_columns, "change"
    )
