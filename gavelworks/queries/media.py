"""Queries for media hosts, transfers and the object store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gavelworks.operators import media, storage
from gavelworks.operators.lifecycle import is_claimable
from gavelworks.plans import maintenance
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.http import REQUEST_KEY_COLUMNS, RecordedTransport, Transport
from gavelworks.sources.tables import MEDIA_OBJECTS, MEDIA_REPLIES, VIDEOS


def fetch_with_backoff(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Run every recorded request with capped exponential backoff, returning failures as rows."""
    responses = Archive(spark, data_dir).read(MEDIA_REPLIES)
    requests = responses.select(REQUEST_KEY_COLUMNS).distinct()
    return media.fetch_pages(
        requests, transport or RecordedTransport(responses)
    ).select(
        *REQUEST_KEY_COLUMNS,
        "outcome",
        "attempts",
        "status_code",
        "error_message",
        "backoff_ms"
    )


def probe_media(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Check whether each claimable video's media URL is reachable."""
    archive = Archive(spark, data_dir)
    urls = media.get_media_locations(
        archive.read(VIDEOS).filter(is_claimable())
    ).select("id", "url")
    return media.probe_media(
        urls, transport or RecordedTransport(archive.read(MEDIA_REPLIES))
    )


def skip_stored_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's object key and whether it already exists in the object store."""
    archive = Archive(spark, data_dir)
    locations = media.get_media_locations(archive.read(VIDEOS))
    objects = archive.read(MEDIA_OBJECTS)
    storage_status = media.with_storage_status(locations, objects)
    return storage_status.select("id", "object_key", "is_stored", "n_bytes")


def validate_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each transfer as empty, failed, too small to be a video, or valid."""
    transfers = (
        Archive(spark, data_dir).read(MEDIA_REPLIES).filter(col("http_method") == "GET")
    )
    results = media.validate_media(transfers)
    return results.select("reply_id", "url", "verdict", "size_mib").distinct()


def finish_downloads(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Mark `downloading` videos as downloaded if a valid file is already in the object store."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    objects = archive.read(MEDIA_OBJECTS)
    results = catalog.commit(maintenance.finish_arrived_downloads, objects, as_of)
    return results.select("id", "applied", "status", "s3_key", "last_error")


def retry_until_settled(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Backfill claimable downloads until each succeeds, exhausts retries or fails permanently."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    results = catalog.commit(
        maintenance.settle_downloads, archive.read(MEDIA_REPLIES), as_of
    )
    return results.select("id", "n_rounds", "status", "retry_count", "n_bytes")


def host_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare media hosts by failures, volume and response time."""
    return media.host_reliability(Archive(spark, data_dir).read(MEDIA_REPLIES))


def storage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with storage, flagging missing, undersized and unreferenced objects."""
    archive = Archive(spark, data_dir)
    return storage.reconcile_storage(archive.read(VIDEOS), archive.read(MEDIA_OBJECTS))


def repair_signed_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace presigned URLs and missing locations in the catalog with permanent object keys."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    objects = archive.read(MEDIA_OBJECTS)
    repairs = catalog.commit(
        maintenance.update_videos, storage.repair_locations, objects
    )
    return repairs.select("id", "repair", "old_s3_key", "s3_key", "status")


def storage_usage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored bytes by lane and hearing month, including space used by duplicates."""
    return storage.compute_monthly_usage(Archive(spark, data_dir).read(MEDIA_OBJECTS))
