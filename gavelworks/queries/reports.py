"""Health, backlog and data quality reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gavelworks.domain import LANE_KEY
from gavelworks.operators import quality, reports
from gavelworks.plans import integrity
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.tables import (
    JOB_RUNS,
    SPEECH_RESPONSES,
    STATUS_COMMANDS,
    TRANSCRIPTS,
    VIDEO_FEED,
    VIDEOS,
)


def daily_run_stats(
    spark: SparkSession, data_dir: str, days: int = 30, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Compute daily run counts, totals and success rate per lane for the dashboard."""
    return reports.compute_daily_run_stats(
        Archive(spark, data_dir).read(JOB_RUNS), days, as_of
    )


def health_report(
    spark: SparkSession, data_dir: str, days: int = 7, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Report each lane's recent daily volume and success rate, with a color-coded status."""
    return reports.build_health_report(daily_run_stats(spark, data_dir, days, as_of))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closing summary of every run."""
    return reports.run_summary(Archive(spark, data_dir).read(JOB_RUNS))


def abandoned_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos that exhausted their retries, with untruncated titles and errors."""
    abandoned = reports.find_abandoned_videos(Archive(spark, data_dir).read(VIDEOS))
    detail_cols = ["title", "slug", "retry_count", "last_error", "hearing_date"]
    return abandoned.select("id", *LANE_KEY, "row_no", *detail_cols)


def abandoned_report(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Report videos that exhausted their retries and need manual review, for one or all lanes."""
    videos = reports.filter_by_lane(
        Archive(spark, data_dir).read(VIDEOS), state, source
    )
    return reports.format_abandoned_report(reports.find_abandoned_videos(videos))


def lane_backlog(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Count completed, waiting, stuck, abandoned and permanently failed videos.

    Counts are rolled up per lane, per state and overall.
    """
    return reports.lane_backlog(Archive(spark, data_dir).read(VIDEOS), as_of)


def catalog_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that have inconsistent column values or that no job will ever process."""
    archive = Archive(spark, data_dir)
    return quality.audit_consistency(archive.read(VIDEOS), archive.read(TRANSCRIPTS))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows violating the catalog's required-field, length or status constraints."""
    archive = Archive(spark, data_dir)
    return quality.find_feed_violations(
        archive.read(VIDEO_FEED), archive.read(STATUS_COMMANDS)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the feeds that would violate the catalog's unique constraints."""
    archive = Archive(spark, data_dir)
    return quality.duplicate_keys(
        archive.read(VIDEO_FEED), archive.read(SPEECH_RESPONSES)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows per foreign key and save the rows as a report."""
    archive = Archive(spark, data_dir)
    return archive.working_catalog().commit(integrity.check_foreign_keys, archive.read)
