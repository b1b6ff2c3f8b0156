"""Queries for video status transitions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, when

from gavelworks.domain import DOWNLOADING, FAILED, LANE_KEY, TRANSCRIBING
from gavelworks.operators import lifecycle
from gavelworks.operators.replay import DELETE, GIVE_UP, RESET_RETRIES, TRANSITION
from gavelworks.operators.skew import salted_join
from gavelworks.plans import maintenance
from gavelworks.plans.maintenance import apply_requests
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.tables import RUN_OUTCOMES, STATUS_COMMANDS, TRANSCRIPTS, VIDEOS

_PROGRESS = ["status", "retry_count", "last_error", "updated_at"]


def work_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's work queue: its oldest unfinished hearings with retries left."""
    return lifecycle.build_work_queue(Archive(spark, data_dir).read(VIDEOS)).select(
        "id",
        *LANE_KEY,
        "queue_position",
        "external_id",
        "hearing_date",
        "status",
        "retry_count"
    )


def apply_transitions(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Attempt each video's first requested transition and report success or why it was rejected."""
    archive = Archive(spark, data_dir)
    requests = lifecycle.get_first_transitions(archive.read(STATUS_COMMANDS))
    results = _commit_update(archive, lifecycle.transition, requests, as_of)
    video_cols = ["status", "s3_key", "last_error", "retry_count", "updated_at"]
    return results.select("video_id", "seq", "n_deferred", "verdict", *video_cols)


def claim_downloads(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Claim the videos requested for download, and route those that cannot be claimed."""
    archive = Archive(spark, data_dir)
    requests = _read_commands(archive, TRANSITION).filter(
        col("new_status") == DOWNLOADING
    )
    results = _commit_update(archive, lifecycle.claim_downloads, requests, as_of)
    stored_at = when(col("route") == "already_stored", col("s3_key")).alias("stored_at")
    return results.select(
        "video_id", "route", stored_at, "status", "last_error", "updated_at"
    )


def claim_transcriptions(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Claim the videos requested for transcription, failing requests with no storage location."""
    archive = Archive(spark, data_dir)
    requests = (
        _read_commands(archive, TRANSITION)
        .filter((col("new_status") == TRANSCRIBING) & col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(min_by("s3_key", "seq").alias("location"))
    )
    results = _commit_update(archive, lifecycle.claim_transcriptions, requests, as_of)
    return results.select("video_id", "route", "status", "retry_count", "last_error")


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reported error as retryable or permanent and return the matching rule."""
    classified = lifecycle.classify_errors(_read_failures(Archive(spark, data_dir)))
    return classified.select("outcome_id", "rule_no", "retryable").distinct()


def record_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Record errors on their videos, scheduling a retry or marking a permanent failure."""
    archive = Archive(spark, data_dir)
    results = _commit_update(
        archive, lifecycle.record_failures, _read_failures(archive), as_of
    )
    return results.select("video_id", "outcome_id", "applied", *_PROGRESS)


def reset_stuck_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Reset videos stuck in progress for over ten hours and return all videos."""
    catalog = Archive(spark, data_dir).working_catalog(VIDEOS)
    reset_videos = catalog.commit(maintenance.reset_stuck_videos, as_of)
    resets_per_lane = reset_videos.groupBy(LANE_KEY).agg(
        count("*").alias("lane_resets")
    )
    return (
        salted_join(catalog.read(VIDEOS), resets_per_lane, LANE_KEY, spread_by=["id"])
        .join(reset_videos.selectExpr("id", "applied AS was_reset"), "id", "left")
        .fillna({"was_reset": False, "lane_resets": 0})
        .select("id", *LANE_KEY, "was_reset", "lane_resets", *_PROGRESS)
    )


def reset_retries(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Reset the retry count of repaired videos and return all videos."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    requests = _read_commands(archive, RESET_RETRIES)
    reset_videos = catalog.commit(
        apply_requests, lifecycle.reset_retries, requests, as_of
    )
    return (
        catalog.read(VIDEOS)
        .join(
            reset_videos.selectExpr("id", "applied AS was_reset", "revived"),
            "id",
            "left",
        )
        .fillna(False)
        .select("id", "was_reset", "revived", *_PROGRESS)
    )


def mark_permanent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark videos with a manual `give_up` command as permanently failed, recording the reason."""
    archive = Archive(spark, data_dir)
    results = _commit_update(
        archive, lifecycle.mark_permanent_failure, _read_commands(archive, GIVE_UP)
    )
    video_cols = ["status", "last_error", "retry_count", "updated_at"]
    return results.select("id", "previous_status", *video_cols)


def delete_videos_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested videos and their transcripts, and return the remaining videos."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS, TRANSCRIPTS)
    catalog.commit(maintenance.delete_videos, _read_commands(archive, DELETE))
    transcripts = catalog.read(TRANSCRIPTS).selectExpr(
        "video_id AS id", "id AS transcript_id"
    )
    return (
        catalog.read(VIDEOS)
        .select("id", "slug", "status")
        .join(transcripts, "id", "left")
    )


def replay_status_commands(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Replay the status command backlog in order and return all videos."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    count_cols = ["n_applied", "n_rejected"]
    replayed = catalog.commit(
        maintenance.replay_commands, archive.read(STATUS_COMMANDS), as_of
    )
    videos = catalog.read(VIDEOS).select(
        "id", "status", "retry_count", "s3_key", "last_error"
    )
    return videos.join(replayed.select("id", *count_cols), "id", "left").fillna(
        0, count_cols
    )


def _commit_update(archive: Archive, operator, *args) -> DataFrame:
    return archive.working_catalog(VIDEOS).commit(apply_requests, operator, *args)


def _read_commands(archive: Archive, command: str) -> DataFrame:
    return archive.read(STATUS_COMMANDS).filter(col("command") == command)


def _read_failures(archive: Archive) -> DataFrame:
    return archive.read(RUN_OUTCOMES).filter(col("kind") == FAILED)
