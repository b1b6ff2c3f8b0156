"""Bookkeeping and analysis queries for job runs and their logs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gavelworks.operators import logs, timeline
from gavelworks.operators.runs import COUNTERS
from gavelworks.plans import bookkeeping
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.tables import JOB_LOGS, JOB_RUNS, RUN_OUTCOMES


def append_run_logs(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Append reported errors to each run's log, continuing its existing line numbering."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(JOB_RUNS, JOB_LOGS)
    appended_logs = catalog.commit(
        bookkeeping.log_errors, archive.read(RUN_OUTCOMES), as_of
    )
    return appended_logs.selectExpr(
        "outcome_id",
        "run_id",
        "id AS log_id",
        "line_no",
        "level",
        "message",
        "created_at",
    )


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the counters of all open runs from their outcomes."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(JOB_RUNS)
    updated_runs = catalog.commit(
        bookkeeping.update_counters, archive.read(RUN_OUTCOMES)
    )
    return updated_runs.select("id", *_counters_as_long(), "was_stale")


def finalize_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Close open runs with their final counters, status and error, then return all runs."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(JOB_RUNS)
    closed_runs = catalog.commit(
        bookkeeping.close_open_runs, archive.read(RUN_OUTCOMES), as_of
    )
    return (
        catalog.read(JOB_RUNS)
        .join(closed_runs.select("id", lit(True).alias("was_closed")), "id", "left")
        .fillna({"was_closed": False})
        .select(
            "id",
            "was_closed",
            "status",
            "end_time",
            *_counters_as_long(),
            "error_summary"
        )
    )


def unique_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by signature and count the affected log lines, runs and lanes."""
    archive = Archive(spark, data_dir)
    return logs.unique_error_digest(archive.read(JOB_LOGS), archive.read(JOB_RUNS))


def collapse_repeated_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive duplicate log lines and save the compacted log."""
    return (
        Archive(spark, data_dir)
        .working_catalog(JOB_LOGS)
        .commit(bookkeeping.compact_logs)
    )


def run_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored counters of completed runs against their logs."""
    archive = Archive(spark, data_dir)
    return logs.reconcile_counters(archive.read(JOB_RUNS), archive.read(JOB_LOGS))


def run_phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration of each run's maintenance, discovery and processing phases."""
    archive = Archive(spark, data_dir)
    return logs.compute_phase_durations(archive.read(JOB_RUNS), archive.read(JOB_LOGS))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run, count the other runs in the same lane that overlap it in time."""
    return timeline.count_overlapping_runs(Archive(spark, data_dir).read(JOB_RUNS))


def lane_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive failed runs per lane to detect outages that the health bands miss."""
    return timeline.find_failure_streaks(Archive(spark, data_dir).read(JOB_RUNS))


def lookback_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods that no successful run covered and the lookback needed to backfill them."""
    return timeline.find_coverage_gaps(Archive(spark, data_dir).read(JOB_RUNS))


def _counters_as_long() -> list[Column]:
    return [col(name).cast("long") for name in COUNTERS]
