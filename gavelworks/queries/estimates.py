"""Approximate aggregation and machine learning queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from gavelworks.learning import duration, error_families, language, risk
from gavelworks.operators import sketches
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.tables import (
    JOB_LOGS,
    JOB_RUNS,
    RUN_OUTCOMES,
    SPEECH_RESPONSES,
    TRANSCRIPTS,
    VIDEOS,
)


def approx_run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate run duration percentiles per lane, for tuning schedules and the stuck threshold."""
    return sketches.estimate_run_duration_percentiles(
        Archive(spark, data_dir).read(JOB_RUNS)
    )


def approx_distinct_failing_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct video counts in each lane's error logs, per day and rolling week."""
    archive = Archive(spark, data_dir)
    return sketches.estimate_distinct_failing_videos(
        archive.read(JOB_LOGS), archive.read(JOB_RUNS)
    )


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the error messages that account for a large share of failures."""
    return sketches.find_frequent_errors(Archive(spark, data_dir).read(RUN_OUTCOMES))


def learn_missing_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language for responses that lack one, instead of defaulting to English."""
    archive = Archive(spark, data_dir)
    responses = archive.read(SPEECH_RESPONSES)
    transcripts = archive.read(TRANSCRIPTS)
    return language.fill_missing_languages(responses, transcripts)


def learn_run_duration(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = ARCHIVE_TIME - timedelta(weeks=2),
) -> DataFrame:
    """Train on earlier runs and return predicted and actual durations for recent runs."""
    return duration.predict_run_durations(
        Archive(spark, data_dir).read(JOB_RUNS), train_before
    )


def learn_failure_risk(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = ARCHIVE_TIME - timedelta(weeks=4),
) -> DataFrame:
    """Train on earlier videos and score each recent video's risk of never completing."""
    return risk.score_failure_risk(Archive(spark, data_dir).read(VIDEOS), train_before)


def learn_error_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster error messages by cause to identify causes the retry rules do not cover."""
    archive = Archive(spark, data_dir)
    return error_families.cluster_error_families(
        archive.read(JOB_LOGS), archive.read(RUN_OUTCOMES)
    )
