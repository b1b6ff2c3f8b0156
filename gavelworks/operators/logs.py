"""Run log analysis: error summaries, repeated lines, phase durations and counter reconciliation.

The log is the largest table and a single backfill run can heavily skew it, so lines are always
aggregated per run before they are joined to the runs table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    max_by,
    nullif,
    regexp_extract,
    struct,
    when,
)

from gavelworks.domain import ERROR, LANE_KEY, SUCCESSFUL_RUN_STATUSES
from gavelworks.functions.binding import null_to_false
from gavelworks.functions.dates import MILLISECOND, micros_between
from gavelworks.functions.numbers import integer_divide
from gavelworks.functions.text import signature
from gavelworks.operators.ordered import collapse_streaks, with_range_buckets
from gavelworks.operators.skew import repartition_if_small

# Progress message templates, logged by the ingest cycle and parsed by the reports below.
DISCOVERY_STARTED_TEMPLATE = "Starting Discovery Phase..."
DISCOVERY_ENDED_TEMPLATE = "Discovered %d videos."
QUEUE_SIZE_TEMPLATE = "Found %d videos requiring processing."
VIDEO_FAILED_TEMPLATE = "Video %s failed: %s"


def unique_error_digest(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize errors by signature (IDs and numbers masked), with counts and an example message."""
    per_run = (
        repartition_if_small(logs)
        .filter(col("level") == ERROR)
        .groupBy(signature(col("message")).alias("signature"), "run_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.min(struct("id", "message")).alias("earliest"),
        )
    )
    per_lane = (
        per_run.join(get_run_lanes(runs), "run_id", "left")
        .groupBy("signature", *LANE_KEY)
        .agg(
            F.count("run_id").alias("n_runs"),
            *_occurrence_aggregates(),
            F.min("earliest").alias("earliest"),
        )
    )
    digest = per_lane.groupBy("signature").agg(
        F.sum("n_runs").alias("n_runs"),
        F.count("state").alias("n_lanes"),
        *_occurrence_aggregates(),
        F.min("earliest")["message"].alias("example"),
    )
    return digest.select(
        "signature",
        "n_lines",
        "n_runs",
        "n_lanes",
        "first_seen",
        "last_seen",
        "example",
    )


def collapse_consecutive_duplicates(logs: DataFrame) -> DataFrame:
    """Collapse consecutive duplicate lines within each run. Lines with no `run_id` stay separate."""
    bucketed_logs = with_range_buckets(
        logs.filter(col("run_id").isNotNull()), col("id")
    )
    collapsed_logs = collapse_streaks(
        bucketed_logs,
        ["run_id"],
        ["id"],
        ["level", "message"],
        mark=col("id"),
        first_at=(F.min, col("created_at")),
        last_at=(F.max, col("created_at")),
    ).select(
        col("first").alias("first_id"),
        col("last").alias("last_id"),
        "run_id",
        "level",
        "message",
        col("n_rows").alias("n_lines"),
        "first_at",
        "last_at",
    )
    logs_without_run = logs.filter(col("run_id").isNull()).selectExpr(
        "id AS first_id",
        "id AS last_id",
        "run_id",
        "level",
        "message",
        "1L AS n_lines",
        "created_at AS first_at",
        "created_at AS last_at",
    )
    return collapsed_logs.unionByName(logs_without_run)


def reconcile_counters(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Reconcile each successful run's counters against the counts in its log lines."""
    is_failure = (col("level") == ERROR) & _matches_template_prefix(
        VIDEO_FAILED_TEMPLATE
    )
    is_relevant = (
        is_failure
        | _matches_template_prefix(DISCOVERY_ENDED_TEMPLATE)
        | _matches_template_prefix(QUEUE_SIZE_TEMPLATE)
    )
    logged_counts = (
        logs.filter(is_relevant)
        .groupBy("run_id")
        .agg(
            _last_logged_count(DISCOVERY_ENDED_TEMPLATE).alias("logged_found"),
            _last_logged_count(QUEUE_SIZE_TEMPLATE).alias("logged_queue"),
            count_if(is_failure).alias("logged_failures"),
        )
    )
    items_attempted = col("items_processed").cast("long") + col("items_failed")
    return (
        runs.filter(col("status").isin(SUCCESSFUL_RUN_STATUSES))
        .withColumnRenamed("id", "run_id")
        .join(logged_counts, "run_id", "left")
        .fillna({"logged_failures": 0})
        .select(
            *logged_counts.columns,
            null_to_false(col("logged_found") == col("items_discovered")).alias(
                "found_agrees"
            ),
            null_to_false(col("logged_queue") == items_attempted).alias("queue_agrees"),
            null_to_false(col("logged_failures") == col("items_failed")).alias(
                "failures_agree"
            ),
        )
    )


def compute_phase_durations(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute each run's maintenance, discovery and processing durations from its progress logs."""
    milestone_conditions = {
        "discovery_start": _matches_template_prefix(DISCOVERY_STARTED_TEMPLATE),
        "discovery_end": _matches_template_prefix(DISCOVERY_ENDED_TEMPLATE),
        "processing_start": _matches_template_prefix(QUEUE_SIZE_TEMPLATE),
    }
    milestones = (
        logs.filter(
            milestone_conditions["discovery_start"]
            | milestone_conditions["discovery_end"]
            | milestone_conditions["processing_start"]
        )
        .groupBy("run_id")
        .agg(
            *(
                F.min(when(condition, col("created_at"))).alias(name)
                for name, condition in milestone_conditions.items()
            )
        )
    )

    def duration_ms(start: str, end: str) -> Column:
        return integer_divide(micros_between(col(start), col(end)), MILLISECOND)

    run_milestones = runs.withColumnRenamed("id", "run_id").join(
        milestones, "run_id", "left"
    )
    return run_milestones.select(
        "run_id",
        *LANE_KEY,
        duration_ms("start_time", "discovery_start").alias("maintenance_ms"),
        duration_ms("discovery_start", "discovery_end").alias("discovery_ms"),
        duration_ms("processing_start", "end_time").alias("processing_ms"),
    )


def get_run_lanes(runs: DataFrame) -> DataFrame:
    """Return the lane key for each `run_id`."""
    return runs.select(col("id").alias("run_id"), *LANE_KEY)


def _occurrence_aggregates() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _matches_template_prefix(template: str) -> Column:
    return col("message").startswith(template.partition("%")[0].rstrip("."))


def _last_logged_count(template: str) -> Column:
    """Build an aggregate for the count in a run's last line that exactly matches `template`."""
    prefix, suffix = template.split("%d")
    pattern = rf"\A\Q{prefix}\E(\d{{1,9}})\Q{suffix}\E\z"
    count = nullif(regexp_extract("message", pattern, 1), lit("")).cast("int")
    return max_by(count, when(count.isNotNull(), col("id")))
