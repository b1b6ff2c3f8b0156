"""Time-based activity aggregates that can be merged incrementally as new data arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count,
    count_if,
    unix_micros,
    when,
    window,
)

from gavelworks.domain import (
    COMPLETED,
    DISCOVERED,
    ERROR,
    FAILED,
    LANE_KEY,
    SKIPPED,
    STUCK_HOURS,
    WARN,
)
from gavelworks.functions.binding import named_struct
from gavelworks.functions.dates import HOUR, MINUTE, SECOND, micros_between
from gavelworks.functions.numbers import integer_divide
from gavelworks.operators.logs import get_run_lanes
from gavelworks.operators.ordered import with_running_max, with_range_buckets


def error_windows(log_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count lines, warnings and errors per lane and UTC hour. Unknown runs get an empty lane."""
    level = col("level")
    run_counts = log_lines.groupBy("run_id", window("created_at", "1 hour")).agg(
        count("*").alias("n_lines"),
        count_if(level == WARN).alias("n_warnings"),
        count_if(level == ERROR).alias("n_errors"),
    )
    counts_with_lane = run_counts.join(get_run_lanes(runs), "run_id", "left").fillna(
        "", LANE_KEY
    )
    return sum_window_counts(
        counts_with_lane.withColumn("window_start", col("window.start"))
    )


def sum_window_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts by lane and hour."""
    return counts.groupBy(*LANE_KEY, "window_start").agg(
        *(F.sum(name).alias(name) for name in ("n_lines", "n_warnings", "n_errors")),
        (F.sum("n_errors") / F.sum("n_lines")).alias("error_share"),
    )


def build_partial_sessions(log_lines: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate each run's log lines into tumbling windows of `gap_minutes`.

    A window this short cannot span two sessions. Each run is reduced to a few partial sessions per
    hour, regardless of its log volume.
    """
    return (
        log_lines.filter(col("run_id").isNotNull())
        .groupBy("run_id", window("created_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("last_line_at"),
            count("*").alias("n_lines"),
            count_if(col("level") == ERROR).alias("n_errors"),
        )
        .drop("window")
    )


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge a run's partial or full sessions that overlap or are at most `gap_minutes` apart."""
    run_window = Window.partitionBy("run_id").orderBy("session_start")
    previous_end = F.max("last_line_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(previous_end, col("session_start"))
    return (
        sessions.withColumn("follows_gap", gap_micros > gap_minutes * MINUTE)
        .withColumn("session_no", count_if("follows_gap").over(run_window))
        .groupBy("run_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_line_at").alias("last_line_at"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_errors").alias("n_errors"),
        )
        .drop("session_no")
    )


def video_events(outcomes: DataFrame) -> DataFrame:
    """Return distinct discovery and result events with non-null ids and timestamps."""
    relevant = outcomes.filter(col("kind").isin(DISCOVERED, COMPLETED, SKIPPED, FAILED))
    events = relevant.select("outcome_id", "run_id", "video_id", "kind", "happened_at")
    return events.dropna().distinct()


def discovery_results(
    events: DataFrame, within_hours: float = STUCK_HOURS
) -> DataFrame:
    """Match each discovery to the next result for its run and video, or mark it unanswered.

    A running max in reverse time order backfills the nearest result, avoiding a pairwise join.
    A result with the same timestamp counts as a match, and ties go to the lowest `outcome_id`.
    """
    age = col("age")
    is_discovery = col("is_discovery")
    keyed_events = events.withColumns(
        {"age": -unix_micros("happened_at"), "is_discovery": col("kind") == DISCOVERED}
    )
    results_first = concat(is_discovery.cast("int").cast("string"), F.hex("outcome_id"))
    result = named_struct(age=age, rank=bitwise_not("outcome_id"), kind=col("kind"))
    backfilled = with_running_max(
        with_range_buckets(keyed_events, age, tie_break=results_first),
        ["run_id", "video_id"],
        ["age", "is_discovery"],
        nearest=when(~is_discovery, result),
    )
    wait_micros = age - col("nearest.age")
    within_timeout = wait_micros <= within_hours * HOUR
    return backfilled.filter(is_discovery).select(
        "outcome_id",
        "run_id",
        "video_id",
        when(within_timeout, col("nearest.kind"))
        .otherwise("unanswered")
        .alias("result"),
        when(within_timeout, bitwise_not("nearest.rank")).alias("result_id"),
        when(within_timeout, integer_divide(wait_micros, SECOND)).alias("wait_seconds"),
        "happened_at",
    )
