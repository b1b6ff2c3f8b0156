"""Approximate aggregations over the full history, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    regexp_extract,
    unix_date,
)

from gavelworks.domain import ERROR, FAILED, LANE_KEY
from gavelworks.functions.dates import SECOND, micros_between, utc_date
from gavelworks.operators.logs import get_run_lanes

_PERCENTILES = [50, 90, 99]
_RANK_ACCURACY = 2000
_MAX_TRACKED_MESSAGES = 5000


def estimate_run_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 run duration in seconds per lane, within 0.05% rank error."""
    seconds = micros_between(col("start_time"), col("end_time")) / SECOND
    estimates = percentile_approx(
        seconds, [p / 100 for p in _PERCENTILES], _RANK_ACCURACY
    )
    return (
        runs.filter(col("end_time") >= col("start_time"))
        .groupBy(LANE_KEY)
        .agg(
            count("*").alias("n_runs"),
            *(estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(_PERCENTILES)),
        )
    )


def estimate_distinct_failing_videos(
    logs: DataFrame, runs: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct failed videos per lane, for each day and for the trailing week.

    The weekly estimate merges the daily HyperLogLog sketches, so each log line is read only once.
    """
    video = regexp_extract("message", r"\AVideo ([^ ]+) failed", 1)
    failures = (
        logs.filter((col("level") == ERROR) & col("message").startswith("Video "))
        .filter(col("created_at").isNotNull())
        .select(
            "run_id",
            utc_date(col("created_at")).alias("log_date"),
            video.alias("video"),
        )
        .filter(col("video") != "")
    )
    window = (
        Window.partitionBy(LANE_KEY)
        .orderBy(unix_date("log_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        failures.groupBy("run_id", "log_date")
        .agg(count("*").alias("n_lines"), hll_sketch_agg("video").alias("videos"))
        .join(get_run_lanes(runs), "run_id")
        .groupBy(*LANE_KEY, "log_date")
        .agg(F.sum("n_lines").alias("n_lines"), hll_union_agg("videos").alias("videos"))
        .select(
            *LANE_KEY,
            "log_date",
            "n_lines",
            hll_sketch_estimate("videos").alias("videos_day"),
            hll_sketch_estimate(hll_union_agg("videos").over(window)).alias(
                "videos_week"
            ),
        )
    )


def find_frequent_errors(outcomes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the error messages that account for at least `min_share` of all failures.

    Less frequent messages may be included, but none below half of that threshold. Counts come from
    a frequent-items sketch, so a long tail of unique messages uses no extra memory.
    """
    failures = outcomes.filter(
        (col("kind") == FAILED) & col("error_message").isNotNull()
    )
    max_candidates = round(2 / min_share)
    max_tracked = max(_MAX_TRACKED_MESSAGES, 10 * max_candidates)
    top_errors = expr(f"approx_top_k(error_message, {max_candidates}, {max_tracked})")
    return (
        failures.select("outcome_id", "error_message")
        .distinct()
        .agg(top_errors.alias("leaders"), count("*").alias("n_total"))
        .select(inline("leaders").alias("error_message", "estimated_count"), "n_total")
        .filter(col("estimated_count") >= col("n_total") * min_share * 0.75)
    )
