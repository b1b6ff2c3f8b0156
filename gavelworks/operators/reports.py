"""Operational reports for monitoring the archive."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    lit,
    regexp_replace,
    signum,
    substring,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from gavelworks.domain import (
    COMPLETED,
    LANE_KEY,
    MAX_RETRIES,
    PERMANENT_FAILURE,
    Lane,
    Limits,
)
from gavelworks.functions.dates import (
    SECOND,
    timestamp_literal,
    micros_between,
    utc_date,
    format_utc_date,
)
from gavelworks.functions.numbers import percent, integer_divide
from gavelworks.functions.text import truncate, trim
from gavelworks.operators.lifecycle import is_abandoned, is_stuck, is_waiting
from gavelworks.operators.ordered import (
    SLICE,
    with_row_numbers,
    with_running_sums,
    with_range_buckets,
)
from gavelworks.sources.folders import materialize

_MIN_DATE_SENTINEL = -(2**62)


def filter_by_lookback(
    df: DataFrame, time_col: str, days: int, as_of: datetime, inclusive: bool = False
) -> DataFrame:
    """Filter to the last `days` * 24 hours before `as_of`. Rows after `as_of` are also kept."""
    if isinstance(days, bool) or not isinstance(days, int) or days < 0:
        raise ValueError(
            f"The number of days must be a whole number from 0, not {days!r}"
        )
    cutoff = timestamp_literal(as_of - timedelta(days=days))
    return df.filter(col(time_col) >= cutoff if inclusive else col(time_col) > cutoff)


def collect_lanes(lanes: DataFrame) -> list[Lane]:
    """Collect the configured lanes. Unlike a join, literals allow pushdown and partition pruning."""
    return [tuple(row) for row in lanes.select(LANE_KEY).collect()]


def is_in_lanes(lanes: Iterable[Lane]) -> Column:
    """Build a predicate matching the given lanes, which Parquet scans can use to skip row groups."""
    states_by_source = defaultdict(list)
    for state, source in lanes:
        states_by_source[source].append(state)
    predicates = (
        (col("source") == src) & col("state").isin(states_by_source[src])
        for src in states_by_source
    )
    return reduce(or_, predicates, lit(False))


def filter_by_lane(
    df: DataFrame, state: str | None = None, source: str | None = None
) -> DataFrame:
    """Filter by state, source or both. Return all rows if neither is given."""
    for name, value in zip(LANE_KEY, (state, source), strict=True):
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def compute_daily_run_stats(runs: DataFrame, days: int, as_of: datetime) -> DataFrame:
    """Compute run counts, totals and success rate per lane and UTC day.

    The rate is null for days with no processed or failed items.
    """
    processed = col("items_processed").cast("long")
    failed = col("items_failed")
    success_rate = percent(F.sum(processed), F.sum(processed + failed))
    return (
        filter_by_lookback(runs, "start_time", days, as_of)
        .groupBy(*LANE_KEY, utc_date(col("start_time")).alias("run_date"))
        .agg(
            count("*").alias("runs_count"),
            F.sum("items_discovered").alias("total_found"),
            F.sum(processed).alias("total_success"),
            F.sum(failed).alias("total_failures"),
            success_rate.cast("double").alias("success_rate_pct"),
        )
    )


def build_health_report(daily_stats: DataFrame) -> DataFrame:
    """Classify daily stats as green (no failures), yellow (at least 80% success) or red.

    Days with no work count as healthy. `row_no` gives the display order, newest day first.
    """
    succeeded = zeroifnull("total_success")
    attempted = succeeded + zeroifnull("total_failures")
    success_rate = coalesce(percent(succeeded, attempted).cast("string"), lit("100.0"))
    band = (
        when((attempted == 0) | (succeeded == attempted), "green")
        .when((succeeded * 5 - attempted * 4) * signum(attempted) >= 0, "yellow")
        .otherwise("red")
    )
    # Row numbering reads its input twice, so materialize it to avoid rescanning the runs.
    bucketed = materialize(daily_stats, "daily-stats").withColumn(
        SLICE, -unix_date("run_date")
    )
    return with_row_numbers(bucketed, LANE_KEY, "row_no").select(
        *LANE_KEY,
        "run_date",
        col("row_no").cast("int"),
        col("runs_count").alias("runs"),
        col("total_found").alias("found"),
        attempted.alias("to_do"),
        col("total_success").alias("done"),
        col("total_failures").alias("failed"),
        concat(success_rate, lit("%")).alias("success_label"),
        band.alias("band"),
    )


def run_summary(runs: DataFrame) -> DataFrame:
    """Summarize each run's item counts, duration and error."""
    processed = col("items_processed")
    failed = col("items_failed")
    seconds = integer_divide(micros_between(col("start_time"), col("end_time")), SECOND)
    return runs.select(
        "id",
        *LANE_KEY,
        "status",
        col("items_discovered").alias("found"),
        processed.alias("ok"),
        failed.alias("fail"),
        (zeroifnull(processed).cast("long") + zeroifnull(failed)).alias("need_work"),
        seconds.alias("duration_seconds"),
        _format_duration(zeroifnull(seconds)).alias("duration_label"),
        "error_summary",
    )


def find_abandoned_videos(
    videos: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return videos with exhausted retries, numbered per lane by descending date, nulls first."""
    sort_key = coalesce(-unix_micros("hearing_date"), lit(_MIN_DATE_SENTINEL))
    abandoned = videos.filter(is_abandoned(max_retries)).withColumn("age", sort_key)
    bucketed = with_range_buckets(abandoned, col("age"), tie_break=col("id"))
    return with_running_sums(bucketed, LANE_KEY, ["age", "id"], row_no=lit(1)).select(
        *videos.columns,
        col("row_no").cast("int"),
        col("row_no_total").alias("lane_total"),
    )


def format_abandoned_report(abandoned: DataFrame) -> DataFrame:
    """Format abandoned videos for display, truncating the id, title and error to fit one line."""
    error = coalesce("last_error", lit("No error logged"))
    return abandoned.select(
        "id",
        *LANE_KEY,
        "row_no",
        "lane_total",
        substring("id", 1, 8).alias("short_id"),
        "slug",
        format_utc_date(col("hearing_date"), "yyyy-MM-dd").alias("hearing_day"),
        "retry_count",
        truncate(col("title"), 50).alias("short_title"),
        truncate(trim(regexp_replace(error, r"[\r\n]+", " ")), 40).alias("short_error"),
    )


def lane_backlog(
    videos: DataFrame, as_of: datetime, limits: Limits = Limits()
) -> DataFrame:
    """Roll up backlog counts per lane, per state and overall. '*' marks a rolled-up key."""
    waiting = is_waiting(limits.max_retries)
    conditions = {
        "n_videos": lit(True),
        "n_completed": col("status") == COMPLETED,
        "n_permanent": col("status") == PERMANENT_FAILURE,
        "n_waiting": waiting,
        "n_abandoned": is_abandoned(limits.max_retries),
        "n_stuck": is_stuck(as_of, limits.stuck_hours),
    }
    lane_stats = videos.groupBy(LANE_KEY).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        F.min(when(waiting, col("hearing_date"))).alias("oldest_waiting"),
    )
    aggregates = [
        *(zeroifnull(F.sum(name)).alias(name) for name in conditions),
        F.min("oldest_waiting").alias("oldest_waiting"),
    ]

    def roll_up(scope: str, *keys: str) -> DataFrame:
        lane_columns = (
            col(name) if name in keys else lit("*").alias(name) for name in LANE_KEY
        )
        totals = lane_stats.groupBy(*keys).agg(*aggregates)
        return totals.select(
            lit(scope).alias("scope"), *lane_columns, *conditions, "oldest_waiting"
        )

    return (
        roll_up("lane", *LANE_KEY)
        .union(roll_up("state", "state"))
        .union(roll_up("all"))
    )


def _format_duration(seconds: Column) -> Column:
    minutes_label = format_string("%dm %ds", integer_divide(seconds, 60), seconds % 60)
    return when(seconds < 60, format_string("%ds", seconds)).otherwise(minutes_label)
