"""Timeline analysis of each lane's runs: overlaps, failure streaks and coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from gavelworks.domain import (
    FAILED,
    LANE_KEY,
    RUNNING,
    STUCK_HOURS,
    SUCCESSFUL_RUN_STATUSES,
)
from gavelworks.functions.binding import null_to_false, named_struct
from gavelworks.functions.dates import DAY, HOUR, subtract_days, micros_between
from gavelworks.functions.numbers import integer_divide
from gavelworks.operators.ordered import (
    collapse_streaks,
    with_running_max,
    with_running_sums,
    with_range_buckets,
)

# Order of events at the same timestamp: ends, starts, then probes that read the running counts.
_END, _START, _LOOK = "0", "1", "2"


def count_overlapping_runs(
    runs: DataFrame, open_run_hours: float = STUCK_HOURS
) -> DataFrame:
    """Count the other runs in the same lane that overlap each run, at its start and at any time.

    A sweep line avoids a self-join: a run overlaps those that started before its end, minus those
    that had ended by its start, and one pass counts both. A run with no end time is assumed to
    last `open_run_hours`.
    """
    start = unix_micros("start_time")
    end = coalesce(unix_micros("end_time"), start + int(open_run_hours * HOUR))
    event_structs = array(
        named_struct(time=end, event=lit(_END)),
        named_struct(time=start, event=lit(_START)),
        named_struct(time=start, event=lit(_LOOK)),
    )
    events = runs.filter(end > start).select("id", *LANE_KEY, inline(event_structs))
    event = col("event")
    running_counts = with_running_sums(
        with_range_buckets(events, col("time"), tie_break=concat("event", "id")),
        LANE_KEY,
        ["time", "event", "id"],
        started=(event == _START).cast("int"),
        ended=(event == _END).cast("int"),
    )

    def count_at(event_type: str, count_col: str) -> Column:
        return F.max(when(event == event_type, col(count_col)))

    ended_or_self = count_at(_LOOK, "ended") + 1
    return running_counts.groupBy("id", *LANE_KEY).agg(
        (count_at(_LOOK, "started") - ended_or_self).alias("active_at_start"),
        (count_at(_END, "started") - ended_or_self).alias("n_overlapping"),
    )


def find_failure_streaks(runs: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find consecutive failures among each lane's finished runs, and when the lane recovered."""
    finished_runs = runs.filter(col("status") != RUNNING).withColumn(
        "crashed", col("status") == FAILED
    )
    bucketed = with_range_buckets(
        finished_runs, unix_micros("start_time"), tie_break=col("id")
    )
    order_by = ["start_time", "id"]
    streaks = collapse_streaks(
        bucketed, LANE_KEY, order_by, ["crashed"], struct(*order_by, "error_summary")
    )
    return streaks.filter(col("crashed") & (col("n_rows") >= min_runs)).select(
        col("first.id").alias("first_run_id"),
        *LANE_KEY,
        col("n_rows").alias("n_runs"),
        col("first.start_time").alias("first_start"),
        col("last.start_time").alias("last_start"),
        col("next.start_time").alias("recovered_at"),
        col("last.error_summary").alias("last_error"),
    )


def find_coverage_gaps(runs: DataFrame, days_back: int = 1) -> DataFrame:
    """Find periods between successful runs that neither run's lookback window covered.

    Hearings dated within a gap are missed until a backfill is run with `days_back_needed`.
    """
    start_time = col("start_time")
    succeeded = null_to_false(col("status").isin(SUCCESSFUL_RUN_STATUSES))
    run_starts = runs.groupBy(*LANE_KEY, "start_time").agg(
        bool_or(succeeded).alias("has_success"), count("*").alias("n_runs")
    )
    # Emit two rows per successful start time: one closes a period and the other opens the next.
    has_success = col("has_success")
    opens_period = col("opens")
    boundary_flags = when(has_success, lit([False, True])).otherwise(lit([False]))
    bucketed = with_range_buckets(run_starts, unix_micros(start_time)).withColumn(
        "opens", explode(boundary_flags)
    )
    periods = (
        with_running_max(
            bucketed,
            LANE_KEY,
            ["start_time", "opens"],
            gap_start=when(opens_period, start_time),
        )
        .groupBy(*LANE_KEY, "gap_start")
        .agg(
            F.max(when(has_success & ~opens_period, start_time)).alias("next_success"),
            F.sum(when(has_success, 0).otherwise(col("n_runs"))).alias("n_other_runs"),
        )
    )
    period_micros = micros_between(col("gap_start"), col("next_success"))
    return periods.filter(period_micros > days_back * DAY).select(
        *LANE_KEY,
        "gap_start",
        subtract_days(col("next_success"), days_back).alias("gap_end"),
        integer_divide(period_micros + DAY - 1, DAY)
        .cast("int")
        .alias("days_back_needed"),
        "n_other_runs",
    )
