"""Streaming queries that monitor in-progress job runs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from gavelworks.domain import STUCK_HOURS
from gavelworks.operators import activity, bitmaps
from gavelworks.operators.runs import COUNTERS, outcome_counters, run_counters
from gavelworks.operators.skew import salted_join, semi_join
from gavelworks.session import coalesce_if_small, run_concurrently
from gavelworks.sources.catalog import Catalog, Tables, epoch_day, distinct_epoch_days
from gavelworks.sources.folders import materialize
from gavelworks.sources.tables import JOB_RUNS, PartitionSpec, Table, partition_by_day
from gavelworks.streaming.batches import save_each_batch

LIVE_COUNTERS = Table(
    "live_counters",
    """run_id string, items_discovered bigint, items_processed bigint, items_failed bigint,
    last_outcome_at timestamp""",
    key=("run_id",),
    split=PartitionSpec(bucket_by="run_id"),
)
SEEN_OUTCOMES = Table(
    "seen_outcomes",
    "block bigint, bitmap binary",
    key=("block",),
    split=PartitionSpec(bucket_by="block", rows_per_bucket=10_000),
)
ERROR_WINDOWS = Table(
    "error_windows",
    """state string, source string, window_start timestamp, n_lines bigint, n_warnings bigint,
    n_errors bigint, error_share double""",
    key=("state", "source", "window_start"),
    split=partition_by_day("window_start"),
)
RUN_SESSIONS = Table(
    "run_sessions",
    """run_id string, session_start timestamp, last_line_at timestamp, n_lines bigint,
    n_errors bigint""",
    key=("run_id",),
    split=partition_by_day("last_line_at", keys_move=True),
)
VIDEO_EVENTS = Table(
    "video_events",
    "outcome_id bigint, run_id string, video_id string, kind string, happened_at timestamp",
    key=("outcome_id",),
    split=partition_by_day("happened_at"),
)
DISCOVERY_RESULTS = Table(
    "discovery_results",
    """outcome_id bigint, run_id string, video_id string, result string, result_id bigint,
    wait_seconds bigint, happened_at timestamp""",
    key=("outcome_id",),
    split=partition_by_day("happened_at"),
)


def count_outcomes(outcomes: DataFrame, catalog: Catalog) -> DataStreamWriter:
    """Maintain running totals per run, counting each outcome once however late it is redelivered.

    Processed IDs are stored as exact bitmaps (32,768 IDs per row) and committed together with the
    counters. Each task deduplicates its outcomes before any shuffle. If the catalog has a job runs
    table, the counters of open runs are updated too, so that reports show progress.
    """

    def deduplicate(batch: DataFrame) -> DataFrame:
        with_run_id = batch.filter(col("run_id").isNotNull())
        return with_run_id.select(
            "outcome_id", "run_id", "kind", "happened_at"
        ).distinct()

    def update_counters(
        tables: Tables, incoming: DataFrame, new_outcomes: DataFrame
    ) -> None:
        latest = F.max("happened_at").alias("last_outcome_at")
        increments = new_outcomes.groupBy("run_id").agg(*outcome_counters(), latest)
        existing = semi_join(
            tables.read_for(LIVE_COUNTERS, incoming), incoming, ["run_id"]
        )
        sums = (F.sum(name).alias(name) for name in COUNTERS)
        by_run = increments.unionByName(coalesce_if_small(existing)).groupBy("run_id")
        updated = tables.upsert(
            LIVE_COUNTERS,
            by_run.agg(*sums, F.max("last_outcome_at").alias("last_outcome_at")),
        )
        if JOB_RUNS in tables:
            runs = tables.find(JOB_RUNS, updated, "run_id")
            affected_runs = runs.join(updated, expr("id = run_id"), "left_semi")
            tables.upsert(
                JOB_RUNS, run_counters(affected_runs, updated).select(JOB_RUNS.columns)
            )

    def write_batch(tables: Tables, batch: DataFrame) -> None:
        incoming = bitmaps.with_block(coalesce_if_small(batch), "outcome_id")
        seen = tables.create(LIVE_COUNTERS, SEEN_OUTCOMES).read_for(
            SEEN_OUTCOMES, incoming
        )
        run_concurrently(
            tables.spark,
            lambda: update_counters(tables, incoming, bitmaps.unseen(incoming, seen)),
            lambda: tables.upsert(SEEN_OUTCOMES, bitmaps.add_to_bitmap(seen, incoming)),
        )

    return save_each_batch(outcomes, catalog, "counters", write_batch, deduplicate)


def track_error_windows(logs: DataFrame, catalog: Catalog) -> DataStreamWriter:
    """Count lines, warnings and errors by state, source and event hour, including late data."""
    catalog.require(JOB_RUNS)

    def upsert_windows(tables: Tables, counts: DataFrame) -> None:
        existing = tables.create(ERROR_WINDOWS).read(
            ERROR_WINDOWS, distinct_epoch_days(counts, "window_start")
        )
        affected = semi_join(existing, counts, list(ERROR_WINDOWS.key))
        tables.upsert(
            ERROR_WINDOWS, activity.sum_window_counts(counts.unionByName(affected))
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return activity.error_windows(batch, catalog.read(JOB_RUNS))

    return save_each_batch(
        logs, catalog, "error-windows", upsert_windows, aggregate_batch
    )


def track_run_sessions(
    logs: DataFrame, catalog: Catalog, gap_minutes: int = 30
) -> DataStreamWriter:
    """Sessionize each run's logs, including open sessions. A late line can merge two sessions."""

    def upsert_sessions(tables: Tables, partial_sessions: DataFrame) -> None:
        # No session that ended more than a gap before the batch's earliest line can change.
        cutoff = timestamp_seconds(unix_seconds("session_start") - 60 * gap_minutes)
        first_day = min(distinct_epoch_days(partial_sessions, cutoff), default=math.inf)
        days = {
            day
            for day in tables.create(RUN_SESSIONS).days(RUN_SESSIONS)
            if day >= first_day
        }
        affected = semi_join(
            tables.read(RUN_SESSIONS, days), partial_sessions, ["run_id"]
        )
        sessions = activity.merge_sessions(
            partial_sessions.union(affected), gap_minutes
        )
        tables.upsert(RUN_SESSIONS, sessions, days)

    return save_each_batch(
        logs,
        catalog,
        "sessions",
        upsert_sessions,
        lambda batch: activity.build_partial_sessions(batch, gap_minutes),
    )


def match_discoveries(
    outcomes: DataFrame, catalog: Catalog, within_hours: float = STUCK_HOURS
) -> DataStreamWriter:
    """Match each discovery to its result, regardless of arrival order.

    Each micro-batch recomputes only its own (run_id, video_id) pairs, and only in nearby day
    partitions, because a result can affect discoveries up to `within_hours` before it.
    """
    day_offsets = range(math.ceil(within_hours / 24) + 1)

    def upsert_matches(tables: Tables, incoming: DataFrame) -> None:
        days = distinct_epoch_days(incoming, "happened_at")
        existing = tables.create(VIDEO_EVENTS).read(VIDEO_EVENTS, days)
        tables.append(VIDEO_EVENTS, incoming.join(existing, "outcome_id", "left_anti"))
        affected_days = {day - n for day in days for n in day_offsets}
        events = tables.read(
            VIDEO_EVENTS, {day + n for day in affected_days for n in day_offsets}
        )
        join_keys = incoming.select("run_id", "video_id").distinct()
        affected_events = salted_join(
            events, join_keys, join_keys.columns, ["outcome_id"], "inner"
        )
        results = activity.discovery_results(
            materialize(affected_events, "events"), within_hours
        )
        tables.upsert(
            DISCOVERY_RESULTS,
            results.filter(epoch_day("happened_at").isin(*affected_days)),
        )

    return save_each_batch(
        outcomes, catalog, "discoveries", upsert_matches, activity.video_events
    )
