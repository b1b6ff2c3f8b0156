"""The scheduled ingest job: one cycle over any number of lanes, recorded as one run per lane."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit

from gavelworks.domain import FAILED, NATURAL_KEY
from gavelworks.functions.binding import null_to_false
from gavelworks.functions.tallies import to_counter
from gavelworks.operators import discovery, lifecycle, listings, merging
from gavelworks.operators.discovery import LISTING_ORDER
from gavelworks.operators.reports import filter_by_lane, is_in_lanes, collect_lanes
from gavelworks.operators.skew import semi_join
from gavelworks.plans import sync
from gavelworks.plans.processing import Batch, Worker
from gavelworks.plans.progress import ProgressTracker
from gavelworks.session import coalesce_if_small, run_concurrently
from gavelworks.sources.catalog import Tables
from gavelworks.sources.folders import materialize_with_metrics
from gavelworks.sources.parts import lane_scope
from gavelworks.sources.tables import CORE_TABLES, VIDEOS

# Called after each checkpoint is saved, with the checkpoint name and the current state of the runs.
CheckpointCallback = Callable[[str, DataFrame], object]


class RunFailedError(RuntimeError):
    """A lane's run hit a fatal error. Individual video failures never raise this."""


class LaneError(RuntimeError):
    """Raised by a checkpoint callback to fail one lane's run while the others continue."""

    def __init__(self, state: str, source: str, message: str):
        super().__init__(message)
        self.lane = state, source


def run_ingest_cycle(
    worker: Worker,
    lanes: DataFrame,
    pages: DataFrame,
    on_checkpoint: CheckpointCallback = lambda name, runs: None,
) -> DataFrame:
    """Reset stuck videos, upsert the videos listed in the pages, and process each lane's queue.

    Counters and outcomes are saved at the checkpoints `opened`, `discovered`, `stored` and
    `closed`. Returns the closed runs with `stuck_reset`, the number of videos reset.

    If a lane's latest crawl is unusable, only the reset is applied and its run fails, without
    blocking other lanes. If the job itself raises, all its runs are closed as failed with their
    current counters and the full error message, and the exception is re-raised.

    Only videos in these lanes are read and written, so workers for other lanes can run
    concurrently against the same catalog.
    """
    worker.catalog.require(*CORE_TABLES)
    # Lanes are configuration, so read them once for the whole cycle.
    lanes = lanes.sparkSession.createDataFrame(lanes.toArrow(), lanes.schema)
    worker = replace(worker, lanes=lanes)
    progress = ProgressTracker(worker, collect_lanes(lanes))

    def notify_checkpoint(name: str) -> Column:
        """Invoke the callback and return a predicate matching the lane it aborted, if any."""
        try:
            on_checkpoint(name, progress.runs)
        except LaneError as error:
            progress.fail([error.lane], str(error))
            return is_in_lanes([error.lane])
        return lit(False)

    try:
        notify_checkpoint("opened")
        queue = _discover(worker, progress, pages).stopping(
            notify_checkpoint("discovered")
        )
        with progress.stage():
            queue = worker.download(queue, progress.record_videos, last=False)
        queue = queue.stopping(notify_checkpoint("stored"))
        with progress.stage():
            worker.transcribe(queue, progress.record_videos)
    except Exception as error:
        progress.fail(progress.healthy, f"{type(error).__name__}: {str(error).strip()}")
        progress.close()
        raise
    closed_runs = progress.close()
    on_checkpoint("closed", closed_runs)
    return closed_runs.drop("fatal_error")


def ingest_lane(
    worker: Worker,
    lanes: DataFrame,
    pages: DataFrame,
    state: str,
    source: str,
    days_back: int = 1,
) -> DataFrame:
    """Run the ingest cycle for one lane, applying `days_back` to every crawl. Raises if the run fails."""
    if not state or not source:
        raise ValueError("Both a state and a source are required")
    lane = filter_by_lane(lanes, state, source)
    if lane.isEmpty():
        raise ValueError(f"No lane is configured for {state} {source}")
    lane_pages = filter_by_lane(pages, state, source).withColumn(
        "days_back", lit(days_back)
    )
    closed_runs = run_ingest_cycle(worker, lane, lane_pages)
    run = closed_runs.first()
    if run.status == FAILED:
        raise RunFailedError(f"{state} {source}: {run.error_summary}")
    return closed_runs


def _discover(worker: Worker, progress: ProgressTracker, pages: DataFrame) -> Batch:
    """Reset stuck videos and upsert discovered ones in one write, then return the healthy lanes' queue."""
    catalog = worker.catalog
    started_at = worker.clock()
    lanes = progress.healthy
    parsed = sync.read_listings(pages)
    discovered = discovery.discover_parsed(parsed, worker.lanes)
    failed_lanes, (all_records, discovery_metrics), _ = run_concurrently(
        catalog.spark,
        listings.find_failed_lanes(parsed.filter(is_in_lanes(lanes)), lanes).collect,
        lambda: materialize_with_metrics(
            discovered, "records", stems=sync.slug_prefixes(discovered)
        ),
        lambda: catalog.commit(sync.report_pages, parsed, lanes),
    )
    for state, source, error in failed_lanes:
        progress.fail([(state, source)], error)
    records = all_records.filter(is_in_lanes(progress.healthy))
    is_stuck = is_in_lanes(lanes) & lifecycle.is_stuck(
        started_at, worker.limits.stuck_hours
    )

    def upsert_videos(tables: Tables) -> None:
        slug_owners = sync.find_slug_owners(tables, records, discovery_metrics["stems"])
        valid_records, _ = sync.quarantine_invalid_records(
            tables, records, slug_owners, LISTING_ORDER
        )
        existing = tables.read(VIDEOS, lane_scope(catalog.spark, lanes))
        matched_not_stuck = semi_join(
            existing.filter(~null_to_false(is_stuck)), valid_records, NATURAL_KEY
        )
        affected = coalesce_if_small(
            existing.filter(is_stuck).union(matched_not_stuck)
        ).withColumn("was_stuck", is_stuck)
        videos = lifecycle.released(affected, col("was_stuck"), started_at)
        changed, merge_metrics = materialize_with_metrics(
            merging.merge_videos(videos, valid_records, LISTING_ORDER, worker.clock()),
            "videos",
            parts=collect_set(tables.label(VIDEOS)),
            released=progress.per_lane(col("was_stuck")),
        )
        video_ids = changed.filter("change IS NOT NULL").selectExpr(
            *NATURAL_KEY, "id AS video_id"
        )
        records_with_ids = records.join(video_ids, NATURAL_KEY, "left")
        run_concurrently(
            catalog.spark,
            lambda: tables.merge(VIDEOS, changed, merge_metrics["parts"]),
            lambda: progress.record_discovery(
                tables, records_with_ids, to_counter(merge_metrics["released"])
            ),
        )

    with progress.stage():
        catalog.commit(upsert_videos)
    finished_at = worker.clock()
    queue = worker.take_queue(progress.healthy)
    catalog.commit(progress.log_start, queue.sizes, started_at, finished_at)
    return queue
