"""Queries that run the ingest job end to end or one stage at a time."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from threading import Barrier, BrokenBarrierError

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from gavelworks.domain import (
    COMPLETED,
    DOWNLOADED,
    FAILED,
    HOUSE,
    LANE_KEY,
    SENATE,
    SKIPPED,
    Limits,
)
from gavelworks.operators.lifecycle import has_retries_left, is_claimable
from gavelworks.operators.reports import filter_by_lane
from gavelworks.operators.runs import COUNTERS
from gavelworks.plans import ingest, maintenance
from gavelworks.plans.processing import Worker, create_recorded_services
from gavelworks.session import run_concurrently
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.catalog import Catalog
from gavelworks.sources.folders import scratch_path
from gavelworks.sources.parts import Scope, lane_scope
from gavelworks.sources.stores import AuditedStore
from gavelworks.sources.tables import (
    CORE_TABLES,
    JOB_RUNS,
    LANES,
    LISTING_PAGES,
    TRANSCRIPTS,
    VIDEOS,
)

_SAVED_STATE = ["status", "retry_count", "s3_key", "has_transcript"]


def ingest_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ARCHIVE_TIME,
    limits: Limits = Limits(),
) -> DataFrame:
    """Run one ingest cycle over all lanes and return each lane's finished run."""
    archive = Archive(spark, data_dir)
    worker = _build_worker(
        archive, archive.working_catalog(*CORE_TABLES), as_of, limits
    )
    runs = ingest.run_ingest_cycle(
        worker, archive.read(LANES), archive.read(LISTING_PAGES)
    )
    counts = (col(name).cast("long") for name in ("stuck_reset", *COUNTERS))
    return runs.select(
        *LANE_KEY, col("id").alias("run_id"), "status", *counts, "error_summary"
    )


def ingest_one_lane(
    spark: SparkSession,
    data_dir: str,
    state: str = "XA",
    source: str = "senate",
    days: int = 7,
    as_of: datetime = ARCHIVE_TIME,
) -> DataFrame:
    """Ingest one lane (by default the busiest, with a 7-day lookback) and return its videos."""
    archive = Archive(spark, data_dir)
    catalog = archive.partitioned_catalog(*CORE_TABLES)
    lanes = archive.read(LANES)
    pages = archive.read(LISTING_PAGES)
    ingest.ingest_lane(
        _build_worker(archive, catalog, as_of), lanes, pages, state, source, days
    )
    before = filter_by_lane(archive.read(VIDEOS), state, source)
    saved_videos = _read_saved_videos(catalog, lane_scope(spark, [(state, source)]))
    after = _add_membership_flags(
        filter_by_lane(saved_videos, state, source), was_known=before
    )
    is_new = (~col("was_known")).alias("is_new")
    return after.select(
        "external_id", is_new, "slug", "title", "hearing_date", *_SAVED_STATE
    )


def ingest_lanes_side_by_side(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Ingest house and senate lanes concurrently into one catalog, with one worker per source.

    Returns each lane's new run and its catalog counts after both workers finish.
    """
    archive = Archive(spark, data_dir)
    catalog = archive.partitioned_catalog(*CORE_TABLES)
    start_barrier = Barrier(2)

    def sync_workers(checkpoint: str, runs: DataFrame) -> None:
        if checkpoint == "opened":
            with suppress(BrokenBarrierError):
                start_barrier.wait()

    def ingest_source(source: str) -> DataFrame:
        try:
            worker_catalog = Catalog(spark, catalog.root.path)
            worker = replace(_build_worker(archive, worker_catalog, as_of), name=source)
            lanes, pages = (
                filter_by_lane(archive.read(table), source=source)
                for table in (LANES, LISTING_PAGES)
            )
            return ingest.run_ingest_cycle(worker, lanes, pages, sync_workers).select(
                "id"
            )
        finally:
            start_barrier.abort()

    run_ids = run_concurrently(
        spark, partial(ingest_source, HOUSE), partial(ingest_source, SENATE)
    )
    videos_by_lane = _read_saved_videos(catalog).groupBy(LANE_KEY)
    aggs = {
        "n_videos": count("*"),
        "n_completed": count_if(col("status") == COMPLETED),
        "n_transcripts": count_if("has_transcript"),
    }
    return (
        catalog.read(JOB_RUNS)
        .join(DataFrame.union(*run_ids), "id", "left_semi")
        .select(
            *LANE_KEY,
            "executor",
            "status",
            *(col(name).cast("long") for name in COUNTERS)
        )
        .join(
            videos_by_lane.agg(*(expr.alias(name) for name, expr in aggs.items())),
            LANE_KEY,
            "left",
        )
        .fillna(0, list(aggs))
    )


def ingest_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = ARCHIVE_TIME,
    downtime: timedelta = timedelta(hours=11),
) -> DataFrame:
    """Simulate crash recovery: one worker claims its queue and stops, then another finishes it."""
    archive = Archive(spark, data_dir)
    stopped_worker = _build_worker(
        archive, archive.working_catalog(VIDEOS, TRANSCRIPTS), as_of
    )
    queue = stopped_worker.claim_downloads(stopped_worker.take_queue())
    claimed = queue.claimed.union(stopped_worker.claim_transcriptions(queue).claimed)

    catalog = Catalog(spark, stopped_worker.catalog.root.path)
    recovery_worker = _build_worker(archive, catalog, as_of + downtime)
    reset_videos = catalog.commit(
        maintenance.reset_stuck_videos, recovery_worker.clock()
    )
    recovery_worker.process_queue(recovery_worker.take_queue())
    flagged = _add_membership_flags(
        _read_saved_videos(catalog), was_claimed=claimed, was_reset=reset_videos
    )
    return flagged.select("id", "was_claimed", "was_reset", *_SAVED_STATE)


def concurrent_worker_claims(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Run two workers concurrently on one catalog's queue and report which claimed each video."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    workers = {
        name: _build_worker(archive, Catalog(spark, catalog.root.path), as_of)
        for name in "ab"
    }
    queues = {name: worker.take_queue() for name, worker in workers.items()}

    def claim(name: str) -> DataFrame:
        claimed = workers[name].claim_downloads(queues[name]).claimed
        return claimed.select("id", lit(name).alias("worker"))

    claims = DataFrame.union(
        *run_concurrently(spark, lambda: claim("a"), lambda: claim("b"))
    )
    claims_per_video = claims.groupBy("id").agg(
        count("*").cast("int").alias("successful_claims"),
        F.min("worker").alias("worker"),
    )
    return (
        queues["a"]
        .rows.select("id")
        .join(claims_per_video, "id", "left")
        .fillna({"successful_claims": 0})
        .join(catalog.read(VIDEOS).select("id", "status", "retry_count"), "id")
    )


def process_work_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Download and transcribe all queued videos, returning one outcome per video."""
    archive = Archive(spark, data_dir)
    worker = _build_worker(archive, archive.working_catalog(VIDEOS, TRANSCRIPTS), as_of)
    reports = worker.process_queue(worker.take_queue()).reports
    failed_stage = when(col("outcome") == FAILED, col("stage")).alias("failed_stage")
    outcomes = reports.select(
        col("video_id").alias("id"), *LANE_KEY, "outcome", failed_stage
    )
    return outcomes.join(
        _read_saved_videos(worker.catalog).select("id", *_SAVED_STATE), "id"
    )


def download_stage(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Claim, probe, copy and validate every claimable video, and record the results."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    worker = _build_worker(archive, catalog, as_of)
    results = worker.download(worker.take(is_claimable())).reports
    videos = catalog.read(VIDEOS).select(
        "id", "status", "retry_count", "s3_key", "last_error"
    )
    return results.selectExpr("video_id AS id", "result").join(videos, "id")


def transfer_with_lane_headers(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Run the download stage and return each transfer's Origin and Referer headers."""
    archive = Archive(spark, data_dir)
    worker = _build_worker(archive, archive.working_catalog(VIDEOS), as_of)
    store = AuditedStore(worker.services.store, scratch_path(spark, "transfers"))
    services = replace(worker.services, store=store)
    worker = replace(worker, services=services, lanes=archive.read(LANES))
    results = worker.download(worker.take(is_claimable())).reports
    header_cols = (
        col("headers")[name].alias(name.lower()) for name in ("Origin", "Referer")
    )
    requests = store.requests().select("id", *LANE_KEY, "url", *header_cols)
    return requests.join(results.selectExpr("video_id AS id", "result"), "id")


def transcription_stage(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Claim and transcribe downloaded videos, reusing saved transcripts, and record the results."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS, TRANSCRIPTS)
    worker = _build_worker(archive, catalog, as_of)
    batch = worker.take((col("status") == DOWNLOADED) & has_retries_left())
    results = worker.transcribe(batch).reports
    transcripts = catalog.read(TRANSCRIPTS).selectExpr(
        "video_id AS id", "text", "language"
    )
    return (
        results.selectExpr("video_id AS id", "result")
        .fillna({"result": SKIPPED})
        .join(
            catalog.read(VIDEOS).select("id", "status", "retry_count", "last_error"),
            "id",
        )
        .join(transcripts, "id", "left")
    )


def _build_worker(
    archive: Archive, catalog: Catalog, as_of: datetime, limits: Limits = Limits()
) -> Worker:
    return Worker(catalog, create_recorded_services(archive), lambda: as_of, limits)


def _read_saved_videos(catalog: Catalog, scope: Scope = None) -> DataFrame:
    transcribed_ids = catalog.read(TRANSCRIPTS).select(col("video_id").alias("id"))
    return _add_membership_flags(
        catalog.read(VIDEOS, scope), has_transcript=transcribed_ids
    )


def _add_membership_flags(videos: DataFrame, **ids_by_flag: DataFrame) -> DataFrame:
    """Add a boolean membership column per keyword DataFrame, whose `id`s must be distinct."""
    for name, ids in ids_by_flag.items():
        videos = videos.join(ids.select("id", lit(True).alias(name)), "id", "left")
    return videos.fillna(False, list(ids_by_flag))
