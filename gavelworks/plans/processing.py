"""Work queue processing: downloading and transcribing videos."""

import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nvl2, when

from gavelworks.domain import (
    CLAIMABLE_STATUSES,
    COMPLETED,
    DOWNLOADED,
    DOWNLOADING,
    FAILED,
    FATAL,
    LANE_KEY,
    SKIPPED,
    TRANSCRIBING,
    Lane,
    Limits,
)
from gavelworks.functions.binding import null_to_false, named_struct
from gavelworks.functions.dates import timestamp_literal
from gavelworks.functions.tallies import to_counter, count_by_key
from gavelworks.operators import lifecycle, media, transcripts
from gavelworks.operators.reports import is_in_lanes
from gavelworks.session import coalesce_if_small, run_concurrently
from gavelworks.sources.archive import Archive
from gavelworks.sources.catalog import Catalog, Tables
from gavelworks.sources.folders import materialize, materialize_with_metrics
from gavelworks.sources.http import Backoff, RecordedTransport, Transport
from gavelworks.sources.parts import Scope, lane_scope
from gavelworks.sources.speech import RecordedProvider, SpeechOptions, SpeechProvider
from gavelworks.sources.stores import MediaStore, RecordedStore
from gavelworks.sources.tables import (
    LANES,
    MEDIA_OBJECTS,
    MEDIA_REPLIES,
    SPEECH_RESPONSES,
    TRANSCRIPTS,
    VIDEOS,
    Table,
)

STAGE_RESULTS = Table(
    "stage_results",
    """video_id string, stage string, result string, succeeded boolean, status_code int,
    error_message string, finished_at timestamp""",
)
CONCURRENT_UPDATE_ERROR = (
    "The video was changed by someone else while it was being processed"
)

Clock = Callable[[], datetime]

# Callback that receives a stage's final outcomes and writes them in the same commit as the stage.
Recorder = Callable[[Tables, DataFrame], object]


def system_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class Services:
    """A worker's external services: media hosts, the object store and the speech provider."""

    transport: Transport
    store: MediaStore
    provider: SpeechProvider
    backoff: Backoff = Backoff()
    speech_options: SpeechOptions = SpeechOptions()
    common_headers: Mapping[str, str] = field(default_factory=dict)


def create_recorded_services(archive: Archive) -> Services:
    """Create services that replay the archive's recorded responses without network access."""
    replies = archive.read(MEDIA_REPLIES)
    return Services(
        RecordedTransport(replies),
        RecordedStore(archive.read(MEDIA_OBJECTS), replies),
        RecordedProvider(archive.read(SPEECH_RESPONSES)),
    )


@dataclass(frozen=True)
class Batch:
    """Full video rows passed between a worker's stages, each with its latest `report`.

    Rows are reloaded only if another writer has modified the lanes in `scope` since version
    `as_saved`, and only from those lanes. Queues built for specific lanes have per-lane `sizes`.
    """

    rows: DataFrame
    scope: Scope
    as_saved: tuple
    sizes: Counter = field(default_factory=Counter)
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def claimed(self) -> DataFrame:
        """The successfully claimed videos. Only valid immediately after a claim."""
        return self.rows.filter("applied").select(VIDEOS.columns)

    @property
    def reports(self) -> DataFrame:
        """Each video's latest stage and `result`, and its final `outcome` if it has one."""
        return self.rows.select(col("id").alias("video_id"), *LANE_KEY, "report.*")

    def stopping(self, condition: Column) -> "Batch":
        """Return a batch in which matching videos have a fatal outcome and skip all later stages."""
        fatal_report = when(condition, _stage_report(outcome=lit(FATAL)))
        return replace(
            self, rows=self.rows.withColumn("report", coalesce(fatal_report, "report"))
        )

    def current(self, tables: Tables) -> DataFrame:
        """Return the batch's rows, reloading them from `tables` if they are stale."""
        if tables.depend_on(VIDEOS, self.scope) == self.as_saved:
            return self.rows.select(*VIDEOS.columns, "report")
        return tables.read(VIDEOS, self.scope).join(
            self.rows.select("id", "report"), "id"
        )

    def save(self, tables: Tables, rows: DataFrame) -> "Batch":
        """Save the rows produced by a step and return the updated batch."""
        saved = coalesce_if_small(tables.hold(VIDEOS, rows, self.name))
        return replace(self, rows=saved, as_saved=tables.depend_on(VIDEOS, self.scope))


@dataclass(frozen=True)
class Worker:
    """Processes batches of videos stage by stage. `lanes` supplies the request headers.

    Each stage commits its claims, calls the services, then commits the results. Claims lock out
    other workers, and the stuck-video reset releases them if this worker stops midway. Only the
    batch's own rows are written until the last stage merges them into their partitions.
    """

    catalog: Catalog
    services: Services
    clock: Clock = system_clock
    limits: Limits = Limits()
    name: str = "spark"
    lanes: DataFrame | None = None

    def take(self, condition: Column) -> Batch:
        """Return a batch of all videos that currently match the condition."""
        tables = self.catalog.current()
        rows = (
            tables.read(VIDEOS).filter(condition).withColumn("report", _stage_report())
        )
        return Batch(rows, None, tables.depend_on(VIDEOS))

    def take_queue(self, lanes: list[Lane] | None = None) -> Batch:
        """Return the next batch of queued videos. If `lanes` is given, read only their partitions."""
        tables = self.catalog.current()
        limits = self.limits
        scope = None if lanes is None else lane_scope(tables.spark, lanes)
        videos = tables.read(VIDEOS, scope).filter(
            "true" if lanes is None else is_in_lanes(lanes)
        )
        queued = lifecycle.build_work_queue(
            coalesce_if_small(videos), limits.queue_limit, limits.max_retries
        )
        sizes = count_by_key(LANE_KEY, len(lanes or ()), lanes is not None)
        rows, metrics = materialize_with_metrics(
            queued.select(VIDEOS.columns), "queue", sizes=sizes
        )
        version = tables.depend_on(VIDEOS, scope)
        batch_rows = rows.withColumn("report", _stage_report())
        return Batch(batch_rows, scope, version, to_counter(metrics["sizes"]))

    def claim_downloads(self, batch: Batch) -> Batch:
        """Claim the videos in a batch that are eligible for download."""
        return self._claim(batch, lifecycle.move(DOWNLOADING, CLAIMABLE_STATUSES))

    def claim_transcriptions(self, batch: Batch) -> Batch:
        """Claim the videos in a batch that are eligible for transcription."""
        is_eligible = lifecycle.is_transcribable(self.limits.max_retries)
        return self._claim(
            batch, when(is_eligible, lifecycle.move(TRANSCRIBING, [DOWNLOADED]))
        )

    def download(
        self, batch: Batch, recorder: Recorder | None = None, last: bool = True
    ) -> Batch:
        """Claim, probe, copy and validate media. Videos still not transcribable afterwards are skipped."""
        services, batch = self.services, self.claim_downloads(batch)
        lanes = LANES.read(self.catalog.spark) if self.lanes is None else self.lanes
        requests = media.with_headers(
            media.get_media_locations(batch.claimed), lanes, services.common_headers
        )
        probed = media.probe_media(requests, services.transport, services.backoff)
        results = media.store_media(probed, services.store)
        outcome = when(
            ~null_to_false(lifecycle.is_transcribable(self.limits.max_retries)), SKIPPED
        )

        def save_results(tables: Tables) -> Batch:
            rows = batch.current(tables)
            updated = self._settled(
                rows, results, "download", lifecycle.download_transition(), outcome
            )
            return _save_stage(
                tables, batch.save(tables, updated), "download", recorder, last
            )

        return self.catalog.commit(save_results)

    def transcribe(self, batch: Batch, recorder: Recorder | None = None) -> Batch:
        """Claim and transcribe videos, reusing existing non-blank transcripts.

        Transcripts are saved in the same commit that marks their videos as completed.
        """
        stage, batch = "transcription", self.claim_transcriptions(batch)
        claimed = transcripts.select_stored_media(batch.claimed)
        # The claims stop other workers from changing these videos, even if they write to the same buckets.
        snapshot = self.catalog.current()
        existing_transcripts = snapshot.peek(
            TRANSCRIPTS, snapshot.parts_of(TRANSCRIPTS, claimed)
        )
        media_status = materialize(
            transcripts.with_transcript_status(claimed, existing_transcripts), "media"
        )
        untranscribed = media_status.filter("NOT has_text")
        provider_output = transcripts.transcribe(
            untranscribed, self.services.provider, self.services.speech_options
        )
        responses = materialize(provider_output, "responses")
        results = transcripts.build_transcription_results(
            media_status.filter("has_text"), responses
        )
        outcome = when(col("applied"), COMPLETED).otherwise(SKIPPED)

        def update_videos(tables: Tables) -> Batch:
            rows = batch.current(tables)
            updated = self._settled(
                rows, results, stage, lifecycle.transcription_transition(), outcome
            )
            return _save_stage(
                tables, batch.save(tables, updated), stage, recorder, last=True
            )

        def save_results(tables: Tables) -> Batch:
            new_transcripts = transcripts.as_transcripts(
                responses.filter("outcome = 'ok'"), self.clock()
            )
            upsert_transcripts = partial(tables.merge, TRANSCRIPTS, new_transcripts)
            return run_concurrently(
                self.catalog.spark, partial(update_videos, tables), upsert_transcripts
            )[0]

        return self.catalog.commit(save_results)

    def process_queue(self, queue: Batch) -> Batch:
        """Download and then transcribe the queued videos, giving each an `outcome`.

        Videos that neither stage could claim are skipped, and failures are isolated per video.
        """
        return self.transcribe(self.download(queue, last=False))

    def _claim(self, batch: Batch, transition: Column) -> Batch:
        def save_claims(tables: Tables) -> Batch:
            updated = self._moved(
                batch.current(tables), when(isnull("report.outcome"), transition)
            )
            return batch.save(tables, updated.drop("verdict"))

        return self.catalog.commit(save_claims)

    def _settled(
        self,
        videos: DataFrame,
        results: DataFrame,
        stage: str,
        transition: Column,
        outcome: Column,
    ) -> DataFrame:
        """Apply stage results to videos. A success whose transition is rejected counts as a failure."""
        succeeded = col("succeeded")
        joined = videos.join(results, col("id") == col("video_id"), "left")
        updated = self._moved(joined, when(succeeded.isNotNull(), transition))
        has_conflict = succeeded & ~col("applied")
        report = _stage_report(
            stage=lit(stage),
            result=col("result"),
            succeeded=succeeded & ~has_conflict,
            status_code=col("status_code"),
            error_message=when(has_conflict, CONCURRENT_UPDATE_ERROR).otherwise(
                col("error_message")
            ),
            finished_at=timestamp_literal(self.clock()),
            outcome=when(~succeeded | has_conflict, FAILED).otherwise(outcome),
        )
        latest_report = nvl2("report.outcome", "report", report).alias("report")
        return updated.select(*VIDEOS.columns, latest_report)

    def _moved(self, videos: DataFrame, transition: Column) -> DataFrame:
        return lifecycle.apply_transition(
            videos, transition, self.clock(), self.limits.max_retries
        )


def _stage_report(**values: Column) -> Column:
    """Build a struct of a video's stage result and outcome. Omitted fields are null."""
    _, *fields = (STAGE_RESULTS.types | {"outcome": "string"}).items()
    return named_struct(
        **{name: lit(values.get(name)).cast(data_type) for name, data_type in fields}
    )


def _save_stage(
    tables: Tables, batch: Batch, stage: str, recorder: Recorder | None, last: bool
) -> Batch:
    reports = batch.reports.filter(col("stage") == stage)
    writes = [
        lambda: tables.append(STAGE_RESULTS, reports.filter("result IS NOT NULL"))
    ]
    if recorder:
        writes.append(lambda: recorder(tables, reports.filter("outcome IS NOT NULL")))
    if last:
        writes.append(lambda: tables.release(VIDEOS, batch.name))
    run_concurrently(reports.sparkSession, *writes)
    return batch
