"""Queries that generate, store, search and export transcripts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gavelworks.operators import search, transcripts
from gavelworks.operators.lifecycle import is_transcribable
from gavelworks.operators.merging import with_change_type
from gavelworks.operators.skew import repartition_if_small
from gavelworks.plans import transcription
from gavelworks.plans.maintenance import update_videos
from gavelworks.sources import export
from gavelworks.sources.archive import ARCHIVE_TIME, Archive
from gavelworks.sources.folders import scratch_path
from gavelworks.sources.speech import RecordedProvider, SpeechOptions, SpeechProvider
from gavelworks.sources.tables import (
    MEDIA_AUDIO,
    MEDIA_OBJECTS,
    SPEECH_MODEL,
    SPEECH_RESPONSES,
    TRANSCRIPTS,
    VIDEOS,
)

DEFAULT_SEARCHES = ("water budget", "school library funding", "comisión votación")

_RESPONSE_COLUMNS = [
    "outcome",
    "response_id",
    "status_code",
    "error_message",
    "text",
    "language",
]


def skip_transcribed(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Mark stored videos with a non-blank transcript completed; flag the rest for transcription."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS)
    existing_transcripts = archive.read(TRANSCRIPTS)
    decisions = catalog.commit(
        update_videos, transcripts.skip_transcribed, existing_transcripts, as_of
    )
    return decisions.select(
        "id", "transcript_state", "needs_transcription", "status", "last_error"
    )


def transcribe_media(
    spark: SparkSession,
    data_dir: str,
    provider: SpeechProvider | None = None,
    options: SpeechOptions = SpeechOptions(),
) -> DataFrame:
    """Transcribe eligible videos and return one response or error per video."""
    archive = Archive(spark, data_dir)
    pending_media = transcripts.select_stored_media(
        archive.read(VIDEOS).filter(is_transcribable())
    )
    responses = transcripts.transcribe(
        pending_media, provider or _build_recorded_provider(archive), options
    )
    saved_responses = archive.working_catalog().commit(
        transcription.save_responses, responses
    )
    return saved_responses.select(col("video_id").alias("id"), *_RESPONSE_COLUMNS)


def speech_to_text(
    spark: SparkSession, data_dir: str, options: SpeechOptions = SpeechOptions()
) -> DataFrame:
    """Run the archive's speech model on the audio of every stored object."""
    archive = Archive(spark, data_dir)
    model = archive.read(SPEECH_MODEL)
    media = archive.read(MEDIA_OBJECTS), repartition_if_small(archive.read(MEDIA_AUDIO))
    catalog = archive.working_catalog(VIDEOS)
    return catalog.commit(transcription.recognize_store, *media, model, options)


def transcribe_store(
    spark: SparkSession,
    data_dir: str,
    provider: SpeechProvider | None = None,
    options: SpeechOptions = SpeechOptions(),
) -> DataFrame:
    """Transcribe all cataloged media in the object store, deduplicating requests by content.

    If no provider is given, the recorded responses are replayed.
    """
    archive = Archive(spark, data_dir)
    responses = transcription.transcribe_store(
        archive.read(VIDEOS),
        archive.read(MEDIA_OBJECTS),
        provider or _build_recorded_provider(archive),
        options,
    )
    saved_responses = archive.working_catalog().commit(
        transcription.save_responses, responses
    )
    return saved_responses.selectExpr(
        "video_id AS id", "location AS object_key", "transcribed_as", *_RESPONSE_COLUMNS
    )


def extract_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text and language from successful responses, reporting any with invalid JSON."""
    archive = Archive(spark, data_dir)
    responses = archive.read(SPEECH_RESPONSES)
    return archive.working_catalog().commit(transcription.extract_texts, responses)


def upsert_transcripts(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Upsert the latest usable response for each video and return all transcripts."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS, TRANSCRIPTS)
    changes = catalog.commit(
        transcription.merge_responses, archive.read(SPEECH_RESPONSES), as_of
    )
    return with_change_type(catalog.read(TRANSCRIPTS), changes, "video_id").select(
        "video_id",
        "id",
        "provider",
        "language",
        "text",
        "raw_json",
        "created_at",
        "change",
    )


def finish_transcriptions(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_TIME
) -> DataFrame:
    """Save the transcripts of `transcribing` videos that have a response and mark them completed."""
    archive = Archive(spark, data_dir)
    catalog = archive.working_catalog(VIDEOS, TRANSCRIPTS)
    responses = archive.read(SPEECH_RESPONSES)
    finished_videos = catalog.commit(
        transcription.finish_answered_transcriptions, responses, as_of
    )
    transcript_texts = catalog.read(TRANSCRIPTS).selectExpr(
        "video_id AS id", "language", "text"
    )
    return finished_videos.select("id", "applied", "status", "last_error").join(
        transcript_texts, "id"
    )


def transcript_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transcript coverage and turnaround time per lane and hearing month."""
    archive = Archive(spark, data_dir)
    return transcripts.transcript_turnaround(
        archive.read(VIDEOS), archive.read(TRANSCRIPTS)
    )


def speech_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily transcription service usage, including duplicate billed calls."""
    return transcripts.speech_usage(Archive(spark, data_dir).read(SPEECH_RESPONSES))


def transcript_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the inverted index for full-text transcript search."""
    catalog = Archive(spark, data_dir).working_catalog(TRANSCRIPTS)
    return catalog.commit(transcription.build_search_index)


def transcript_search(
    spark: SparkSession, data_dir: str, searches: tuple[str, ...] = DEFAULT_SEARCHES
) -> DataFrame:
    """Return the top ten hearings for each search query, ranked by transcript relevance."""
    archive = Archive(spark, data_dir)
    ranked = search.rank_transcripts(archive.read(TRANSCRIPTS), list(searches))
    return search.with_hearing_details(ranked, archive.read(VIDEOS))


def transcript_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export completed transcripts as JSON Lines partitioned by lane and month; read them back."""
    archive = Archive(spark, data_dir)
    export_root = output_dir or scratch_path(spark, "export")
    documents = search.build_search_documents(
        archive.read(VIDEOS), archive.read(TRANSCRIPTS)
    )
    export.export_documents(documents, export_root)
    return export.read_documents(spark, export_root)


def _build_recorded_provider(archive: Archive) -> SpeechProvider:
    return RecordedProvider(archive.read(SPEECH_RESPONSES))
