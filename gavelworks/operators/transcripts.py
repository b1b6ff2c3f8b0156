"""Transcription: calling a speech provider, parsing its responses and merging the results."""

import json
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    nvl2,
    when,
    zeroifnull,
)

from gavelworks.domain import COMPLETED, DOWNLOADED, LANE_KEY, MAX_RETRIES, TRANSCRIBING
from gavelworks.functions.binding import null_to_false, unpack
from gavelworks.functions.dates import (
    SECOND,
    timestamp_literal,
    micros_between,
    format_utc_date,
)
from gavelworks.functions.documents import (
    INVALID_JSON,
    TOO_LARGE,
    may_be_too_large,
    number_at,
    parse_document,
    string_at,
    parse_failure_reason,
)
from gavelworks.functions.errors import NO_RESPONSE_MESSAGE
from gavelworks.functions.naming import media_url, stable_id
from gavelworks.functions.numbers import integer_divide
from gavelworks.functions.text import has_text, null_to_empty
from gavelworks.operators.lifecycle import apply_transition, has_retries_left, move
from gavelworks.operators.ordered import exact_percentile, with_value_ranks
from gavelworks.operators.skew import (
    deduplicate_and_join,
    repartition_if_small,
    with_group_totals,
    with_payloads,
)
from gavelworks.session import is_tiny
from gavelworks.sources.folders import materialize
from gavelworks.sources.speech import SpeechOptions, SpeechProvider
from gavelworks.sources.tables import TRANSCRIPTS

DEFAULT_LANGUAGE = "en"

# Only the first alternative of a response's first channel is used.
_CHANNEL_PATH = "$.results.channels[0]"
_TOP_ALTERNATIVE_PATH = f"{_CHANNEL_PATH}.alternatives[0]"
_RESPONSE_FIELDS = {
    "text": lambda doc: null_to_empty(
        string_at(doc, f"{_TOP_ALTERNATIVE_PATH}.transcript")
    ),
    "language": lambda doc: coalesce(
        string_at(doc, f"{_CHANNEL_PATH}.detected_language"), lit(DEFAULT_LANGUAGE)
    ),
    "detected_language": lambda doc: string_at(
        doc, f"{_CHANNEL_PATH}.detected_language"
    ),
    "confidence": lambda doc: number_at(doc, f"{_TOP_ALTERNATIVE_PATH}.confidence"),
    "duration": lambda doc: number_at(doc, "$.metadata.duration"),
}


def with_response_fields(responses: DataFrame, *field_names: str) -> DataFrame:
    """Add `is_good` (status 200 and valid JSON) and the given fields, which are null if it is false."""

    def extract_fields(document: Column) -> dict[str, Column]:
        is_valid = document.isNotNull()
        values = {
            name: when(is_valid, _RESPONSE_FIELDS[name](document))
            for name in field_names
        }
        return {"is_good": is_valid, **values}

    success_json = when(col("status_code") == 200, col("raw_json"))
    return responses.select("*", unpack(parse_document(success_json), extract_fields))


def extract_transcripts(responses: DataFrame) -> DataFrame:
    """Add `is_good`, `text` and `language`. Valid responses default to empty text and English."""
    return with_response_fields(responses, "text", "language")


def select_stored_media(videos: DataFrame) -> DataFrame:
    """Select the columns a speech provider needs to transcribe stored videos."""
    return videos.select(
        col("id").alias("video_id"),
        col("s3_key").alias("location"),
        media_url().alias("media_url"),
    )


def transcribe(
    media: DataFrame, provider: SpeechProvider, options: SpeechOptions = SpeechOptions()
) -> DataFrame:
    """Return one response or error per recording, with its `outcome` and the `options` used."""
    responses = extract_transcripts(provider.transcribe(media, options))
    has_no_response = col("provider").isNull()
    outcome = (
        when(has_no_response, "no_answer")
        .when(col("provider") != provider.name, "unsupported_provider")
        .when(~null_to_false(col("status_code") == 200), "error")
        .when(col("is_good"), "ok")
        .when(may_be_too_large(col("raw_json")), TOO_LARGE)
        .otherwise("bad_json")
    )
    return responses.withColumns(
        {
            "outcome": outcome,
            "error_message": when(has_no_response, NO_RESPONSE_MESSAGE).otherwise(
                col("error_message")
            ),
            "text": when(outcome == "ok", col("text")),
            "language": when(outcome == "ok", col("language")),
            "options": lit(json.dumps(asdict(options))),
        }
    ).drop("is_good")


def build_transcription_results(reused: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one `result` per response and per `video_id` whose existing transcript is reused.

    Only provider errors are passed on to the retry rules, since retrying an unusable response
    would give the same result.
    """
    result = coalesce("outcome", lit("reused"))
    is_error = result.isin("error", "no_answer")
    message = (
        when(is_error, col("error_message"))
        .when(
            result == "unsupported_provider",
            "The answer came from an unsupported provider",
        )
        .when(result == "bad_json", "The answer is not valid JSON")
        .when(result == TOO_LARGE, "The answer is too large to be read")
    )
    return responses.unionByName(
        reused.select("video_id"), allowMissingColumns=True
    ).select(
        "video_id",
        result.alias("result"),
        result.isin("ok", "reused").alias("succeeded"),
        when(is_error, col("status_code")).alias("status_code"),
        message.alias("error_message"),
    )


def filter_nonempty_transcripts(transcripts: DataFrame) -> DataFrame:
    """Return transcripts with non-blank text. Blank ones count as not transcribed."""
    return transcripts.filter(has_text(col("text")))


def with_transcript_status(media: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Add the transcript `id`, if any, and a `has_text` flag for each `video_id`.

    Usually none of the videos has a transcript, so checking ids first avoids scanning the text column.
    """
    matched = transcripts.join(media, "video_id", "left_semi")
    if not is_tiny(transcripts) and matched.isEmpty():
        matched = matched.limit(0)
    statuses = matched.select("video_id", "id", has_text(col("text")).alias("has_text"))
    return media.join(statuses, "video_id", "left").fillna({"has_text": False})


def skip_transcribed(
    videos: DataFrame,
    transcripts: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Mark stored videos that already have text as completed, and flag the rest for transcription."""
    statuses = [DOWNLOADED, TRANSCRIBING]
    state = when(has_text(col("text")), "present").otherwise("blank")
    states = transcripts.select(
        col("video_id").alias("id"), state.alias("transcript_state")
    )
    flagged = (
        videos.filter(col("status").isin(statuses) & has_retries_left(max_retries))
        .join(states, "id", "left")
        .fillna({"transcript_state": "absent"})
        .withColumn("needs_transcription", col("transcript_state") != "present")
    )
    transition = when(~col("needs_transcription"), move(COMPLETED, statuses))
    return apply_transition(flagged, transition, as_of, max_retries)


def lookup_transcripts(requests: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Left join transcripts to requests with distinct `video_id`s, and add `transcript_found`."""
    content = transcripts.select(
        "video_id", lit(True).alias("transcript_found"), "provider", "language", "text"
    )
    joined = requests.join(
        content.join(requests, "video_id", "left_semi"), "video_id", "left"
    )
    return joined.fillna({"transcript_found": False})


def invalid_response_reason() -> Column:
    """Return the reason an invalid response produced no text."""
    provider_error = when(~null_to_false(col("status_code") == 200), "provider_error")
    return provider_error.otherwise(parse_failure_reason(col("raw_json")))


def validate_responses(responses: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each distinct response's ids and rejection `reason`, if any, without shuffling its text."""
    invalid_reason = when(~col("is_good"), invalid_response_reason()).alias("fault")
    validated = with_response_fields(repartition_if_small(responses)).select(
        "response_id", "video_id", invalid_reason
    )
    video_ids = videos.select(col("id").alias("video_id"), "id")
    reason = coalesce("fault", when(isnull("id"), "unknown_video")).alias("reason")
    joined = deduplicate_and_join(validated, video_ids, ["video_id"], "response_id")
    return joined.select("response_id", "video_id", reason)


def get_latest_valid_responses(validated: DataFrame) -> DataFrame:
    """Return the highest `response_id` per video among the responses that passed validation."""
    valid_responses = validated.filter(isnull("reason"))
    return valid_responses.groupBy("video_id").agg(
        F.max("response_id").alias("response_id")
    )


def with_transcript_ids(
    results: DataFrame, transcripts: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the transcript `id`, `created_at` and `change` type. Expects one result per video.

    Replacing a transcript overwrites everything but its id, even if the new text is empty.
    """
    existing_ids = transcripts.select("video_id", "id").join(
        results, "video_id", "left_semi"
    )
    return as_transcripts(results.join(existing_ids, "video_id", "left"), as_of)


def as_transcripts(results: DataFrame, as_of: datetime) -> DataFrame:
    """Like `with_transcript_ids`, for results that already have the existing transcript `id` or null."""
    return results.withColumns(
        {
            "change": nvl2("id", lit("replaced"), lit("inserted")),
            "id": coalesce("id", stable_id("transcript", col("video_id"))),
            "created_at": timestamp_literal(as_of),
        }
    )


def compute_transcript_changes(
    transcripts: DataFrame,
    selected_ids: DataFrame,
    responses: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the transcripts to upsert, with their `change` type, given one `response_id` per video.

    Changes are resolved on ids first, so each JSON payload is moved only once and parsed last.
    """
    changes = with_transcript_ids(selected_ids, transcripts, as_of)
    extracted = extract_transcripts(with_payloads(changes, responses, "response_id"))
    return extracted.select(*TRANSCRIPTS.columns, "change")


def hearing_month() -> Column:
    """Return a video's UTC hearing month as yyyy-MM, or 'unknown'."""
    return format_utc_date(col("hearing_date"), "yyyy-MM", missing="unknown").alias(
        "hearing_month"
    )


def transcript_turnaround(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Compute transcript coverage and exact turnaround percentiles per lane and hearing month."""
    group_cols = [*LANE_KEY, "hearing_month"]
    transcribed = filter_nonempty_transcripts(transcripts).selectExpr(
        "video_id", "created_at AS transcribed_at"
    )
    delay_micros = micros_between(col("created_at"), col("transcribed_at"))
    delay_seconds = when(delay_micros >= 0, integer_divide(delay_micros, SECOND))
    histogram = (
        videos.join(transcribed, col("id") == col("video_id"), "left")
        .groupBy(*LANE_KEY, hearing_month(), delay_seconds.alias("delay"))
        .agg(count("*").alias("n_videos"), count("video_id").alias("n_transcribed"))
    )
    return (
        with_value_ranks(histogram, group_cols, "delay", "n_videos")
        .groupBy(group_cols)
        .agg(
            F.sum("n_videos").alias("n_videos"),
            F.sum("n_transcribed").alias("n_transcribed"),
            (F.sum("n_transcribed") / F.sum("n_videos")).alias("coverage"),
            exact_percentile("delay", 50).alias("median_seconds"),
            exact_percentile("delay", 90).alias("p90_seconds"),
        )
    )


def speech_usage(responses: DataFrame) -> DataFrame:
    """Aggregate calls, errors, audio duration and duplicate billed usage per provider and day."""
    usage_day = format_utc_date(col("received_at"), "yyyy-MM-dd", missing="unknown")
    billed_url = when(col("is_good"), col("media_url"))
    calls = materialize(
        with_response_fields(repartition_if_small(responses), "duration", "confidence")
        .withColumns({"usage_day": usage_day, "url": billed_url})
        .select(
            "response_id",
            "provider",
            "usage_day",
            "is_good",
            "url",
            "duration",
            "confidence",
        )
        .distinct(),
        "speech-calls",
    )
    is_repeat = col("url").isNotNull() & (col("response_id") > col("first_id"))
    return (
        with_group_totals(
            calls, ["url"], ["response_id"], first_id=(F.min, col("response_id"))
        )
        .groupBy("provider", "usage_day")
        .agg(
            count("*").alias("n_calls"),
            count_if(~col("is_good")).alias("n_errors"),
            zeroifnull(F.sum("duration")).alias("audio_seconds"),
            count_if(is_repeat).alias("n_repeats"),
            zeroifnull(F.sum(when(is_repeat, col("duration")))).alias("repeat_seconds"),
            avg("confidence").alias("mean_confidence"),
        )
    )
