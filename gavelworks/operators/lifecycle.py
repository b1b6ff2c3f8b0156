"""The state machine of a video.

    pending -> downloading -> downloaded -> transcribing -> completed
       any of the first four -> failed (tried again while retries last) or permanent_failure

Operators return the catalog rows that they address, with all columns as they are afterwards and
an `applied` flag. `changes` picks the rows to save.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gavelworks.domain import (
    CLAIMABLE_STATUSES,
    COMPLETED,
    DOWNLOADED,
    DOWNLOADING,
    FAILED,
    IN_FLIGHT_STATUSES,
    LANE_KEY,
    MAX_RETRIES,
    PERMANENT_FAILURE,
    QUEUE_LIMIT,
    STORED_STATUSES,
    STUCK_HOURS,
    TERMINAL_STATUSES,
    TRANSCRIBING,
    ACTIVE_STATUSES,
    VIDEO_STATUSES,
)
from gavelworks.functions.binding import null_to_false, named_struct
from gavelworks.functions.dates import timestamp_literal
from gavelworks.functions.errors import error_rule, is_retryable
from gavelworks.functions.text import is_non_empty, null_to_empty
from gavelworks.operators.skew import top_k
from gavelworks.sources.tables import VIDEOS

# Texts that end up in `last_error`: the steps that can fail, and the fixed messages.
DOWNLOAD_CONTEXT = "Upload failed"
TRANSCRIPTION_CONTEXT = "Transcription Step"
PREFLIGHT_CONTEXT = "Pre-flight Check"
NO_LOCATION_ERROR = "Valid presigned S3 URL is required."
STUCK_ERROR = "Auto-Reset: Job stuck in processing state"
MANUAL_REVIEW_PREFIX = "Manual Review: "

TRANSITION_FIELDS = ["new_status", "allowed", "s3_key", "last_error", "increment_retry"]


def has_retries_left(max_retries: int = MAX_RETRIES) -> Column:
    """Condition: the video may still be moved. An unknown count leaves it none."""
    return col("retry_count") < max_retries


def is_claimable(max_retries: int = MAX_RETRIES) -> Column:
    """Condition: the video is ready to be downloaded."""
    return col("status").isin(CLAIMABLE_STATUSES) & has_retries_left(max_retries)


def is_transcribable(max_retries: int = MAX_RETRIES) -> Column:
    """Condition: the video is stored, says where, and is ready to be transcribed."""
    return (
        (col("status") == DOWNLOADED)
        & (col("s3_key") != "")
        & has_retries_left(max_retries)
    )


def is_waiting(max_retries: int = MAX_RETRIES) -> Column:
    """Condition: the video belongs in its lane's queue."""
    return ~col("status").isin(TERMINAL_STATUSES) & has_retries_left(max_retries)


def is_abandoned(max_retries: int = MAX_RETRIES) -> Column:
    """Condition: the video failed and has used up its retries."""
    return (col("status") == FAILED) & (col("retry_count") >= max_retries)


def is_stuck(as_of: datetime, hours: float = STUCK_HOURS) -> Column:
    """Condition: a worker claimed the video more than `hours` ago and never reported back."""
    cutoff = timestamp_literal(as_of - timedelta(hours=hours))
    return col("status").isin(IN_FLIGHT_STATUSES) & (col("updated_at") < cutoff)


def build_work_queue(
    videos: DataFrame, limit: int = QUEUE_LIMIT, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Each lane's oldest waiting videos with their `queue_position`; undated ones come last."""
    oldest_first = [asc_nulls_last("hearing_date"), asc("external_id")]
    return top_k(
        videos.filter(is_waiting(max_retries)),
        LANE_KEY,
        oldest_first,
        limit,
        "queue_position",
    )


def move(
    new_status: Column | str,
    allowed: list[str],
    s3_key: Column | None = None,
    last_error: Column | None = None,
    increment_retry: Column | bool = False,
) -> Column:
    """A request to change the status of a video that is in one of the `allowed` statuses."""
    return named_struct(
        new_status=lit(new_status),
        allowed=lit(allowed).cast("array<string>"),
        s3_key=lit(s3_key).cast("string"),
        last_error=lit(last_error).cast("string"),
        increment_retry=lit(increment_retry),
    )


def failure_transition(context: Column, status_code: Column, message: Column) -> Column:
    """The move after an error: a retry if it may pass, otherwise the end of the road."""
    text = null_to_empty(message)
    retry = is_retryable(status_code, message)
    labeled = when(~text.contains(context), concat(lit("["), context, lit("] "), text))
    new_status = when(retry, FAILED).otherwise(PERMANENT_FAILURE)
    return move(
        new_status,
        ACTIVE_STATUSES,
        last_error=labeled.otherwise(text),
        increment_retry=retry,
    )


def check_transition(
    wanted: Column, status: Column, retry_count: Column, max_retries: int
) -> Column:
    """'applied' if a video in this state accepts the move, otherwise why it does not."""
    allowed = wanted["allowed"]
    return (
        when(status.isNull(), "missing")
        .when(
            allowed.isNotNull() & ~null_to_false(array_contains(allowed, status)),
            "wrong_status",
        )
        .when(~null_to_false(retry_count < max_retries), "no_retries")
        .when(wanted["new_status"].isin(VIDEO_STATUSES), "applied")
        .otherwise("invalid_status")
    )


def apply_transition(
    videos: DataFrame, wanted: Column, as_of: datetime, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Try a move on every row, adding its `verdict`.

    A move keeps the stored location unless it brings one, and always replaces the last error.
    """
    verdict = check_transition(
        col("move"), col("status"), col("retry_count"), max_retries
    )
    judged = videos.withColumn("move", wanted).withColumn("verdict", verdict)
    return _update_where(
        judged,
        col("verdict") == "applied",
        status=col("move.new_status"),
        s3_key=coalesce("move.s3_key", "s3_key"),
        last_error=col("move.last_error"),
        retry_count=col("retry_count")
        + null_to_false(col("move.increment_retry")).cast("int"),
        updated_at=timestamp_literal(as_of),
    ).drop("move")


def lookup_videos(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Add the catalog row, or nulls, to requests with distinct `video_id`s."""
    return requests.join(videos, col("video_id") == col("id"), "left")


def transition(
    videos: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Try the `move` of each request on its `video_id`, at most one per video."""
    return apply_transition(
        lookup_videos(requests, videos), col("move"), as_of, max_retries
    )


def get_changed_videos(addressed: DataFrame) -> DataFrame:
    """The videos of an operator's result that have to be saved.

    Asking for an `id` turns the lookup into an inner join, so that a few requests are broadcast
    instead of the catalog being shuffled.
    """
    return addressed.filter("id IS NOT NULL AND applied").select(VIDEOS.columns)


def get_first_transitions(commands: DataFrame) -> DataFrame:
    """Each video's earliest transition command as a request, and how many more are waiting."""
    return (
        commands.filter((col("command") == "transition") & col("video_id").isNotNull())
        .select("video_id", "seq", struct(*TRANSITION_FIELDS).alias("move"))
        .distinct()
        .groupBy("video_id")
        .agg(
            F.min("seq").alias("seq"),
            (count("*") - 1).alias("n_deferred"),
            min_by("move", "seq").alias("move"),
        )
    )


def claim_downloads(
    videos: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Claim the requested videos for download, and `route` those that cannot be claimed."""
    found = lookup_videos(_distinct_ids(requests), videos)
    route = (
        when(col("id").isNull(), "missing")
        .when(col("applied"), "claimed")
        .when(
            col("status").isin(STORED_STATUSES) & is_non_empty(col("s3_key")),
            "already_stored",
        )
        .otherwise("skipped")
    )
    claimed = apply_transition(
        found, move(DOWNLOADING, CLAIMABLE_STATUSES), as_of, max_retries
    )
    return claimed.withColumn("route", route)


def as_success_results(rows: DataFrame) -> DataFrame:
    """Rows with a `video_id` as results of a stage that went well."""
    no_error = {
        "status_code": lit(None).cast("int"),
        "error_message": lit(None).cast("string"),
    }
    return rows.withColumns({"succeeded": lit(True), **no_error})


def download_transition() -> Column:
    """The move for a download's result, by `succeeded`, `object_key` and its error."""
    return _result_transition(
        move(DOWNLOADED, [DOWNLOADING], s3_key=col("object_key")), DOWNLOAD_CONTEXT
    )


def transcription_transition() -> Column:
    """The move for a transcription's result, by `succeeded` and its error."""
    return _result_transition(move(COMPLETED, [TRANSCRIBING]), TRANSCRIPTION_CONTEXT)


def finish_downloads(
    videos: DataFrame,
    results: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Record the `object_key` of each result that `succeeded`, and the error of the others."""
    requests = results.select("video_id", download_transition().alias("move"))
    return transition(videos, requests, as_of, max_retries)


def claim_transcriptions(
    videos: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Claim videos for transcription. A request without a media `location` fails its video."""
    found = lookup_videos(requests.select("video_id", "location"), videos)
    claimed = apply_transition(
        found, move(TRANSCRIBING, [DOWNLOADED, FAILED]), as_of, max_retries
    )
    route = (
        when(~is_non_empty(col("location")), "no_location")
        .when(col("applied"), "claimed")
        .when(col("id").isNull(), "missing")
        .when(col("status") == COMPLETED, "already_completed")
        .otherwise("skipped")
    )
    can_fail = col("status").isin(ACTIVE_STATUSES) & has_retries_left(max_retries)
    checked = _update_where(
        claimed.withColumn("route", route),
        (col("route") == "no_location") & can_fail,
        status=PERMANENT_FAILURE,
        last_error=f"[{PREFLIGHT_CONTEXT}] {NO_LOCATION_ERROR}",
        updated_at=timestamp_literal(as_of),
    )
    return checked.withColumn("applied", col("applied") | (col("route") == "claimed"))


def finish_transcriptions(
    videos: DataFrame,
    results: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Complete the video of each result that `succeeded`, and record the error of the others."""
    requests = results.select("video_id", transcription_transition().alias("move"))
    return transition(videos, requests, as_of, max_retries)


def classify_errors(errors: DataFrame) -> DataFrame:
    """Add the `rule_no` that recognizes each error and whether it is `retryable`."""
    error = col("status_code"), col("error_message")
    return errors.withColumns(
        {"rule_no": error_rule(*error), "retryable": is_retryable(*error)}
    )


def record_failures(
    videos: DataFrame,
    errors: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Record each video's earliest error. Later ones would find it failed and be rejected."""
    error = struct("context", "status_code", "error_message")
    earliest = (
        errors.filter(col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.min("outcome_id").alias("outcome_id"),
            min_by(error, "outcome_id").alias("error"),
        )
        .select("video_id", "outcome_id", "error.*")
    )
    failure = failure_transition(
        col("context"), col("status_code"), col("error_message")
    )
    known = earliest.join(videos, col("video_id") == col("id"))
    return apply_transition(known, failure, as_of, max_retries)


def reset_stuck(
    videos: DataFrame, as_of: datetime, hours: float = STUCK_HOURS
) -> DataFrame:
    """Release the videos that an interrupted run left in flight. This costs them no retry."""
    stuck = videos.filter(is_stuck(as_of, hours))
    return _update_all(
        stuck,
        status=FAILED,
        last_error=STUCK_ERROR,
        updated_at=timestamp_literal(as_of),
    )


def released(videos: DataFrame, stuck: Column, as_of: datetime) -> DataFrame:
    """All videos, with those that meet a condition changed as by `reset_stuck`."""
    reset = _update_where(
        videos,
        stuck,
        status=FAILED,
        last_error=STUCK_ERROR,
        updated_at=timestamp_literal(as_of),
    )
    return reset.drop("applied")


def reset_retries(
    videos: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Give videos their retries back; `revived` marks those that can now be queued again."""
    named = videos.join(
        _distinct_ids(requests), col("id") == col("video_id"), "left_semi"
    )
    revived = ~col("status").isin(TERMINAL_STATUSES) & ~null_to_false(
        has_retries_left(max_retries)
    )
    return _update_all(
        named, revived=revived, retry_count=0, updated_at=timestamp_literal(as_of)
    )


def manual_review_error(reason: Column) -> Column:
    """The `last_error` of a video that a person took out of processing."""
    return concat(lit(MANUAL_REVIEW_PREFIX), null_to_empty(reason))


def mark_permanent_failure(videos: DataFrame, requests: DataFrame) -> DataFrame:
    """Take videos out of processing whatever their state; the `reason` of highest `seq` is kept."""
    reasons = requests.groupBy(col("video_id").alias("id")).agg(
        max_by("reason", "seq").alias("reason")
    )
    return _update_all(
        videos.join(reasons, "id"),
        previous_status=col("status"),
        status=PERMANENT_FAILURE,
        last_error=manual_review_error(col("reason")),
    )


def _distinct_ids(requests: DataFrame) -> DataFrame:
    return requests.select("video_id").filter(col("video_id").isNotNull()).distinct()


def _result_transition(success: Column, context: str) -> Column:
    failure = failure_transition(lit(context), col("status_code"), col("error_message"))
    return when(col("succeeded"), success).otherwise(failure)


def _update_where(
    videos: DataFrame, condition: Column, **values: Column | str
) -> DataFrame:
    applied = col("applied")
    return videos.withColumn("applied", null_to_false(condition)).withColumns(
        {
            name: when(applied, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def _update_all(videos: DataFrame, **values: Column | str | int | None) -> DataFrame:
    return videos.withColumns(
        {name: lit(value) for name, value in {**values, "applied": True}.items()}
    )
