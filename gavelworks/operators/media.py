"""Probe, copy and validate video media. Failures are returned as rows rather than raised."""

import json
from collections.abc import Mapping
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    format_string,
    from_json,
    get,
    isnull,
    least,
    lit,
    lower,
    map_concat,
    map_filter,
    map_keys,
    nullifzero,
    nvl2,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from gavelworks.domain import (
    DOWNLOADED,
    FAILED,
    LANE_KEY,
    MAX_RETRIES,
    MIB,
    MIN_MEDIA_BYTES,
)
from gavelworks.functions.dates import timestamp_literal
from gavelworks.functions.errors import (
    NO_RESPONSE_MESSAGE,
    is_transient,
    is_retryable,
    is_success,
)
from gavelworks.functions.naming import media_url, object_key, url_host
from gavelworks.operators.lifecycle import (
    DOWNLOAD_CONTEXT,
    failure_transition,
    is_claimable,
)
from gavelworks.operators.ordered import exact_percentile, with_value_ranks
from gavelworks.operators.skew import salted_join
from gavelworks.sources.folders import materialize
from gavelworks.sources.http import Backoff, Transport, get_first_responses
from gavelworks.sources.stores import MediaStore
from gavelworks.sources.tables import VIDEOS

_HEADERS_TYPE = "map<string,string>"
_PROBE_ERROR_COLUMNS = ["status_code", "error_message"]


def fetch_pages(
    requests: DataFrame, transport: Transport, backoff: Backoff = Backoff()
) -> DataFrame:
    """Send each request until it succeeds, fails permanently or exhausts its retries.

    Adds `outcome` (ok, fatal or exhausted), `attempts`, `backoff_ms` (total wait, excluding jitter)
    and the fields of the last response.
    """
    responses = col("tries")
    terminal_flags = transform(
        responses, lambda response: ~is_transient(response["status_code"])
    )
    attempt_count = coalesce(
        nullifzero(array_position(terminal_flags, True)), array_size(responses)
    )
    status_code = col("status_code")
    attempts = col("attempts")
    summary = {
        "outcome": when(is_success(status_code), "ok")
        .when(is_transient(status_code), "exhausted")
        .otherwise("fatal"),
        "error_message": when(attempts == 0, NO_RESPONSE_MESSAGE).otherwise(
            col("error_message")
        ),
        "backoff_ms": get(lit([0, *accumulate(backoff.waits_ms)]), attempts),
    }
    return (
        transport.send(requests, backoff)
        .withColumn("attempts", zeroifnull(attempt_count).cast("int"))
        .withColumn("last_try", get(responses, attempts - 1))
        .select(*requests.columns, "attempts", "last_try.*")
        .withColumns(summary)
    )


def with_object_key(videos: DataFrame) -> DataFrame:
    """Add the storage `object_key` for each video's media."""
    key_parts = (col(name) for name in (*LANE_KEY, "slug", "hearing_date"))
    return videos.withColumn("object_key", object_key(*key_parts))


def get_media_locations(videos: DataFrame) -> DataFrame:
    """Return each video's source URL and destination object key.

    The lane key is included so that a source can customize its requests.
    """
    return with_object_key(videos).select(
        "id", *LANE_KEY, media_url().alias("url"), "object_key"
    )


def with_headers(
    media: DataFrame, lanes: DataFrame, default_headers: Mapping[str, str]
) -> DataFrame:
    """Add request `headers` to each row, since hosts may check which site a request comes from.

    Headers are merged in order: `default_headers`, `Origin` and `Referer` derived from the lane's
    `page_prefix`, then the lane's own `headers`. Names are case-insensitive and later values override
    earlier ones.
    """

    def merge_headers(base: Column, overrides: Column) -> Column:
        override_names = transform(map_keys(overrides), lambda name: lower(name))
        inherited = map_filter(
            base, lambda name, _: ~array_contains(override_names, lower(name))
        )
        return coalesce(map_concat(inherited, overrides), base, overrides)

    origin = regexp_extract("page_prefix", r"(?s)\A.*?://[^/?#]*", 0)
    origin_headers = create_map(
        lit("Origin"), origin, lit("Referer"), concat(origin, lit("/"))
    )
    lane_headers = merge_headers(when(origin != "", origin_headers), col("headers"))
    defaults = from_json(lit(json.dumps(dict(default_headers))), _HEADERS_TYPE)
    lane_key = to_json(array(LANE_KEY))
    headers_json = json.dumps(
        dict(lanes.select(lane_key, merge_headers(defaults, lane_headers)).collect())
    )
    headers_by_lane = from_json(lit(headers_json), f"map<string,{_HEADERS_TYPE}>")
    return media.withColumn("headers", coalesce(headers_by_lane[lane_key], defaults))


def probe_media(
    media: DataFrame, transport: Transport, backoff: Backoff = Backoff()
) -> DataFrame:
    """Probe media URLs and add `reachable`, `attempts`, `status_code` and `error_message`.

    HEAD requests are deduplicated by `url` and, if the column is present, `headers`.
    """
    headers_json = to_json("headers") if "headers" in media.columns else lit("{}")
    keyed_media = media.withColumn("sent", headers_json)
    requests = keyed_media.select("url", "sent").dropna().distinct()
    requests = requests.withColumns(
        {"http_method": lit("HEAD"), "headers": from_json("sent", _HEADERS_TYPE)}
    )
    is_reachable = (col("outcome") == "ok").alias("reachable")
    responses = fetch_pages(requests, transport, backoff).select(
        "url", "sent", is_reachable, "attempts", "status_code", "error_message"
    )
    return (
        salted_join(
            keyed_media,
            materialize(responses, "probes"),
            ["url", "sent"],
            spread_by=["id"],
        )
        .withColumn(
            "error_message", nvl2("url", "error_message", lit(NO_RESPONSE_MESSAGE))
        )
        .fillna({"reachable": False, "attempts": 0})
        .select(*media.columns, *responses.columns[2:])
    )


def with_storage_status(media: DataFrame, objects: DataFrame) -> DataFrame:
    """Add `is_stored` and the stored `n_bytes`. An existing object of any size counts as stored."""
    joined = media.join(objects.select("object_key", "n_bytes"), "object_key", "left")
    return joined.withColumn("is_stored", col("n_bytes").isNotNull())


def check_transfer(transfer: Column, min_bytes: int = MIN_MEDIA_BYTES) -> Column:
    """Validate a struct of `n_bytes`, `status_code` and `error_message`; null counts as failed.

    A payload smaller than `min_bytes` is assumed to be an error page rather than a recording.
    """
    n_bytes = zeroifnull(transfer["n_bytes"])
    has_error = transfer["error_message"].isNotNull() | ~is_success(
        transfer["status_code"]
    )
    return (
        when(transfer.isNotNull() & (n_bytes <= 0), "no_data")
        .when(has_error, "transfer_failed")
        .when(n_bytes < min_bytes, "too_small")
        .otherwise("valid")
    )


def transfer_outcome(transfer: Column, min_bytes: int = MIN_MEDIA_BYTES) -> Column:
    """Classify a transfer's final outcome: stored, too_small, fatal or exhausted (still retryable)."""
    message = transfer["error_message"]
    return (
        when(
            transfer.isNull() | is_retryable(transfer["status_code"], message),
            "exhausted",
        )
        .when(message.isNotNull(), "fatal")
        .when(transfer["n_bytes"] < min_bytes, "too_small")
        .otherwise("stored")
    )


def validate_media(transfers: DataFrame, min_bytes: int = MIN_MEDIA_BYTES) -> DataFrame:
    """Add each transfer's `verdict` and its `size_mib`, rounded half up to two decimal places."""
    transfer = struct("n_bytes", "status_code", "error_message")
    size_mib = F.round(
        col("n_bytes").cast("decimal(19,0)") / lit(MIB).cast("decimal(18,0)"), 2
    )
    return transfers.withColumns(
        {
            "verdict": check_transfer(transfer, min_bytes),
            "size_mib": size_mib.cast("double"),
        }
    )


def copy_media(media: DataFrame, store: MediaStore) -> DataFrame:
    """Copy media missing from the store and return a manifest with `transfer` and `verdict`."""
    copied = store.copy(media.join(store.objects, "object_key", "left_anti"))
    return copied.withColumn(
        "verdict", check_transfer(col("transfer"), store.min_bytes)
    )


def store_media(probed_media: DataFrame, store: MediaStore) -> DataFrame:
    """Copy reachable media missing from the store and return each video's `result` and any error."""
    stored_keys = store.objects.select("object_key", lit(True).alias("is_stored"))
    media_status = materialize(
        probed_media.join(stored_keys, "object_key", "left"), "probes"
    )
    is_reachable = col("reachable")
    transfer = col("transfer")
    needs_copy = is_reachable & isnull("is_stored")
    copied = store.copy(
        media_status.filter(needs_copy).drop(
            "attempts", "is_stored", *_PROBE_ERROR_COLUMNS
        )
    )
    transfer_status = check_transfer(transfer, store.min_bytes)
    result = (
        when(~is_reachable, "probe_failed")
        .when(col("is_stored"), "already_stored")
        .when(transfer_status == "valid", "copied")
        .otherwise(transfer_status)
    )
    succeeded = col("result").isin("already_stored", "copied")
    status_code = when(is_reachable, transfer["status_code"]).otherwise(
        col("status_code")
    )
    probe_error = coalesce("error_message", lit("The host refused the probe"))
    error = when(~is_reachable, probe_error).when(~succeeded, _transfer_error(transfer))
    all_media = copied.unionByName(
        media_status.filter(~needs_copy), allowMissingColumns=True
    )
    return all_media.withColumn("result", result).select(
        col("id").alias("video_id"),
        "object_key",
        "result",
        succeeded.alias("succeeded"),
        status_code.alias("status_code"),
        error.alias("error_message"),
    )


def simulate_download_retries(
    videos: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Return each claimable video's final state and attempt count after download retries.

    A video's attempts depend only on the sequence of GET responses for its URL and its remaining
    retries, so all attempts are resolved in a single join instead of one job per attempt.
    """
    claimable = with_object_key(videos.filter(is_claimable(max_retries)))
    min_retry_count = claimable.agg(least(F.min("retry_count"), lit(0))).first()[0]
    transfers = get_first_responses(
        responses.filter("http_method = 'GET'"), max_retries - min_retry_count
    )
    video_responses = salted_join(
        claimable.withColumn("url", media_url()), transfers, ["url"], ["id"]
    )

    def is_terminal(response: Column) -> Column:
        can_retry = is_retryable(response["status_code"], response["error_message"])
        return (check_transfer(response) == "valid") | ~can_retry

    terminal_attempt = nullifzero(array_position(transform("tries", is_terminal), True))
    attempt_count = least(terminal_attempt, max_retries - col("retry_count")).cast(
        "int"
    )
    last_response = col("last_try")
    is_valid = check_transfer(col("last_try")) == "valid"
    failure = failure_transition(
        lit(DOWNLOAD_CONTEXT),
        last_response["status_code"],
        _transfer_error(last_response),
    )
    retry_increment = col("n_rounds") - (col("status") != FAILED).cast("int")
    return (
        video_responses.withColumn("n_rounds", attempt_count)
        .withColumn("last_try", get("tries", col("n_rounds") - 1))
        .withColumn(
            "status", when(is_valid, DOWNLOADED).otherwise(failure["new_status"])
        )
        .withColumns(
            {
                "retry_count": col("retry_count") + retry_increment,
                "s3_key": when(is_valid, col("object_key")).otherwise(col("s3_key")),
                "last_error": when(~is_valid, failure["last_error"]),
                "updated_at": timestamp_literal(as_of),
                "n_bytes": when(is_valid, last_response["n_bytes"]),
            }
        )
        .select(*VIDEOS.columns, "n_rounds", "n_bytes")
    )


def host_reliability(responses: DataFrame) -> DataFrame:
    """Compute counts by status category, total bytes and exact p95 latency per host and method."""
    group_keys = ["host", "http_method"]
    status_code = col("status_code")
    host_responses = responses.withColumn("host", url_host(col("url")))
    counters = {
        "n_replies": count("*"),
        "n_ok": count_if(is_success(status_code)),
        "n_retryable": count_if(is_transient(status_code)),
        "n_fatal": count_if(~is_success(status_code) & ~is_transient(status_code)),
        "total_bytes": F.sum(zeroifnull("n_bytes")),
    }
    histogram = (
        host_responses.select(
            "reply_id", *group_keys, "status_code", "n_bytes", "elapsed_ms"
        )
        .distinct()
        .groupBy(*group_keys, "elapsed_ms")
        .agg(*(counter.alias(name) for name, counter in counters.items()))
    )
    totals = (
        with_value_ranks(histogram, group_keys, "elapsed_ms", "n_replies")
        .groupBy(group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            exact_percentile("elapsed_ms", 95).alias("p95_elapsed_ms"),
        )
    )
    url_counts = host_responses.groupBy(group_keys).agg(
        count_distinct("url").alias("n_urls")
    )
    response_counter, *other_counters = counters
    host_stats = totals.join(url_counts, group_keys)
    return host_stats.select(
        *group_keys, response_counter, "n_urls", *other_counters, "p95_elapsed_ms"
    )


def _transfer_error(transfer: Column) -> Column:
    """Build an invalid transfer's error message, worded so only network errors count as retryable."""
    size_message = format_string(
        "Not a recording: %d bytes received", zeroifnull(transfer["n_bytes"])
    )
    message = coalesce(transfer["error_message"], size_message)
    return when(transfer.isNull(), NO_RESPONSE_MESSAGE).otherwise(message)
