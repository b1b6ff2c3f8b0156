"""Speech-to-text providers that add transcription responses to a DataFrame of stored media."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelworks.operators.skew import salted_join, semi_join, with_payloads
from gavelworks.session import coalesce_if_small
from gavelworks.sources.calls import call_per_row, describe_error
from gavelworks.sources.folders import materialize

_RESPONSE_SCHEMA = """response_id bigint, provider string, status_code int, error_message string,
    raw_json string"""


@dataclass(frozen=True)
class SpeechOptions:
    """Transcription options passed to a provider."""

    model: str = "general"
    smart_format: bool = True
    punctuate: bool = True
    detect_language: bool = True


class SpeechProvider(Protocol):
    """Interface for transcribing media. Responses whose provider is not `name` are rejected."""

    name: str

    def transcribe(self, media_df: DataFrame, options: SpeechOptions) -> DataFrame:
        """Add response columns to rows with `video_id`, `location` and `media_url`.

        Adds `response_id`, `provider`, `status_code`, `error_message` and `raw_json`, which are
        null for rows without a response.
        """


@dataclass(frozen=True)
class RecordedProvider:
    """Simulates transcription by replaying the first recorded response for each media URL."""

    responses: DataFrame
    name: str = "asr_main"

    def transcribe(self, media_df: DataFrame, options: SpeechOptions) -> DataFrame:
        """Add the recorded response to each row. `options` is ignored."""
        matched_df = semi_join(
            self.responses.select("media_url", "response_id"), media_df, ["media_url"]
        )
        first_ids_df = (
            coalesce_if_small(matched_df)
            .groupBy("media_url")
            .agg(F.min("response_id").alias("response_id"))
        )
        response_cols = (
            "response_id",
            "provider",
            "status_code",
            "error_message",
            "raw_json",
        )
        responses_df = with_payloads(
            first_ids_df,
            coalesce_if_small(self.responses.select(*response_cols)),
            "response_id",
        )
        return salted_join(
            media_df, materialize(responses_df, "answers"), ["media_url"], ["video_id"]
        )


@dataclass(frozen=True)
class LiveProvider:
    """Runs a speech model or a service client on the executors.

    `connect(options)` is called once per task, so the model is not reloaded for each row. It
    returns a function that maps a storage location to a JSON-serializable response dict. Generate
    any presigned URLs inside that function, so they are fresh when used and never persisted.
    """

    name: str
    connect: Callable[[SpeechOptions], Callable[[str], dict]]
    parallelism: int | None = None

    def transcribe(self, media_df: DataFrame, options: SpeechOptions) -> DataFrame:
        """Add each recording's response, or the error raised while transcribing it.

        A `connect` failure is unrelated to the recordings, so each one gets a retryable error.
        """
        name, connect = self.name, self.connect

        def create_row_handler() -> Callable[[dict], dict]:
            try:
                return partial(_transcribe_row, name, connect(options))
            except Exception as error:
                message = f"Could not connect to {name}: {error!r}"
                return lambda row: {
                    "provider": name,
                    "status_code": 503,
                    "error_message": message,
                }

        return call_per_row(
            media_df, create_row_handler, _RESPONSE_SCHEMA, self.parallelism
        )


def _transcribe_row(provider: str, recognize: Callable[[str], dict], row: dict) -> dict:
    try:
        raw_json = json.dumps(recognize(row["location"]), ensure_ascii=False)
    except Exception as error:
        return {"provider": provider, **describe_error(error)}
    return {"provider": provider, "status_code": 200, "raw_json": raw_json}
