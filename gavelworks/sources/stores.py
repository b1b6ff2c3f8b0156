"""Storage backends for downloaded recordings. Media bytes are never loaded into DataFrame rows."""

import hashlib
import os
import posixpath
import re
import select
import signal
import subprocess
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from threading import Thread
from typing import Protocol

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from gavelworks.domain import MIB, MIN_MEDIA_BYTES
from gavelworks.functions.errors import NO_RESPONSE_MESSAGE, should_retry
from gavelworks.operators.skew import salted_join, semi_join
from gavelworks.session import coalesce_if_small
from gavelworks.sources.calls import call_per_row, describe_error
from gavelworks.sources.folders import write_once
from gavelworks.sources.http import require_web_url
from gavelworks.sources.inventory import STAGING_PREFIX, list_store, store_uri
from gavelworks.sources.pacing import HostLimits, paced

_TRANSFER_SCHEMA = """transfer struct<
    status_code: int, error_message: string, n_bytes: bigint, sha256: string, attempts: int>"""

# A media source streams a recording in chunks using a row's `url` and `headers`, or raises.
MediaSource = Callable[[dict], Iterable[bytes]]


class TransferError(RuntimeError):
    """A failed transfer attempt. A retry can continue the transfer only if it is `resumable`."""

    def __init__(
        self, message: str, status_code: int | None = None, resumable: bool = True
    ):
        super().__init__(message)
        self.status_code = status_code
        self.resumable = resumable


@dataclass(frozen=True)
class ResumableSource:
    """A media source that resumes an interrupted transfer from the last byte received.

    `read_from(row, offset)` yields the bytes from `offset` onward, so none are duplicated, and can
    read the attempt number from the row's `attempt`. Only retryable errors are retried. The final
    error fails the transfer, and only that failure counts against the video's own retry limit.
    """

    read_from: Callable[[dict, int], Iterable[bytes]]
    max_attempts: int = 11
    wait_seconds: float = 5
    sleep: Callable[[float], None] = time.sleep

    def __call__(self, row: dict) -> Iterator[bytes]:
        offset = 0
        for attempt in range(1, self.max_attempts + 1):
            row["attempt"] = attempt
            try:
                for chunk in self.read_from(row, offset):
                    offset += len(chunk)
                    yield chunk
                return
            except Exception as error:
                can_resume = attempt < self.max_attempts and getattr(
                    error, "resumable", True
                )
                if not (can_resume and should_retry(**describe_error(error))):
                    raise
            self.sleep(self.wait_seconds)


class MediaStore(Protocol):
    """Interface for a store that lists its `objects` and ingests new media."""

    objects: DataFrame
    min_bytes: int

    def copy(self, media_df: DataFrame) -> DataFrame:
        """Add `transfer` to rows with `url` and `object_key`; null if nothing was attempted.

        `transfer` is a struct with at least `status_code`, `error_message` and `n_bytes`.
        """


@dataclass(frozen=True)
class RecordedStore:
    """Simulates transfers by replaying the first recorded GET response for each URL."""

    objects: DataFrame
    replies: DataFrame
    min_bytes: int = MIN_MEDIA_BYTES

    def copy(self, media_df: DataFrame) -> DataFrame:
        """Add the recorded `transfer`."""
        response = struct("status_code", "error_message", "n_bytes")
        responses_df = semi_join(
            self.replies.filter(col("http_method") == "GET"), media_df, ["url"]
        )
        transfers_df = (
            coalesce_if_small(responses_df)
            .groupBy("url")
            .agg(min_by(response, "reply_id").alias("transfer"))
        )
        return salted_join(media_df, transfers_df, ["url"], spread_by=["object_key"])


@dataclass(frozen=True)
class AuditedStore:
    """Wraps another store and logs its transfer requests to a Parquet directory."""

    store: MediaStore
    folder: str

    @property
    def objects(self) -> DataFrame:
        """The wrapped store's objects."""
        return self.store.objects

    @property
    def min_bytes(self) -> int:
        """The wrapped store's minimum recording size."""
        return self.store.min_bytes

    def copy(self, media_df: DataFrame) -> DataFrame:
        """Log the requests, then pass exactly the logged rows to the wrapped store."""
        return self.store.copy(
            write_once(media_df, f"{self.folder}/{uuid.uuid4().hex}")
        )

    def requests(self) -> DataFrame:
        """Return all logged requests, as the wrapped store received them."""
        return self.objects.sparkSession.read.parquet(
            self.folder, recursiveFileLookup=True
        )


def http_source(
    row: dict, offset: int = 0, timeout_seconds: float = 30
) -> Iterator[bytes]:
    """Stream a plain media file over HTTP, starting at a byte offset.

    The file's version is stored in the row, so chunks from different versions are never combined.
    If the server ignores the Range header and restarts, the bytes before the offset are skipped.
    """
    headers = dict(row.get("headers") or ()) | (
        {"Range": f"bytes={offset}-"} if offset else {}
    )
    request = urllib.request.Request(require_web_url(row["url"]), headers=headers)
    with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
        range_match = re.match(
            r"bytes (\d+)-\d+/(\d+)?", response.headers.get("Content-Range", "")
        )
        position = int(range_match[1]) if range_match else 0
        size = range_match[2] if range_match else response.headers["Content-Length"]
        version = [size, response.headers["ETag"], response.headers["Last-Modified"]]
        expected_version = row.get("version", version) if offset else version
        has_changed = any(
            old and new and old != new for old, new in zip(expected_version, version)
        )
        if has_changed or position > offset:
            raise TransferError(
                f"{NO_RESPONSE_MESSAGE}: the file changed in mid-transfer",
                resumable=False,
            )
        row["version"] = expected_version
        for chunk in iter(partial(response.read1, MIB), b""):
            yield chunk[max(offset - position, 0) :]
            position += len(chunk)
        if (
            missing_bytes := response.length
            or max(int(size or 0), offset, position) - position
        ):
            raise ConnectionError(
                f"The host closed the stream {missing_bytes} bytes early"
            )


def command_source(
    *command: str, header_option: str = "--add-header", silence_seconds: float = 30
) -> MediaSource:
    """Return a source that streams an external downloader's stdout, for playlists and player pages.

    Each header is passed as `NAME:VALUE` after `header_option`, and the URL comes last. On failure,
    the error includes the full stderr. The process is killed if stdout idles for `silence_seconds`.
    """

    def stream(row: dict) -> Iterator[bytes]:
        headers = dict(row.get("headers") or ())
        header_args = (
            arg
            for name in headers
            for arg in (header_option, f"{name}:{headers[name]}")
        )
        args = [*command, *header_args, require_web_url(row["url"])]
        pipes = dict.fromkeys(("stdout", "stderr"), subprocess.PIPE)
        stderr_lines = []
        with subprocess.Popen(args, start_new_session=True, **pipes) as process:
            stderr_reader = Thread(target=stderr_lines.extend, args=(process.stderr,))
            stderr_reader.start()
            try:
                yield from _stream_stdout(process, silence_seconds)
                failure = (
                    process.returncode
                    and f"Downloader ended with code {process.returncode}"
                )
            except subprocess.TimeoutExpired:
                failure = f"ETIMEDOUT: the downloader was silent for {silence_seconds:g} seconds"
            finally:
                with suppress(ProcessLookupError):
                    os.killpg(process.pid, signal.SIGKILL)
                stderr_reader.join()
        if failure:
            details = b"".join(stderr_lines).decode(errors="replace").strip()
            raise RuntimeError(f"{failure}: {details}")

    return stream


def _stream_stdout(
    process: subprocess.Popen, silence_seconds: float
) -> Iterator[bytes]:
    while select.select([process.stdout], [], [], silence_seconds)[0]:
        if not (chunk := os.read(process.stdout.fileno(), MIB)):
            process.wait(silence_seconds)
            return
        yield chunk
    raise subprocess.TimeoutExpired(process.args, silence_seconds)


@dataclass(frozen=True)
class FolderStore:
    """Streams recordings in chunks to a shared directory or a PyArrow-supported object store.

    Files are written to a staging directory and moved into place only when complete and at least
    `min_bytes` long, so executor failures leave no corrupt media. An existing file is skipped
    unless it is too small to be a recording, in which case a complete download replaces it. With
    `limits`, every transfer attempt counts toward its host's rate limit.
    """

    objects: DataFrame
    root: str
    source: MediaSource = ResumableSource(http_source)
    min_bytes: int = MIN_MEDIA_BYTES
    parallelism: int | None = None
    limits: HostLimits | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, **settings) -> "FolderStore":
        """Open the store in an existing directory, listing it to populate `objects`."""
        return cls(list_store(spark, root), root, **settings)

    def copy(self, media_df: DataFrame) -> DataFrame:
        """Add `transfer`, including `attempts` and the `sha256` of the stored file, if any."""
        source = self.source
        min_bytes = self.min_bytes
        limits = self.limits
        uri = store_uri(media_df.sparkSession, self.root)
        filesystem, root = fs.FileSystem.from_uri(uri)
        staging_dir = f"{root}/{STAGING_PREFIX}{uuid.uuid4().hex}"

        def create_row_handler() -> Callable[[dict], dict]:
            if isinstance(source, ResumableSource):
                throttled_source = replace(
                    source, read_from=paced(source.read_from, limits)
                )
            else:
                throttled_source = paced(source, limits)
            copier = _Copier(
                fs.FileSystem.from_uri(uri)[0],
                root,
                staging_dir,
                throttled_source,
                min_bytes,
            )

            def copy_file(row: dict) -> dict:
                return copier.copy(row) | {"attempts": row.get("attempt", 0)}

            return lambda row: {"transfer": copy_file(row) if row["url"] else None}

        filesystem.create_dir(staging_dir)
        try:
            return call_per_row(
                media_df, create_row_handler, _TRANSFER_SCHEMA, self.parallelism, limits
            )
        finally:
            filesystem.delete_dir(staging_dir)


@dataclass(frozen=True)
class _Copier:
    files: fs.FileSystem
    root: str
    drafts: str
    source: MediaSource
    min_bytes: int

    def copy(self, row: dict) -> dict:
        filesystem, bytes_received = self.files, 0
        target_path = f"{self.root}/{row['object_key']}"
        staging_path = f"{self.drafts}/{uuid.uuid4().hex}"
        try:
            if ".." in row["object_key"].split("/"):
                raise ValueError(f"Key leaves the media folder: {row['object_key']}")
            if (filesystem.get_file_info(target_path).size or 0) < max(
                self.min_bytes, 1
            ):
                row["attempt"] = 1
                with filesystem.open_output_stream(staging_path) as sink:
                    for chunk in self.source(row):
                        bytes_received += sink.write(chunk)
                if bytes_received < self.min_bytes:
                    return {"status_code": 200, "n_bytes": bytes_received}
                filesystem.create_dir(posixpath.dirname(target_path))
                filesystem.move(staging_path, target_path)
            return {
                "status_code": 200,
                **_compute_size_and_checksum(filesystem, target_path),
            }
        except Exception as error:
            return {**describe_error(error), "n_bytes": bytes_received}
        finally:
            if filesystem.get_file_info(staging_path).is_file:
                filesystem.delete_file(staging_path)


def _compute_size_and_checksum(filesystem: fs.FileSystem, path: str) -> dict:
    digest, size = hashlib.sha256(), 0
    with filesystem.open_input_stream(path, compression=None) as stream:
        for chunk in iter(partial(stream.read, MIB), b""):
            digest.update(chunk)
            size += len(chunk)
    return {"n_bytes": size, "sha256": digest.hexdigest()}
