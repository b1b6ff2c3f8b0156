"""Tests for HTTP requests, transfers and media storage. Hosts, failures and media are synthetic."""

import hashlib
import io
import os
import sys
import urllib.error
from email.message import Message

import pytest

from gavelworks.domain import MIN_MEDIA_BYTES
from gavelworks.operators import media, storage
from gavelworks.sources import http, stores
from gavelworks.sources.http import (
    Backoff,
    LiveTransport,
    RecordedTransport,
    HttpResponse,
)
from gavelworks.sources.tables import MEDIA_OBJECTS, MEDIA_REPLIES, VIDEOS
from tests.support import NOW, collect_dicts, collect_mapping, collect_tuples, video

RESPONSE_SEQUENCES = {
    "slow": [503, None, 200],
    "down": [503] * 6,
    "gone": [429, 404, 200],
    "fine": [204],
}
EXPECTED_FETCH_RESULTS = {
    "slow": ("ok", 3, 200, 1500),
    "down": ("exhausted", 5, 503, 7500),
    "gone": ("fatal", 2, 404, 500),
    "fine": ("ok", 1, 204, 0),
    None: ("exhausted", 0, None, 0),
}


def fetch_scripted_pages(frame, transport):
    requests_df = frame(
        "url string, http_method string",
        [(url, "HEAD") for url in EXPECTED_FETCH_RESULTS],
    )
    return media.fetch_pages(requests_df, transport)


def get_fetch_results_by_url(fetched_df):
    return collect_mapping(
        fetched_df, "url", "outcome", "attempts", "status_code", "backoff_ms"
    )


def test_recorded_requests_are_retried_with_backoff(frame):
    statuses = [
        (url, status)
        for url, sequence in RESPONSE_SEQUENCES.items()
        for status in sequence
    ]
    responses = [(n, url, "HEAD", status) for n, (url, status) in enumerate(statuses)]
    transport = RecordedTransport(frame(MEDIA_REPLIES, responses[::-1] * 2))
    assert (
        get_fetch_results_by_url(fetch_scripted_pages(frame, transport))
        == EXPECTED_FETCH_RESULTS
    )


def test_live_requests_back_off_and_are_not_resent_on_repeated_actions(frame, tmp_path):
    sleep_log = tmp_path / "waits"
    statuses_by_url = {
        url: list(sequence) for url, sequence in RESPONSE_SEQUENCES.items()
    }

    def fake_request(request):
        status = statuses_by_url[request["url"]].pop(0)
        if status is None:
            raise ConnectionResetError("peer went away")
        return HttpResponse(status)

    def record_sleep(seconds):
        with sleep_log.open("a") as log_file:
            log_file.write(f"{seconds}\n")

    fetched_df = fetch_scripted_pages(
        frame, LiveTransport(fake_request, record_sleep, parallelism=2)
    )
    assert (
        get_fetch_results_by_url(fetched_df)
        == get_fetch_results_by_url(fetched_df)
        == EXPECTED_FETCH_RESULTS
    )
    delays = sorted(map(float, sleep_log.read_text().split()))
    assert delays == pytest.approx([0.55, 0.55, 0.55, 1.05, 1.05, 2.05, 4.05], abs=0.05)


def test_backoff_delays_are_capped():
    assert Backoff(max_attempts=8).waits_ms == [
        0,
        500,
        1000,
        2000,
        4000,
        8000,
        10000,
        10000,
    ]


class FakeResponse(io.BytesIO):
    status, headers, length = 200, Message(), 0


def test_urllib_request_handles_post_http_error_and_invalid_scheme(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.get_method() == "HEAD":
            raise urllib.error.HTTPError(request.full_url, 503, "Busy", Message(), None)
        assert request.get_header("Content-type") == "application/json"
        return FakeResponse(request.data + request.get_header("Referer").encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    post = {"url": "https://a.example", "http_method": "POST", "payload": "é"}
    assert http.urllib_request(post | {"headers": [("Referer", "r")]}) == HttpResponse(
        200, None, "ér"
    )
    assert http.urllib_request(post | {"http_method": "HEAD"}) == HttpResponse(
        503, "HTTP Error 503: Busy"
    )
    with pytest.raises(ValueError, match="Not a web address"):
        http.urllib_request(post | {"url": "file:///some/local/file"})


def test_http_source_raises_on_truncated_response(monkeypatch):
    truncated_response = FakeResponse(b"half")
    truncated_response.length = 4
    monkeypatch.setattr(
        "urllib.request.urlopen", lambda request, timeout: truncated_response
    )
    with pytest.raises(ConnectionError):
        list(stores.http_source({"url": "https://a.example/v.mp4"}))


def test_command_source_streams_stdout_and_raises_on_nonzero_exit():
    row = {"url": "https://a.example/v.m3u8"}
    echo_source = stores.command_source(
        sys.executable, "-c", "import sys; print(sys.argv[1], end='')"
    )
    assert b"".join(echo_source(row)) == row["url"].encode()
    failing_source = stores.command_source(
        sys.executable, "-c", "import sys; sys.exit('HTTP Error 403')"
    )
    with pytest.raises(RuntimeError, match="code 1: HTTP Error 403"):
        list(failing_source(row))


@pytest.mark.parametrize("n_later_lines", [5, 25])
def test_command_source_does_not_truncate_stderr(n_later_lines):
    script = f"import sys; sys.exit('ECONNRESET' + '\\nretrying' * {n_later_lines})"
    with pytest.raises(RuntimeError, match="code 1: ECONNRESET"):
        list(
            stores.command_source(sys.executable, "-c", script)({"url": "https://m/a"})
        )


def test_command_source_forwards_headers_and_enforces_idle_timeout():
    row = {"url": "https://m/a", "headers": [("Origin", "https://site")]}
    assert b"".join(stores.command_source("echo")(row)).split() == [
        b"--add-header",
        b"Origin:https://site",
        b"https://m/a",
    ]
    stalled_source = stores.command_source(
        "sh", "-c", "sleep 600; true", silence_seconds=0.2
    )
    with pytest.raises(RuntimeError, match="ETIMEDOUT"):
        list(stalled_source(row))


def test_copy_media_overwrites_undersized_file(frame, tmp_path):
    (tmp_path / "a.mp4").write_bytes(b"012")
    store = stores.FolderStore(
        frame(MEDIA_OBJECTS, []), str(tmp_path), lambda _: [b"0123"], 4, 1
    )
    manifest_df = media.copy_media(
        frame("url string, object_key string", [("u", "a.mp4")]), store
    )
    assert collect_tuples(manifest_df, "verdict") == [("valid",)]
    assert (tmp_path / "a.mp4").read_bytes() == b"0123"


def test_validate_media_classifies_transfers(frame):
    cases = [
        (0, 200, "reset", "no_data", 0.0),
        (None, None, None, "no_data", None),
        (MIN_MEDIA_BYTES, 200, "", "transfer_failed", 5.0),
        (131072, 403, None, "transfer_failed", 0.13),
        (MIN_MEDIA_BYTES - 1, 200, None, "too_small", 5.0),
        (MIN_MEDIA_BYTES, 206, None, "valid", 5.0),
    ]
    transfers_df = frame("n_bytes bigint, status_code int, error_message string", cases)
    assert set(collect_tuples(media.validate_media(transfers_df))) == set(cases)


def test_copy_media_stores_only_valid_files_and_skips_existing(frame, tmp_path):
    def fake_source(row):
        yield from [b"abcde"] * {"empty": 0, "tiny": 1}.get(row["url"], 4)
        if row["url"] == "broken":
            raise ConnectionResetError("peer went away")

    def timeout_source(row):
        raise TimeoutError

    names = ["good", "empty", "tiny", "broken", "listed"]
    rows = [
        *((name, f"videos/2026/{name}.mp4") for name in names),
        ("sly", "../outside.mp4"),
    ]
    requests_df = frame(
        "url string, object_key string", [*rows, (None, "videos/none.mp4")]
    )
    objects_df = frame(MEDIA_OBJECTS, [("videos/2026/listed.mp4", 0)])
    root = tmp_path / "my media"

    def copy_from(source):
        store = stores.FolderStore(
            objects_df, str(root), source, min_bytes=20, parallelism=2
        )
        return collect_mapping(
            media.copy_media(requests_df, store), "url", "verdict", "transfer.sha256"
        )

    valid_result = ("valid", hashlib.sha256(b"abcde" * 4).hexdigest())
    assert copy_from(fake_source) == {
        "good": valid_result,
        "empty": ("no_data", None),
        "tiny": ("too_small", None),
        "broken": ("transfer_failed", None),
        "sly": ("no_data", None),
        None: ("transfer_failed", None),
    }
    assert copy_from(timeout_source)["good"] == valid_result
    stored_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert stored_files == [root / "videos/2026/good.mp4"]


def test_worker_crash_leaves_no_partial_file(frame, tmp_path):
    crash_marker = tmp_path / "died"
    root = tmp_path / "media"

    def crash_once_source(row):
        yield b"first half, "
        if not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        yield b"second half"

    store = stores.FolderStore(
        frame(MEDIA_OBJECTS, []), str(root), crash_once_source, 1, parallelism=1
    )
    manifest_df = media.copy_media(
        frame("url string, object_key string", [("u", "a.mp4")]), store
    )
    assert (
        collect_tuples(manifest_df, "verdict") == [("valid",)] and crash_marker.exists()
    )
    assert [path.read_bytes() for path in root.iterdir()] == [
        b"first half, second half"
    ]


def test_downloads_retry_until_success_permanent_failure_or_retry_limit(frame):
    attempts_by_url = {
        "third": [(503, 0), (None, 9), (200, MIN_MEDIA_BYTES)],
        "tiny": [(503, 0), (200, 5)],
        "silent": [],
    }
    transfers = [
        (url, *attempt)
        for url, attempts in attempts_by_url.items()
        for attempt in attempts
    ]
    responses = [
        (n, url, "GET", status, None if status else "read ECONNRESET", size)
        for n, (url, status, size) in enumerate(transfers)
    ]
    videos = [video(url, original_video_url=url) for url in attempts_by_url]
    videos.append(
        video("late", original_video_url="third", status="failed", retry_count=3)
    )
    result_df = media.simulate_download_retries(
        frame(VIDEOS, videos), frame(MEDIA_REPLIES, responses), NOW
    )
    assert collect_mapping(
        result_df, "id", "n_rounds", "status", "retry_count", "last_error"
    ) == {
        "third": (3, "downloaded", 2, None),
        "tiny": (
            2,
            "permanent_failure",
            1,
            "[Upload failed] Not a recording: 5 bytes received",
        ),
        "silent": (5, "failed", 5, "[Upload failed] fetch failed"),
        "late": (2, "failed", 5, "[Upload failed] read ECONNRESET"),
    }


def test_repair_locations_is_idempotent(frame):
    slug_key = "videos/XA/house/2026/02/slug-{}.mp4".format
    videos = [
        video("moved", s3_key="https://store.example/old.mp4?sig=1"),
        video("blank", status="completed", s3_key=""),
        video("lost", s3_key="https://store.example/gone.mp4"),
        video("waiting"),
    ]
    objects_df = frame(
        MEDIA_OBJECTS,
        [(key, 0) for key in ("old.mp4", slug_key("moved"), slug_key("blank"))],
    )
    repaired_df = storage.repair_locations(frame(VIDEOS, videos), objects_df)
    assert collect_mapping(repaired_df, "id", "repair", "s3_key") == {
        "moved": ("from_url", "old.mp4"),
        "blank": ("from_slug", slug_key("blank")),
        "lost": ("unresolved", "https://store.example/gone.mp4"),
    }
    rerun_df = storage.repair_locations(
        frame(VIDEOS, collect_dicts(repaired_df.select(VIDEOS.columns))), objects_df
    )
    assert collect_tuples(rerun_df, "id") == [("lost",)]


def test_monthly_usage_attributes_duplicate_bytes_to_later_key(frame):
    objects = [
        ("videos/XA/house/2026/01/a.mp4", 10, "same"),
        ("videos/XA/house/2026/02/b.mp4", 10, "same"),
        ("videos/XA/house/2026/02/c.mp4", 5, None),
        ("videos/XA/house/2026/02/d.mp4.tmp", 7, None),
    ]
    assert collect_tuples(
        storage.compute_monthly_usage(frame(MEDIA_OBJECTS, objects))
    ) == [
        ("", "", "", 1, 7, 0, 7),
        ("XA", "house", "2026-01", 1, 10, 0, 10),
        ("XA", "house", "2026-02", 2, 15, 10, 25),
    ]
