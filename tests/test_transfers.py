"""Tests for rate limiting, resumable transfers and store listing.

Hosts, failures and media are synthetic.
"""

import hashlib
import io
import json
import os
from collections import defaultdict
from email.message import Message

import pytest
from pyspark import TaskContext

from gavelworks.operators import media
from gavelworks.plans import maintenance
from gavelworks.sources.http import LiveTransport, HttpResponse
from gavelworks.sources.inventory import list_store
from gavelworks.sources.pacing import HostLimits
from gavelworks.sources.stores import (
    FolderStore,
    ResumableSource,
    TransferError,
    http_source,
)
from gavelworks.sources.tables import MEDIA_OBJECTS
from tests.support import NOW, collect_mapping, collect_tuples

RECORDING = bytes(range(256)) * 40


def test_enforces_host_rate_limits_and_splits_busy_hosts_across_tasks(frame):
    # Every task gets its own copy of this clock, as if all had started at the same moment.
    now, request_times = [0.0], defaultdict(list)

    def sleep(seconds):
        now[0] += seconds

    def handle_request(request):
        times = request_times[request["url"]]
        times.append(now[0])
        status = 503 if len(times) == 1 and request["url"].endswith("0") else 200
        return HttpResponse(
            status, body=json.dumps([TaskContext.get().partitionId(), times])
        )

    rates = {"busy": 10, "frail": 0.5, **{f"quiet{n}": 10 for n in range(20)}}
    hosts = ["busy"] * 300 + ["frail"] * 60 + list(rates) * 3
    requests = [(f"https://{host}/{n}", "HEAD") for n, host in enumerate(hosts)]
    limits = HostLimits(
        10, {"frail": 0.5}, connections=4, clock=lambda: now[0], sleep=sleep
    )
    transport = LiveTransport(
        handle_request, lambda seconds: None, parallelism=8, limits=limits
    )
    fetched = media.fetch_pages(
        frame("url string, http_method string", requests), transport
    )
    bodies = collect_mapping(fetched.filter("outcome = 'ok'"), "url", "body")
    assert len(bodies) == len(requests)
    for host, rate in rates.items():
        responses = [
            json.loads(body) for url, body in bodies.items() if f"/{host}/" in url
        ]
        n_tasks = len({partition_id for partition_id, _ in responses})
        assert n_tasks == {"busy": 4, "frail": 2}.get(host, 1)
        times = sorted(time for _, attempt_times in responses for time in attempt_times)
        assert (
            min(b - a for a, b in zip([0] * n_tasks + times, times)) * rate
            > n_tasks - 1e-6
        )


def test_fetch_pages_handles_empty_input(frame):
    assert media.fetch_pages(
        frame("url string, http_method string", []), LiveTransport()
    ).isEmpty()


def test_interrupted_transfer_resumes_from_last_offset(frame, tmp_path):
    log_path = tmp_path / "diary"
    root = tmp_path / "media"
    recording = RECORDING

    def log_event(entry):
        with log_path.open("a") as log_file:
            log_file.write(f"{entry}\n")

    def read_from(row, offset):
        log_event(f"{row['url']}@{offset}")
        end = offset + (100 if row["url"] == "hopeless" else 4000)
        yield from (recording[offset : offset + 50], recording[offset + 50 : end])
        if row["url"] == "refused" and offset:
            raise TransferError("Forbidden", 403)
        if end < len(recording):
            raise ConnectionResetError("peer went away")

    source = ResumableSource(read_from, sleep=log_event)
    limits = HostLimits(0.001, sleep=lambda seconds: log_event("paced"))
    store = FolderStore(frame(MEDIA_OBJECTS, []), str(root), source, 1, 2, limits)
    names = ["flaky", "refused", "hopeless"]
    requests = frame("url string, object_key string", zip(names, names))
    copied = media.copy_media(requests, store)
    outcomes = copied.withColumn("ending", media.transfer_outcome(copied.transfer, 1))
    assert collect_tuples(
        outcomes, "ending", "transfer.attempts", "transfer.n_bytes", "transfer.sha256"
    ) == [
        ("exhausted", 11, 1100, None),
        ("fatal", 2, 8000, None),
        ("stored", 3, len(RECORDING), hashlib.sha256(RECORDING).hexdigest()),
    ]
    entries = log_path.read_text().split()
    assert [x for x in entries if "flaky" in x] == [
        "flaky@0",
        "flaky@4000",
        "flaky@8000",
    ]
    assert (entries.count("5"), entries.count("paced")) == (2 + 1 + 10, 3 + 2 + 11)
    assert [path.name for path in root.iterdir()] == ["flaky"]


class FlakyUrlopen:
    """Fake `urlopen` that drops each successive connection at a later byte offset."""

    def __init__(self, supports_ranges=True, versions="aaa"):
        self.knows_ranges = supports_ranges
        self.versions = iter(versions)
        self.ranges = []

    def __call__(self, request, timeout):
        self.ranges.append(range_header := request.get_header("Range"))
        start = int(range_header[6:-1]) if range_header and self.knows_ranges else 0
        response = io.BytesIO(RECORDING[start : 4000 * len(self.ranges)])
        response.headers, response.length = Message(), None
        response.headers["ETag"] = next(self.versions)
        response.headers["Content-Length"] = str(len(RECORDING) - start)
        if start:
            response.headers["Content-Range"] = (
                f"bytes {start}-{len(RECORDING) - 1}/{len(RECORDING)}"
            )
        return response


def download(monkeypatch, fake_urlopen):
    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    return b"".join(
        ResumableSource(http_source, sleep=lambda seconds: None)(
            {"url": "https://m/a.mp4"}
        )
    )


@pytest.mark.parametrize("knows_ranges", [True, False])
def test_http_download_resumes_with_or_without_range_support(monkeypatch, knows_ranges):
    fake_urlopen = FlakyUrlopen(knows_ranges)
    assert download(monkeypatch, fake_urlopen) == RECORDING
    assert fake_urlopen.ranges == [None, "bytes=4000-", "bytes=8000-"]


def test_resume_fails_when_etag_changes(monkeypatch):
    fake_urlopen = FlakyUrlopen(versions="abb")
    with pytest.raises(TransferError, match="changed"):
        download(monkeypatch, fake_urlopen)
    assert len(fake_urlopen.ranges) == 2


def test_store_listing_matches_copy_manifest(spark, frame, tmp_path):
    keys = [f"videos/X{n % 3}/{n % 7}/é {n}%20+.mp4" for n in range(1, 60)]
    requests = frame(
        "url string, object_key string", [("u" * len(key), key) for key in keys]
    )
    settings = {"source": lambda row: [row["url"].encode()], "min_bytes": 1}
    manifest = media.copy_media(
        requests, FolderStore.open(spark, str(tmp_path), **settings)
    )
    listing = list_store(spark, str(tmp_path), entries_per_walk=10)
    copied = collect_tuples(manifest, "object_key", "transfer.n_bytes")
    assert collect_tuples(listing, "object_key", "n_bytes") == copied
    assert len(listing.inputFiles()) > 3
    assert media.copy_media(
        requests, FolderStore.open(spark, str(tmp_path), **settings)
    ).isEmpty()


def test_refresh_objects_detects_changes_without_reading_files(catalog, load, tmp_path):
    root = tmp_path / "my store"
    (root / "tmp/empty folder").mkdir(parents=True)
    for name in (
        "same",
        "tmp/_empty.part",
        ".same.crc",
        "_SUCCESS",
        "tmp_$folder$",
        "grown",
    ):
        (root / name).write_bytes(b"12345" if name == "grown" else b"")
        os.utime(root / name, (0, NOW.timestamp()))
    load(MEDIA_OBJECTS, [(name, 0, "sum", NOW) for name in ("same", "grown", "lost")])

    changes = catalog.commit(maintenance.refresh_objects, str(root))
    assert (root / "grown").stat().st_atime == 0
    assert collect_tuples(changes) == [
        ("grown", 5, None, NOW, "kept"),
        ("lost", None, None, None, "gone"),
        ("same", 0, "sum", NOW, "kept"),
        ("tmp/_empty.part", 0, None, NOW, "added"),
    ]
    rerun_changes = catalog.commit(maintenance.refresh_objects, str(root))
    assert collect_tuples(rerun_changes, "change") == [("kept",)] * 3
    with pytest.raises(FileNotFoundError):
        catalog.commit(maintenance.refresh_objects, str(tmp_path / "unmounted"))
    assert catalog.read(MEDIA_OBJECTS).count() == 3
