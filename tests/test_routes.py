"""Tests for row selection in the claim, finish and count steps, using hand-computed results."""

from gavelworks.domain import MIN_MEDIA_BYTES
from gavelworks.operators import lifecycle
from gavelworks.plans import maintenance
from gavelworks.sources.tables import (
    MEDIA_OBJECTS,
    VIDEOS,
)
from tests.support import NOW, collect_mapping, run, video


def test_claim_downloads_assigns_expected_routes(frame):
    videos = [
        video("failed", status="failed", retry_count=4),
        video("spent", status="failed", retry_count=5),
        video("stored", status="completed", s3_key="k"),
        video("keyless", status="downloaded", s3_key=""),
        video("in flight", status="downloading", s3_key="k"),
    ]
    requests = frame(
        "video_id string", [*((row["id"],) for row in videos), ("unknown",), (None,)]
    )
    routed = lifecycle.claim_downloads(
        frame(VIDEOS, videos), requests.union(requests), NOW
    )
    assert collect_mapping(routed, "video_id", "route", "status") == {
        "failed": ("claimed", "downloading"),
        "spent": ("skipped", "failed"),
        "stored": ("already_stored", "completed"),
        "keyless": ("skipped", "downloaded"),
        "in flight": ("skipped", "downloading"),
        "unknown": ("missing", None),
    }


def test_claim_transcriptions_assigns_expected_routes(frame):
    cases = {
        ("downloaded", "k"): ("claimed", "transcribing"),
        ("failed", "k"): ("claimed", "transcribing"),
        ("pending", "k"): ("skipped", "pending"),
        ("completed", "k"): ("already_completed", "completed"),
        (None, "k"): ("missing", None),
        ("downloaded", ""): ("no_location", "permanent_failure"),
        ("failed", None): ("no_location", "permanent_failure"),
        ("completed", ""): ("no_location", "completed"),
        (None, None): ("no_location", None),
    }
    videos = [
        video(str(n), status=status) for n, (status, _) in enumerate(cases) if status
    ]
    requests = [(str(n), location) for n, (_, location) in enumerate(cases)]
    routed = lifecycle.claim_transcriptions(
        frame(VIDEOS, videos), frame("video_id string, location string", requests), NOW
    )
    assert list(
        collect_mapping(routed, "video_id", "route", "status").values()
    ) == list(cases.values())


def test_finishes_only_in_flight_downloads_with_valid_files(catalog, frame, load):
    sizes = {
        "arrived": MIN_MEDIA_BYTES,
        "small": MIN_MEDIA_BYTES - 1,
        "pending": MIN_MEDIA_BYTES,
    }
    in_flight = [
        video(name, status="downloading") for name in ("arrived", "small", "absent")
    ]
    load(VIDEOS, [*in_flight, video("pending")])
    make_key = "videos/XA/house/2026/02/slug-{}.mp4".format
    objects = frame(
        MEDIA_OBJECTS, [(make_key(name), size) for name, size in sizes.items()]
    )
    catalog.commit(maintenance.finish_arrived_downloads, objects, NOW)
    assert collect_mapping(catalog.read(VIDEOS), "id", "status", "s3_key") == {
        "arrived": ("downloaded", make_key("arrived")),
        "small": ("downloading", None),
        "absent": ("downloading", None),
        "pending": ("pending", None),
    }
