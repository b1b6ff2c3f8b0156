"""Tests for data quality checks and reports, using small inputs and hand-computed results."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelworks import queries
from gavelworks.domain import MIN_MEDIA_BYTES
from gavelworks.sources import tables
from tests.support import (
    NOW,
    ago,
    file,
    files,
    lane,
    make_speech_response,
    run,
    collect_tuples,
    video,
)

HEARING_DATE = video("")["hearing_date"]


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that writes Parquet input tables and returns a named query's sorted rows."""

    def run_query(query_name, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            schema = to_arrow_schema(
                StructType.fromDDL(getattr(tables, table_name.upper()).schema)
            )
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                tmp_path / f"{table_name}.parquet",
            )
        return collect_tuples(queries.available()[query_name](spark, str(tmp_path)))

    return run_query


def test_constraint_violations(answer):
    feed = [(1, "XA ", None, "", "t", NOW)] * 2 + [
        (2, "XA", "", "e", "", NOW),
        (3, None, "s"),
    ]
    commands = [
        (1, "v", "transition", "Failed"),
        (2, "v", "transition"),
        (3, "v", "give_up"),
    ]
    assert answer(
        "constraint_violations", video_feed=feed, status_commands=commands
    ) == [
        ("status_commands", 1, "status_unknown", "Failed"),
        ("status_commands", 2, "status_null", None),
        ("video_feed", 1, "slug_null", None),
        ("video_feed", 1, "source_null", None),
        ("video_feed", 1, "state_too_long", "XA "),
        ("video_feed", 3, "external_id_null", None),
        ("video_feed", 3, "slug_null", None),
        ("video_feed", 3, "state_null", None),
    ]


def test_duplicate_keys(answer):
    entries = [
        (1, "a", "Tax"),
        (2, "a", "Law"),
        (3, "b", "TAX!"),
        (4, "c", "Own"),
        (4, "c", "Own"),
    ]
    feed = [
        (seq, "XA", "house", external_id, title, NOW)
        for seq, external_id, title in entries
    ]
    responses = [
        make_speech_response(n, video_id, "")
        for n, video_id in enumerate(["v", "w", "v", None, None])
    ]
    responses.append(make_speech_response(9, "w", "", status_code=500))
    assert answer("duplicate_keys", video_feed=feed, speech_responses=responses) == [
        ("natural_key", "XA", "house", "a", 2, 1, 2),
        ("slug", "", "", "xa-house-tax-2026-03-01", 2, 1, 3),
        ("transcript_video", "", "", "v", 2, 0, 2),
    ]


def test_orphan_references(answer):
    assert answer(
        "orphan_references",
        videos=[video("v")],
        job_runs=[run("r")],
        transcripts=[("t", "v")],
        job_logs=[(1, "r"), (2, None)],
        speech_responses=[],
        status_commands=[(1, "x"), (1, "x"), (2, "V"), (3, "x"), (4, None)],
        run_outcomes=[(1, "q", "v")],
    ) == [
        ("job_logs", "run_id", 2, 1, 0, 0, None),
        ("run_outcomes", "run_id", 1, 0, 1, 1, "q"),
        ("run_outcomes", "video_id", 1, 0, 0, 0, None),
        ("speech_responses", "video_id", 0, 0, 0, 0, None),
        ("status_commands", "video_id", 4, 1, 3, 2, "V"),
        ("transcripts", "video_id", 1, 0, 0, 0, None),
    ]


def test_catalog_consistency_audit(answer):
    videos = [
        video("blank", status="completed", s3_key=""),
        video("early", original_video_url="", retry_count=5),
        video("abandoned", status="failed", retry_count=5),
        video("unknown", status="failed", retry_count=None),
    ]
    transcripts = [("1", "blank", "\xa0\n"), ("2", "early", "Aye")]
    violations = answer(
        "catalog_consistency_audit", videos=videos, transcripts=transcripts
    )
    assert [row[:2] for row in violations] == [
        ("blank", "completed_without_text"),
        ("blank", "no_location"),
        ("early", "never_listed"),
        ("early", "no_url"),
        ("early", "text_but_unfinished"),
        ("unknown", "never_listed"),
    ]


def test_lane_backlog(answer):
    videos = [
        video("done", status="completed", hearing_date=ago(days=900)),
        video("stuck", status="downloading", updated_at=ago(hours=10, microseconds=1)),
        video(
            "slow", status="transcribing", updated_at=ago(hours=10), hearing_date=None
        ),
        video("spent", source="senate", status="failed", retry_count=5),
        video("unknown", source="senate", status="failed", retry_count=None),
        video("ended", source="senate", status="permanent_failure"),
    ]
    assert answer("lane_backlog", videos=videos) == [
        ("all", "*", "*", 6, 1, 1, 2, 1, 1, HEARING_DATE),
        ("lane", "XA", "house", 3, 1, 0, 2, 0, 1, HEARING_DATE),
        ("lane", "XA", "senate", 3, 0, 1, 0, 1, 0, None),
        ("state", "XA", "*", 6, 1, 1, 2, 1, 1, HEARING_DATE),
    ]


def test_host_reliability(answer):
    responses = [
        (n, "https://A.example:8/x", "GET", 200, None, 10, n) for n in range(1, 19)
    ]
    responses += [(19, "https://a.example?y", "GET", None, "lost", None, 19)] * 2
    responses += [
        (20, "https://a.example?y", "GET", 404, None, 1, 900),
        (21, "nowhere", "HEAD", 429),
    ]
    assert answer("host_reliability", media_replies=responses) == [
        ("", "HEAD", 1, 1, 0, 1, 0, 0, None),
        ("a.example", "GET", 20, 2, 18, 1, 1, 181, 19),
    ]


def test_storage_reconciliation(answer):
    s3_keys = {
        "a": "k",
        "b": "https://h/k?sig=/x",
        "c": "gone",
        "d": "https://h?/k",
        "e": "tiny",
    }
    assert answer(
        "storage_reconciliation",
        videos=[video(video_id, s3_key=key) for video_id, key in s3_keys.items()],
        media_objects=[
            ("k", MIN_MEDIA_BYTES),
            ("tiny", MIN_MEDIA_BYTES - 1),
            ("stray", 0),
        ],
    ) == [
        ("gone", "missing", 1, "c", None),
        ("k", "ok", 2, "a", MIN_MEDIA_BYTES),
        ("stray", "unreferenced", 0, None, 0),
        ("tiny", "undersized", 1, "e", MIN_MEDIA_BYTES - 1),
    ]


def test_transcript_turnaround(answer):
    videos = [
        *(video(video_id, created_at=NOW) for video_id in "abcde"),
        video("f", hearing_date=None),
    ]
    delays = {"a": 10.9, "b": 20, "c": 30, "d": -0.5}
    transcripts = [
        (video_id, video_id, "Aye", None, None, None, ago(seconds=-delay))
        for video_id, delay in delays.items()
    ]
    transcripts.append(("e", "e", " "))
    assert answer("transcript_turnaround", videos=videos, transcripts=transcripts) == [
        ("XA", "house", "2026-02", 5, 4, 0.8, 20, 30),
        ("XA", "house", "unknown", 1, 0, 0.0, None, None),
    ]


def test_speech_usage(answer):
    def make_response(response_id, video_id, duration, confidence, **overrides):
        results = {"channels": [{"alternatives": [{"confidence": confidence}]}]}
        body = json.dumps({"metadata": {"duration": duration}, "results": results})
        return (
            make_speech_response(
                response_id, video_id, "", raw_json=body, received_at=NOW
            )
            | overrides
        )

    responses = [
        make_response(1, "a", 99, 0.1, status_code=500),
        make_response(2, "a", 10, 0.5),
        make_response(3, "b", "7", 1),
    ]
    responses += [make_response(4, "a", 2.5, None, received_at=None)] * 2
    assert answer("speech_usage", speech_responses=responses) == [
        ("asr_main", "2026-03-01", 3, 1, 10, 0, 0, 0.75),
        ("asr_main", "unknown", 1, 0, 2.5, 1, 2.5, None),
    ]


def test_unique_error_digest(answer):
    first_error = " Video 0A1B2C3D-0000-4000-8000-00000000000f:\n status 503"
    second_error = "Video ffffffff-0000-4000-8000-000000000000: status 7"
    logs = [
        (2, "r", "ERROR", second_error, NOW),
        (1, "q", "ERROR", first_error, HEARING_DATE),
    ]
    logs += [
        (3, None, "ERROR", second_error),
        (4, "r", "error", "x"),
        (5, None, "ERROR", "x"),
    ]
    assert answer(
        "unique_error_digest", job_logs=logs, job_runs=[run("r"), run("q")]
    ) == [
        ("Video <id>: status #", 3, 2, 1, HEARING_DATE, NOW, first_error),
        ("x", 1, 0, 0, None, None, "x"),
    ]


def test_run_phase_durations(answer):
    logs = [
        (
            1,
            "r",
            "WARN",
            "Starting Discovery Phase...",
            ago(seconds=60, microseconds=1999),
        ),
        (2, "r", "INFO", "Discovered 3 videos.", ago(seconds=40)),
        (3, "r", "INFO", "Discovered 3 videos.", ago(seconds=50)),
        (4, "r", "INFO", "found 1", ago(seconds=30)),
        (5, "r", "INFO", "Found 1 videos requiring processing.", ago(seconds=5)),
    ]
    runs = [run("r", start_time=ago(seconds=60), end_time=NOW), run("quiet")]
    assert answer("run_phase_durations", job_runs=runs, job_logs=logs) == [
        ("quiet", "XA", "house", None, None, None),
        ("r", "XA", "house", -1, 10_001, 5000),
    ]


def test_skip_transcribed(answer):
    videos = [
        video(video_id, status="downloaded", last_error="old") for video_id in "abc"
    ]
    videos += [video("d"), video("e", status="transcribing", retry_count=5)]
    transcripts = [
        (video_id, video_id, "\u3000" if video_id == "b" else "Aye")
        for video_id in "abde"
    ]
    assert answer("skip_transcribed", videos=videos, transcripts=transcripts) == [
        ("a", "present", False, "completed", None),
        ("b", "blank", True, "downloaded", "old"),
        ("c", "absent", True, "downloaded", "old"),
    ]


def test_lookup_videos_and_transcripts(answer):
    assert answer(
        "lookup_videos_and_transcripts",
        run_outcomes=[
            (n, "r", video_id) for n, video_id in enumerate(["a", "a", "b", "A", None])
        ],
        videos=map(video, "abc"),
        transcripts=[("t", "a", None, None, "asr", "fr")],
    ) == [
        ("A", False, None, None, None, None, False, None, None, None),
        ("a", True, "slug-a", "a", HEARING_DATE, "pending", True, "asr", "fr", None),
        ("b", True, "slug-b", "b", HEARING_DATE, "pending", False, None, None, None),
    ]


def test_apply_transitions_attempts_only_earliest_transition_per_video(answer):
    commands = [
        (1, "a", "give_up"),
        (3, "a", "transition", "completed"),
        *[(2, "a", "transition", "failed", ["pending"], None, "why", True)] * 2,
        (4, "b", "transition", "failed", []),
        (5, "b", "transition", "failed"),
        (6, "x", "transition", "failed"),
    ]
    videos = [video("a", s3_key="k"), video("b")]
    assert answer("apply_transitions", status_commands=commands, videos=videos) == [
        ("a", 2, 1, "applied", "failed", "k", "why", 1, NOW),
        ("b", 4, 1, "wrong_status", "pending", None, None, 0, ago(hours=1)),
        ("x", 6, 0, "missing", None, None, None, None, None),
    ]


def test_restart_resumes_claimed_work_without_consuming_retries(answer):
    slug_key = "videos/XA/house/2026/02/slug-{}.mp4".format
    assert answer(
        "ingest_restart_after_stop",
        videos=[
            video("new", retry_count=4),
            video("stored", status="downloaded", s3_key=slug_key("stored")),
            video("stalled", status="downloading"),
            video("done", status="completed"),
        ],
        transcripts=[("t", "stored", "Aye")],
        media_objects=[(slug_key("stored"), MIN_MEDIA_BYTES)],
        media_replies=[
            (1, "https://media.example/new", "HEAD", 200),
            (2, "https://media.example/new", "GET", 200, None, MIN_MEDIA_BYTES),
            (3, "https://media.example/stored", "HEAD", 200),
        ],
        speech_responses=[make_speech_response(1, "new", "Order")],
    ) == [
        ("done", False, False, "completed", 0, None, False),
        ("new", True, True, "completed", 4, slug_key("new"), True),
        ("stalled", False, True, "failed", 1, None, False),
        ("stored", True, True, "completed", 0, slug_key("stored"), True),
    ]


def test_crawl_recovers_within_retry_limit_and_stops_at_lookback_cutoff(answer):
    recent_page = files(file("a", "2026-03-01"))
    old_page = files(file("b", "2020-01-01"))
    responses = [
        (1, 1, 503, "busy"),
        (1, 1, 200, recent_page),
        (1, 2, 200, old_page),
        (1, 3, 200, recent_page),
    ]
    responses += [*[(2, 1, 500, "down")] * 5, (2, 1, 200, "too late")]
    pages = answer(
        "live_archive_crawl",
        lanes=[lane("XA", "senate"), lane("XA", "house")],
        crawl_requests=[
            (1, "XA", "senate", NOW, 1),
            (2, "XA", "house", NOW, 1),
            (3, "xa", "x"),
        ],
        archive_replies=[
            (n, *response[:3], None, response[3])
            for n, response in enumerate(responses)
        ]
        * 2,
    )
    assert [(*row[:2], *row[-2:]) for row in pages] == [
        (1, 1, recent_page, None),
        (1, 2, old_page, "cutoff"),
        (2, 1, "down", "single_page"),
    ]
