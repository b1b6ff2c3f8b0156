"""Tests for streaming jobs with restarts, replays, duplicate deliveries and late data."""

import random
from functools import partial
from pathlib import Path

import pytest

from gavelworks.operators import activity, bitmaps
from gavelworks.plans import setup, sync
from gavelworks.sources.tables import (
    JOB_LOGS,
    JOB_RUNS,
    LANES,
    LISTING_PAGES,
    RUN_OUTCOMES,
    SPEECH_RESPONSES,
    STATUS_COMMANDS,
    TRANSCRIPTS,
    VIDEOS,
)
from gavelworks.streaming import catalog as streams
from gavelworks.streaming import monitoring
from gavelworks.streaming.batches import process_available, read_landing_stream
from tests.support import (
    NOW,
    ago,
    corrupt_parquet_files,
    file,
    files,
    lane,
    collect_mapping,
    page,
    make_speech_response,
    run,
    collect_tuples,
    video,
)


@pytest.fixture
def deliver(spark, frame, catalog, tmp_path):
    """Return a helper that writes batches to the landing directory and runs a streaming job.

    After each write, the job resumes from its checkpoint and processes all available data.
    The last batch is then replayed to simulate a crash between the sink write and the
    checkpoint commit.
    """

    def process_batches(table, job, *batches):
        landing_dir = str(tmp_path / "landing")
        for rows in batches:
            frame(table, rows).coalesce(1).write.mode("append").parquet(landing_dir)
            process_available(job(read_landing_stream(spark, table, landing_dir)))
        version = catalog.current().version
        for commit_file in Path(catalog.root.path).glob(
            f"_streams/*/commits/*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        process_available(job(read_landing_stream(spark, table, landing_dir)))
        assert catalog.current().version == version + 1

    return process_batches


def test_slug_keeps_first_owner_across_batches(deliver, catalog, frame, load):
    def make_listing_page(crawl_id, **titles):
        entries = (
            file(name, f"2026-03-01T0{crawl_id}:00:00Z", t)
            for name, t in titles.items()
        )
        return page(crawl_id, 1, "senate", files(*entries))

    load(
        VIDEOS,
        [video("k", source="senate", external_id="k", slug="xa-senate-old-2026-03-01")],
    )
    lanes = frame(LANES, [lane("XA", "senate")])
    first_batch = [
        make_listing_page(1, k="Renamed", n="Draft"),
        make_listing_page(2, n="Final"),
    ]
    second_batch = [make_listing_page(3, r="Old", s="Draft", n="Draft")]
    job = partial(streams.ingest_listings, lanes=lanes, catalog=catalog)
    deliver(LISTING_PAGES, job, first_batch, second_batch, first_batch)
    assert collect_mapping(catalog.read(VIDEOS), "external_id", "title") == {
        "k": "Renamed",
        "n": "Draft",
    }
    assert collect_mapping(catalog.read(VIDEOS), "external_id", "hearing_date")[
        "n"
    ] == ago(hours=-1)
    owners = collect_mapping(
        catalog.read(sync.QUARANTINE), "external_id", "owner_external_id"
    )
    assert owners == {"r": "k", "s": "n"}


def test_micro_batch_io_scales_with_batch_size_not_catalog_size(
    spark, frame, catalog, tmp_path, event_log
):
    def make_listing_page(n):
        titles = {
            f"new{n}": f"New {n}",
            f"v{2 * n}": f"Renamed {n}",
            f"rival{n}": f"{n + 1}000",
        }
        entries = (
            file(name, "2026-03-01T01:00:00Z", title) for name, title in titles.items()
        )
        return page(n, 1, "senate", files(*entries))

    n_videos = 400_000
    landing_dir = str(tmp_path / "landing")
    videos = spark.range(n_videos).selectExpr(
        "md5(string(id)) AS id",
        "if(id % 2 = 0, 'XA', 'XB') AS state",
        "'senate' AS source",
        "concat('v', id) AS external_id",
        "concat(lower(state), '-senate-', id, '-2026-03-01') AS slug",
    )
    catalog.commit(
        lambda tables: tables.replace(VIDEOS, VIDEOS.with_defaults(videos, NOW))
    )
    assert catalog.commit(setup.resize, VIDEOS, rows_per_bucket=2000)
    for n in range(20):
        frame(LISTING_PAGES, [make_listing_page(n)]).write.mode("append").parquet(
            landing_dir
        )
    stream_df = read_landing_stream(spark, LISTING_PAGES, landing_dir, max_files=1)
    with event_log() as events:
        process_available(
            streams.ingest_listings(
                stream_df, frame(LANES, [lane("XA", "senate")]), catalog
            )
        )

    records_read = sum(task["Input Metrics"]["Records Read"] for task in events.tasks)
    records_written = sum(
        task["Output Metrics"]["Records Written"] for task in events.tasks
    )
    assert (
        records_read / 20 < 0.03 * n_videos and records_written / 20 < 0.01 * n_videos
    )
    counts = catalog.read(VIDEOS).selectExpr("count(*)", "count(title)")
    assert collect_tuples(counts) == [(n_videos + 20, 40)]
    assert catalog.read(sync.QUARANTINE).count() == 20


def test_late_response_does_not_overwrite_newer_transcript(deliver, catalog, load):
    load(VIDEOS, map(video, "abc"))
    load(TRANSCRIPTS, [("ta", "a", "old"), ("tc", "c", "kept")])
    deliver(
        SPEECH_RESPONSES,
        lambda responses: streams.upsert_transcripts(responses, catalog),
        [make_speech_response(5, "a", "newest"), make_speech_response(1, "b", "early")],
        [
            make_speech_response(4, "a", "late"),
            make_speech_response(6, "b", ""),
            make_speech_response(7, "c", "", raw_json="{"),
        ],
    )
    texts = collect_mapping(catalog.read(TRANSCRIPTS), "video_id", "text")
    assert texts == {"a": "newest", "b": "", "c": "kept"}


def test_video_state_persists_across_restarts(deliver, catalog, load):
    def make_command(seq, new_status, from_status):
        return (
            seq,
            "a",
            "transition",
            new_status,
            [from_status],
            None,
            None,
            new_status == "failed",
        )

    load(VIDEOS, [video("a", retry_count=4)])
    claim = make_command(1, "downloading", "pending")
    fail = make_command(2, "failed", "downloading")
    deliver(
        STATUS_COMMANDS,
        lambda commands: streams.apply_commands(commands, catalog),
        [fail, claim],
        [(4, "a", "reset_retries"), claim, make_command(3, "downloading", "failed")],
    )
    assert collect_tuples(catalog.read(streams.COMMAND_AUDIT).drop("video_id")) == [
        (1, True, "pending", "downloading", 4),
        (2, True, "downloading", "failed", 5),
        (3, False, "failed", "failed", 5),
        (4, True, "failed", "failed", 0),
    ]


def outcome(outcome_id, kind, happened_at=None, video_id="v"):
    key = {"outcome_id": outcome_id, "run_id": "r", "video_id": video_id}
    return key | {"kind": kind, "happened_at": happened_at}


def test_redelivered_outcome_is_counted_once(deliver, catalog, load):
    load(
        JOB_RUNS,
        [run(run_id, status="running", items_failed=9) for run_id in ("r", "quiet")],
    )
    first_batch = [outcome(1, "discovered", NOW), outcome(2, "skipped")]
    second_batch = [*first_batch, outcome(3, "failed", ago(days=30)), outcome(4, None)]
    deliver(
        RUN_OUTCOMES,
        lambda df: monitoring.count_outcomes(df, catalog),
        first_batch,
        second_batch,
    )
    counters = catalog.read(monitoring.LIVE_COUNTERS)
    assert collect_tuples(counters) == [("r", 1, 1, 1, NOW)]
    assert collect_mapping(catalog.read(JOB_RUNS), "id", "items_failed") == {
        "r": 1,
        "quiet": 9,
    }


def test_count_outcomes_stores_one_row_per_block_and_deduplicates_before_shuffle(
    spark, catalog, tmp_path, event_log
):
    landing_dir = str(tmp_path / "landing")
    skewed_df = spark.range(300_000, numPartitions=6).selectExpr(
        "if(id < 100000, id + 1, 7) AS outcome_id",
        "string(outcome_id % 2) AS run_id",
        "'failed' AS kind",
    )
    with event_log() as events:
        for _ in range(2):
            skewed_df.write.mode("append").parquet(landing_dir)
            process_available(
                monitoring.count_outcomes(
                    read_landing_stream(spark, RUN_OUTCOMES, landing_dir), catalog
                )
            )
    counters = collect_mapping(
        catalog.read(monitoring.LIVE_COUNTERS), "run_id", "items_failed"
    )
    assert counters == {"0": 50_000, "1": 50_000}
    assert catalog.read(monitoring.SEEN_OUTCOMES).count() == 4
    assert (
        max(x["Shuffle Read Metrics"]["Total Records Read"] for x in events.tasks)
        < 100_010
    )


def test_bitmap_membership_is_exact_for_boundary_ids(frame):
    def make_id_df(ids):
        return bitmaps.with_block(frame("id long", [(n,) for n in ids]), "id")

    boundaries = [0, 2**15, -(2**15), 2**16, 2**40, 2**63 - 10, 9 - 2**63]
    ids = [boundary + offset for boundary in boundaries for offset in range(-9, 10)]
    random.Random(1).shuffle(ids)
    seen = frame(monitoring.SEEN_OUTCOMES, [])
    for batch in (ids[:30], ids[20:60]):
        seen = bitmaps.add_to_bitmap(seen, make_id_df(batch))
    assert collect_tuples(bitmaps.unseen(make_id_df(ids), seen), "id") == [
        (n,) for n in sorted(ids[60:])
    ]


def test_matches_discoveries_to_results_regardless_of_arrival_order(deliver, catalog):
    first_batch = [
        outcome(1, "discovered", ago(hours=10)),
        outcome(2, "discovered", ago(hours=10, microseconds=1)),
        outcome(9, "completed", NOW),
        outcome(4, "failed", ago(days=3), "w"),
    ]
    second_batch = [
        first_batch[0],
        outcome(8, "skipped", NOW),
        outcome(5, "discovered", ago(days=3), "w"),
    ]
    deliver(
        RUN_OUTCOMES,
        lambda df: monitoring.match_discoveries(df, catalog),
        first_batch,
        second_batch,
    )
    results = catalog.read(monitoring.DISCOVERY_RESULTS)
    assert collect_tuples(results.drop("run_id", "video_id", "happened_at")) == [
        (1, "skipped", 8, 36_000),
        (2, "unanswered", None, None),
        (5, "failed", 4, 0),
    ]


def test_stream_matches_batch_result_and_prunes_old_partitions(
    spark, frame, catalog, tmp_path
):
    def write_batch(rows):
        frame(RUN_OUTCOMES, rows).coalesce(1).write.mode("append").parquet(landing_dir)

    def run_stream():
        stream_df = read_landing_stream(spark, RUN_OUTCOMES, landing_dir, max_files=1)
        process_available(monitoring.match_discoveries(stream_df, catalog))

    landing_dir = str(tmp_path / "landing")
    kinds = ["completed", "discovered", "discovered"]
    rows = [outcome(n, kinds[n % 3], ago(hours=7 * n)) for n in range(19)]
    random.Random(1).shuffle(rows)
    old_outcome = outcome(99, "discovered", ago(days=30))
    write_batch([old_outcome])
    run_stream()

    corrupt_parquet_files(*catalog.paths(monitoring.VIDEO_EVENTS))
    for row in rows:
        write_batch([row])
    run_stream()
    expected = activity.discovery_results(frame(RUN_OUTCOMES, [old_outcome, *rows]))
    assert collect_tuples(catalog.read(monitoring.DISCOVERY_RESULTS)) == collect_tuples(
        expected
    )


def test_late_logs_are_counted_in_their_event_time_window(deliver, catalog, load):
    load(JOB_RUNS, [run("r")])
    deliver(
        JOB_LOGS,
        lambda lines: monitoring.track_error_windows(lines, catalog),
        [(1, "r", "ERROR", "x", ago(days=9)), (2, None, "WARN", "x", NOW)],
        [(3, "r", "INFO", "x", ago(days=9, minutes=-59)), (4, "r", "ERROR", "x", None)],
    )
    assert collect_tuples(catalog.read(monitoring.ERROR_WINDOWS)) == [
        ("", "", NOW, 1, 1, 0, 0.0),
        ("XA", "house", ago(days=9), 2, 0, 1, 0.5),
    ]


def test_late_log_line_merges_two_sessions(deliver, catalog):
    def make_log(minutes_ago, level="INFO"):
        return (int(minutes_ago), "r", level, "x", ago(minutes=minutes_ago))

    first_batch = [make_log(0), make_log(60), make_log(90.001)]
    second_batch = [make_log(30, "ERROR"), make_log(45)]
    deliver(
        JOB_LOGS,
        lambda lines: monitoring.track_run_sessions(lines, catalog),
        first_batch,
        second_batch,
    )
    assert collect_tuples(catalog.read(monitoring.RUN_SESSIONS)) == [
        ("r", ago(minutes=90.001), ago(minutes=90.001), 1, 0),
        ("r", ago(minutes=60), NOW, 4, 1),
    ]


def test_session_crossing_midnight_is_removed_from_old_partition(deliver, catalog):
    first_batch, second_batch = (
        [(n, "r", "INFO", "x", ago(minutes=n))] for n in (5, -5)
    )
    deliver(
        JOB_LOGS,
        lambda lines: monitoring.track_run_sessions(lines, catalog),
        first_batch,
        second_batch,
    )
    sessions = collect_tuples(catalog.read(monitoring.RUN_SESSIONS))
    assert sessions == [("r", ago(minutes=5), ago(minutes=-5), 2, 0)]
