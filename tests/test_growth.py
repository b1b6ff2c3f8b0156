"""Scalability tests for task size, shuffle volume and driver result size as tables grow."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from gavelworks import session
from gavelworks.operators import logs, merging, skew
from gavelworks.plans import crawl
from gavelworks.plans.processing import Services, Worker
from gavelworks.sources import parts
from gavelworks.sources.folders import write_once
from gavelworks.sources.http import RecordedArchives
from gavelworks.sources.speech import RecordedProvider
from gavelworks.sources.tables import (
    ARCHIVE_REPLIES,
    JOB_LOGS,
    LANES,
    SPEECH_RESPONSES,
    STATUS_COMMANDS,
    TRANSCRIPTS,
    VIDEO_FEED,
    VIDEOS,
)
from gavelworks.streaming import catalog as streams
from gavelworks.streaming.batches import process_available, read_landing_stream
from tests.support import (
    NOW,
    file,
    files,
    lane,
    collect_mapping,
    make_speech_response,
    collect_tuples,
    video,
)

N_TRANSCRIPTS = 3200


@pytest.fixture
def answered(load):
    """Seed empty transcripts and return the IDs of a few downloaded videos in every bucket."""
    video_ids = [f"v{n}" for n in range(N_TRANSCRIPTS)]
    downloaded = {"status": "downloaded", "s3_key": "videos/stored.mp4"}
    urls = {vid: f"https://media.example/{vid}" for vid in video_ids[::20]}
    load(
        VIDEOS,
        [video(vid, original_video_url=url, **downloaded) for vid, url in urls.items()],
    )
    load(TRANSCRIPTS, [(f"of-{vid}", vid, "") for vid in video_ids])
    return list(urls)


def max_task_rows_written(events):
    return max(task["Output Metrics"]["Records Written"] for task in events.tasks)


def assert_only_replaced(catalog, video_ids):
    expected = {f"v{n}": (f"of-v{n}", "") for n in range(N_TRANSCRIPTS)}
    expected |= {vid: (f"of-{vid}", "new") for vid in video_ids}
    assert (
        collect_mapping(catalog.read(TRANSCRIPTS), "video_id", "id", "text") == expected
    )


@pytest.mark.parametrize("most_broadcast", [0, 1_000_000])
def test_upsert_touching_all_buckets_rewrites_them_in_separate_tasks(
    spark, catalog, frame, answered, event_log, large_tables, tmp_path, most_broadcast
):
    landing_path = str(tmp_path / "landing")
    responses = [make_speech_response(n, vid, "new") for n, vid in enumerate(answered)]
    frame(SPEECH_RESPONSES, responses).write.parquet(landing_path)
    with patch.object(parts, "_BROADCAST_KEYS", most_broadcast), event_log() as events:
        process_available(
            streams.upsert_transcripts(
                read_landing_stream(spark, SPEECH_RESPONSES, landing_path), catalog
            )
        )
    assert_only_replaced(catalog, answered)
    assert max_task_rows_written(events) < N_TRANSCRIPTS / (8 if most_broadcast else 2)


def test_worker_filling_empty_transcripts_rewrites_buckets_in_separate_tasks(
    catalog, frame, answered, event_log
):
    responses = [make_speech_response(n, vid, "new") for n, vid in enumerate(answered)]
    provider = RecordedProvider(frame(SPEECH_RESPONSES, responses))
    worker = Worker(catalog, Services(None, None, provider))
    with event_log() as events:
        worker.transcribe(worker.take_queue([("XA", "house")]))
    assert_only_replaced(catalog, answered)
    assert max_task_rows_written(events) < N_TRANSCRIPTS / 8


def test_merge_parallelism_scales_with_lane_size(spark, catalog, event_log, tmp_path):
    def make_videos(ids_df, title):
        df = ids_df.selectExpr(
            "md5(string(id)) AS id",
            "'XA' AS state",
            "'senate' AS source",
            "string(id) AS external_id",
            f"'{title}' AS title",
        )
        return VIDEOS.with_defaults(df, NOW)

    def measure_max_task_rows(n_existing):
        n_total = n_existing + n_existing // 2
        existing = make_videos(spark.range(n_existing), "old")
        incoming = make_videos(
            spark.range(n_existing // 2, n_total, numPartitions=1), "new"
        )
        changes = write_once(incoming, str(tmp_path / str(n_existing)))
        catalog.commit(lambda tables: tables.replace(VIDEOS, existing))
        with patch.object(parts, "_FILE_BYTES", 2_000_000), event_log() as events:
            catalog.commit(lambda tables: tables.merge(VIDEOS, changes))
        merged = catalog.read(VIDEOS).selectExpr("int(external_id) AS number", "title")
        expected = [
            (n, "old" if n < n_existing // 2 else "new") for n in range(n_total)
        ]
        assert collect_tuples(merged, "number", "title") == expected
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in events.tasks
        )

    assert measure_max_task_rows(24_000) < 2.5 * measure_max_task_rows(6000)


def test_crawl_does_not_shuffle_all_recorded_bodies_per_page(
    frame, event_log, large_tables
):
    # Synthetic listings use random IDs so the bodies do not compress.
    bodies = {
        n: files(file(Random(n).randbytes(100_000).hex(), "2026-03-01"))
        for n in range(1, 5)
    }
    responses = frame(
        ARCHIVE_REPLIES, [(n, 7, n, 200, None, body) for n, body in bodies.items()]
    )
    crawls = crawl.create_crawls(frame(LANES, [lane("XA", "senate")]), NOW)
    with event_log() as events:
        crawl_requests = crawls.withColumn("crawl_id", lit(7).cast("long"))
        pages = crawl.crawl_listings(crawl_requests, RecordedArchives(responses))
    assert collect_mapping(pages, "page_no", "body") == bodies | {5: None, 6: None}
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in events.tasks
    )
    assert shuffle_bytes < 2.5 * sum(map(len, bodies.values()))


@pytest.mark.parametrize("n_flooding", [0, 1500])
def test_command_batch_driver_result_size_is_bounded_by_video_count(
    spark, catalog, event_log, tmp_path, n_flooding
):
    n_videos = 20_000
    landing_path = str(tmp_path / "landing")
    ids_df = spark.range(n_videos).selectExpr("md5(string(id)) AS id")
    last_commands = ids_df.selectExpr("id AS video_id", "-1 AS last_seq")
    catalog.commit(
        lambda tables: tables.replace(VIDEOS, VIDEOS.with_defaults(ids_df, NOW))
    )
    catalog.commit(lambda tables: tables.replace(streams.LAST_COMMANDS, last_commands))
    commands = spark.range(n_videos + n_flooding).selectExpr(
        "id AS seq",
        f"md5(string(if(id < {n_videos}, id, 0))) AS video_id",
        "'give_up' AS command",
        "sha2(string(id), 256) AS reason",
    )
    STATUS_COMMANDS.with_defaults(commands, NOW).write.parquet(landing_path)
    with patch.object(session, "_TINY_BYTES", 1000), event_log() as events:
        process_available(
            streams.apply_commands(
                read_landing_stream(spark, STATUS_COMMANDS, landing_path), catalog
            )
        )
    audit = catalog.read(streams.COMMAND_AUDIT)
    assert audit.count() == n_videos + n_flooding
    assert audit.filter("status_before = 'pending'").count() == n_videos
    assert (
        catalog.read(VIDEOS).filter("status = 'permanent_failure'").count() == n_videos
    )
    # Exclude the kilobytes of metrics that every task result also carries.
    result_bytes = sum(max(task["Result Size"] - 20_000, 0) for task in events.tasks)
    assert result_bytes < 64 * n_videos


def test_log_deduplication_parallelism_scales_with_log_size(spark, event_log, tmp_path):
    def measure_max_task_rows(n_lines):
        lines = spark.range(n_lines, numPartitions=1).selectExpr(
            "id",
            "string(id div 4) AS run_id",
            "'INFO' AS level",
            "md5(hex(id div 2)) AS message",
        )
        logs_df = write_once(
            JOB_LOGS.with_defaults(lines, NOW), str(tmp_path / str(n_lines))
        )
        with patch.object(skew, "_SHARE_BYTES", 32_000), event_log() as events:
            blocks = collect_tuples(
                logs.collapse_consecutive_duplicates(logs_df),
                "first_id",
                "last_id",
                "n_lines",
            )
        assert blocks == [(n, n + 1, 2) for n in range(0, n_lines, 2)]
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in events.tasks
        )

    n_lines = 2000 * spark.sparkContext.defaultParallelism
    assert measure_max_task_rows(4 * n_lines) < 2 * measure_max_task_rows(n_lines)


def make_video_feed(spark, n_rows, external_id_expr):
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS seq",
        "'XA' AS state",
        "'house' AS source",
        f"string({external_id_expr}) AS external_id",
        "md5(string(id)) AS title",
    )
    return VIDEO_FEED.with_defaults(df, NOW)


def test_short_histories_are_shuffled_once(spark, event_log):
    with event_log() as events:
        assert (
            len(
                collect_tuples(
                    merging.build_metadata_history(
                        make_video_feed(spark, 6000, "id % 500")
                    )
                )
            )
            == 6000
        )
    shuffle_rows = sum(
        x["Shuffle Write Metrics"]["Shuffle Records Written"] for x in events.tasks
    )
    assert shuffle_rows < 1.2 * 6000


def test_skewed_history_is_distributed_across_tasks(spark, event_log):
    feed = make_video_feed(spark, 12_000, "if(id % 2 = 0, -1, id % 500)")
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    try:
        with event_log() as events:
            versions = collect_tuples(
                merging.build_metadata_history(feed).filter("is_current"), "version_no"
            )
    finally:
        spark.conf.unset(conf_key)
    assert versions == [(24,)] * 250 + [(6000,)]
    assert (
        max(x["Shuffle Read Metrics"]["Total Records Read"] for x in events.tasks)
        < 3000
    )
