"""Tests that video and run lookups by ID skip unrelated data and don't wait on other writers."""

from unittest.mock import patch

import pytest

from gavelworks.operators import lifecycle
from gavelworks.plans import maintenance
from gavelworks.sources import parts
from gavelworks.sources.tables import (
    JOB_RUNS,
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
    collect_mapping,
    make_speech_response,
    collect_tuples,
    video,
)

N_ROWS = 200_000


@pytest.fixture
def share_read(spark, frame, catalog, tmp_path, event_log):
    """Provide a function that streams one batch and returns rows read as a fraction of `N_ROWS`."""

    def measure_read_fraction(stream, table, rows):
        landing_path = str(tmp_path / table.name)
        frame(table, rows).write.parquet(landing_path)
        with event_log() as events:
            process_available(
                stream(read_landing_stream(spark, table, landing_path), catalog)
            )
        return (
            sum(task["Input Metrics"]["Records Read"] for task in events.tasks) / N_ROWS
        )

    return measure_read_fraction


@pytest.fixture
def fill(spark, catalog):
    """Provide a function that populates a table with `N_ROWS` rows and returns one row's ID."""

    def populate_table(table, *column_exprs):
        range_df = spark.range(N_ROWS).toDF("n")
        df = table.with_defaults(
            range_df.selectExpr("md5(string(n)) AS id", *column_exprs), NOW
        )
        catalog.commit(lambda txn: txn.replace(table, df))
        return df.first()["id"]

    return populate_table


def test_commands_and_responses_scan_only_matching_video_files(
    catalog, load, fill, share_read
):
    lane_exprs = "string(n % 50) AS state", "'house' AS source"
    video_id = fill(
        VIDEOS, *lane_exprs, "n AS external_id", "concat(state, '-house-', n) AS slug"
    )
    load(TRANSCRIPTS, [])
    responses = [
        make_speech_response(1, video_id, "heard"),
        make_speech_response(2, "unknown", "lost"),
    ]
    assert share_read(streams.upsert_transcripts, SPEECH_RESPONSES, responses) < 0.025
    commands = [
        (1, video_id, "give_up"),
        (2, "unknown", "give_up"),
        (3, None, "give_up"),
    ]
    assert share_read(streams.apply_commands, STATUS_COMMANDS, commands) < 0.045
    assert collect_mapping(catalog.read(TRANSCRIPTS), "video_id", "text") == {
        video_id: "heard"
    }
    status_counts = collect_mapping(
        catalog.read(VIDEOS).groupBy("status").count(), "status", "count"
    )
    assert status_counts == {"pending": N_ROWS - 1, "permanent_failure": 1}


def test_count_outcomes_scans_only_matching_date_partitions(catalog, fill, share_read):
    run_id = fill(JOB_RUNS, "timestamp_seconds(n % 50 * 86400) AS start_time")
    outcomes = [(1, run_id, "a", "completed"), (2, "unknown", "b", "completed")]
    assert share_read(monitoring.count_outcomes, RUN_OUTCOMES, outcomes) < 0.045
    assert collect_tuples(
        catalog.read(JOB_RUNS).filter("items_processed = 1"), "id"
    ) == [(run_id,)]


@pytest.mark.parametrize("most_pushed", [2, 1000])
def test_find_handles_special_ids_and_staged_rows_with_or_without_pushdown(
    catalog, frame, load, most_pushed
):
    special_ids = ["", "it's", "a\\b", "${x}", "é"]
    load(
        VIDEOS,
        [
            video(video_id, state=f"X{n}")
            for n, video_id in enumerate([*special_ids, "other"])
        ],
    )
    staged_df = frame(VIDEOS, [video("é", state="X4", status="downloading")])
    catalog.commit(lambda txn: txn.hold(VIDEOS, staged_df, "job"))
    requests_df = frame(
        "video_id string",
        [(video_id,) for video_id in [*special_ids, *special_ids, None, "unknown"]],
    )
    is_tiny_patch = patch.object(parts, "is_tiny", lambda df: df.columns == ["id"])
    with is_tiny_patch, patch.object(parts, "_PUSHED_VALUES", most_pushed):
        matched_df = catalog.current().find(VIDEOS, requests_df, "video_id")
        assert (
            collect_tuples(
                catalog.current().find(VIDEOS, requests_df.limit(0), "video_id")
            )
            == []
        )
    assert collect_mapping(matched_df, "id", "status") == dict.fromkeys(
        special_ids, "pending"
    ) | {"é": "downloading"}


@pytest.mark.parametrize(
    "rival, routes", [("b", ["claimed"]), ("a", ["claimed", "skipped"])]
)
def test_request_is_retried_only_on_conflict_in_same_lane(
    catalog, frame, load, rival, routes
):
    def claim(txn, video_id):
        requests_df = frame("video_id string", [(video_id,)])
        return maintenance.apply_requests(
            txn, lifecycle.claim_downloads, requests_df, NOW
        )

    def claim_with_concurrent_commit(txn):
        actual_routes.append(claim(txn, "a").first()["route"])
        if len(actual_routes) == 1:
            catalog.commit(claim, rival)

    actual_routes = []
    load(VIDEOS, [video("a"), video("b", state="XB")])
    catalog.commit(claim_with_concurrent_commit)
    assert actual_routes == routes
    claimed_df = catalog.read(VIDEOS).filter("status = 'downloading'")
    assert {video_id for (video_id,) in collect_tuples(claimed_df, "id")} == {
        "a",
        rival,
    }
