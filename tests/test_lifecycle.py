"""Tests for applied and rejected transitions in the video state machine."""

import random
from itertools import product

import pytest

from gavelworks.domain import VIDEO_STATUSES
from gavelworks.operators import lifecycle, replay
from gavelworks.sources.tables import RUN_OUTCOMES, STATUS_COMMANDS, VIDEOS
from tests.support import (
    NOW,
    ago,
    collect_dicts,
    collect_mapping,
    collect_tuples,
    video,
)

STATES = list(product(VIDEO_STATUSES, [0, 4, 5, None]))
IN_PROGRESS_STATUSES = ["pending", "downloading", "downloaded", "transcribing"]
TRANSCRIBABLE = ["downloaded", "failed"]
REQUEST_SCHEMA = """video_id string, location string, object_key string, succeeded boolean,
    status_code int, error_message string"""


@pytest.fixture(scope="module")
def every_state(frame):
    rows = (
        video(f"{s}/{n}", status=s, retry_count=n, last_error="old") for s, n in STATES
    )
    return frame(VIDEOS, rows)


@pytest.mark.parametrize(
    ("operator", "request_values", "sources", "target", "cost"),
    [
        (lifecycle.claim_downloads, {}, ["pending", "failed"], "downloading", 0),
        (
            lifecycle.finish_downloads,
            {"succeeded": True},
            ["downloading"],
            "downloaded",
            0,
        ),
        (
            lifecycle.finish_downloads,
            {"status_code": 503},
            IN_PROGRESS_STATUSES,
            "failed",
            1,
        ),
        (
            lifecycle.claim_transcriptions,
            {"location": "k"},
            TRANSCRIBABLE,
            "transcribing",
            0,
        ),
        (
            lifecycle.claim_transcriptions,
            {},
            [*IN_PROGRESS_STATUSES, "failed"],
            "permanent_failure",
            0,
        ),
        (
            lifecycle.finish_transcriptions,
            {"succeeded": True},
            ["transcribing"],
            "completed",
            0,
        ),
        (
            lifecycle.finish_transcriptions,
            {"status_code": 404},
            IN_PROGRESS_STATUSES,
            "permanent_failure",
            0,
        ),
    ],
)
def test_transitions_enforce_status_and_retry_guards(
    frame, every_state, operator, request_values, sources, target, cost
):
    video_ids = ["unknown", *(f"{status}/{retries}" for status, retries in STATES)]
    requests_df = frame(
        REQUEST_SCHEMA,
        [{"video_id": video_id, **request_values} for video_id in video_ids],
    )
    results_by_id = {
        row["video_id"]: row
        for row in collect_dicts(operator(every_state, requests_df, NOW))
    }
    assert (
        results_by_id["unknown"]["applied"],
        results_by_id["unknown"]["status"],
    ) == (False, None)
    for status, retries in STATES:
        row = results_by_id[f"{status}/{retries}"]
        state = row["applied"], row["status"], row["retry_count"], row["updated_at"]
        if status in sources and retries in (0, 4):
            assert state == (True, target, retries + cost, NOW)
            assert row["last_error"] != "old"
        else:
            assert (*state, row["last_error"]) == (
                False,
                status,
                retries,
                ago(hours=1),
                "old",
            )


def test_record_failures_prefixes_context_once_and_deduplicates_errors(frame):
    errors = [
        ("a", "Upload failed", "fetch failed"),
        ("b", "Upload failed", "Upload failed: no space"),
        ("c", "Upload failed", "[Upload Failed] socket hang up"),
        ("d", None, None),
        ("a", "Upload failed", "fetch failed again"),
    ]
    outcomes = [
        {
            "outcome_id": n,
            "video_id": video_id,
            "context": context,
            "error_message": message,
        }
        for n, (video_id, context, message) in enumerate(errors)
    ]
    videos_df = frame(VIDEOS, map(video, "abcd"))
    failures_df = lifecycle.record_failures(
        videos_df, frame(RUN_OUTCOMES, outcomes * 2), NOW
    )
    assert collect_mapping(
        failures_df, "id", "status", "retry_count", "last_error"
    ) == {
        "a": ("failed", 1, "[Upload failed] fetch failed"),
        "b": ("permanent_failure", 0, "Upload failed: no space"),
        "c": ("failed", 1, "[Upload failed] [Upload Failed] socket hang up"),
        "d": ("permanent_failure", 0, ""),
    }


def test_reset_stuck_only_resets_in_flight_videos_past_timeout(frame):
    just_past_timeout = ago(hours=10, microseconds=1)
    videos = [
        video("exact", status="downloading", updated_at=ago(hours=10)),
        video(
            "over", status="transcribing", updated_at=just_past_timeout, retry_count=7
        ),
        video("resting", status="downloaded", updated_at=ago(hours=20)),
        video("untimed", status="downloading", updated_at=None),
    ]
    reset_df = lifecycle.reset_stuck(frame(VIDEOS, videos), NOW)
    assert collect_tuples(reset_df, "id", "status", "retry_count") == [
        ("over", "failed", 7)
    ]
    assert collect_dicts(lifecycle.reset_stuck(reset_df, NOW)) == []


def test_work_queue_selects_oldest_eligible_videos_per_lane(frame):
    videos = [
        video("undated", hearing_date=None),
        video("b", status="downloading"),
        video("a", status="failed", retry_count=4),
        video("spent", hearing_date=ago(days=90), retry_count=5),
        video("done", hearing_date=ago(days=90), status="completed"),
        video("other", state="XB", hearing_date=None),
    ]
    queue_df = lifecycle.build_work_queue(frame(VIDEOS, videos), limit=2)
    assert collect_mapping(queue_df, "id", "queue_position") == {
        "a": 1,
        "b": 2,
        "other": 1,
    }


def test_manual_updates_bypass_transition_guards(every_state):
    requests_df = every_state.selectExpr("id AS video_id", "1 AS seq", "'x' AS reason")
    reset_df = lifecycle.reset_retries(every_state, requests_df, NOW)
    requeued_ids = [
        f"{s}/{n}"
        for s, n in STATES
        if s in [*IN_PROGRESS_STATUSES, "failed"] and n in (5, None)
    ]
    assert collect_tuples(reset_df.filter("revived"), "id") == [
        (video_id,) for video_id in sorted(requeued_ids)
    ]
    assert set(collect_tuples(reset_df, "retry_count", "last_error")) == {(0, "old")}

    failed_df = lifecycle.mark_permanent_failure(every_state, requests_df)
    actual = collect_tuples(failed_df, "status", "last_error", "updated_at")
    assert actual == [("permanent_failure", "Manual Review: x", ago(hours=1))] * len(
        STATES
    )


def generate_random_commands(video_ids, count):
    rng = random.Random(11)
    return [
        {
            "seq": seq * 7,
            "video_id": rng.choice(
                [video_ids[0], rng.choice([*video_ids, "unknown", None])]
            ),
            "command": rng.choice(
                ["transition"] * 12 + ["reset_retries", "give_up", "delete"]
            ),
            "new_status": rng.choice([*VIDEO_STATUSES, "FAILED", None]),
            "allowed": rng.choice([None, [], rng.sample([*VIDEO_STATUSES, None], 5)]),
            "s3_key": rng.choice([None, "", f"key{seq}"]),
            "last_error": rng.choice([None, f"error{seq}"]),
            "increment_retry": rng.choice([True, True, False, None]),
            "reason": rng.choice([None, "no audio"]),
        }
        for seq in range(count)
    ]


def apply_command(row, command):
    """Apply a command to a video row in place and return whether it was applied."""
    if command["command"] == "reset_retries":
        row.update(retry_count=0, updated_at=NOW)
    elif command["command"] == "give_up":
        reason = command["reason"] or ""
        row.update(status="permanent_failure", last_error=f"Manual Review: {reason}")
    elif (
        row["retry_count"] is not None
        and row["retry_count"] < 5
        and command["new_status"] in VIDEO_STATUSES
        and (command["allowed"] is None or row["status"] in command["allowed"])
    ):
        row.update(
            status=command["new_status"],
            last_error=command["last_error"],
            updated_at=NOW,
        )
        row["retry_count"] += bool(command["increment_retry"])
        row["s3_key"] = (
            row["s3_key"] if command["s3_key"] is None else command["s3_key"]
        )
    else:
        return False
    return True


@pytest.mark.parametrize("block_size", [1024, 64, 32, 9])
def test_replay_matches_sequential_reference_for_any_block_size(frame, block_size):
    retry_counts = {"hot": -2, "fresh": 0, "uncounted": None, "spent": 9}
    rows_by_id = {
        video_id: video(video_id, retry_count=n, s3_key="old", last_error="old")
        for video_id, n in retry_counts.items()
    }
    videos_df = frame(VIDEOS, rows_by_id.values())
    commands = generate_random_commands(list(rows_by_id), 700)
    commands_df = frame(STATUS_COMMANDS, commands[::-1] + commands[::3])
    audit_df = replay.audit_commands(videos_df, commands_df, block_size=block_size)

    expected = {}
    for command in commands:
        row = rows_by_id.get(command["video_id"])
        if row and command["command"] != "delete":
            audit_entry = (
                row["status"],
                apply_command(row, command),
                row["status"],
                row["retry_count"],
            )
            expected[command["seq"]] = audit_entry
    audit_columns = ["status_before", "applied", "status_after", "retry_count_after"]
    assert collect_mapping(audit_df, "seq", *audit_columns) == expected

    state_columns = ["status", "retry_count", "s3_key", "last_error", "updated_at"]
    replayed = collect_mapping(
        replay.build_replayed_videos(videos_df, audit_df, NOW), "id", *state_columns
    )
    assert replayed == {
        video_id: tuple(row[c] for c in state_columns)
        for video_id, row in rows_by_id.items()
    }
