"""Tests that writes touch only the affected partitions and don't block writes to other ones."""

from unittest.mock import patch

import pytest

from gavelworks.plans import maintenance, setup, sync
from gavelworks.sources import catalog as catalogs
from gavelworks.sources import parts
from gavelworks.sources.parts import lane_scope
from gavelworks.sources.tables import (
    JOB_RUNS,
    TRANSCRIPTS,
    VIDEO_FEED,
    VIDEOS,
)
from tests.support import (
    NOW,
    ago,
    corrupt_parquet_files,
    collect_mapping,
    run,
    collect_tuples,
    video,
)


@pytest.fixture
def upsert(catalog, frame):
    def upsert_rows(table, *rows):
        catalog.commit(lambda txn: txn.upsert(table, frame(table, rows)))

    return upsert_rows


@pytest.fixture
def rewritten(catalog):
    """Provide a function that runs a write and returns the table's (removed, added) file counts."""

    def count_file_changes(table, write_fn):
        files_before = set(catalog.read(table).inputFiles())
        write_fn()
        files_after = set(catalog.read(table).inputFiles())
        return len(files_before - files_after), len(files_after - files_before)

    return count_file_changes


def test_each_lane_gets_own_partition_with_values_preserved(spark, catalog, load):
    lanes = [
        ("XA", "house"),
        ("xa", "house"),
        ("", ""),
        ("1", "2.0"),
        ("é", "a/../b=c" * 50),
    ]
    load(
        VIDEOS,
        [
            video(str(n), state=state, source=source)
            for n, (state, source) in enumerate(lanes)
        ],
    )
    assert collect_tuples(
        spark.read.parquet(*catalog.paths(VIDEOS)), "state", "source"
    ) == sorted(lanes)
    for lane in lanes:
        assert collect_tuples(
            catalog.read(VIDEOS, lane_scope(spark, [lane])), "state", "source"
        ) == [lane]


def test_resize_adds_buckets_to_large_lane_and_upsert_rewrites_one(
    catalog, load, upsert, rewritten
):
    load(VIDEOS, [video(str(n), state="XA" if n < 300 else "XB") for n in range(330)])
    assert catalog.commit(setup.resize, VIDEOS, rows_per_bucket=50)
    assert not catalog.commit(setup.resize, VIDEOS, rows_per_bucket=50)
    assert len(catalog.paths(VIDEOS)) == 8 + 1
    assert rewritten(VIDEOS, lambda: upsert(VIDEOS, video("7", status="failed"))) == (
        1,
        1,
    )
    assert rewritten(VIDEOS, lambda: upsert(VIDEOS)) == (0, 0)
    statuses = collect_mapping(catalog.read(VIDEOS), "id", "status")
    assert (len(statuses), statuses["7"]) == (330, "failed")


def test_attached_table_is_preserved_on_append_and_partitioned_on_upsert(
    catalog, frame, upsert, tmp_path
):
    external_path = str(tmp_path / "runs")
    frame(JOB_RUNS, [run("old", start_time=ago(days=9)), run("a")]).write.parquet(
        external_path
    )
    catalog.commit(lambda txn: txn.attach(JOB_RUNS, external_path))
    catalog.commit(lambda txn: txn.append(JOB_RUNS, frame(JOB_RUNS, [run("b")])))
    assert external_path in catalog.paths(JOB_RUNS)
    upsert(JOB_RUNS, run("a", status="failed"))
    assert len(catalog.paths(JOB_RUNS)) == 2 and external_path not in catalog.paths(
        JOB_RUNS
    )
    statuses = collect_mapping(catalog.read(JOB_RUNS), "id", "status")
    assert statuses == {"old": "completed", "a": "failed", "b": "completed"}


def test_small_attached_table_stays_unpartitioned_on_full_table_upsert(
    catalog, frame, upsert, tmp_path
):
    videos = [video(str(n), state=str(n)) for n in range(20)]
    frame(VIDEOS, videos).write.parquet(str(tmp_path / "videos"))
    catalog.commit(lambda txn: txn.attach(VIDEOS, str(tmp_path / "videos")))
    upsert(VIDEOS, *(row | {"title": "all"} for row in videos))
    assert len(catalog.paths(VIDEOS)) == 1
    upsert(VIDEOS, videos[0])
    assert len(catalog.paths(VIDEOS)) == 20
    assert collect_tuples(catalog.read(VIDEOS), "title") == [("0",), *[("all",)] * 19]


def test_join_based_merge_of_large_partitions_applies_staged_and_new_rows(
    catalog, frame, load, upsert
):
    with patch.object(parts, "_FILE_BYTES", 1):
        load(VIDEOS, [video("a"), video("b"), video("c"), video("d", state="XB")])
        staged_df = frame(VIDEOS, [video("a", title="held"), video("b", title="held")])
        catalog.commit(lambda txn: txn.hold(VIDEOS, staged_df, "job"))
        upsert(VIDEOS, video("a", title="new"))
    titles = collect_mapping(
        catalog.spark.read.parquet(*catalog.paths(VIDEOS)), "id", "title"
    )
    assert titles == {"a": "new", "b": "held", "c": "c", "d": "d"}


def test_reset_stuck_videos_reads_only_requested_lanes(catalog, frame, load):
    stuck_fields = {"status": "downloading", "updated_at": ago(days=1)}
    load(VIDEOS, [video(state, state=state, **stuck_fields) for state in ("XA", "XB")])
    corrupt_parquet_files(*catalog.current().paths(VIDEOS, ["xb-house"]))
    lanes_df = frame("state string, source string", [("XA", "house")])
    reset_df = catalog.commit(maintenance.reset_stuck_videos, NOW, lanes=lanes_df)
    assert collect_tuples(reset_df, "id", "status") == [("XA", "failed")]


def test_merge_feed_detects_slug_conflicts_across_lanes(catalog, frame, load):
    slugs_by_state = {
        "xa": "xa-house-one-2026-03-01",
        "XB": "xa-house-two-2026-03-01",
        "XC": "xc-house-x",
    }
    load(
        VIDEOS,
        [
            video(state, state=state, slug=slug)
            for state, slug in slugs_by_state.items()
        ],
    )
    corrupt_parquet_files(*catalog.current().paths(VIDEOS, ["xc-house"]))
    feed = [
        (n, "XA", "house", title, title, NOW)
        for n, title in enumerate(["one", "two", "free"])
    ]
    changed_df = catalog.commit(sync.merge_feed, frame(VIDEO_FEED, feed), NOW)
    assert collect_tuples(changed_df, "title") == [("free",)]
    owner_states = collect_mapping(
        catalog.read(sync.QUARANTINE), "title", "owner_state"
    )
    assert owner_states == {"one": "xa", "two": "XB"}


def test_upsert_merges_many_buckets_in_multiple_jobs_without_broadcast(
    catalog, load, upsert
):
    load(TRANSCRIPTS, [(f"t{n}", str(n), "old") for n in range(100)])
    with patch.object(parts, "_PARTS_PER_JOB", 5), patch.object(
        parts, "_BROADCAST_KEYS", 12
    ):
        upsert(TRANSCRIPTS, *((f"t{n}", str(n), "new") for n in range(60, 140)))
    expected = {str(n): "old" if n < 60 else "new" for n in range(140)}
    assert collect_mapping(catalog.read(TRANSCRIPTS), "video_id", "text") == expected


def test_delete_videos_rewrites_only_affected_lane_and_bucket(
    catalog, frame, load, rewritten
):
    def make_delete_fn(video_id):
        requests_df = frame("video_id string", [(video_id,)])
        return lambda: catalog.commit(maintenance.delete_videos, requests_df)

    load(VIDEOS, [video(str(n), state=f"X{n % 4}") for n in range(100)])
    load(TRANSCRIPTS, [(f"t{n}", str(n)) for n in range(100)])
    assert (
        rewritten(VIDEOS, make_delete_fn("1"))
        == rewritten(TRANSCRIPTS, make_delete_fn("2"))
        == (1, 1)
    )
    assert catalog.read(VIDEOS).count() == catalog.read(TRANSCRIPTS).count() == 98


@pytest.mark.parametrize("other_state, n_attempts", [("XB", 1), ("XA", 2)])
def test_commit_is_retried_only_on_conflict_in_lane_it_read(
    spark, catalog, load, upsert, other_state, n_attempts
):
    def update_with_concurrent_commit(txn):
        lane_df = txn.read(VIDEOS, lane_scope(spark, [("XA", "house")]))
        attempts.append(txn.upsert(VIDEOS, lane_df.replace("pending", "failed")))
        if len(attempts) == 1:
            upsert(VIDEOS, video("b", state=other_state))

    attempts = []
    load(VIDEOS, [video("a")])
    catalog.commit(update_with_concurrent_commit)
    assert len(attempts) == n_attempts
    assert catalog.read(VIDEOS).filter("status = 'failed'").count() == n_attempts
    assert catalog.read(VIDEOS).count() == 2


def test_concurrent_upserts_to_same_bucket_avoid_lost_updates_and_duplicates(
    catalog, frame, upsert
):
    def upsert_with_concurrent_commit(txn):
        txn.upsert(
            TRANSCRIPTS, frame(TRANSCRIPTS, [("1", "a", "mine"), ("3", "c", "mine")])
        )
        upsert(TRANSCRIPTS, ("2", "b", "theirs"), ("3", "c", "theirs"))

    initial_df = frame(TRANSCRIPTS, [("1", "a", "old"), ("2", "b", "old")])
    catalog.commit(lambda txn: txn.replace(TRANSCRIPTS, initial_df, buckets={"all": 1}))
    catalog.commit(upsert_with_concurrent_commit)
    texts = collect_mapping(catalog.read(TRANSCRIPTS), "video_id", "text")
    assert texts == {"a": "mine", "b": "theirs", "c": "mine"}


def test_append_uses_new_buckets_after_concurrent_resize(catalog, frame, load, upsert):
    def append_with_concurrent_resize(txn):
        txn.append(VIDEOS, frame(VIDEOS, map(video, "wxyz")))
        catalog.commit(setup.resize, VIDEOS, rows_per_bucket=1)

    load(VIDEOS, map(video, "abcd"))
    catalog.commit(append_with_concurrent_resize)
    for video_id in "wxyz":
        upsert(VIDEOS, video(video_id, title="new"))
    assert catalog.read(VIDEOS).count() == 8


def test_commit_backs_off_and_raises_after_repeated_conflicts(catalog):
    def increment_counter(txn):
        txn.note("counter")["n"] = txn.note("counter").get("n", 0) + 1

    with patch.object(catalogs, "time") as mock_time, pytest.raises(
        catalogs.ConflictError
    ):
        catalog.commit(
            lambda txn: (increment_counter(txn), catalog.commit(increment_counter))
        )
    assert mock_time.sleep.call_count == catalog.current().note("counter")["n"] == 20
