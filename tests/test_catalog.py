"""Tests for catalog tables: loading, merging, atomic commits and concurrent writers."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count

from gavelworks.domain import NATURAL_KEY
from gavelworks.operators import graphs, lifecycle, linking, merging
from gavelworks.plans import maintenance, setup, sync
from gavelworks.sources.catalog import Catalog, MissingTableError
from gavelworks.sources.folders import Folder, Manifests, materialize, scratch_scope
from gavelworks.sources.tables import (
    CORE_TABLES,
    JOB_LOGS,
    JOB_RUNS,
    MEDIA_OBJECTS,
    TRANSCRIPTS,
    VIDEO_FEED,
    VIDEOS,
    Table,
)
from tests.support import (
    NOW,
    ago,
    collect_dicts,
    collect_mapping,
    run,
    collect_tuples,
    video,
)

COUNTS = Table("counts", "name string, n int", key=("name",))


def make_feed_record(seq, name, title, **overrides):
    key = {"state": "XA", "source": "house", "external_id": f"{name}.mp4"}
    return {"seq": seq, **key, "title": title, "hearing_date": NOW} | overrides


def test_missing_table_error_lists_table_names(catalog, load, tmp_path):
    load(VIDEOS, [])
    with pytest.raises(MissingTableError, match="transcripts, job_runs, job_logs"):
        catalog.require(*CORE_TABLES)
    with pytest.raises(MissingTableError, match="job_logs"):
        catalog.current().attach(JOB_LOGS, str(tmp_path / "nowhere"))


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_files(spark):
    unscoped_file = materialize(spark.range(1), "kept").inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1), "passing").inputFiles()[0]
    assert spark.conf.get("spark.checkpoint.dir") in unscoped_file
    assert (
        Folder(spark, unscoped_file).exists()
        and not Folder(spark, scoped_file).exists()
    )


def test_defaults_fill_omitted_columns_only(catalog, frame):
    schema = """id string, state string, source string, external_id string, slug string,
        retry_count int"""
    runs_df = frame(
        "id string, state string, source string, executor string",
        [("r", "XA", "", "w")],
    )
    data = {
        VIDEOS: frame(schema, [("a", "", "house", "e", "s", None)]),
        JOB_RUNS: runs_df,
    }
    catalog.commit(setup.set_up, data, NOW)
    saved_rows = collect_tuples(
        catalog.read(VIDEOS), "state", "status", "retry_count", "created_at", "title"
    )
    assert saved_rows == [("", "pending", None, NOW, None)]
    assert collect_tuples(catalog.read(JOB_RUNS), "status", "items_failed") == [
        ("running", 0)
    ]
    assert collect_dicts(catalog.read(TRANSCRIPTS)) == []


def test_load_rejects_invalid_rows_and_their_child_rows(catalog, frame):
    videos = [
        video("a", state="XAB"),
        video("b", status="FAILED", slug=None),
        video("c"),
    ]
    log_rows = [
        (1, "r", "INFO", "x"),
        (2, None, "ELEVENCHARS", "x"),
        (3, None, "TEN_CHARS_", ""),
    ]
    rows = {
        VIDEOS: videos,
        TRANSCRIPTS: [("ta", "a"), ("tc", "c")],
        JOB_RUNS: [run("r", executor="w" * 101)],
        JOB_LOGS: log_rows,
    }
    catalog.commit(
        setup.set_up, {table: frame(table, rows[table]) for table in rows}, NOW
    )
    loaded_ids = [collect_tuples(catalog.read(table), "id") for table in CORE_TABLES]
    assert loaded_ids == [[("c",)], [("tc",)], [], [(3,)]]
    assert collect_tuples(catalog.read(setup.REJECTED_ROWS), "row_id", "rule_name") == [
        ("1", "run_id_refused"),
        ("2", "level_too_long"),
        ("a", "state_too_long"),
        ("b", "slug_null"),
        ("b", "status_unknown"),
        ("r", "executor_too_long"),
        ("ta", "video_id_refused"),
    ]


def test_duplicate_key_aborts_entire_load(catalog, frame):
    with pytest.raises(setup.ConstraintError, match="videos: id_repeated"):
        catalog.commit(
            setup.set_up, {VIDEOS: frame(VIDEOS, [video("a"), video("c", id="a")])}, NOW
        )
    assert catalog.current().version == 0


def test_profile_reports_data_types_from_file_schema(catalog, frame, tmp_path):
    frame("id int", [(1,)]).write.parquet(str(tmp_path / "logs"))
    catalog.commit(
        lambda tables: tables.create(*CORE_TABLES).attach(JOB_LOGS, f"{tmp_path}/logs")
    )
    profile_df = setup.profile_columns(catalog).filter("table_name = 'job_logs'")
    assert collect_tuples(profile_df, "column_name", "data_type") == [("id", "int")]


def test_table_is_single_parquet_directory_with_latest_changes(
    spark, catalog, frame, load
):
    expected = {"untouched": -1, "k0": -1}
    load(COUNTS, expected.items())
    initial_df = catalog.read(COUNTS)
    for n in range(4):
        catalog.commit(
            lambda tables: tables.upsert(COUNTS, frame(COUNTS, [(f"k{n % 3}", n)]))
        )
        catalog.commit(
            lambda tables: tables.append(COUNTS, frame(COUNTS, [(f"once{n}", n)]))
        )
        expected |= {f"k{n % 3}": n, f"once{n}": n}
    (table_path,) = Catalog(spark, catalog.root.path).paths(COUNTS)
    assert collect_tuples(spark.read.parquet(table_path)) == sorted(expected.items())
    assert collect_mapping(initial_df, "name", "n") == {"untouched": -1, "k0": -1}


def test_pending_upserts_from_two_jobs_are_readable_and_merged_on_release(
    spark, catalog, frame, load
):
    load(COUNTS, [("a", 0), ("b", 0), ("c", 0)])
    for writer_id, row in [("one", ("a", 1)), ("two", ("b", 2)), ("one", ("a", 3))]:
        catalog.commit(
            lambda tables: tables.hold(COUNTS, frame(COUNTS, [row]), writer_id)
        )
    expected = [("a", 3), ("b", 2), ("c", 0)]
    assert collect_tuples(catalog.read(COUNTS)) == expected
    catalog.commit(lambda tables: tables.release(COUNTS))
    assert collect_tuples(spark.read.parquet(*catalog.paths(COUNTS))) == expected


def test_append_is_visible_once_committed_even_if_job_then_fails(catalog, frame, load):
    def append_row(tables, stop=False):
        tables.append(COUNTS, frame(COUNTS, [("b", 1)]))
        assert not stop

    load(COUNTS, [("a", 0)])
    before_df = catalog.read(COUNTS)
    with pytest.raises(AssertionError):
        catalog.commit(append_row, stop=True)
    with patch.object(Folder, "move_files_to", side_effect=OSError), pytest.raises(
        OSError
    ):
        catalog.commit(append_row)
    after_df = catalog.read(COUNTS)
    assert collect_tuples(after_df) == [("a", 0), ("b", 1)]
    assert collect_tuples(
        before_df.groupBy().count().union(after_df.groupBy().count())
    ) == [(1,), (2,)]


def test_failed_commit_leaves_previous_snapshot_readable(catalog, frame, load):
    load(VIDEOS, [video("a")])

    def fail_during_write(tables):
        tables.replace(VIDEOS, frame(VIDEOS, [video("b")]))
        df = catalog.spark.range(8).selectExpr("'x' AS name", "id AS n")
        tables.upsert(COUNTS, df.filter(assert_true(col("n") < 7).isNull()))

    with pytest.raises(PySparkException):
        catalog.commit(fail_during_write)
    assert collect_tuples(catalog.read(VIDEOS), "id") == [("a",)]
    assert COUNTS not in catalog.current()


def test_concurrent_writers_do_not_lose_updates(spark, tmp_path):
    def increment_counter(_):
        manifests = Manifests(Folder(spark, str(tmp_path)))
        return manifests.advance(lambda manifest: {"n": manifest.get("n", 0) + 1})

    with ThreadPoolExecutor(8) as pool:
        assert all(pool.map(increment_counter, range(37)))
    assert Manifests(Folder(spark, str(tmp_path))).newest() == (37, {"n": 37})


def test_concurrent_write_to_another_table_does_not_trigger_retry(catalog, frame, load):
    attempts = []

    def upsert_with_concurrent_write(tables):
        attempts.append(tables.upsert(COUNTS, frame(COUNTS, [("a", 1)])))
        load(VIDEOS, [video("a")])

    catalog.commit(upsert_with_concurrent_write)
    assert (
        len(attempts)
        == catalog.read(COUNTS).count()
        == catalog.read(VIDEOS).count()
        == 1
    )


def test_claim_based_on_stale_status_is_retried(catalog, frame, load):
    load(VIDEOS, [video("a"), video("b")])
    seen_versions = []

    def claim(tables, *video_ids):
        requests_df = frame("video_id string", [(video_id,) for video_id in video_ids])
        return maintenance.update_videos(
            tables, lifecycle.claim_downloads, requests_df, NOW
        )

    def claim_with_conflict(tables):
        if not seen_versions:
            Catalog(catalog.spark, catalog.root.path).commit(claim, "a")
        seen_versions.append(tables.version)
        return claim(tables, "a", "b")

    assert collect_mapping(catalog.commit(claim_with_conflict), "id", "route") == {
        "a": "skipped",
        "b": "claimed",
    }
    assert seen_versions == [1, 2]
    assert collect_tuples(catalog.read(VIDEOS), "status") == [("downloading",)] * 2


def test_merge_feed_upserts_videos_and_quarantines_invalid_records(
    catalog, frame, load
):
    existing = video(
        "known", status="completed", slug="xa-house-old-2026-03-01", s3_key="k"
    )
    load(VIDEOS, [existing, video("idle")])
    feed_records = [
        make_feed_record(1, "known", "Renamed"),
        make_feed_record(
            2, "new", "First", hearing_date=ago(days=1), video_page_url="u"
        ),
        make_feed_record(3, "new", "Last"),
        make_feed_record(4, "rival", "old"),
        make_feed_record(5, "second", "LAST!"),
        make_feed_record(6, "bad", None, state="XAB"),
    ]
    feed_df = frame(VIDEO_FEED, feed_records * 2)
    changed_df = catalog.commit(sync.merge_feed, feed_df, NOW)
    changes = collect_mapping(changed_df, "external_id", "change")
    assert changes == {"known.mp4": "updated", "new.mp4": "inserted"}
    columns = [
        "title",
        "hearing_date",
        "status",
        "s3_key",
        "video_page_url",
        "updated_at",
    ]
    assert collect_mapping(catalog.read(VIDEOS), "external_id", *columns) == {
        "known.mp4": ("Renamed", existing["hearing_date"], "completed", "k", None, NOW),
        "new.mp4": ("Last", ago(days=1), "pending", None, None, NOW),
        "idle.mp4": (
            "idle",
            existing["hearing_date"],
            "pending",
            None,
            None,
            ago(hours=1),
        ),
    }
    assert collect_mapping(
        catalog.read(sync.QUARANTINE), "origin", "reason", "owner_external_id"
    ) == {
        '{"seq":4}': ("slug_taken", "known.mp4"),
        '{"seq":5}': ("slug_taken", "new.mp4"),
        '{"seq":6}': ("slug_null,state_too_long", None),
    }

    catalog.commit(sync.merge_feed, feed_df, NOW)
    videos = collect_dicts(catalog.read(VIDEOS))
    for column in ("id", "slug", "external_id"):
        assert len({row[column] for row in videos}) == len(videos)


def test_history_creates_new_version_on_each_change(frame):
    titles = ["A", "A", None, None, "A"]
    feed = [
        make_feed_record(n, "v", title, seen_at=ago(days=9 - n))
        for n, title in enumerate(titles)
    ]
    history_df = merging.build_metadata_history(frame(VIDEO_FEED, feed * 2))
    assert collect_tuples(
        history_df, "version_no", "title", "n_sightings", "valid_to", "is_current"
    ) == [
        (1, "A", 2, ago(days=7), False),
        (2, None, 2, ago(days=5), False),
        (3, "A", 1, None, True),
    ]


def test_history_skips_null_keys_and_deduplicates_only_identical_rows(frame):
    null_key_rows = [
        make_feed_record(n, "v", "X", **{name: None})
        for n, name in enumerate(NATURAL_KEY)
    ]
    same_seq_rows = [
        make_feed_record(5, "v", "A", seen_at=ago(days=days)) for days in (1, 2, 1)
    ]
    history_df = merging.build_metadata_history(
        frame(VIDEO_FEED, null_key_rows + same_seq_rows)
    )
    assert collect_tuples(
        history_df, "version_no", "title", "n_sightings", "valid_from", "valid_to"
    ) == [(1, "A", 2, ago(days=2), None)]
    assert (
        collect_dicts(merging.build_metadata_history(frame(VIDEO_FEED, null_key_rows)))
        == []
    )


def test_video_deletion_cascades_to_transcript(catalog, frame, load):
    load(VIDEOS, map(video, "ab"))
    load(TRANSCRIPTS, [("ta", "a"), ("tb", "b")])
    catalog.commit(
        maintenance.delete_videos, frame("video_id string", [("a",), ("a",), (None,)])
    )
    assert collect_tuples(catalog.read(VIDEOS), "id") == [("b",)]
    assert collect_tuples(catalog.read(TRANSCRIPTS), "id") == [("tb",)]


def test_recordings_are_linked_through_long_chains_and_skewed_keys(frame):
    chained_videos = [
        video(
            f"c{n:03}",
            original_video_url=f"m{n // 2}",
            video_page_url=f"p{(n + 1) // 2}",
        )
        for n in range(300)
    ]
    hot_key_videos = [video(f"h{n:03}", video_page_url="home") for n in range(200)]
    unlinked_videos = [video(name, original_video_url="") for name in "xy"]
    unlinked_videos[0]["video_page_url"] = "m1"
    hot_key_videos[7]["status"] = "completed"
    media_objects = [
        (f"videos/XA/house/2026/02/slug-{name}.mp4", 1, "same")
        for name in ("h199", "a")
    ]
    videos_df = frame(
        VIDEOS, [*chained_videos, *hot_key_videos, *unlinked_videos, video("a")]
    )
    groups_df = linking.group_linked_recordings(
        videos_df, frame(MEDIA_OBJECTS, media_objects)
    )
    assert collect_tuples(groups_df.groupBy(groups_df.columns[1:]).count()) == [
        ("a", 201, True, 201),
        ("c000", 300, False, 300),
        ("x", 1, False, 1),
        ("y", 1, False, 1),
    ]


def test_connected_components_contracts_graph_too_large_for_one_task(frame):
    edges = (
        [(n, n + 1) for n in range(59)]
        + [(100, n) for n in range(101, 140)]
        + [(200, 201)]
    )
    labels_df = graphs.connected_components(
        frame("a long, b long", edges), links_per_task=10
    )
    components_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert collect_tuples(components_df.drop("component")) == [
        (0, 59, 60),
        (100, 139, 40),
        (200, 201, 2),
    ]
