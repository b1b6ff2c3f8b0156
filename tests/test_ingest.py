"""End-to-end tests for the ingest job and CLI, using fake HTTP, media and speech services."""

import json
import sys
from dataclasses import replace
from types import SimpleNamespace

import pytest

from gavelworks import cli
from gavelworks.operators import lifecycle, logs
from gavelworks.plans import ingest, setup, sync
from gavelworks.plans.maintenance import update_videos
from gavelworks.plans.processing import STAGE_RESULTS, Services, Worker
from gavelworks.queries import ingest as ingest_queries
from gavelworks.queries.lifecycle_sql import WORK_QUEUE
from gavelworks.sources.catalog import MissingTableError
from gavelworks.sources.http import LiveTransport, HttpResponse
from gavelworks.sources.speech import LiveProvider
from gavelworks.sources.stores import FolderStore
from gavelworks.sources.tables import (
    JOB_LOGS,
    JOB_RUNS,
    LANES,
    LISTING_PAGES,
    MEDIA_OBJECTS,
    TRANSCRIPTS,
    VIDEOS,
)
from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    corrupt_parquet_files,
    lane,
    link,
    collect_mapping,
    page,
    collect_tuples,
    video,
)


@pytest.fixture
def diary(tmp_path):
    """Return the path of the file where the fake services log each transfer and transcription."""
    return tmp_path / "calls"


@pytest.fixture
def worker(catalog, frame, tmp_path, diary):
    def record_call(call):
        with diary.open("a") as call_log:
            call_log.write(f"{call}\n")

    def handle_request(request):
        return HttpResponse(
            {"busy": 503, "gone": 404}.get(request["url"].rpartition("/")[2], 200)
        )

    def stream_media(row):
        record_call(f"copy:{row['url'].rpartition('/')[2]}")
        yield b"0123456789"

    def recognize(location):
        record_call(f"hear:{location.rpartition('/')[2]}")
        return {
            "results": {
                "channels": [{"alternatives": [{"transcript": "Order, order."}]}]
            }
        }

    services = Services(
        LiveTransport(handle_request, sleep=lambda seconds: None, parallelism=2),
        FolderStore(
            frame(MEDIA_OBJECTS, []),
            str(tmp_path / "media"),
            stream_media,
            10,
            parallelism=2,
        ),
        LiveProvider("local", lambda options: recognize, parallelism=2),
    )
    return Worker(catalog, services, lambda: NOW)


@pytest.fixture
def lanes(frame):
    return frame(
        LANES, [lane("XA", "house"), lane("XB", "house"), lane("XC", "senate")]
    )


@pytest.fixture
def pages(frame):
    listing = link("new.mp4", "March 1, 2026") * 2
    failed_page = page(2, 1, "house", None, state="XB", status_code=503)
    return frame(LISTING_PAGES, [page(1, 1, "house", listing), failed_page])


def test_cycle_processes_videos_and_rerun_skips_completed(
    worker, catalog, frame, lanes, pages, diary
):
    stuck = {"status": "downloading", "updated_at": ago(hours=11)}
    videos = [
        video("stuck", **stuck),
        video("busy"),
        video("gone"),
        video("heard", status="downloaded", s3_key="k"),
        video("taken", status="transcribing"),
        video("cut-off", state="XB", **stuck),
    ]
    data = {
        VIDEOS: frame(VIDEOS, videos),
        TRANSCRIPTS: frame(TRANSCRIPTS, [("t", "heard", "Aye")]),
    }
    catalog.commit(setup.set_up, data, NOW)

    finished_runs = ingest.run_ingest_cycle(worker, lanes, pages)
    counters = ["stuck_reset", "items_discovered", "items_processed", "items_failed"]
    assert collect_mapping(finished_runs, "state", "status", *counters) == {
        "XA": ("completed_with_errors", 1, 2, 4, 2),
        "XB": ("failed", 1, 0, 0, 0),
        "XC": ("completed", 0, 0, 0, 0),
    }
    assert collect_mapping(catalog.read(VIDEOS), "title", "status", "retry_count") == {
        "new": ("completed", 0),
        "stuck": ("completed", 0),
        "busy": ("failed", 1),
        "gone": ("permanent_failure", 0),
        "heard": ("completed", 0),
        "taken": ("transcribing", 0),
        "cut-off": ("failed", 0),
    }
    assert collect_tuples(
        catalog.read(sync.PAGE_ERRORS), "crawl_id", "status_code"
    ) == [(2, 503)]
    failures = catalog.read(STAGE_RESULTS).filter("NOT succeeded")
    assert collect_tuples(failures, "stage", "status_code") == [
        ("download", 404),
        ("download", 503),
    ]
    reconciled = logs.reconcile_counters(catalog.read(JOB_RUNS), catalog.read(JOB_LOGS))
    assert (
        collect_tuples(reconciled, "found_agrees", "queue_agrees", "failures_agree")
        == [(True,) * 3] * 2
    )

    ingest.run_ingest_cycle(worker, lanes, pages)
    assert sorted(diary.read_text().split()) == [
        "copy:new.mp4",
        "copy:stuck",
        "hear:slug-stuck.mp4",
        "hear:xa-house-new-2026-03-01.mp4",
    ]
    assert collect_tuples(catalog.read(TRANSCRIPTS), "text") == [
        ("Aye",),
        *[("Order, order.",)] * 2,
    ]
    assert len(collect_mapping(catalog.read(JOB_RUNS), "id", "status")) == 6


def test_crash_marks_runs_failed_and_preserves_claims(
    worker, catalog, frame, lanes, pages
):
    class FailingTransport:
        def send(self, requests, backoff):
            raise OSError("the network is down")

    catalog.commit(setup.set_up, {VIDEOS: frame(VIDEOS, [video("a")])}, NOW)
    failing_worker = replace(
        worker, services=replace(worker.services, transport=FailingTransport())
    )
    with pytest.raises(OSError, match="network is down"):
        ingest.run_ingest_cycle(failing_worker, lanes, pages)
    runs = collect_tuples(
        catalog.read(JOB_RUNS), "items_discovered", "status", "error_summary"
    )
    assert runs == [
        (0, "failed", "Listing crawl 2 is unusable: fetch_failed"),
        (0, "failed", "OSError: the network is down"),
        (2, "failed", "OSError: the network is down"),
    ]
    assert collect_tuples(catalog.read(VIDEOS), "status") == [("downloading",)] * 2


def test_provider_outage_fails_only_affected_videos(
    worker, catalog, frame, lanes, pages
):
    def connect(options):
        raise RuntimeError("no credentials")

    catalog.commit(setup.set_up, {}, NOW)
    services = replace(
        worker.services, provider=LiveProvider("local", connect, parallelism=2)
    )
    finished_runs = ingest.run_ingest_cycle(
        replace(worker, services=services), lanes, pages
    )
    statuses = {"XA": "completed_with_errors", "XB": "failed", "XC": "completed"}
    assert collect_mapping(finished_runs, "state", "status") == statuses
    saved_videos = catalog.spark.read.parquet(*catalog.paths(VIDEOS))
    key = "videos/XA/house/2026/03/xa-house-new-2026-03-01.mp4"
    assert collect_tuples(saved_videos, "status", "retry_count", "s3_key") == [
        ("failed", 1, key)
    ]


def test_video_permanently_failed_mid_run_is_not_reported_completed(
    worker, catalog, frame, load
):
    class ConcurrentUpdateProvider:
        name = worker.services.provider.name

        def transcribe(self, media, options):
            reasons = frame(
                "video_id string, seq long, reason string", [("a", 1, "private")]
            )
            catalog.commit(update_videos, lifecycle.mark_permanent_failure, reasons)
            return worker.services.provider.transcribe(media, options)

    load(VIDEOS, [video(vid, status="downloaded", s3_key=vid) for vid in "ab"])
    load(TRANSCRIPTS, [])
    racing_worker = replace(
        worker, services=replace(worker.services, provider=ConcurrentUpdateProvider())
    )
    reports = racing_worker.transcribe(racing_worker.take_queue()).reports
    assert collect_mapping(reports, "video_id", "outcome") == {
        "a": "failed",
        "b": "completed",
    }
    statuses = collect_mapping(catalog.read(VIDEOS), "id", "status")
    assert statuses == {"a": "permanent_failure", "b": "completed"}


def test_queue_is_reloaded_only_after_write_to_its_lanes(worker, catalog, frame, load):
    def get_input_files_after_upsert(row):
        catalog.commit(lambda tables: tables.upsert(VIDEOS, frame(VIDEOS, [row])))
        files = queue.current(catalog.current()).inputFiles()
        return [path for path in files if catalog.root.path in path]

    queued_video = video("a")
    other_video = video("b", state="XB")
    load(VIDEOS, [queued_video, other_video])
    queue = worker.take_queue([("XA", "house")])
    assert get_input_files_after_upsert(other_video) == []
    assert [
        "/part=xa-house." in path for path in get_input_files_after_upsert(queued_video)
    ] == [True]


def make_lane_video(state, video_id, **overrides):
    return video(
        video_id, state=state, slug=f"{state.lower()}-house-{video_id}", **overrides
    )


def test_ingest_lane_does_not_read_other_partitions(
    worker, catalog, frame, lanes, pages
):
    videos = [make_lane_video("XA", "a"), make_lane_video("XB", "b")]
    catalog.commit(setup.set_up, {VIDEOS: frame(VIDEOS, videos)}, NOW)
    (other_partition,) = (path for path in catalog.paths(VIDEOS) if "xb-house" in path)
    corrupt_parquet_files(other_partition)
    finished_runs = ingest.ingest_lane(worker, lanes, pages, "XA", "house")
    assert collect_tuples(finished_runs, "status", "items_processed") == [
        ("completed", 2)
    ]
    assert other_partition in catalog.paths(VIDEOS)


def test_cycle_stays_within_job_budget_and_parses_pages_once(
    spark, data_dir, event_log
):
    with event_log() as events:
        ingest_queries.ingest_cycle(spark, data_dir)
    assert len(events.jobs) <= 61
    assert sum("body#" in plan for plan in events.plans) == 1


def test_probes_and_transfers_send_lane_headers(worker, frame, load):
    def handle_request(request):
        return HttpResponse(
            200 if dict(request["headers"]).get("Agent") == "test" else 403
        )

    def raise_with_headers(row):
        raise RuntimeError(json.dumps(dict(row["headers"])))

    load(
        VIDEOS,
        [video(x, state=x, original_video_url="https://m/shared") for x in "ABC"],
    )
    overrides = {"page_prefix": "http://B.example?x=/", "headers": {"referer": "own"}}
    lanes = frame(LANES, [lane("A", "house"), lane("B", "house") | overrides])
    services = replace(
        worker.services,
        transport=LiveTransport(handle_request, parallelism=2),
        store=replace(worker.services.store, source=raise_with_headers),
        common_headers={"Agent": "test"},
    )
    lane_worker = replace(worker, services=services, lanes=lanes)
    sent_headers = collect_mapping(
        lane_worker.download(lane_worker.take_queue()).reports,
        "video_id",
        "error_message",
    )
    origin = "https://pages.example"
    assert {vid: json.loads(headers) for vid, headers in sent_headers.items()} == {
        "A": {"Agent": "test", "Origin": origin, "Referer": f"{origin}/"},
        "B": {"Agent": "test", "Origin": "http://B.example", "referer": "own"},
        "C": {"Agent": "test"},
    }


def test_listing_fetch_error_fails_lane_without_affecting_others(
    worker, catalog, frame, lanes, pages
):
    other_video = video("other", status="downloading", updated_at=ago(days=1))
    catalog.commit(setup.set_up, {VIDEOS: frame(VIDEOS, [other_video])}, NOW)
    with pytest.raises(ingest.RunFailedError, match="fetch_failed"):
        ingest.ingest_lane(worker, lanes, pages, "XB", "house")
    assert collect_tuples(catalog.read(JOB_RUNS), "state", "status") == [
        ("XB", "failed")
    ]
    assert collect_tuples(catalog.read(VIDEOS), "id", "status") == [
        ("other", "downloading")
    ]


def test_invalid_calls_fail_before_any_commit(worker, lanes, pages):
    with pytest.raises(ValueError, match="required"):
        ingest.ingest_lane(worker, lanes, pages, "XA", "")
    with pytest.raises(ValueError, match="No lane"):
        ingest.ingest_lane(worker, lanes, pages, "xa", "house")
    with pytest.raises(MissingTableError, match="videos"):
        ingest.run_ingest_cycle(worker, lanes, pages)
    assert worker.catalog.current().version == 0


def test_concurrent_workers_claim_each_video_once(spark, data_dir, duck):
    claims = ingest_queries.concurrent_worker_claims(spark, data_dir)
    expected = f"""
        SELECT id, (status IN ('pending', 'failed'))::INT AS successful_claims,
            if(successful_claims = 1, 'downloading', status) AS status, retry_count
        FROM ({WORK_QUEUE})"""
    assert_matches_sql(claims.drop("worker").toArrow(), duck, expected)
    assert set(collect_tuples(claims, "successful_claims", "worker")) <= {
        (0, None),
        (1, "a"),
        (1, "b"),
    }


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        exit_code = cli.main(list(args), spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run


def test_cli_catalog_commands(command, data_dir, tmp_path):
    def run_on_catalog(*args):
        return command(*args, "--catalog", str(tmp_path), "--as-of", "2026-03-01")

    assert run_on_catalog("health") == (
        1,
        f"error: Table job_runs is missing from {tmp_path}\n",
    )
    assert run_on_catalog("setup", "--data", data_dir)[0] == 0
    exit_code, summary = run_on_catalog(
        "ingest", "--data", data_dir, "--state=XA", "--source=senate"
    )
    assert exit_code == 0 and "completed_with_errors" in summary
    assert f"videos {tmp_path}/videos/" in run_on_catalog("locate")[1]
    assert "|XA   |senate|2026-03-01|" in run_on_catalog("health", "30")[1]
    assert "|XB " not in run_on_catalog("abandoned", "--state", "XA")[1]
    assert "|all  |*" in run_on_catalog("backlog")[1]
    assert run_on_catalog("resize") == (0, "")
    assert run_on_catalog("scan", "--store", str(tmp_path / "store"))[0] == 1
    (tmp_path / "store").mkdir()
    (tmp_path / "store/stray.mp4").touch()
    assert (
        run_on_catalog("scan", "--store", str(tmp_path / "store"))[1].count(
            "|unreferenced|"
        )
        == 1
    )
    assert run_on_catalog("index")[0] == 0
    assert run_on_catalog("search", "water budget")[1].count("|water budget|") == 10
    assert (
        "edition-"
        in run_on_catalog("export", "--output", str(tmp_path / "published"))[1]
    )
    for invalid_args in (
        ["health", "soon"],
        ["ingest", "--data", data_dir, "--state=XA"],
    ):
        with pytest.raises(SystemExit):
            run_on_catalog(*invalid_args)


def test_cli_live_cycle_crawls_and_reports_failures(
    command, worker, lanes, tmp_path, monkeypatch
):
    listing = link("new.mp4", "March 1, 2026")

    def handle_request(request):
        return (
            HttpResponse(404)
            if request.get("state") in ("XB", "XC")
            else HttpResponse(200, body=listing)
        )

    services = replace(
        worker.services, transport=LiveTransport(handle_request, parallelism=2)
    )
    monkeypatch.setitem(
        sys.modules, "site_services", SimpleNamespace(build=lambda _: services)
    )
    lanes.write.parquet(str(tmp_path / "lanes.parquet"))
    worker.catalog.commit(setup.set_up, {}, NOW)

    path_args = ["--catalog", worker.catalog.root.path, "--data", str(tmp_path)]
    exit_code, output = command(
        "cycle", *path_args, "--as-of=2026-03-01", "--live=site_services:build"
    )
    assert exit_code == 1 and "Lanes with a failed run: 1" in output
    assert collect_tuples(worker.catalog.read(VIDEOS), "title", "status") == [
        ("new", "completed")
    ]


def test_cli_lists_and_runs_queries(command, spark, data_dir, tmp_path):
    assert "run_summary: The closing summary of every run." in command("list")[1]
    output_path = str(tmp_path / "result")
    assert (
        command("query", "run_summary", "--data", data_dir, "--output", output_path)[0]
        == 0
    )
    assert "duration_label" in spark.read.parquet(output_path).columns


def test_cli_limits_rows_only_when_requested(command, frame, tmp_path):
    runs = frame(JOB_RUNS, [(f"run-{n}",) for n in range(1200)])
    runs.write.parquet(str(tmp_path / "job_runs.parquet"))
    query_args = "query", "run_summary", "--data", str(tmp_path)
    assert command(*query_args)[1].count("|run-") == 1200
    assert command(*query_args, "--rows=7")[1].count("|run-") == 7
