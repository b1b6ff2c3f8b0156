"""Tests for job run tracking, reports and timeline analysis."""

import random
from datetime import timedelta

import pytest

from gavelworks.operators import logs, reports, timeline
from gavelworks.plans.processing import Worker
from gavelworks.plans.progress import ProgressTracker
from gavelworks.sources.tables import JOB_LOGS, JOB_RUNS, VIDEOS
from tests.support import NOW, ago, collect_mapping, run, collect_tuples, video


def outcome(outcome_id, run_id, kind, message=None):
    return {
        "outcome_id": outcome_id,
        "run_id": run_id,
        "kind": kind,
        "error_message": message,
    }


def test_health_bands_use_unrounded_success_rate(frame):
    counts = {"A": (0, 0), "B": (4, 1), "C": (23, 57), "D": (9999, 1), "E": (None, 2)}
    runs = [
        run(s, state=s, items_processed=a, items_failed=b)
        for s, (a, b) in counts.items()
    ]
    runs.append(run("too-old", state="F", start_time=ago(days=7)))
    stats = reports.compute_daily_run_stats(frame(JOB_RUNS, runs), 7, NOW)
    assert list(collect_mapping(stats, "state", "success_rate_pct").values()) == [
        None,
        80,
        28.8,
        100,
        None,
    ]
    assert collect_tuples(
        reports.build_health_report(stats), "row_no", "success_label", "band"
    ) == [
        (1, "100.0%", "green"),
        (2, "80.0%", "yellow"),
        (3, "28.8%", "red"),
        (4, "100.0%", "yellow"),
        (5, "0.0%", "red"),
    ]


def test_lookback_keeps_cutoff_row_only_when_inclusive(frame):
    runs = frame(
        JOB_RUNS, [run("edge", start_time=ago(days=1)), run("new", start_time=NOW)]
    )
    for inclusive, expected in ((False, [("new",)]), (True, [("edge",), ("new",)])):
        assert (
            collect_tuples(
                reports.filter_by_lookback(runs, "start_time", 1, NOW, inclusive), "id"
            )
            == expected
        )


@pytest.mark.parametrize("days", ["7", None, float("nan"), True, -1])
def test_daily_run_stats_rejects_invalid_day_count(frame, days):
    with pytest.raises(ValueError, match="number of days"):
        reports.compute_daily_run_stats(frame(JOB_RUNS, []), days, NOW)


def test_duration_labels(frame):
    labels = {45.9: "45s", 125: "2m 5s", 3723: "62m 3s", -61.9: "-61s"}
    runs = [run(str(s), start_time=ago(seconds=s), end_time=NOW) for s in labels] + [
        run("open")
    ]
    summary = collect_mapping(
        reports.run_summary(frame(JOB_RUNS, runs)), "id", "duration_label"
    )
    assert summary == {str(seconds): label for seconds, label in labels.items()} | {
        "open": "0s"
    }


def test_abandoned_report_formats_one_line_per_video(frame):
    exhausted = {"status": "failed", "retry_count": 5}
    videos = [
        video("a", **exhausted, title="t" * 51, last_error="  one\r\n\ntwo\n"),
        video("b", **exhausted, title="t" * 50, last_error="e" * 41, hearing_date=NOW),
        video("c", **exhausted, title=None, hearing_date=None),
        video("elsewhere", **exhausted, state="XB"),
        video("given-up", status="permanent_failure", retry_count=5),
    ]
    abandoned = reports.find_abandoned_videos(
        reports.filter_by_lane(frame(VIDEOS, videos), state="XA")
    )
    columns = ["row_no", "lane_total", "hearing_day", "short_title", "short_error"]
    assert collect_tuples(reports.format_abandoned_report(abandoned), *columns) == [
        (1, 3, None, None, "No error logged"),
        (2, 3, "2026-03-01", "t" * 50, "e" * 37 + "..."),
        (3, 3, "2026-02-10", "t" * 47 + "...", "one two"),
    ]


def test_runs_with_same_start_time_get_unique_ids(catalog, load):
    lanes = [("XA", "house"), ("XA", "senate")]
    load(JOB_RUNS, [])
    for _ in range(2):
        ProgressTracker(Worker(catalog, None, lambda: NOW, name="worker"), lanes)
    open_runs = collect_mapping(
        catalog.read(JOB_RUNS), "id", "status", "items_failed", "end_time"
    )
    assert list(open_runs.values()) == [("running", 0, None)] * 4


def test_collapses_consecutive_duplicate_logs_per_run(frame):
    entries = [
        ("a", "x"),
        ("b", "x"),
        ("a", "x"),
        ("a", "X"),
        ("a", "x"),
        (None, "x"),
        (None, "x"),
    ]
    lines = frame(
        JOB_LOGS,
        [(n, run_id, "WARN", text) for n, (run_id, text) in enumerate(entries)],
    )
    blocks = collect_mapping(
        logs.collapse_consecutive_duplicates(lines), "first_id", "last_id"
    )
    assert blocks == {0: 2, 1: 1, 3: 3, 4: 4, 5: 5, 6: 6}


def test_reconcile_counters_uses_only_fully_matching_progress_lines(frame):
    cases = [(1, ""), (2, ""), (3, "\n"), (10**9, "")]
    messages = [f"Discovered {n} videos.{suffix}" for n, suffix in cases]
    lines = frame(
        JOB_LOGS, [(n, "a", "INFO", message) for n, message in enumerate(messages)]
    )
    reconciled = logs.reconcile_counters(
        frame(JOB_RUNS, [run("a", items_discovered=2)]), lines
    )
    assert collect_tuples(reconciled) == [("a", 2, None, 0, True, False, False)]


def test_overlap_counts_match_brute_force(frame):
    rng, runs, intervals = random.Random(5), [], {}
    for _ in range(400):
        run_id, start = f"{rng.getrandbits(32):08x}", rng.choice(
            [30, rng.randrange(60)]
        )
        hours = rng.choice([None, -1, 0, 1, 2, 5])
        end_time = None if hours is None else NOW + timedelta(hours=start + hours)
        runs.append(
            run(run_id, start_time=NOW + timedelta(hours=start), end_time=end_time)
        )
        if hours is None or hours > 0:
            intervals[run_id] = (start, start + (hours or 10))
    expected = {
        run_id: (
            sum(a <= start < b for a, b in intervals.values()) - 1,
            sum(a < end and start < b for a, b in intervals.values()) - 1,
        )
        for run_id, (start, end) in intervals.items()
    }
    result = timeline.count_overlapping_runs(frame(JOB_RUNS, runs))
    assert collect_mapping(result, "id", "active_at_start", "n_overlapping") == expected


def test_open_runs_do_not_end_failure_streak(frame):
    statuses = "failed running failed completed failed completed_with_errors failed failed".split()
    runs = [
        run(str(n), status=s, start_time=ago(hours=9 - n))
        for n, s in enumerate(statuses)
    ]
    streaks = timeline.find_failure_streaks(frame(JOB_RUNS, runs))
    assert collect_mapping(streaks, "first_run_id", "n_runs", "recovered_at") == {
        "0": (2, ago(hours=6)),
        "6": (2, None),
    }


def test_coverage_gap_requires_interval_longer_than_lookback(frame):
    successes = [run(f"s{h}", start_time=ago(hours=h)) for h in (100, 76, 27)]
    other_runs = [
        run(f"o{h}", start_time=ago(hours=h), status=None) for h in (200, 76, 50, 27, 1)
    ]
    gaps = timeline.find_coverage_gaps(frame(JOB_RUNS, successes + other_runs))
    assert collect_tuples(gaps) == [("XA", "house", ago(hours=76), ago(hours=51), 3, 1)]
