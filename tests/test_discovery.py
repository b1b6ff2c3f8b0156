"""Tests for discovering records from listing pages. Malformed pages are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from gavelworks.operators import discovery, listings
from gavelworks.operators.reports import collect_lanes
from gavelworks.plans import crawl, sync
from gavelworks.sources.http import LiveTransport, HttpResponse
from gavelworks.sources.tables import CRAWL_REQUESTS, LANES, LISTING_PAGES, VIDEOS
from tests.support import (
    NOW,
    ago,
    collect_dicts,
    file,
    files,
    lane,
    link,
    collect_mapping,
    page,
    collect_tuples,
    video,
)

NEW = "2026-02-28T12:00:00Z"
AT_CUTOFF = "2026-02-28"
OLD = "2026-02-01T00:00:00Z"


@pytest.fixture
def lanes(frame):
    return frame(LANES, [lane("XA", "house"), lane("XA", "senate")])


def test_circuit_breaker_stops_crawl_after_two_consecutive_failures(frame):
    bodies = ["{}", "<h1>Back soon</h1>", files(), '{"allFiles": [', "[]", "{}"]
    pages = [page(1, 2 * n + 1, "senate", body) for n, body in enumerate(bodies)]
    parsed_df = listings.parse_json_pages(frame(LISTING_PAGES, pages * 2))
    verdicts = collect_mapping(
        listings.apply_circuit_breaker(parsed_df), "page_no", "page_verdict"
    )
    assert list(verdicts.values()) == [
        "read",
        "failed",
        "read",
        "failed",
        "failed",
        "unread",
    ]


def test_pages_beyond_page_limit_are_marked_unread(frame):
    pages = frame(LISTING_PAGES, [page(1, n, "senate", "{}") for n in (20, 21, 22)])
    classified_df = listings.apply_circuit_breaker(listings.parse_json_pages(pages))
    assert collect_mapping(classified_df, "page_no", "page_verdict") == {
        20: "read",
        21: "unread",
        22: "unread",
    }


def test_crawl_stops_at_first_item_older_than_cutoff(frame):
    first = files(
        file("a", NEW), file("b", AT_CUTOFF), {"date": "soon", "original_date": NEW}
    )
    second = files({"date": "", "original_date": NEW}, {"date": OLD}, file("f", NEW))
    pages = frame(
        LISTING_PAGES, [page(1, 2, "senate", second), page(1, 1, "senate", first)]
    )
    items = collect_tuples(
        listings.classify_json_items(pages), "page_no", "pos", "verdict"
    )
    expected = ["kept", "at_cutoff", "undated", "kept", "stop", "after_stop"]
    assert [verdict for *_, verdict in items] == expected


def test_items_keep_their_position_regardless_of_json_type(frame):
    bodies = [
        files(None, 7, {"_id": 5, "metadata": []}, {"_id": " x "}),
        '{"allFiles": {"a": 1}}',
    ]
    pages = frame(
        LISTING_PAGES, [page(1, n, "senate", body) for n, body in enumerate(bodies, 1)]
    )
    items = collect_mapping(listings.scan_json_listing(pages), "pos", "item_id")
    assert items == {0: None, 1: None, 2: None, 3: " x "}


def test_flatten_json_pages_records_page_errors(frame, catalog):
    valid_body = files(file("a", NEW), file("b", OLD))
    bodies = [valid_body, valid_body[:-2], "", "[]", "{}"]
    pages = [page(1, n, "senate", body) for n, body in enumerate(bodies, 1)]
    pages += [
        page(1, 6, "senate", valid_body, status_code=503),
        page(2, 1, "house", ""),
    ]
    items = catalog.commit(sync.flatten_json_pages, frame(LISTING_PAGES, pages * 2))
    assert collect_tuples(items, "page_no", "pos", "item_id") == [
        (1, 0, "a"),
        (1, 1, "b"),
    ]
    assert collect_mapping(
        catalog.read(sync.PAGE_ERRORS), "page_no", "problem", "status_code"
    ) == {
        2: ("invalid_json", 200),
        3: ("empty_page", 200),
        4: ("invalid_json", 200),
        6: ("fetch_failed", 503),
    }


def test_html_and_json_listings_produce_same_schema(frame, lanes):
    html = link("a.mp4.b.mp4&amp;t=1", "February 28, 2026") + link(
        "old", "February 27, 2026"
    )
    html += (
        link("", "March 1, 2026")
        + link("undated", "To be announced")
        + link("blank", " ")
    )
    json_body = files(
        file("000000abcdef", NEW, ""), file("", NEW), file("edge", AT_CUTOFF)
    )
    pages = [page(1, 1, "house", html), page(2, 1, "senate", json_body)]
    pages += [pages[0], page(3, 1, "house", html, state="ZZ")]
    pages.append(page(4, 1, "house", html, status_code=503))
    records = discovery.discover(frame(LISTING_PAGES, pages), lanes)
    assert collect_tuples(
        records, "external_id", "slug", *discovery.DETAIL_COLUMNS
    ) == [
        (
            "000000abcdef",
            "xa-senate-senate-abcdef-2026-02-28",
            "Senate abcdef",
            datetime(2026, 2, 28, 12, tzinfo=UTC),
            "https://pages.example000000abcdef",
            "https://media.example/000000abcdef",
        ),
        (
            "a.mp4.b.mp4",
            "xa-house-abmp4-2026-02-28",
            "a.b.mp4",
            datetime(2026, 2, 28, tzinfo=UTC),
            "https://pages.example/VideoArchivePlayer?video=a.mp4.b.mp4&t=1",
            "https://media.example/a.mp4.b.mp4",
        ),
    ]


def test_only_unusable_house_page_or_unknown_lane_is_fatal(frame, lanes):
    pages = frame(
        LISTING_PAGES,
        [
            page(1, 1, "house", " ", crawled_at=ago(days=1)),
            page(2, 1, "house", "x", status_code=None),
            page(3, 1, "house", ""),
            page(4, 1, "senate", None, status_code=503),
            page(5, 1, "house", "x", state="xa"),
        ],
    )
    verdicts = collect_mapping(
        listings.validate_crawls(pages, lanes), "crawl_id", "verdict"
    )
    assert list(verdicts.values()) == [
        "ok",
        "fetch_failed",
        "empty_page",
        "ok",
        "unknown_lane",
    ]
    assert collect_tuples(
        listings.find_failed_lanes(listings.parse_pages(pages), collect_lanes(lanes))
    ) == [
        ("XA", "house", "Listing crawl 3 is unusable: empty_page"),
        ("xa", "house", "Listing crawl 5 is unusable: unknown_lane"),
    ]


def test_late_arriving_videos_are_listed_for_backfill(frame, lanes):
    html = "".join(
        link(name, "February 20, 2026") for name in ("late", "taken", "known.mp4")
    )
    pages = [
        page(1, 1, "house", html),
        page(2, 1, "house", html, crawled_at=ago(days=1)),
    ]
    pages.append(page(3, 1, "house", link("taken", "February 20, 2026"), days_back=30))
    videos = frame(VIDEOS, [video("known")])
    missed_df = discovery.find_missed_by_lookback(
        frame(LISTING_PAGES, pages), lanes, videos
    )
    backfill = collect_mapping(missed_df, "external_id", "first_listed_at", "n_crawls")
    assert backfill == {"late": (ago(days=1), 2)}


def test_crawl_paginates_until_cutoff_failures_or_page_limit(frame, tmp_path):
    def fake_fetch(request):
        if request["http_method"] == "GET":
            return HttpResponse(200, body="<html>")
        payload = json.loads(request["payload"])
        page_no = payload.pop("page")
        (tmp_path / f"_asked-{request['state']}-{page_no}").touch()
        assert (payload, request["headers"]) == (
            {"_id": "a1", "results": 50},
            [("Referer", "r")],
        )
        if request["state"] == "XB" and page_no in (2, 4, 5):
            return HttpResponse(503, "busy")
        date = OLD if request["state"] == "XA" and page_no >= 2 else NEW
        return HttpResponse(
            200, body=json.dumps({"allFiles": [{"_id": f"v{page_no}", "date": date}]})
        )

    settings = {"archive_id": "a1", "headers": {"Referer": "r"}}
    paginated_lanes = (lane(state, "senate") | settings for state in ("XA", "XB", "XC"))
    lanes = frame(LANES, [lane("XD", "house"), *paginated_lanes])
    transport = LiveTransport(fake_fetch, sleep=lambda seconds: None, parallelism=2)
    pages = crawl.crawl_listings(crawl.create_crawls(lanes, NOW), transport)
    crawl.land_pages(pages, str(tmp_path))
    stop_reasons = collect_mapping(
        pages.filter("ending IS NOT NULL"), "state", "ending"
    )
    assert stop_reasons == {
        "XA": "cutoff",
        "XB": "failures",
        "XC": "page_limit",
        "XD": "single_page",
    }
    assert len(list(tmp_path.glob("_asked-*"))) == 2 + 5 + 20

    landed_df = LISTING_PAGES.read(lanes.sparkSession, str(tmp_path))
    page_counts = {"XA": 2, "XB": 5, "XC": 20, "XD": 1}
    expected = [
        (state, n + 1) for state, count in page_counts.items() for n in range(count)
    ]
    assert collect_tuples(landed_df, "state", "page_no") == expected
    assert len(collect_dicts(discovery.discover(landed_df, lanes))) == 1 + 2 + 20


def test_crawl_request_for_unknown_lane_is_rejected_and_reported(catalog, frame, lanes):
    requests = frame(
        CRAWL_REQUESTS, [(1, "XA", "house", NOW, 1), (2, "xa", "house", NOW, 1)]
    )
    assert collect_tuples(
        catalog.commit(crawl.admit_requests, requests, lanes), "crawl_id"
    ) == [(1,)]
    assert collect_tuples(catalog.read(sync.PAGE_ERRORS), "crawl_id", "problem") == [
        (2, "unknown_lane")
    ]


@pytest.mark.parametrize("parse", [listings.parse_pages, listings.diagnose_json_pages])
def test_page_exceeding_parser_limits_is_reported_as_too_large(frame, parse):
    def make_nested_json(depth):
        return f'{{"a": {"[" * (depth - 1)}{"]" * (depth - 1)}}}'

    long_key_bodies = [json.dumps({"n" * length: 1}) for length in (50_000, 50_001)]
    bodies = [
        make_nested_json(999),
        make_nested_json(1000),
        *long_key_bodies,
        '{"allFiles": [',
        "[]",
    ]
    pages = frame(
        LISTING_PAGES, [page(1, n, "senate", body) for n, body in enumerate(bodies)]
    )
    errors = list(collect_mapping(parse(pages), "page_no", "problem").values())
    assert errors == [
        None,
        "too_large",
        None,
        "too_large",
        "invalid_json",
        "invalid_json",
    ]
