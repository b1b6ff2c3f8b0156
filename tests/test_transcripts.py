"""Tests for transcription, search and export. Transcripts and malformed responses are synthetic."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from gavelworks.operators import search, transcripts
from gavelworks.sources import export
from gavelworks.sources.archive import Archive
from gavelworks.sources.tables import SPEECH_RESPONSES, TRANSCRIPTS, VIDEOS
from tests.support import (
    NOW,
    ago,
    collect_dicts,
    collect_mapping,
    make_speech_response,
    make_speech_payload,
    collect_tuples,
    video,
)


def test_response_over_variant_size_limit_is_reported_as_too_large(spark):
    body_expr = """concat('{"a":"', repeat('x', 135000000 * id), if(id = 0, '', '"}')) AS raw_json"""
    responses = spark.range(2).selectExpr("id", "200 AS status_code", body_expr)
    invalid_df = transcripts.extract_transcripts(responses).filter("NOT is_good")
    reasons = invalid_df.select("id", transcripts.invalid_response_reason())
    assert collect_tuples(reasons) == [(0, "invalid_json"), (1, "too_large")]


def test_text_and_language_have_defaults(frame):
    empty_payload = {"results": {"channels": []}}
    payloads = [
        make_speech_payload(" Hola\n", "es"),
        make_speech_payload(5, 7),
        make_speech_payload("x", ""),
        empty_payload,
    ]
    bodies = [
        *map(json.dumps, payloads),
        json.dumps(make_speech_payload("cut"))[:-1],
        None,
    ]
    responses = [
        make_speech_response(n, "v", "", raw_json=body) for n, body in enumerate(bodies)
    ]
    extracted = transcripts.extract_transcripts(frame(SPEECH_RESPONSES, responses))
    assert list(
        collect_mapping(
            extracted, "response_id", "is_good", "text", "language"
        ).values()
    ) == [
        (True, " Hola\n", "es"),
        (True, "", "en"),
        (True, "x", ""),
        (True, "", "en"),
        (False, None, None),
        (False, None, None),
    ]


def test_payloads_are_shuffled_once_without_transcript_text(
    spark, data_dir, capsys, large_tables
):
    archive = Archive(spark, data_dir)
    responses = archive.read(SPEECH_RESPONSES)
    latest_ids = responses.groupBy("video_id").agg(
        F.max("response_id").alias("response_id")
    )
    transcripts.compute_transcript_changes(
        archive.read(TRANSCRIPTS), latest_ids, responses, NOW
    ).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    (shuffle,) = (
        node for node in plan_nodes if ") Exchange\n" in node and "raw_json" in node
    )
    assert "hashpartitioning(response_id" in shuffle and "text" not in shuffle


def test_inverted_index_covers_full_text(frame):
    rows = [
        ("1", "long", "filler " * 20_000 + "Água"),
        ("2", "short", "água, ÁGUA"),
        ("3", "none"),
    ]
    index = search.build_inverted_index(frame(TRANSCRIPTS, rows))
    assert collect_tuples(
        index, "term", "video_id", "occurrences", "first_position", "n_videos"
    ) == [
        ("filler", "long", 20_000, 1, 1),
        ("água", "long", 1, 20_001, 2),
        ("água", "short", 2, 1, 2),
    ]


def test_search_scores_by_bm25_with_or_without_an_index(frame):
    texts = {"a": "water water", "b": "Water tax", "c": "tax law", "blank": " "}
    transcripts_df = frame(
        TRANSCRIPTS, [(name, name, text) for name, text in texts.items()]
    )
    queries = ["WATER!", "absent", "?"]
    index = search.build_inverted_index(transcripts_df)
    idf = math.log(1 + 1.5 / 2.5)
    for ranked in (
        search.rank_transcripts(transcripts_df, queries),
        search.rank_indexed(index, search.compute_document_lengths(index), queries),
    ):
        assert collect_tuples(
            ranked, "search_text", "result_no", "video_id", "score"
        ) == [
            ("WATER!", 1, "a", pytest.approx(idf * 4.4 / 3.2)),
            ("WATER!", 2, "b", pytest.approx(idf)),
        ]
    assert (
        collect_dicts(search.rank_transcripts(frame(TRANSCRIPTS, []), ["water"])) == []
    )
    assert collect_dicts(search.rank_transcripts(transcripts_df, ["?"])) == []


def test_export_round_trips_and_replaces_previous_export(spark, frame, tmp_path):
    edge_case_text = 'He said "no"\r\n\\ \x00 道 👏' + " and so on" * 50_000
    videos = [
        video("a", status="completed", title="", hearing_date=ago(microseconds=1)),
        video(
            "b",
            status="completed",
            title=None,
            hearing_date=None,
            state="",
            source="a/b=c",
        ),
        video("c", status="completed", state="07"),
    ]
    transcripts_df = frame(
        TRANSCRIPTS, [(name, name, edge_case_text) for name in "abc"]
    )
    documents = search.build_search_documents(frame(VIDEOS, videos), transcripts_df)

    export.export_documents(documents.limit(0), str(tmp_path))
    assert collect_dicts(export.read_documents(spark, str(tmp_path))) == []
    export.export_documents(documents, str(tmp_path))
    export_dir = Path(export.export_documents(documents, str(tmp_path)))
    assert collect_tuples(
        export.read_documents(spark, str(tmp_path))
    ) == collect_tuples(documents)
    (part_file,) = export_dir.glob(
        "by_state=XA/by_source=house/by_month=2026-02/*.json"
    )
    assert part_file.read_bytes().count(b"\n") == 1
