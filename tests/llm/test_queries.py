"""Tests for the predefined queries on the smallest sample corpus.

Expected results reuse the brute-force reference implementations from the unit tests.
"""

import os
import random
import struct
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from gavelworks.llm import queries
from gavelworks.llm.decontamination import normalize
from gavelworks.llm.sharding import HashRing
from tests.llm import (
    test_byte_repeats,
    test_pii,
    test_repetition,
    test_sharding,
    test_simhash,
    test_substrings,
    test_token_files,
    test_url_filters,
    test_whitening,
)
from tests.llm.samples import words
from tests.llm.test_decontamination import apply_random_edits
from tests.support import collect_dicts, collect_mapping, collect_tuples


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    """Return the sample texts. IDs are sequential from 0, so each list index equals the doc_id."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture
def native(capsys):
    """Return a pass-through function that asserts a DataFrame's plan has no Python UDFs."""

    def assert_no_python_udfs(df):
        df.explain()
        plan = capsys.readouterr().out
        assert not [
            keyword for keyword in ("Python", "Arrow", "Pandas") if keyword in plan
        ]
        return df

    return assert_no_python_udfs


def test_benchmark_contamination(spark, frame, folder, texts, tmp_path):
    def substring_edit_distance(item, text):
        """Return the minimum edit distance between the item and any substring of the text.

        The DP matrix is computed row by row, using a running minimum for insertions.
        """
        chars = np.array([*map(ord, text)])
        positions = np.arange(len(text) + 1)
        row = np.zeros_like(positions)
        for item_char in map(ord, item):
            row = np.append(
                row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != item_char))
            )
            row = np.minimum.accumulate(row - positions) + positions
        return row.min()

    all_items = [
        normalize(x)
        for x in pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    ]
    corpus = normalize(" ".join(texts))
    rng = random.Random(1)
    items = [item for item in all_items if item in corpus]
    texts = texts + [
        apply_random_edits(rng, item, n_edits)
        for item in items
        for n_edits in range(0, 45, 3)
    ]
    for name, key, rows in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        df = frame(f"{key} long, text string", enumerate(rows))
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    def compute_expected(text):
        distances = (
            (n, substring_edit_distance(item, text)) for n, item in enumerate(items)
        )
        matches = {
            n: distance
            for n, distance in distances
            if distance <= int(0.1 * len(items[n]))
        }
        return (
            bool(matches),
            ",".join(map(str, matches)),
            min(matches.values(), default=None),
        )

    report = collect_tuples(queries.benchmark_contamination(spark, str(tmp_path)))
    assert report == [
        (n, *compute_expected(normalize(text))) for n, text in enumerate(texts)
    ]
    assert len({distance for *_, distance in report}) > 5


def test_token_sequences(spark, folder, texts):
    encoded = test_token_files.encode_texts(texts)
    assert collect_tuples(queries.token_sequences(spark, folder)) == [
        (n, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for n, (ids, start) in enumerate(
            zip(encoded, accumulate(map(len, encoded), initial=0))
        )
    ]


def test_personal_data(spark, folder, texts, native):
    rows = collect_tuples(native(queries.personal_data(spark, folder)))
    for (_, *counts, digest, all_spans, n_spans), text in zip(rows, texts, strict=True):
        spans = test_pii.plain_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in test_pii.REFERENCE_RULES
        ]
        assert digest == sha256(serialized_spans.encode()).hexdigest()
        assert (
            all_spans.startswith(serialized_spans)
            and all_spans.count(":") == 2 * n_spans
        )
        assert ("secret" in all_spans) == ('token = "' in text.lower())


def test_simhash_groups(spark, folder, texts):
    fingerprints = [test_simhash.simhash(text) for text in texts]
    ids = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if test_simhash.is_close(fingerprints[a], fingerprints[b])
    ]
    component_ids = test_simhash.connected_components(ids, pairs)
    expected = [(n, f"{fingerprints[n] % 2**64:016x}", component_ids[n]) for n in ids]
    assert collect_tuples(queries.simhash_groups(spark, folder)) == expected


def test_repeated_passages(spark, folder, texts):
    word_counts = [len(words(text)) for text in texts]
    assert collect_tuples(queries.repeated_passages(spark, folder)) == [
        (
            n,
            word_counts[n],
            word_counts[n] - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for n, retained in enumerate(test_substrings.brute_force(texts, 50))
    ]


def test_repeated_bytes(spark, folder, texts):
    cleaned_df = queries.repeated_bytes(spark, folder)
    test_byte_repeats.assert_cross_document_repeats_within_bounds(cleaned_df, texts)
    assert collect_tuples(cleaned_df.drop("n_borrowed")) == [
        (n, *metrics, sha256(retained).hexdigest())
        for n, (retained, *metrics) in test_byte_repeats.brute_force(texts, 400).items()
    ]


def test_license_scan(spark, folder, texts, native):
    notices = {
        "MIT": "under the mit license",
        "Apache-2.0": "apache license, version 2.0",
        "GPL-3.0": "general public license, version 3",
        "CC-BY-NC": "cc by-nc 4.0",
        "All-Rights-Reserved": "all rights reserved",
    }
    actual = collect_mapping(
        native(queries.license_scan(spark, folder)), "doc_id", "licenses"
    )
    assert actual == {
        n: ",".join(name for name, notice in notices.items() if notice in text.lower())
        for n, text in enumerate(texts)
    }


def test_source_mix(spark, folder, texts):
    usage_df = queries.source_mix(spark, folder)
    assert collect_tuples(usage_df, "doc_id", "size") == [
        (n, len(words(x))) for n, x in enumerate(texts)
    ]
    totals_df = usage_df.groupBy("source_size", "target").agg(
        {"taken": "sum", "size": "max"}
    )
    totals = collect_tuples(
        totals_df, "source_size", "target", "sum(taken)", "max(size)"
    )
    assert sum(row[1] for row in totals) == pytest.approx(sum(row[0] for row in totals))
    assert all(
        abs(n_words - target) < max_size for _, target, n_words, max_size in totals
    )


def test_repetition_rules(spark, folder, texts):
    for row in collect_dicts(queries.repetition_rules(spark, folder)):
        expected = test_repetition.brute_force(texts[row.pop("doc_id")])
        assert row == pytest.approx(expected)


def test_ring_shards(spark, folder, texts, native):
    rows = collect_tuples(native(queries.ring_shards(spark, folder)))
    encoded = enumerate(text.encode() for text in texts)
    assert [row[:3] for row in rows] == [
        (n, len(x) + 1, zlib.crc32(x)) for n, x in encoded
    ]
    key_hashes = collect_mapping(
        spark.range(len(texts)).selectExpr("id", "xxhash64(id) AS at"), "id", "at"
    )
    assert {row[0]: row[4] for row in rows} == test_sharding.assign_keys_to_ring(
        HashRing(16), key_hashes
    )
    loads = Counter(row[4] for row in rows)
    assert (
        sorted(loads) == list(range(16))
        and max(loads.values()) - min(loads.values()) <= 1
    )


def test_url_filter_decisions(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    rules = [*queries.SITE_URL_RULES, *queries.URL_PATTERNS]
    decisions_df = queries.url_filter_decisions(spark, folder)
    matched_rules_df = decisions_df.selectExpr("*", "coalesce(rule, pattern) AS winner")
    assert collect_mapping(
        matched_rules_df, "page_id", "host", "path", "winner", "verdict"
    ) == {
        page["page_id"]: test_url_filters.brute_force(page["url"], rules)
        for page in pages
    }
    assert collect_mapping(decisions_df, "page_id", "rule") == {
        x["page_id"]: test_url_filters.brute_force(x["url"], queries.SITE_URL_RULES)[2]
        for x in pages
    }


def test_whitened_embeddings(spark, folder):
    vectors = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    n, deviations, whitened, explained = test_whitening.brute_force(
        vectors.to_pylist(), 16
    )
    table = (
        queries.whitened_embeddings(spark, folder)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: table[name].to_numpy().reshape(-1, 16) for name in table.column_names
    }
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == deviations).all() and (
        actual["identity_error"] < 1e-12
    ).all()
    assert np.allclose(actual["explained"], explained, rtol=1e-10, atol=0)
    test_whitening.assert_equal_up_to_signs(actual["whitened"], whitened)
