"""Test the suffix index and byte-level deduplication against brute-force substring counts."""

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from gavelworks.llm import suffix_index
from gavelworks.llm.byte_repeats import remove_indexed_repeats, remove_repeated_bytes
from gavelworks.llm.suffix_index import SuffixIndex
from tests.llm.samples import (
    generate_overlapping_texts,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_mapping, collect_tuples


def brute_force(texts, length):
    """Return each text's retained bytes, original size, and counts of removed bytes and spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        x[i : i + length] for x in encoded for i in range(len(x) - length + 1)
    )
    results = {}
    for doc_id, data in enumerate(encoded):
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        retained = bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        results[doc_id] = retained, len(data), sum(mask), (b"\0" + mask).count(b"\0\1")
    return results


def assert_cross_document_repeats_within_bounds(cleaned, texts):
    def count_shared_bytes(length):
        seen = set()
        for data in ((text or "").encode() for text in texts):
            substrings = [data[i : i + length] for i in range(len(data) - length + 1)]
            starts = [i for i, substring in enumerate(substrings) if substring in seen]
            yield sum(min(b - a, length) for a, b in pairwise([*starts, len(data)]))
            seen.update(substrings)

    actual = collect_mapping(cleaned, "doc_id", "n_borrowed").values()
    for n_borrowed, lower, upper in zip(actual, *map(count_shared_bytes, (256, 100))):
        assert min(lower, 100) <= n_borrowed <= upper


def summary(cleaned):
    columns = [
        "coalesce(kept, X'') AS kept",
        "n_bytes",
        "n_removed",
        "size(removed) AS n_spans",
    ]
    df = cleaned.selectExpr("doc_id", *columns)
    return collect_mapping(df, *df.columns)


def test_removal_matches_brute_force(corpus):
    repeat = "".join(f"{n:04}" for n in range(100))
    edge_cases = [
        None,
        "",
        "x" * 400,
        "y" * 401,
        "z" * 300_000,
        "ab" * 900 + "c" + "ab" * 150,
    ]
    borderline = [
        f"<{repeat}>",
        f"[{repeat}]",
        f"({repeat[1:]})",
        repeat[:200],
        repeat[200:],
    ]
    intra_doc = [f"{prose(1, 90)} | {prose(1, 90)}", prose(2, 40) * 5, prose(3, 30_000)]
    passages = [
        f"{prose(-n, n % 3 * 50)}{repeat[n : n + 256]}{prose(-n, n % 2)}"
        for n in range(20)
    ]
    texts = [
        *edge_cases,
        *borderline,
        *intra_doc,
        *generate_overlapping_texts(4, 30, 400),
        *passages,
        "ba" * 128,
        "z" * 256,
    ]
    cleaned = remove_repeated_bytes(
        with_conflicting_columns(corpus(texts)), min_shared=256
    )
    assert summary(cleaned) == brute_force(texts, 400)
    assert_cross_document_repeats_within_bounds(cleaned, texts)


@pytest.mark.parametrize("section_bytes", [50, 333, 4096])
def test_sampled_suffixes_are_independent_of_section_size(monkeypatch, section_bytes):
    def collect_suffixes():
        sampled = suffix_index._sample_suffixes(400, 256, 100, [batch])
        return sorted(
            tuple(row.values()) for rows in sampled for row in rows.to_pylist()
        )

    texts = [prose(1, 3000), None, "", prose(2, 45), prose(3, 900)]
    batch = pa.record_batch({"doc_id": range(5), "text_hash": range(5), "text": texts})
    expected = collect_suffixes()
    monkeypatch.setattr(suffix_index, "_SECTION_BYTES", section_bytes)
    assert len(expected) > 300 and collect_suffixes() == expected


def test_finds_repeats_across_section_boundaries(corpus):
    def place_at_boundary(seed, passage, bytes_before):
        size = suffix_index._SECTION_BYTES - bytes_before
        return f"{Random(seed).randbytes(size).hex()[:size]}{passage}{prose(seed, 80)}"

    repeats = [Random(-seed).randbytes(200).hex() for seed in (11, 12, 13)]
    texts = [
        place_at_boundary(n, repeats[n], offset)
        for n, offset in enumerate([1, 200, 399])
    ]
    texts += [
        place_at_boundary(3, "xyz" * 140, 10),
        place_at_boundary(4, "w" * 401, 1),
        *repeats,
    ]
    cleaned = remove_repeated_bytes(
        corpus(texts, partitions=16), n_batches=1, min_shared=256
    )
    assert summary(cleaned) == brute_force(texts, 400)


def test_handles_skewed_prefix_spanning_multiple_batches(spark, corpus, monkeypatch):
    monkeypatch.setattr("gavelworks.llm.byte_repeats._CROWDED_CONTEXTS", 100)
    passage = prose(0, 8)
    texts = [f"{prose(n, 9)} {passage} {prose(-n - 0.5, 9)}" for n in range(1, 300)]
    texts += generate_overlapping_texts(1, 20, 200, "ab")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 9)
    try:
        assert summary(remove_repeated_bytes(corpus(texts), 64, 1)) == brute_force(
            texts, 64
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_levels_merge_like_a_binary_counter_and_the_index_can_be_reopened(
    spark, corpus, tmp_path
):
    texts = [f"{prose(n, 1500)} {prose(100 + n % 4, 30)}" for n in range(5)]
    n_levels = []
    for doc_id, text in enumerate(texts):
        index = SuffixIndex(spark, str(tmp_path), min_length=100, buckets=3)
        index.add(corpus([(doc_id, text)]))
        n_levels.append(len(index.level_sizes))
    assert n_levels == [1, 1, 2, 1, 2]
    actual = summary(
        remove_indexed_repeats(corpus(texts), SuffixIndex(spark, str(tmp_path)))
    )
    assert actual == brute_force(texts, 100)
    assert [actual[n][3] for n in range(5)] == [1, 0, 0, 0, 1]
    assert not [table for table in spark.catalog.listTables() if "suffix" in table.name]


def test_rejects_stale_writer(spark, corpus, tmp_path):
    first, second = (SuffixIndex(spark, str(tmp_path)) for _ in range(2))
    first.add(corpus([prose(1, 100)]))
    with pytest.raises(RuntimeError, match="Another writer"):
        second.add(corpus([prose(2, 100)]))


def test_removes_repeats_from_duplicate_rows_and_rows_with_null_ids(corpus):
    a, b, c, d, e = (prose(seed, 100) for seed in range(5))
    null_id_rows = [(None, c), (None, d), (None, e), (None, f"<{e}>")]
    documents = corpus(
        [(1, a), (1, a), (1, b), *null_id_rows, (2, ""), (2, ""), (2, ""), (3, c)]
    )
    cleaned = remove_repeated_bytes(documents, n_batches=2).selectExpr(
        "doc_id", "string(kept)"
    )
    assert collect_tuples(cleaned) == [
        *[(None, ""), (None, ""), (None, "<>"), (None, d)],
        *[(1, ""), (1, ""), (1, b), (2, ""), (2, ""), (2, ""), (3, "")],
    ]


def test_empty_input_returns_no_rows(corpus):
    assert collect_tuples(remove_repeated_bytes(corpus([]))) == []
