"""Tests for source mixing against hand-computed targets and weighted fair queuing invariants."""

import heapq
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from gavelworks.llm.mixing import plan_mix, assign_round_robin_weights
from tests.llm.samples import with_conflicting_columns
from tests.support import collect_mapping, collect_tuples

DOCUMENTS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


@pytest.fixture(scope="module")
def documents(frame):
    """Sources a, b, c and null have 100, 1,000, 7,000 and 1,900 words."""
    sources = ["a"] * 10 + ["b"] * 100 + ["c"] * 700 + [None] * 190
    return frame(
        DOCUMENTS,
        [(n, "w " * (5 + n % 2 * 10), source) for n, source in enumerate(sources)],
    )


@pytest.fixture(scope="module")
def weights(frame):
    return frame(
        WEIGHTS, [("a", 10.0), ("b", 4.0), ("c", 3.0), (None, 1.0), ("absent", 9.0)]
    )


@pytest.fixture(scope="module")
def mix(documents, weights):
    return plan_mix(documents, weights)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(frame):
    names = [None, "😀", "～", "b", "B", "", "b"]
    weights = assign_round_robin_weights(
        frame("source string", [(name,) for name in names]), (5, 2, 1)
    )
    assert dict(collect_tuples(weights)) == {
        "": 5,
        "B": 2,
        "b": 1,
        "～": 5,
        "😀": 2,
        None: 1,
    }


def test_excess_from_capped_sources_is_redistributed_iteratively(mix):
    targets = collect_mapping(mix.targets, "queue.source", "target")
    assert targets == pytest.approx({"a": 300, "b": 3000, "c": 5025, None: 1675})


def test_source_totals_are_within_one_document_of_target(mix):
    usage = collect_tuples(mix.usage(), "target", "size", "taken")
    words_by_target = Counter()
    for target, size, n_words in usage:
        assert n_words in (0, size, 2 * size, 3 * size)
        words_by_target[target] += n_words
    assert len(usage) == 1000
    assert all(
        abs(n_words - target) < 15 for target, n_words in words_by_target.items()
    )
    assert 10_000 - 15 < words_by_target.total() <= 10_000


def test_mix_is_ordered_by_virtual_finish_time(mix, documents, weights):
    mixed_rows = mix.apply(documents, position="place").collect()
    source_weights = dict(collect_tuples(weights))
    word_counts = Counter()
    finish_times = []
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
        finish_times.append(word_counts[row.source] / source_weights[row.source])
    assert finish_times == sorted(finish_times)
    assert [row.place for row in mixed_rows] == list(range(len(mixed_rows)))
    ids = [row.doc_id for row in mixed_rows if row.source == "b"]
    assert ids[:100] != sorted(ids[:100]) == list(range(10, 110))


def test_schedule_matches_heap_based_fair_queue_with_many_ties(frame):
    def enqueue(source):
        if pending[source] and word_counts[source] < targets[source]:
            doc_id, size = pending[source].pop(0)
            word_counts[source] += size
            heapq.heappush(
                heap,
                (word_counts[source] / source_weights[source], doc_id, size, source),
            )

    source_weights = {"a": 1.0, "b": 1.0, "c": 2.0}
    targets = {"a": 75, "b": 75, "c": 150}
    documents = frame(
        DOCUMENTS, [(n, "w " * (2 + n % 2 * 2), "abc"[n % 3]) for n in range(90)]
    )
    mix = plan_mix(documents, frame(WEIGHTS, source_weights.items()), budget=300)
    shuffled_df = mix.sizes.orderBy(xxhash64(lit(0), "document"))
    rows = shuffled_df.select("queue.source", "document.doc_id", "size").collect()
    pending = {
        source: [row[1:] for row in rows if row.source == source] * 3
        for source in source_weights
    }
    heap = []
    word_counts = Counter()
    expected = []
    total_words = 0
    for source in source_weights:
        enqueue(source)
    while heap and (total_words := total_words + heap[0][2]) <= 300:
        finish_time, doc_id, _, source = heapq.heappop(heap)
        expected.append((len(expected), finish_time, doc_id))
        enqueue(source)
    assert (
        collect_tuples(mix.schedule, "position", "finish_time", "document.doc_id")
        == expected
    )
    assert len({finish_time for _, finish_time, _ in expected}) < 0.8 * len(expected)


def test_more_range_partitions_preserve_mix_order(mix, documents):
    mixed_df = mix.apply(documents, words_per_range=256)
    assert mixed_df.select(spark_partition_id()).distinct().count() == 40
    assert mixed_df.collect() == mix.apply(documents).collect()


def test_mix_is_independent_of_input_partitioning(spark, mix, documents, weights):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert collect_tuples(
            plan_mix(documents.repartition(5), weights).usage()
        ) == collect_tuples(mix.usage())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_handles_edge_case_rows_and_budget_exceeding_available_words(frame):
    long_text = "w " * 200_000
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "x", "a"),
        (2, None, "a"),
        (3, " ", "b"),
    ]
    documents = with_conflicting_columns(
        frame(DOCUMENTS, [*rows, (4, "x", "c"), (5, long_text, "a")])
    )
    mix = plan_mix(
        documents, frame(WEIGHTS, [("a", 1.0), ("b", 1.0)]), 10**7, max_repeats=2
    )
    expected = [(None, 2), (1, 4), (1, 4), (2, 0), (3, 0), (4, 0), (5, 400_000)]
    assert collect_tuples(mix.usage(), "doc_id", "taken") == expected
    mixed_df = mix.apply(documents)
    assert mixed_df.columns == documents.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {None: 2, 1: 4, 5: 2}


def test_empty_input_returns_empty_mix(frame):
    empty_df = frame(DOCUMENTS, [])
    assert (
        collect_tuples(
            plan_mix(empty_df, assign_round_robin_weights(empty_df, (5, 2, 1))).usage()
        )
        == []
    )
