"""Test benchmark matching against a full edit distance matrix, using deliberately mutated items."""

import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelworks.llm.decontamination import (
    BenchmarkMatcher,
    best_distance,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import collect_tuples

ITEMS = "item_id long, text string"
QUESTION = "Which river flows through the old capital of the northern province?"


def edit_matrix_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (char != pattern_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, n_edits):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "a", "語"])
    return "".join(chars)


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé😀", max_size=100))
def test_bit_parallel_distance_matches_edit_matrix(pattern, text):
    assert best_distance(pattern, text) == edit_matrix_distance(pattern, text)


@pytest.mark.parametrize("section_chars", [1, 333, 10**6])
@pytest.mark.parametrize("error_rate", [0, 0.1, 0.3])
def test_candidate_filtering_preserves_all_matches(error_rate, section_chars):
    rng = random.Random(error_rate)
    items = ["ab", "abababababababababab", *(prose(n, 2 + 2 * n) for n in range(6))]
    texts = [""] + [
        prose(n, n % 3)
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 5))
        + prose(n, n % 2)
        for n, item in enumerate(items * 12)
    ]
    assert BenchmarkMatcher(items, error_rate, section_chars).search(texts) == {
        (t, i): distance
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
        if (distance := edit_matrix_distance(item, text)) <= int(error_rate * len(item))
    }


def test_finds_max_length_match_across_section_boundaries():
    with_insertions = "~".join(
        QUESTION[i : i + 10] for i in range(0, len(QUESTION), 10)
    )
    matcher = BenchmarkMatcher([QUESTION], 0.1, section_chars=100)
    for padding in range(250):
        assert matcher.search(["#" * padding + with_insertions + "#" * 100]) == {
            (0, 0): 6
        }


def test_peak_memory_does_not_grow_with_text_length():
    def measure_peak_bytes(n_chars):
        text = "#" * n_chars + QUESTION
        tracemalloc.start()
        try:
            assert BenchmarkMatcher([QUESTION], 0.1).search([text]) == {(0, 0): 0}
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 2 * measure_peak_bytes(500_000) > measure_peak_bytes(10_000_000)


@pytest.mark.parametrize("block_chars", [60, 10**6])
def test_report_lists_item_ids_and_edit_distances(corpus, frame, block_chars):
    benchmark = frame(
        ITEMS, [(7, QUESTION), (8, QUESTION), (9, None), (10, " "), (None, "q" * 20)]
    )
    rows = [
        (0, f"{prose(0, 60_000)} {QUESTION}"),
        (1, QUESTION.upper().replace(" ", "\n  ")),
        (2, QUESTION.replace("flows", "runs")),
        (3, QUESTION[:-6]),
        (4, QUESTION[:-7]),
        (5, None),
        (5, QUESTION),
        (6, ""),
        (None, "q" * 19),
    ]
    documents = with_conflicting_columns(corpus(rows))
    leaks = find_leaks(documents, benchmark, block_chars=block_chars)
    assert collect_tuples(build_contamination_report(documents, leaks)) == [
        (None, True, [], 1),
        (0, True, [7, 8], 0),
        (1, True, [7, 8], 0),
        (2, True, [7, 8], 4),
        (3, True, [7, 8], 6),
        (4, False, [], None),
        (5, False, [], None),
        (5, True, [7, 8], 0),
        (6, False, [], None),
    ]
    clean = drop_contaminated(documents, leaks)
    assert clean.columns == documents.columns
    assert collect_tuples(clean, "doc_id", "text") == [
        (4, QUESTION[:-7]),
        (5, None),
        (6, ""),
    ]


@pytest.mark.parametrize("n_own_words", [3, 25])
def test_items_with_shared_prefix_use_bounded_memory_and_preserve_matches(n_own_words):
    prefix = "read the passage below and answer the question that follows it. "
    items = [prefix + prose(n, n_own_words) for n in range(1000)]
    leak = apply_random_edits(random.Random(1), items[7], 5)
    matcher = BenchmarkMatcher(items, 0.1)
    assert matcher.search([leak]) == {
        (0, n): distance
        for n, item in enumerate(items)
        if (distance := best_distance(item, leak)) <= len(item) // 10
    }
    tracemalloc.start()
    try:
        assert matcher.search([(prefix[:40] + "#" * 60) * 100]) == {}
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def test_short_item_matches_only_whole_document(corpus, frame):
    documents = corpus([" NO\n", "No, not at all."])
    benchmark = frame(ITEMS, [(1, "no")])
    assert collect_tuples(find_leaks(documents, benchmark), "document.doc_id") == [(0,)]
    assert find_leaks(documents, benchmark, min_chars=0).count() == 2


def test_scans_corpus_once_for_multiple_blocks(
    spark, corpus, frame, tmp_path, event_log
):
    items = [(n, prose(n, 20)) for n in range(30)]
    corpus([f"<{text}>" for _, text in items]).write.parquet(str(tmp_path / "corpus"))
    documents = spark.read.parquet(str(tmp_path / "corpus"))
    with event_log() as events:
        leaks = find_leaks(documents, frame(ITEMS, items), block_chars=300)
    assert sum(task["Input Metrics"]["Records Read"] for task in events.tasks) == 30
    assert collect_tuples(leaks, "document.doc_id", "item_id") == [
        (n, n) for n in range(30)
    ]


def test_matches_do_not_span_adjacent_texts():
    item = QUESTION.lower()
    assert BenchmarkMatcher([item], 0.1).search([item[:30], item[30:]]) == {}


def test_empty_tables_have_no_leaks(corpus, frame):
    assert collect_tuples(find_leaks(corpus([]), frame(ITEMS, [(1, QUESTION)]))) == []
    documents = corpus([QUESTION, QUESTION])
    assert (
        drop_contaminated(documents, find_leaks(documents, frame(ITEMS, []))).count()
        == 2
    )
