"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pytest

from gavelworks.llm.arrays import BLOCK_BYTES
from gavelworks.llm.substrings import iter_doubling_levels, remove_repeated_passages
from tests.llm.samples import (
    generate_overlapping_texts,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, collect_tuples


def brute_force(texts, window):
    """Return each text's words after removing windows that occur in an earlier text."""
    seen, retained = set(), []
    for tokens in map(words, texts):
        ngrams = [
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        ]
        dup_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        retained.append(
            [word for i, word in enumerate(tokens) if i not in dup_positions]
        )
        seen.update(ngrams)
    return retained


@pytest.mark.parametrize(
    "texts, window, shortest",
    [
        (
            [
                None,
                "",
                " ",
                *generate_overlapping_texts(1, 40, 300),
                prose(2, 100_000),
                prose(2, 70),
            ],
            50,
            12,
        ),
        (
            [
                "a " * 49,
                "a " * 500,
                "a " * 50,
                "a " * 49,
                *generate_overlapping_texts(3, 30, 200, "ab"),
            ],
            50,
            12,
        ),
        (generate_overlapping_texts(4, 40, 40, "abc"), 7, 1),
    ],
    ids=["prose", "periodic", "short-window"],
)
def test_removal_matches_brute_force(corpus, texts, window, shortest):
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(corpus(texts)), window, shortest
    )
    rows = sorted(collect_dicts(cleaned_df), key=lambda row: row["doc_id"])
    assert [words(row["text"]) for row in rows] == brute_force(texts, window)
    assert [row["n_words"] for row in rows] == [len(words(text)) for text in texts]
    assert all(
        row["n_words"] - row["n_removed"] == len(words(row["text"])) for row in rows
    )
    assert any(0 < row["n_removed"] < row["n_words"] for row in rows)


def test_detects_passages_across_section_boundaries_in_long_texts(corpus):
    original = words(prose(1, 170_000))
    edited = [f"edit{n}" if n % 51 == 0 else word for n, word in enumerate(original)]
    texts = [
        " ".join(original),
        "\n".join(edited[777:]),
        " ".join(original[30:]),
        prose(2, 60),
    ]
    rows = sorted(
        collect_dicts(remove_repeated_passages(corpus(texts))),
        key=lambda row: row["doc_id"],
    )
    assert len(texts[0].encode()) > 2 * BLOCK_BYTES
    assert [words(row["text"]) for row in rows] == brute_force(texts, 50)
    assert [row["n_words"] for row in rows] == [len(words(text)) for text in texts]


def test_preserves_remaining_whitespace_and_edge_case_rows(corpus):
    shared = prose(1, 50)
    rows = [
        (None, shared),
        (1, shared),
        (1, shared),
        (2, f" a\n{shared}\t\tb \n"),
        (2, "other"),
    ]
    cleaned_df = remove_repeated_passages(corpus([*rows, (3, None)]))
    assert collect_tuples(
        cleaned_df, "doc_id", "text", "removed.start", "removed.end"
    ) == [
        (None, shared, [], []),
        (1, shared, [], []),
        (1, shared, [], []),
        (2, " a\nb \n", [1], [51]),
        (2, "other", [], []),
        (3, None, [], []),
    ]


def test_doubling_resolves_exact_duplicates_first_and_stops_when_no_candidates_remain(
    corpus,
):
    levels = list(
        iter_doubling_levels(corpus([prose(1, 500), prose(1, 500), prose(2, 500)]))
    )
    assert [level.length for level in levels] == [13, 25]
    first_level_df = levels[0].spans.selectExpr(
        "doc_id", "size(repeated) > 0", "size(candidates) > 0"
    )
    assert collect_tuples(first_level_df) == [(0, False, True), (1, True, False)]


def test_input_without_repeats_is_unchanged(corpus):
    assert collect_tuples(remove_repeated_passages(corpus([]))) == []
    text = prose(1, 80)
    assert collect_tuples(remove_repeated_passages(corpus([text]))) == [
        (0, text, 80, 0, [])
    ]
