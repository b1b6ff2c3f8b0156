"""Tests for repetition metrics against a brute-force reference implementation."""

from collections import Counter

import pytest

from gavelworks.llm.repetition import (
    QualityThresholds,
    drop_repetitive,
    compute_document_metrics,
)
from tests.llm.samples import (
    generate_overlapping_texts,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_dicts, collect_tuples


def brute_force(text):
    text, tokens = text or "", words(text)
    word_chars = sum(map(len, tokens))
    lines = text.split("\n")
    dup_lines = [
        line for i, line in enumerate(lines) if words(line) and line in lines[:i]
    ]
    covered_chars = {
        "dup_line_share": sum(len(word) for line in dup_lines for word in words(line))
    }
    for n in range(2, 11):
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed(list(enumerate(ngrams)))}
        if n == 3:
            repeated_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(n)
            }
        if n <= 4:
            sizes = [
                count * sum(map(len, ngram))
                for ngram, count in counts.items()
                if count > 1
            ]
            covered_chars[f"top_{n}gram_share"] = min(max(sizes, default=0), word_chars)
        else:
            dup_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if first_index[ngram] < i
                for k in range(n)
            }
            covered_chars[f"dup_{n}gram_share"] = sum(
                len(tokens[i]) for i in dup_positions
            )
    ratios = {name: size / max(word_chars, 1) for name, size in covered_chars.items()}
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return ratios | {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(repeated_positions),
        "base_failed": base_failed,
        "kept": not base_failed
        and all(
            ratios[name] <= limit for name, limit in QualityThresholds().limits.items()
        ),
    }


def test_metrics_match_brute_force(corpus):
    edge_cases = [
        None,
        "",
        " \n \n \n",
        "a",
        "a a a a",
        "x\n x\nx\r\nx\n\n",
        "#a* <b>|😀\xa0c",
        "é " * 60,
    ]
    texts = [
        *edge_cases,
        prose(1, 120_000),
        *generate_overlapping_texts(2, 25, 150),
        *generate_overlapping_texts(3, 25, 90, "abc\n"),
    ]
    for row in collect_dicts(compute_document_metrics(corpus(texts))):
        expected = brute_force(texts[row.pop("doc_id")])
        assert row == pytest.approx(expected)


def test_thresholds_are_inclusive_and_repetition_rules_can_reject_rows_passing_base_filter(
    corpus,
):
    passage = prose(1, 25)
    half_repeated = f"{passage} {prose(2, 50)} {passage}"
    texts = [
        prose(3, 49),
        prose(3, 50),
        half_repeated,
        f"{passage} {prose(2, 49)} {passage}",
    ]
    assert collect_tuples(
        compute_document_metrics(corpus(texts)), "doc_id", "base_failed", "kept"
    ) == [
        (0, True, False),
        (1, False, True),
        (2, False, False),
        (3, True, False),
    ]


def test_filter_preserves_columns_and_passing_rows(corpus):
    valid_text = prose(1, 80)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
        (2, None),
        (3, "buy now " * 40),
    ]
    documents = with_conflicting_columns(corpus(rows))
    filtered_df = drop_repetitive(documents)
    assert filtered_df.columns == documents.columns
    assert collect_tuples(filtered_df, "doc_id", "kept") == [
        (None, "kept"),
        (1, "kept"),
        (1, "kept"),
    ]


def test_empty_input_returns_no_rows(corpus):
    assert (
        collect_tuples(compute_document_metrics(corpus([])))
        == collect_tuples(drop_repetitive(corpus([])))
        == []
    )
