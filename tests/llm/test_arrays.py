"""Test the array helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelworks.llm.arrays import (
    Texts,
    Words,
    iter_block_slices,
    locate_words,
    mix64,
    window_hashes,
    winnow,
    iter_word_sections,
)
from gavelworks.llm.spans import Spans
from tests.llm.samples import words

TEXTS = st.lists(st.none() | st.text("ab é\n\t\x0b\x1c\xa0", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_text_boundaries(texts):
    tokens = Words(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokens.counts.tolist() == [len(words(text)) for text in texts]
    assert tokens.values.to_pylist() == [
        word.encode() for text in texts for word in words(text)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_block_slices_cover_each_text_once(texts):
    array = pa.array(texts, pa.string())
    assert [
        text for rows in iter_block_slices(array, 7) for text in texts[rows]
    ] == texts


@settings(deadline=None, max_examples=500)
@given(TEXTS, st.integers(0, 2), st.integers(1, 9))
def test_word_sections_cover_each_ngram_once(texts, overlap, size):
    def get_ngrams(text):
        tokens = words(text)
        starts = range(max(len(tokens) - overlap, bool(tokens)))
        return [tokens[i : i + overlap + 1] for i in starts]

    actual = [[] for _ in texts]
    for rows, block in iter_word_sections(pa.array(texts, pa.string()), overlap, size):
        for row_ngrams, section in zip(actual[rows], block.to_pylist(), strict=True):
            row_ngrams += get_ngrams(section and section.decode())
    assert actual == list(map(get_ngrams, texts))


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 9))
def test_window_hashes_are_equal_iff_windows_are_equal(items, length):
    windows = [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]
    hashes = window_hashes(mix64(np.array(items)), length).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=14), max_size=4), st.integers(1, 6)
)
def test_winnow_selects_leftmost_min_hash_per_window(texts, n_candidates):
    items = [item for text in texts for item in text]
    offsets = np.cumsum([0, *map(len, texts)])
    actual = zip(
        *winnow(np.array(items, np.uint64) << np.uint64(40), offsets, 6, n_candidates)
    )
    assert {
        (row, i): min_pos
        for row, min_pos, start, end in actual
        for i in range(start, end - 5)
    } == {
        (row, i): min(range(i, i + n_candidates), key=items.__getitem__)
        for row in range(len(texts))
        for i in range(offsets[row], offsets[row + 1] - 5)
    }


def test_overlapping_or_adjacent_spans_merge_only_within_rows():
    row_spans = [[(5, 9), (0, 2), (2, 3), (6, 7)], None, [], [(0, 1)]]
    spans = Spans(
        pa.array(
            row_spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )
    )
    assert list(zip(spans.rows, spans.starts, spans.ends)) == [
        (0, 0, 3),
        (0, 5, 9),
        (3, 0, 1),
    ]
    assert spans.total_lengths().tolist() == [7, 0, 0, 1]


def test_removing_spans_preserves_nulls():
    texts = Texts(pa.array(["abcd", None, "ef", ""]))
    remaining = texts.without(np.array([0, 3, 4]), np.array([1, 4, 6]))
    assert remaining.to_pylist() == [b"bc", None, b"", b""]


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.integers(1, 9))
def test_word_offsets_are_independent_of_chunk_size(texts, size):
    expected, row_offset = {}, 0
    for row, data in enumerate((text or "").encode() for text in texts):
        starts = [
            *(word.start() for word in re.finditer(rb"\S+", data)),
            len(data),
            len(data),
        ]
        expected |= {(row, i): row_offset + start for i, start in enumerate(starts)}
        row_offset += len(data)
    rows, word_indices = np.array(list(expected), np.int64).reshape(-1, 2).T
    offsets, counts = locate_words(
        Texts(pa.array(texts, pa.string())), rows, word_indices, size
    )
    assert offsets.tolist() == list(expected.values())
    assert counts.tolist() == [len(words(text)) for text in texts]
