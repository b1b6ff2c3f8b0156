"""Flat array representations of text, for byte- and word-level processing within a task."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

BLOCK_BYTES = 1 << 19

# Odd multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_REST_OF_WORD = re.compile(rb"\S*")


class Texts:
    """Texts in a contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`. Nulls are empty."""

    def __init__(self, texts: pa.Array):
        self.values = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = self.values.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(texts) + 1, 8 * self.values.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.offsets = bounds - bounds[0]
        self._is_null = texts.is_null()

    def grams(self) -> np.ndarray:
        """Return the 8-byte n-gram at each position as a uint64."""
        return np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=1)

    def sections(self, size: int, margin: int) -> Iterator[tuple[int, "Texts", range]]:
        """Yield views of `size` bytes plus a `margin` on both sides, preserving text indices.

        Each item is the view's offset in `data`, the view, and its range excluding the margins.
        """
        for start in range(0, len(self.data), size):
            low = max(start - margin, 0)
            high = start + size + margin
            view = _binary(self.offsets.clip(low, high) - low, self.data[low:high])
            yield low, Texts(view), range(start - low, start - low + size)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each `[start, end)` span."""
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the given sorted, disjoint spans removed. Nulls are preserved."""
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        offsets = (
            self.offsets
            - sizes_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        remaining = _binary(offsets, self.data[keep_mask]).cast(pa.binary())
        return pc.if_else(self._is_null, None, remaining)


class Words:
    """Texts tokenized into words: text `i` has the word indices `offsets[i]:offsets[i + 1]`.

    The optional `find_breaks` callback returns additional byte positions at which a word starts.
    """

    def __init__(
        self,
        texts: pa.Array,
        find_breaks: Callable[[np.ndarray], np.ndarray] | None = None,
    ):
        self.texts = Texts(texts)
        data = self.texts.data
        self._inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.texts.offsets] = True
        if find_breaks:
            is_boundary[find_breaks(data)] = True
        self._edge = is_boundary
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def ends(self) -> np.ndarray:
        """The exclusive end offset of each word."""
        return np.flatnonzero(self._edge[1:] & self._inside) + 1

    @cached_property
    def values(self) -> pa.Array:
        """The bytes of each word."""
        return _binary(
            sizes_to_offsets(self.ends - self.starts), self.texts.data[self._inside]
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def locate_words(
    texts: Texts,
    rows: np.ndarray,
    word_indices: np.ndarray,
    size: int = 2 * BLOCK_BYTES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset for each (row, word index) pair, and the word count of each text.

    An index past a text's last word maps to the end of that text. Only `size` bytes are tokenized
    at a time, to bound memory use.
    """
    positions = texts.offsets[rows + 1]
    counts = np.zeros(len(texts.values), np.int64)
    for view_offset, view, core_range in texts.sections(size, margin=1):
        starts = Words(view.values).starts
        starts = starts[
            slice(*np.searchsorted(starts, [core_range.start, core_range.stop]))
        ]
        word_offsets = np.searchsorted(starts, view.offsets)
        local_indices = word_offsets[rows] + word_indices - counts[rows]
        in_section = (word_offsets[rows] <= local_indices) & (
            local_indices < word_offsets[rows + 1]
        )
        positions[in_section] = starts[local_indices[in_section]] + view_offset
        counts += np.diff(word_offsets)
    return positions, counts


def iter_block_slices(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices covering about `size` bytes of whole texts, to bound a task's memory use."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def iter_word_sections(
    texts: pa.Array, overlap: int = 0, size: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Like `iter_block_slices`, but also yield the texts and split long ones on word boundaries.

    Each section repeats the preceding `overlap` words, so every n-gram of `overlap + 1` words falls
    in exactly one section. A text too short for such an n-gram is yielded as a single section.
    """
    for rows in iter_block_slices(texts, size):
        block = texts[rows].cast(pa.large_binary())
        data = memoryview(len(block) and block[-1].as_buffer() or b"")
        if len(data) <= size:
            yield rows, block
            continue
        yield slice(rows.start, rows.stop - 1), block[:-1]
        start = 0
        overlap_words = []
        is_first_section = True
        while start < len(data):
            end = _REST_OF_WORD.match(data, start + size).end()
            section = b" ".join([*overlap_words, data[start:end]])
            words = section.rsplit(None, overlap)
            if len(words) > overlap or is_first_section and end == len(data):
                yield slice(rows.stop - 1, rows.stop), pa.array(
                    [section], pa.large_binary()
                )
                words, is_first_section = words[1:], False
            start, overlap_words = end, words


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about `size` bytes of `text` each."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["text"], size)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Repeat each index `i` `counts[i]` times."""
    return np.repeat(np.arange(len(counts)), counts)


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def hash_values(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each binary value."""
    items = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, items, repeat(seed)), np.uint64, len(items))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes 64-bit integers uniformly."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` items by recursively combining the hashes of its halves."""
    if length == 1:
        return hashes
    half_hashes = window_hashes(hashes, (length + 1) // 2)
    shift = length // 2
    combined = half_hashes[:-shift] * GOLDEN_GAMMA
    combined ^= combined >> np.uint64(32)
    combined += half_hashes[shift:]
    combined *= _MIX_MULTIPLIERS[0]
    return combined


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint each window of a text by the minimum hash in its first `n_candidates` positions.

    Identical windows select the same fingerprint and adjacent ones usually do, so only about
    `2 / n_candidates` of the positions are selected (Schleimer, Wilkerson and Aiken, "Winnowing",
    2003). Returns each fingerprint's text index and position, and the start and end of the span
    covered by the windows that selected it.
    """
    minima = hashes & ~_LOW_32_BITS_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    stops = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    boundaries = np.unique(np.concatenate([offsets, stops, change_points]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    is_full_window = boundaries[:-1] < stops[text_indices]
    starts = boundaries[:-1][is_full_window]
    ends = boundaries[1:][is_full_window] - 1 + window_size
    return (
        text_indices[is_full_window],
        (minima[starts] & _LOW_32_BITS_MASK).astype(np.int64),
        starts,
        ends,
    )


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
