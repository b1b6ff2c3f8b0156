"""Cross-document passage deduplication using word windows of doubling length.

A window can only be a duplicate if its subwindows are. Short windows are therefore compared first,
and windows of twice the length are built only around those shared by multiple documents, until no
candidates remain. For a full window of 50 words, the levels use lengths 13, 25 and 50.

At each level, a full window is represented by its minimizer, the subwindow with the lowest hash.
Identical windows have the same minimizer, so no duplicate is missed, and the first level shuffles
only one position in twenty. The windows that share a minimizer cover a *span*. A span that appears
in full in an earlier document is marked as repeated immediately, so exact copies need no further
levels. At the full length each span is a single window, so no candidates remain. Spans are
identified by two 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from gavelworks.functions.binding import null_to_false
from gavelworks.llm.arrays import (
    Texts,
    Words,
    iter_blocks,
    hash_values,
    locate_words,
    mix64,
    window_hashes,
    winnow,
    iter_word_sections,
)
from gavelworks.llm.spans import SPANS_TYPE, Spans, collect_spans
from gavelworks.llm.staging import save, materialize
from gavelworks.sources.folders import scratch_path, scratch_scope

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SEGMENT_KEY = [*_DOCUMENT_KEY, "offset"]
_SEGMENT_SCHEMA = "doc_id long, text_hash int, offset int, text binary"
_WINDOW_SCHEMA = "doc_id long, text_hash int, offset int, start int, end int, hash long, span_hash long"
_CLEANED_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_TYPE}"
)


@dataclass(frozen=True)
class DoublingLevel:
    """The result of comparing windows of one `length`.

    Each row of `spans` describes one document segment. It lists the word-index spans that are
    `repeated` from a document with a smaller id, and the `candidates` for the next level.
    """

    length: int
    spans: DataFrame


def iter_doubling_levels(
    documents: DataFrame, window: int = 50, min_window: int = 12
) -> Iterator[DoublingLevel]:
    """Yield levels of doubling window length until no candidates remain.

    The initial length is `window`, halved as often as possible without going below `min_window`.
    """
    spark = documents.sparkSession
    halvings = max(window // min_window, 1).bit_length() - 1
    segments = (
        _with_text_hash(documents)
        .filter("doc_id IS NOT NULL")
        .withColumn("offset", lit(0))
    )
    for doublings in count():
        length = math.ceil(window * 2 ** (doublings - halvings))
        path = scratch_path(spark, "spans")
        with scratch_scope(spark):
            spans = materialize(_classify_spans(segments, length, window), path)
        yield DoublingLevel(length, spans)
        candidates = spans.filter("size(candidates) > 0").select(
            *_SEGMENT_KEY, "candidates"
        )
        if candidates.isEmpty():
            return
        trimmed = segments.join(candidates, _SEGMENT_KEY).mapInArrow(
            _trim_segments, _SEGMENT_SCHEMA
        )
        segments = save(trimmed, "stretches")


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, min_window: int = 12
) -> DataFrame:
    """Remove every run of `window` words that also appears in a document with a smaller id.

    Returns one row per input row with `doc_id`, the remaining `text`, the original `n_words`,
    `n_removed` and the `removed` word-index spans. A passage's trailing whitespace is removed too.

    Null, empty and short texts are unchanged, and empty input produces empty output. Long texts
    are hashed in overlapping chunks, so no window is missed. Rows that share a `doc_id` are not
    deduplicated against each other, and rows with a null `doc_id` are excluded from matching.
    """
    levels = [
        level.spans for level in iter_doubling_levels(documents, window, min_window)
    ]
    repeated = reduce(DataFrame.union, levels).select(
        *_DOCUMENT_KEY, inline("repeated")
    )
    spans = repeated.groupBy(*_DOCUMENT_KEY).agg(collect_spans())
    return (
        _with_text_hash(documents)
        .join(spans, _DOCUMENT_KEY, "left")
        .mapInArrow(_remove_spans, _CLEANED_SCHEMA)
    )


def _classify_spans(segments: DataFrame, length: int, window: int) -> DataFrame:
    windows = save(
        segments.mapInArrow(partial(_hash_windows, length, window), _WINDOW_SCHEMA),
        "windows",
    )
    minimizer_key = ["hash"]
    span_key = ["hash", "span_hash"]
    id_ranges = windows.groupingSets(
        [minimizer_key, span_key] if length < window else [span_key], *span_key
    ).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = save(
        id_ranges.filter("first_id < last_id").drop("last_id"), "shared-windows"
    )
    if length < window:
        windows = windows.join(
            shared.filter("span_hash IS NULL"), minimizer_key, "left_semi"
        )
    is_duplicate = null_to_false(col("doc_id") > col("first_id"))
    is_candidate = ~is_duplicate & lit(length < window)
    return (
        windows.join(shared, span_key, "left")
        .filter(is_duplicate | is_candidate)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            collect_spans(is_duplicate).alias("repeated"),
            collect_spans(is_candidate).alias("candidates"),
        )
    )


def _with_text_hash(documents: DataFrame) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long"), F.hash("text").alias("text_hash"), "text"
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Yield bounded-size chunks as (segment rows, words, index of each row's first word).

    Every full window falls in exactly one chunk.
    """
    for batch in batches:
        word_offsets = batch["offset"].to_numpy().astype(np.int64)
        for rows, texts in iter_word_sections(batch["text"], overlap=window - 1):
            words = Words(texts)
            yield batch[rows], words, word_offsets[rows]
            word_offsets[rows] += words.counts - (window - 1)


def _hash_windows(
    length: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the `length`-word minimizers of each segment's full windows, with their spans."""
    for block, words, word_offsets in _iter_chunks(batches, window):
        word_ids, vocabulary = words.numbered()
        hashes = window_hashes(hash_values(vocabulary)[word_ids], length)
        rows, minimizers, starts, ends = winnow(
            hashes, words.offsets, window, window - length + 1
        )
        # A span's first and last windows overlap, so together with its length they identify it.
        full_hashes = window_hashes(hash_values(vocabulary, seed=1)[word_ids], window)
        span_hashes = (
            mix64(full_hashes[starts] + mix64(ends - starts))
            + full_hashes[ends - window]
        )
        shift = (word_offsets - words.offsets[:-1])[rows]
        yield pa.record_batch(
            {
                **{name: block[name].take(rows) for name in _SEGMENT_KEY},
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
                "hash": hashes[minimizers].view(np.int64),
                "span_hash": span_hashes.view(np.int64),
            }
        )


def _to_byte_offsets(
    texts: Texts, spans: Spans, word_offsets: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of word spans, and each text's word count.

    End offsets include trailing whitespace.
    """
    word_indices = np.concatenate(
        [spans.starts - word_offsets, spans.ends - word_offsets]
    )
    byte_offsets, n_words = locate_words(texts, np.tile(spans.rows, 2), word_indices)
    return *np.split(byte_offsets, 2), n_words


def _trim_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trim text segments to their candidate spans."""
    for block in iter_blocks(batches):
        texts, spans = Texts(block["text"]), Spans(block["candidates"])
        starts, ends, _ = _to_byte_offsets(
            texts, spans, block["offset"].to_numpy()[spans.rows]
        )
        yield pa.record_batch(
            {
                **{name: block[name].take(spans.rows) for name in _DOCUMENT_KEY},
                "offset": spans.starts.astype(np.int32),
                "text": pa.array(texts.cut(starts, ends), pa.binary()),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = Texts(block["text"])
        spans = Spans(block["spans"])
        starts, ends, n_words = _to_byte_offsets(texts, spans)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "text": texts.without(starts, ends).view(pa.string()),
                "n_words": n_words,
                "n_removed": spans.total_lengths(),
                "removed": spans.to_arrow(),
            }
        )
