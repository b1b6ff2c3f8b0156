"""Remove long duplicate byte substrings from a corpus using a `SuffixIndex`.

The index identifies suffixes that have a long match. This module determines exactly which of the
substrings anchored at such a suffix are duplicates. These substrings lie in the suffix's *context*:
a `head` before its position and a `tail` starting at it. Identical contexts are duplicates in full.
The rest are sorted by tail and compared block by block using 128-bit substring hashes.

The contexts of one prefix may span several blocks. In sorted order, however, a substring can have a
duplicate in another block only if its tail portion is a prefix of the block's first or last tail.
Only those substrings are sorted again, by reversed head, and the same rule leaves a few per block
to resolve with a group-by count. The work therefore stays linear even for very frequent passages.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gavelworks.functions.binding import let, named_struct
from gavelworks.llm.arrays import (
    Texts,
    iter_blocks,
    repeat_indices,
    runs,
    mix64,
    window_hashes,
)
from gavelworks.llm.spans import SPANS_TYPE, Spans, collect_spans
from gavelworks.llm.staging import save, materialize
from gavelworks.llm.suffix_index import SuffixIndex, to_keyed_bytes
from gavelworks.sources.folders import scratch_path, scratch_scope

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_CONTEXT_KEY = ["prefix_hash", "context_hash"]
_MATCH_FIELDS = dict.fromkeys(_CONTEXT_KEY, pa.int64()) | {
    "first": pa.int32(),
    "last": pa.int32(),
}
_FORWARD_SCHEMA = pa.schema(_MATCH_FIELDS | {"head": pa.binary(), "tail": pa.binary()})
_BACKWARD_SCHEMA = pa.schema(_MATCH_FIELDS | {"hash": pa.int64(), "check": pa.int64()})
_CLEANED_SCHEMA = f"""doc_id long, kept binary, n_bytes long, n_removed long, removed {SPANS_TYPE},
    n_borrowed long"""
_CROWDED_CONTEXTS = 500
_CONTEXTS_PER_RANGE = 20_000
_BYTE_HASHES = mix64(np.arange(512)).reshape(2, 256)


def remove_repeated_bytes(
    documents: DataFrame,
    min_length: int = 400,
    n_batches: int = 4,
    min_shared: int | None = None,
) -> DataFrame:
    """Index a corpus in `n_batches` ID ranges, then deduplicate it as in `remove_indexed_repeats`.

    The number of batches does not affect the result.
    """
    spark = documents.sparkSession
    matches_path = scratch_path(spark, "long-matches")
    with scratch_scope(spark):
        index_path = scratch_path(spark, "suffix-index")
        index = SuffixIndex(spark, index_path, min_length, min_shared=min_shared)
        for batch in _split_by_id_range(documents, n_batches):
            index.add(batch)
        matches = materialize(index.long_matches(), matches_path)
    return _remove_matched(documents, matches, index)


def remove_indexed_repeats(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove every byte covered by a duplicate substring of the index's `min_length`.

    `documents` must be all documents added to the index. Every occurrence is removed, including the
    first, repeats within one document and self-overlapping repeats. Substrings never cross document
    boundaries. Returns `doc_id`, the `kept` bytes, `n_bytes`, `n_removed` and the `removed` spans
    for each row. `kept` is binary because a span may end inside a multi-byte character.

    `n_borrowed` reveals shared passages that are too short to remove. It counts the bytes in the
    index's long matches with a document of lower ID. It is positive if the two share `min_shared`
    consecutive bytes, and zero unless they share at least the index's `depth`.

    Null, empty and short texts are unchanged, as is an empty table. Long texts are indexed in
    overlapping sections, so no substring is missed. Identical rows count as duplicates of each
    other. Rows with a null `doc_id` are deduplicated normally but never affect `n_borrowed`.
    """
    return _remove_matched(documents, index.long_matches(), index)


def _split_by_id_range(documents: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split into similarly sized ID ranges that allow row group pruning. Null IDs go first."""
    doc_id = col("doc_id").cast("long")
    quantiles = [i / n_batches for i in range(n_batches)]
    lower_bounds = (
        documents.select(percentile_approx(doc_id, quantiles)).first()[0] or []
    )
    bounds = sorted({-(2**63), *lower_bounds[1:], 2**63})
    first, *rest = (doc_id.between(low, high - 1) for low, high in pairwise(bounds))
    return [
        documents.where(predicate) for predicate in (doc_id.isNull() | first, *rest)
    ]


def _join_to_texts(texts: DataFrame, per_doc_df: DataFrame, how: str) -> DataFrame:
    """Join texts to a DataFrame with one row per document, using a null-safe join key."""
    right_keys = {name: f"their_{name}" for name in _DOCUMENT_KEY}
    condition = [col(left).eqNullSafe(col(right)) for left, right in right_keys.items()]
    return texts.join(per_doc_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _remove_matched(
    documents: DataFrame, matches: DataFrame, index: SuffixIndex
) -> DataFrame:
    spark = documents.sparkSession
    texts = to_keyed_bytes(documents)
    spans_path = scratch_path(spark, "repeated-spans")
    is_removed = col("is_removed")
    with scratch_scope(spark):
        repeated = _find_repeated_spans(
            texts, matches.where("start < end"), index.min_length
        )
        borrowed = _find_borrowed_spans(matches, index.depth).withColumn(
            "is_removed", lit(False)
        )
        grouped = (
            repeated.withColumn("is_removed", lit(True))
            .union(borrowed)
            .groupBy(*_DOCUMENT_KEY)
        )
        aggregated = grouped.agg(
            collect_spans(is_removed), collect_spans(~is_removed).alias("borrowed")
        )
        spans = materialize(aggregated, spans_path)
    return _join_to_texts(texts, spans, "left").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )


def _find_borrowed_spans(matches: DataFrame, depth: int) -> DataFrame:
    min_doc_ids = save(
        matches.groupBy("prefix_hash").agg(F.min("doc_id").alias("lender")), "lenders"
    )
    later_matches = matches.join(min_doc_ids, "prefix_hash").where("doc_id > lender")
    return later_matches.selectExpr(
        *_DOCUMENT_KEY, "position AS start", f"position + {depth} AS end"
    )


def _find_repeated_spans(
    texts: DataFrame, matches: DataFrame, min_length: int
) -> DataFrame:
    start, end = col("start"), col("end")
    contexts = save(_extract_contexts(texts, matches), "contexts")
    forward = _compare_sorted_blocks(
        contexts, partial(_compare_forward, min_length), _FORWARD_SCHEMA
    )
    reversed_contexts = forward.where("tail IS NOT NULL")
    backward = _compare_sorted_blocks(
        reversed_contexts, partial(_compare_backward, min_length), _BACKWARD_SCHEMA
    )

    unresolved = backward.where("hash IS NOT NULL")
    duplicate_hashes = save(
        unresolved.groupBy("hash", "check").count().where("count > 1"), "shared-strings"
    )
    repeat_dfs = (
        forward.where("tail IS NULL"),
        backward.where("hash IS NULL"),
        unresolved.join(duplicate_hashes, ["hash", "check"], "left_semi"),
    )
    repeated = reduce(
        DataFrame.union,
        (df.select(*_CONTEXT_KEY, "first", "last") for df in repeat_dfs),
    )

    # Every substring of a context contains its prefix, so the duplicates form one contiguous span.
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    with_bounds = contexts.join(
        save(repeated.groupBy(*_CONTEXT_KEY).agg(*bounds), "covered"), _CONTEXT_KEY
    )
    spans = with_bounds.withColumns(
        {"start": start + col("first"), "end": start + col("last") + min_length}
    )
    periodic = matches.where("run_end > end").withColumn("end", col("run_end"))
    return spans.select(*_DOCUMENT_KEY, start, end).union(
        periodic.select(*_DOCUMENT_KEY, start, end)
    )


def _extract_contexts(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Extract the context of every matched suffix, joining and reading each text only once."""

    def build_context(text: Column, location: Column) -> Column:
        start = location["start"]
        position = location["position"]
        end = location["end"]
        return named_struct(
            prefix_hash=location["prefix_hash"],
            start=start,
            head=substring(text, start + 1, position - start),
            tail=substring(text, position + 1, end - position),
        )

    locations = collect_set(struct("prefix_hash", "position", "start", "end")).alias(
        "places"
    )
    context_array = let(
        col("text"), lambda text: transform("places", lambda x: build_context(text, x))
    )
    matched = _join_to_texts(
        texts, matches.groupBy(*_DOCUMENT_KEY).agg(locations), "inner"
    )
    contexts = matched.select(*_DOCUMENT_KEY, inline(context_array))
    return contexts.withColumn("context_hash", xxhash64("head", "tail"))


def _compare_sorted_blocks(
    contexts: DataFrame, compare: Callable, schema: pa.Schema
) -> DataFrame:
    """Sort and compare distinct contexts. Only skewed prefixes are range-partitioned by tail."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*_CONTEXT_KEY, "head", "tail").agg(
            expr("count(*) > 1 AS is_shared")
        )

    sort_keys = ["prefix_hash", "tail"]
    counts = contexts.groupBy("prefix_hash").count()
    skewed_prefixes = save(
        counts.where(col("count") > _CROWDED_CONTEXTS), "crowded-prefixes"
    )
    partitioned = deduplicate(
        contexts.join(skewed_prefixes, "prefix_hash", "left_anti").repartition(
            "prefix_hash"
        )
    )
    if n_skewed := skewed_prefixes.select(F.sum("count")).first()[0]:
        skewed_contexts = deduplicate(
            contexts.join(skewed_prefixes, "prefix_hash", "left_semi")
        )
        n_partitions = n_skewed // _CONTEXTS_PER_RANGE + 1
        partitioned = partitioned.union(
            skewed_contexts.repartitionByRange(n_partitions, *sort_keys, "context_hash")
        )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys)
    text = concat("head", "tail").alias("text")
    head_size = length("head").alias("head_size")
    concatenated = sorted_df.select(*_CONTEXT_KEY, "is_shared", text, head_size)
    return save(concatenated.mapInArrow(compare, from_arrow_schema(schema)), "compared")


class _ContextComparison:
    """Compares all substrings in a block of sorted contexts, tracking their `row` and `offset`."""

    def __init__(self, block: pa.RecordBatch, min_length: int):
        self._block = block
        contexts = Texts(block["text"])
        self.counts = np.diff(contexts.offsets) - min_length + 1
        self.row, positions = repeat_indices(self.counts), runs(
            contexts.offsets[:-1], self.counts
        )
        self.offset = positions - contexts.offsets[self.row]
        self.hashes, self.checks = (
            window_hashes(byte_hashes[contexts.data], min_length)[positions].view(
                np.int64
            )
            for byte_hashes in _BYTE_HASHES
        )
        order = np.argsort(self.hashes)
        equals_next = (np.diff(self.hashes[order]) == 0) & (
            np.diff(self.checks[order]) == 0
        )
        self.copies = order[1:][equals_next]
        self._repeated = block["is_shared"].to_numpy(zero_copy_only=False)[self.row]
        self._repeated[order[:-1][equals_next]] = self._repeated[self.copies] = True

    def known_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last confirmed duplicate in each row that has any."""
        repeat_ids = np.flatnonzero(self._repeated)
        is_first_in_row = np.diff(self.row[repeat_ids], prepend=-1) > 0
        return repeat_ids[is_first_in_row], repeat_ids[np.roll(is_first_in_row, -1)]

    def open_sizes(self) -> np.ndarray:
        """Return how many leading bytes of each row may hold a substring found in another block."""
        prefixes, head_sizes = (
            self._block[name].to_numpy() for name in ("prefix_hash", "head_size")
        )
        texts = self._block["text"].to_numpy(zero_copy_only=False)
        sizes = np.zeros(len(head_sizes), int)
        for boundary in (0, -1):
            for row in np.flatnonzero(prefixes == prefixes[boundary]):
                lcp = _common_prefix_length(
                    texts[row][head_sizes[row] :],
                    texts[boundary][head_sizes[boundary] :],
                )
                sizes[row] = max(sizes[row], head_sizes[row] + lcp)
        return sizes


def _build_result_batch(
    block: pa.RecordBatch, schema: pa.Schema, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a result batch for the given rows of a block, filling missing columns with nulls."""
    columns |= {name: block[name].take(rows) for name in _CONTEXT_KEY}
    arrays = {
        field.name: columns.get(field.name, pa.nulls(len(rows), field.type))
        for field in schema
    }
    return pa.record_batch(arrays, schema=schema)


def _compare_forward(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each context's `first` and `last` duplicate offsets and its unresolved part, reversed.

    A shared context that is the only one for its prefix, as with exact copies, skips comparison.
    """
    for input_block in iter_blocks(batches):
        prefixes = input_block["prefix_hash"].to_numpy()
        is_boundary = np.diff(prefixes, prepend=prefixes[0], append=prefixes[-1]) != 0
        is_resolved = (
            is_boundary[:-1]
            & is_boundary[1:]
            & input_block["is_shared"].to_numpy(zero_copy_only=False)
        )
        last = np.diff(Texts(input_block["text"]).offsets)[is_resolved] - min_length
        yield _build_result_batch(
            input_block,
            _FORWARD_SCHEMA,
            np.flatnonzero(is_resolved),
            first=0 * last,
            last=last,
        )

        block = input_block.filter(~is_resolved)
        comparison = _ContextComparison(block, min_length)
        first_ids, last_ids = comparison.known_repeats()
        offset = comparison.offset
        yield _build_result_batch(
            block,
            _FORWARD_SCHEMA,
            comparison.row[first_ids],
            first=offset[first_ids],
            last=offset[last_ids],
        )

        unresolved_sizes, head_sizes = (
            comparison.open_sizes(),
            block["head_size"].to_numpy(),
        )
        rows, texts = (
            np.flatnonzero(unresolved_sizes >= min_length),
            block["text"].to_pylist(),
        )
        yield _build_result_batch(
            block,
            _FORWARD_SCHEMA,
            rows,
            head=[
                texts[row][head_sizes[row] : unresolved_sizes[row]][::-1]
                for row in rows
            ],
            tail=[texts[row][: head_sizes[row]][::-1] for row in rows],
        )


def _compare_backward(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate offsets for reversed contexts and hashes of distinct unresolved substrings."""
    for block in iter_blocks(batches):
        comparison = _ContextComparison(block, min_length)
        last_ids, first_ids = comparison.known_repeats()
        row = comparison.row
        offset = comparison.counts[comparison.row] - 1 - comparison.offset
        yield _build_result_batch(
            block,
            _BACKWARD_SCHEMA,
            row[first_ids],
            first=offset[first_ids],
            last=offset[last_ids],
        )

        is_unresolved = comparison.offset + min_length <= comparison.open_sizes()[row]
        is_unresolved[comparison.copies] = False
        columns = {
            "first": offset,
            "last": offset,
            "hash": comparison.hashes,
            "check": comparison.checks,
        }
        yield _build_result_batch(
            block,
            _BACKWARD_SCHEMA,
            row[is_unresolved],
            **{name: columns[name][is_unresolved] for name in columns},
        )


def _common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    return (
        size
        - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        texts = Texts(block["text"])
        spans = Spans(block["spans"])
        row_offsets = texts.offsets[spans.rows]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "kept": texts.without(
                    spans.starts + row_offsets, spans.ends + row_offsets
                ),
                "n_bytes": np.diff(texts.offsets),
                "n_removed": spans.total_lengths(),
                "removed": spans.to_arrow(),
                "n_borrowed": Spans(block["borrowed"]).total_lengths(),
            }
        )
