"""Find documents that contain a benchmark item, either exactly or within a maximum edit distance.

An item that allows `k` edits is split into `k + 1` segments. An edit affects at most one segment,
so every match contains at least one of them unchanged. An Aho-Corasick automaton searches for all
segments at once, and the text around each hit is verified with Myers' bit-parallel edit distance.

Both sides are case-folded and have whitespace collapsed before comparison. Null and blank texts on
either side never match. The corpus is scanned once and never shuffled. The benchmark is stored in
the shared folder in blocks of bounded size, and a task loads one block at a time. Long texts are
searched in overlapping sections and hits are expanded in batches, so memory use grows with neither
text length nor the number of items that share a segment.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import chain, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from gavelworks.llm.arrays import (
    iter_blocks,
    sizes_to_offsets,
    repeat_indices,
    runs,
    mix64,
    window_hashes,
)
from gavelworks.llm.staging import document_key, save, unique_column_name
from gavelworks.sources.folders import Folder, scratch_path

_NGRAM_SIZE = 4
_SLOTS_PER_NGRAM_BITS = 4
_CHARS_PER_FILTER_STEP = 1 << 19
_SECTION_CHARS = 1 << 17
_PAIRS_PER_STEP = 1 << 15
_BUFFER_BYTES = 1 << 26

# Avoid segments shared by this many items, provided the replacements meet the minimum length.
_HIGH_FREQUENCY_THRESHOLD = 16
_MIN_PIECE_CHARS = 5

# Cache verification results, since repetitive text yields the same candidate region many times.
_REGION_CACHE_SIZE = 4096


def normalize(text: str | None) -> str:
    """Case-fold the text and collapse whitespace for comparison."""
    return " ".join((text or "").casefold().split())


def best_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the edit matrix is stored as two bit vectors, marking the cells that are one more
    or one less than the cell above (Myers, "A fast bit-vector algorithm", 1999).
    """
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for i, char in enumerate(pattern):
        char_masks[char] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks[char]
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
    return min_distance


class BenchmarkMatcher:
    """Searches texts for a block of normalized, non-empty benchmark items.

    An item shorter than `min_chars` only matches texts no longer than itself plus its edit budget.
    """

    def __init__(
        self,
        items: list[str],
        error_rate: float,
        section_chars: int = _SECTION_CHARS,
        min_chars: int = 0,
    ):
        self._items, self._min_chars = items, min_chars
        self._lengths = np.array([len(item) for item in items])
        self._budgets = (error_rate * self._lengths).astype(np.int64)
        self._longest_match = int((self._lengths + self._budgets).max())
        self._section_chars = max(section_chars, self._longest_match)

    def search(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Return the edit distance of each (text index, item index) pair within the edit budget."""
        concatenated = "".join(texts)
        offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
        matches = {}
        cached_distance = lru_cache(_REGION_CACHE_SIZE)(best_distance)
        for text_idx, item_idx, region in self._candidates(concatenated, offsets):
            upper_bound = matches.get((text_idx, item_idx), self._budgets[item_idx] + 1)
            if (
                upper_bound
                and (distance := cached_distance(self._items[item_idx], region))
                < upper_bound
            ):
                matches[text_idx, item_idx] = distance
        return matches

    def _candidates(
        self, concatenated: str, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (text index, item index, region) to verify. Sections overlap so no match is lost."""
        for section_start in range(0, len(concatenated), self._section_chars):
            section = concatenated[
                section_start : section_start
                + self._section_chars
                + self._longest_match
            ]
            ngram_hashes = _hash_ngrams(section)
            for regions in self._regions(section, offsets - section_start):
                candidates = regions[self._share_enough_grams(ngram_hashes, regions)]
                for text_idx, item_idx, start, end in candidates.tolist():
                    yield text_idx, item_idx, section[start:end]

    @cached_property
    def _pieces(self) -> tuple[ahocorasick.Automaton, np.ndarray, np.ndarray]:
        """The segment automaton and an inverted index from segment to (item index, end offset)."""

        def iter_even_splits() -> Iterator[tuple[str, list[tuple[int, int]]]]:
            for item, n_segments in zip(self._items, (self._budgets + 1).tolist()):
                yield item, list(
                    pairwise(len(item) * i // n_segments for i in range(n_segments + 1))
                )

        postings = defaultdict(list)
        frequencies = Counter(
            item[start:end]
            for item, spans in iter_even_splits()
            for start, end in spans
        )
        for item_idx, (item, spans) in enumerate(iter_even_splits()):
            for start, end in _select_rare_segments(
                spans, [frequencies[item[a:b]] for a, b in spans]
            ):
                postings[item[start:end]].append((item_idx, end))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_idx, segment in enumerate(postings):
            automaton.add_word(segment, item_idx)
        automaton.make_automaton()
        offsets = sizes_to_offsets(
            np.array([len(entries) for entries in postings.values()])
        )
        return (
            automaton,
            offsets,
            np.array(list(chain.from_iterable(postings.values()))),
        )

    def _regions(self, section: str, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield candidate regions around segment hits as (text index, item index, start, end)."""
        automaton, posting_offsets, postings = self._pieces
        hits = np.fromiter(chain.from_iterable(automaton.iter(section)), np.int64)
        last_char, segment_idx = hits.reshape(-1, 2).T
        pair_offsets = sizes_to_offsets(
            posting_offsets[segment_idx + 1] - posting_offsets[segment_idx]
        )
        bounds = np.clip(offsets, 0, len(section))
        text_lengths = np.diff(offsets)
        for batch_start in range(0, pair_offsets[-1], _PAIRS_PER_STEP):
            pair_idx = np.arange(
                batch_start, min(batch_start + _PAIRS_PER_STEP, pair_offsets[-1])
            )
            hit_idx = np.searchsorted(pair_offsets, pair_idx, side="right") - 1
            item_idx, segment_end = postings[
                posting_offsets[segment_idx[hit_idx]] + pair_idx - pair_offsets[hit_idx]
            ].T
            text_idx = np.searchsorted(offsets, last_char[hit_idx], side="right") - 1
            aligned_start = last_char[hit_idx] + 1 - segment_end
            max_edits = self._budgets[item_idx]
            length = self._lengths[item_idx]
            start = np.maximum(aligned_start - max_edits, bounds[text_idx])
            end = np.minimum(aligned_start + length + max_edits, bounds[text_idx + 1])
            is_eligible = (length >= self._min_chars) | (
                text_lengths[text_idx] <= length + max_edits
            )
            yield np.unique(
                np.column_stack([text_idx, item_idx, start, end])[is_eligible], axis=0
            )

    @cached_property
    def _gram_table(self) -> np.ndarray:
        """A bitmap of hashed (item, n-gram) pairs. Collisions affect speed but not correctness."""
        table = np.zeros(
            1 << int(self._lengths.sum()).bit_length() + _SLOTS_PER_NGRAM_BITS, bool
        )
        salts = mix64(repeat_indices(self._lengths))
        table[_slot_indices(table, _hash_ngrams("".join(self._items)) + salts)] = True
        return table

    def _share_enough_grams(
        self, ngram_hashes: np.ndarray, regions: np.ndarray
    ) -> np.ndarray:
        """Prefilter regions by shared n-gram count. One edit changes at most `_NGRAM_SIZE` n-grams."""
        _, item_idx, start, end = regions.T
        table = self._gram_table
        shared_counts = np.zeros(len(item_idx), np.int64)
        batch_ids = sizes_to_offsets(end - start)[:-1] // _CHARS_PER_FILTER_STEP
        for mask in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
            sizes = (end - start)[mask]
            salted = ngram_hashes[runs(start[mask], sizes)] + np.repeat(
                mix64(item_idx[mask]), sizes
            )
            shared_counts[mask] = np.diff(
                sizes_to_offsets(table[_slot_indices(table, salted)])[
                    sizes_to_offsets(sizes)
                ]
            )
        return shared_counts > self._lengths[item_idx] - _NGRAM_SIZE * (
            self._budgets[item_idx] + 1
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Return each matching `document` (its `document_key`) and `item_id` with their edit `distance`.

    `benchmark` must have `item_id` and `text`. An item allows `error_rate` edits per character,
    rounded down. Items shorter than `min_chars`, such as "no", would appear in most texts by chance,
    so they only match whole documents. Either table may be empty.

    A benchmark block needs about 100 times `block_chars` in memory. The corpus is read and
    normalized once, then searched once per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    texts = documents.select(document_key("text").alias("document"), "text")
    schema = (
        StructType([texts.schema["document"]])
        .add("item_id", "long")
        .add("distance", "long")
    )
    search = partial(
        _search_batches,
        _write_benchmark_blocks(benchmark, block_chars),
        error_rate,
        min_chars,
    )
    return save(texts.mapInArrow(search, schema), "leaks")


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `item_ids` and minimum `distance`.

    Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    leaks_by_document = leaks.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    document_keys = documents.select(document_key("text").alias("document"))
    return document_keys.join(leaks_by_document, "document", "left").select(
        "document.doc_id",
        col("distance").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "distance",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that have no match in `leaks`."""
    join_key = unique_column_name(documents, "document")
    contaminated_keys = leaks.select(col("document").alias(join_key))
    return documents.join(
        contaminated_keys, document_key("text") == col(join_key), "left_anti"
    )


def _write_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> list[str]:
    """Write distinct items to Parquet, partitioned by block, and return the URIs for executors."""
    spark = benchmark.sparkSession
    items = benchmark.select(col("item_id").cast("long"), "text")
    n_blocks = (
        items.select(F.sum(F.length("text"))).first()[0] or 0
    ) // block_chars + 1
    block_id = pmod(xxhash64("item_id", "text"), n_blocks)
    folder = Folder(spark, scratch_path(spark, "benchmark"))
    partitioned = items.distinct().withColumn("block", block_id).repartition("block")
    partitioned.write.parquet(folder.path, partitionBy="block")
    return [(folder / name).uri for name in folder.names()]


def _search_batches(
    uris: list[str],
    error_rate: float,
    min_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search texts against each benchmark block. With several, buffer texts to amortize loading."""

    @lru_cache(1)
    def load_matcher(uri: str) -> tuple[pa.Array, BenchmarkMatcher | None]:
        fs, path = FileSystem.from_uri(uri)
        rows = zip(
            *pq.read_table(path, filesystem=fs, partitioning=None).to_pydict().values()
        )
        valid_items = list(
            {(item_id, item) for item_id, text in rows if (item := normalize(text))}
        )
        items = [item for _, item in valid_items]
        matcher = (
            BenchmarkMatcher(items, error_rate, min_chars=min_chars) if items else None
        )
        return pa.array([item_id for item_id, _ in valid_items], pa.int64()), matcher

    for buffer in _buffer_normalized_blocks(
        batches, _BUFFER_BYTES if len(uris) > 1 else 0
    ):
        for item_ids, matcher in map(load_matcher, uris):
            for documents, texts in buffer if matcher else ():
                if matches := matcher.search(texts):
                    text_idx, item_idx = np.array(list(matches)).T
                    columns = (
                        documents.take(text_idx),
                        item_ids.take(item_idx),
                        list(matches.values()),
                    )
                    yield pa.record_batch(
                        list(columns), ["document", "item_id", "distance"]
                    )


def _buffer_normalized_blocks(
    batches: Iterator[pa.RecordBatch], flush_bytes: int
) -> Iterator[list[tuple]]:
    """Buffer blocks of document keys and normalized texts, flushing once over `flush_bytes`."""
    buffer, size = [], 0
    for block in iter_blocks(batches, _SECTION_CHARS):
        buffer.append((block["document"], [*map(normalize, block["text"].to_pylist())]))
        if (size := size + block.nbytes) > flush_bytes:
            yield buffer
            buffer, size = [], 0
    yield from filter(None, [buffer])


def _select_rare_segments(
    spans: list[tuple[int, int]], frequencies: list[int]
) -> list[tuple[int, int]]:
    """Select equally many segments, avoiding frequent text if possible. Any disjoint set is valid."""
    if max(frequencies) < _HIGH_FREQUENCY_THRESHOLD:
        return spans
    groups = groupby(
        zip(spans, frequencies), lambda pair: pair[1] < _HIGH_FREQUENCY_THRESHOLD
    )
    rare_runs = [[span for span, _ in group] for is_rare, group in groups if is_rare]
    for size in range(spans[0][1], _MIN_PIECE_CHARS - 1, -1):
        starts = [
            pos
            for run in rare_runs
            for pos in range(run[0][0], run[-1][1] - size + 1, size)
        ]
        if len(starts) >= len(spans):
            return [(start, start + size) for start in starts[: len(spans)]]
    return spans


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash the n-gram starting at each character, zero-padding the end of the text."""
    padded = text + "\0" * (_NGRAM_SIZE - 1)
    return window_hashes(
        np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64), _NGRAM_SIZE
    )


def _slot_indices(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(table).bit_length())).view(np.int64)
