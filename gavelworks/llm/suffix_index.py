"""An incremental corpus index built from suffix arrays of geometrically increasing size.

Each batch gets its own suffix array, which is merge-joined with the existing levels to find long
matches and then becomes the newest level. Levels of similar size are merged, so both the number of
levels and the number of rewrites per suffix are logarithmic (Bentley and Saxe, "Decomposable
searching problems", 1980).

The arrays are sparse. One suffix is sampled by content from every substring of `min_shared` bytes,
so identical substrings yield the same sample, and about one position in 80 is indexed (Grabowski
and Raniszewski, "Sampling the suffix array with minimizers", 2015). Suffixes are sorted by their
first `depth` bytes, and those that share this prefix form a long match. An array stores one row
per prefix and the matching suffixes go to the matches table, so even a passage that appears in a
third of the corpus causes no task skew.

Each level is a bucketed, sorted table, so scans and merges are sort-merge joins with no shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    struct,
    when,
    xxhash64,
)

from gavelworks.llm.arrays import GOLDEN_GAMMA, Texts, iter_blocks, winnow
from gavelworks.llm.staging import save, materialize, saving
from gavelworks.session import task_count
from gavelworks.sources.folders import Folder, Manifests, scratch_scope

# Columns that locate a suffix. `start` and `end` bound the `min_length`-byte substrings it was
# sampled from, and are equal if it was sampled only from shorter ones. In periodic text, a single
# row represents all consecutive repetitions up to `run_end`.
PLACE = ["doc_id", "text_hash", "position", "start", "end", "run_end"]

_PLACES = "doc_id long, text_hash long, position int, start int, end int, run_end int"
_SUFFIXES = f"prefix binary, {_PLACES}"
_MATCHES = f"prefix_hash long, {_PLACES}"
_GRAM_BYTES = 8
_LEVEL_RATIO = 1.5
_SECTION_BYTES = 1 << 18

# Prefixes are nearly all unique, so Parquet would build a dictionary only to discard it.
_PLAIN_PAGES = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


class SuffixIndex:
    """A suffix index stored in a directory. An existing index keeps its original settings.

    Batches are committed atomically, so an interrupted `add` is safe to retry. Levels written by
    this instance are deleted once merged; older ones are left to be expired separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_length: int = 400,
        buckets: int | None = None,
        min_shared: int | None = None,
    ):
        min_shared = min_shared or min_length
        if not min_length // 2 <= min_shared <= min_length:
            raise ValueError(
                "Shorter matches must be from half the length to all of it"
            )
        if min_length < 4 * _GRAM_BYTES:
            raise ValueError(f"Matches must be at least {4 * _GRAM_BYTES} bytes long")
        self._spark = spark
        self._root = Folder(spark, root)
        self._manifests = Manifests(self._root)
        self._own_levels: set[str] = set()
        self._published = self._manifests.newest()[1]
        empty_state = {
            "buckets": buckets or task_count(spark),
            "levels": [],
            "matches": [],
        }
        thresholds = {"min_length": min_length, "min_shared": min_shared}
        self._state = self._published or empty_state | thresholds

    @property
    def min_length(self) -> int:
        """The minimum byte length at which every repeated substring can be located exactly."""
        return self._state["min_length"]

    @property
    def min_shared(self) -> int:
        """The minimum byte length at which a repeated substring always contains a long match."""
        return self._state.get("min_shared", self.min_length)

    @property
    def depth(self) -> int:
        """The number of leading bytes used as a suffix's sort key."""
        return self.min_length // 4

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes added to each level, oldest first."""
        return [size for _, size in self._state["levels"]]

    def add(self, documents: DataFrame) -> None:
        """Index a batch of documents, including those with a null or duplicate `doc_id`."""
        texts = to_keyed_bytes(documents)
        sample = partial(_sample_suffixes, self.min_length, self.min_shared, self.depth)
        with scratch_scope(self._spark):
            suffixes = save(
                texts.mapInArrow(sample, _SUFFIXES), "suffixes", **_PLAIN_PAGES
            )
            if not (size := suffixes.count()):
                return
            suffix_array = _build_suffix_array(suffixes).repartition(
                self._state["buckets"], "prefix"
            )
            new_level = self._write_level(suffix_array)
            matches = self._scan(suffixes, new_level)
        levels = list(self._state["levels"])
        while levels and levels[-1][1] < _LEVEL_RATIO * size:
            old_level, old_size = levels.pop()
            new_level = self._merge(old_level, new_level)
            size = old_size + size
        self._publish([*levels, [new_level, size]], [*self._state["matches"], matches])

    def long_matches(self) -> DataFrame:
        """Return the prefix hash and `PLACE` columns of every suffix with a shared prefix."""
        paths = [(self._root / name).path for name in self._state["matches"]]
        return self._spark.read.schema(_MATCHES).parquet(*paths)

    def _scan(self, suffixes: DataFrame, level: str) -> str:
        """Save the matches within a new level, and between it and each existing level."""
        with ExitStack() as stack:
            new = stack.enter_context(self._opened(level))
            shared = new.filter("position IS NULL").select(
                xxhash64("prefix").alias("prefix_hash")
            )
            hashed = suffixes.select(xxhash64("prefix").alias("prefix_hash"), *PLACE)
            matches = [hashed.join(shared, "prefix_hash", "left_semi")]
            for name, _ in self._state["levels"]:
                old = stack.enter_context(self._opened(name))
                joined = new.alias("new").join(old.alias("old").hint("merge"), "prefix")
                structs = (
                    struct(*(f"{side}.{c}" for c in PLACE)) for side in ("new", "old")
                )
                locations = joined.select(xxhash64("prefix"), inline(array(*structs)))
                matches.append(locations.filter("position IS NOT NULL"))
            name = f"matches-{uuid.uuid4().hex}"
            materialize(reduce(DataFrame.union, matches), (self._root / name).path)
        return name

    def _merge(self, old_level: str, new_level: str) -> str:
        with self._opened(old_level) as old, self._opened(new_level) as new:
            old_key = col("old.prefix")
            new_key = col("new.prefix")
            joined = old.alias("old").join(
                new.alias("new").hint("merge"), old_key == new_key, "full"
            )
            is_unmatched = old_key.isNull() | new_key.isNull()
            location_cols = (
                when(is_unmatched, coalesce(f"old.{c}", f"new.{c}")).alias(c)
                for c in PLACE
            )
            merged = joined.select(
                coalesce(old_key, new_key).alias("prefix"), *location_cols
            )
            return self._write_level(merged)

    def _write_level(self, suffix_array: DataFrame) -> str:
        name = f"level-{uuid.uuid4().hex}"
        with saving(self._spark), self._table_name() as table:
            writer = suffix_array.write.options(**_PLAIN_PAGES)
            writer = writer.bucketBy(self._state["buckets"], "prefix").sortBy("prefix")
            writer.saveAsTable(
                table, "parquet", path=(self._root / name).path, compression="zstd"
            )
        self._own_levels.add(name)
        return name

    @contextmanager
    def _opened(self, level: str) -> Iterator[DataFrame]:
        with self._table_name() as table:
            location = (self._root / level).path.replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE {table} ({_SUFFIXES}) USING parquet CLUSTERED BY (prefix) "
                f"SORTED BY (prefix) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            yield self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _publish(self, levels: list[list], matches: list[str]) -> None:
        state = self._state | {"levels": levels, "matches": matches}
        if not self._manifests.advance(
            lambda latest: state if latest == self._published else None
        ):
            raise RuntimeError(
                f"Another writer has added to {self._root.path}; open it again"
            )
        self._published = self._state = state
        for obsolete_level in self._own_levels - {name for name, _ in levels}:
            (self._root / obsolete_level).remove()
            self._own_levels.remove(obsolete_level)


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Cast texts to UTF-8 bytes and add a hash to distinguish null or duplicate `doc_id` rows."""
    return documents.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        col("text").cast("binary"),
    )


def _build_suffix_array(suffixes: DataFrame) -> DataFrame:
    """Return one row per prefix with its suffix's location, or nulls if the prefix is shared."""
    is_unique = (count("*") == 1) & (F.min("run_end") == F.min("end"))
    return suffixes.groupBy("prefix").agg(
        *(when(is_unique, F.min(c)).alias(c) for c in PLACE)
    )


def _sample_suffixes(
    min_length: int, min_shared: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes to index, processing texts in chunks.

    A chunk and its margins contain every substring from which its suffixes can be sampled.
    """
    for block in iter_blocks(batches, _SECTION_BYTES // 2):
        full_texts = Texts(block["text"])
        for shift, texts, chunk_range in full_texts.sections(
            _SECTION_BYTES, margin=min_length
        ):
            rows, bounds = _choose_suffixes(
                texts, chunk_range, min_length, min_shared, depth
            )
            positions, origin = bounds["position"], full_texts.offsets[rows] - shift
            yield pa.record_batch(
                {
                    "prefix": pa.array(
                        texts.cut(positions, positions + depth), pa.binary()
                    ),
                    "doc_id": block["doc_id"].take(rows),
                    "text_hash": block["text_hash"].take(rows),
                    **{
                        name: (offsets - origin).astype(np.int32)
                        for name, offsets in bounds.items()
                    },
                }
            )


def _choose_suffixes(
    texts: Texts, chunk_range: range, min_length: int, min_shared: int, depth: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the row index and bounds of each suffix in `chunk_range` sampled at either length."""
    hashes = texts.grams() * GOLDEN_GAMMA

    def select_minimizers(length: int) -> list[np.ndarray]:
        minimizers = winnow(hashes, texts.offsets, length, length - depth + 1)
        in_chunk = (chunk_range.start <= minimizers[1]) & (
            minimizers[1] < chunk_range.stop
        )
        rows, positions, starts, ends = (values[in_chunk] for values in minimizers)
        is_first, run_ends = _find_periodic_runs(texts, hashes[positions], starts, ends)
        return [
            rows[is_first],
            positions[is_first],
            starts[is_first],
            ends[is_first],
            run_ends,
        ]

    rows, positions, starts, ends, run_ends = select_minimizers(min_length)
    extra_rows, extra_positions, *_ = select_minimizers(min_shared)
    is_new = ~np.isin(extra_positions, positions)
    bounds = {"position": positions, "start": starts, "end": ends, "run_end": run_ends}
    bounds = {
        name: np.append(offsets, extra_positions[is_new])
        for name, offsets in bounds.items()
    }
    return np.append(rows, extra_rows[is_new]), bounds


def _find_periodic_runs(
    texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of identical overlapping spans; return a run-start mask and each run's end."""
    candidates = (
        np.flatnonzero((hashes[1:] == hashes[:-1]) & (starts[1:] < ends[:-1])) + 1
    )
    data = texts.data.tobytes()
    is_first = np.ones(len(starts), bool)
    is_first[candidates] = [
        data[starts[i] : ends[i]] != data[starts[i - 1] : ends[i - 1]]
        for i in candidates
    ]
    return is_first, ends[np.roll(is_first, -1)]
