"""Near-duplicate detection using the Hamming distance between SimHash fingerprints.

Each fingerprint is embedded as a point whose coordinates are the bit counts of its segments.
Flipping one bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on their Hamming distance. A grid-blocked range join on Manhattan distance produces
candidate pairs, which are then verified by exact Hamming distance.

Null texts and texts without words have fingerprint zero and are matched like any other. Every row
is fingerprinted from its own text, even if its `doc_id` is null or duplicated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from gavelworks.llm.arrays import (
    Words,
    hash_values,
    repeat_indices,
    runs,
    iter_word_sections,
)
from gavelworks.llm.staging import document_key, save, unique_column_name
from gavelworks.operators.graphs import connected_components, local_connected_components

FINGERPRINT_BITS = 64

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_COMPARISONS_PER_SHUFFLED_ROW = 16


@dataclass(frozen=True)
class GridBlocking:
    """Blocking scheme for finding fingerprints within a Hamming distance of `max_distance`.

    The points of such fingerprints differ in at most `max_distance` coordinates. Coordinates are
    assigned to bands round-robin, with one grid of unit cells for each way to omit that many
    bands, so every matching pair shares a cell in at least one grid. Cells with more than
    `tile_points` points are split into tiles. Only `max_distance` affects the result.
    """

    max_distance: int = 3
    segment_bits: int = 2
    tile_points: int = 512

    def __post_init__(self):
        if FINGERPRINT_BITS % self.segment_bits or not 0 <= self.max_distance < len(
            self.shifts
        ):
            raise ValueError(
                "Segments must divide 64 bits and outnumber the allowed distance"
            )

    @property
    def shifts(self) -> range:
        """The bit offset of each segment."""
        return range(0, FINGERPRINT_BITS, self.segment_bits)

    def embed(self, fingerprint: Column) -> Column:
        """Embed a fingerprint as a point: a long in which each segment holds its bit count."""
        counts = (
            shiftleft(
                bit_count(fingerprint.bitwiseAND(self._mask(shift))).cast("long"), shift
            )
            for shift in self.shifts
        )
        return reduce(lambda acc, count: acc.bitwiseOR(count), counts)

    def manhattan(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the element-wise Manhattan distances between two arrays of points."""
        mask = self._mask(0)
        return sum(
            np.abs((a >> shift & mask) - (b >> shift & mask)) for shift in self.shifts
        )

    def masks(self, n_points: int) -> list[int]:
        """Return the segment bitmask of each grid. Larger inputs get more and finer grids."""
        collision_prob = (
            comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_cost(n_bands: int) -> float:
            segments_per_grid = len(self.shifts) * (1 - self.max_distance / n_bands)
            cell_size = n_points * collision_prob**segments_per_grid
            return comb(n_bands, self.max_distance) * (
                _COMPARISONS_PER_SHUFFLED_ROW + cell_size
            )

        n_bands = min(
            range(self.max_distance + 1, len(self.shifts) + 1), key=estimate_cost
        )
        return [
            self._mask(
                *(shift for band in grid_bands for shift in self.shifts[band::n_bands])
            )
            for grid_bands in combinations(range(n_bands), n_bands - self.max_distance)
        ]

    def _mask(self, *shifts: int) -> int:
        unsigned = sum((1 << self.segment_bits) - 1 << shift for shift in shifts)
        return unsigned - (unsigned >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A shingle is `shingle_words` consecutive words joined by spaces,
    weighted by its frequency. A text with fewer words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        weights = np.zeros((len(texts), FINGERPRINT_BITS))
        for rows, block in iter_word_sections(
            pc.ascii_lower(texts), overlap=shingle_words - 1
        ):
            weights[rows] += _compute_bit_weights(Words(block), shingle_words)
        return pa.array(
            np.packbits(weights > 0, axis=1, bitorder="little").view("<i8").ravel()
        )

    return simhash(text)


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, grids: GridBlocking = GridBlocking()
) -> DataFrame:
    """Cluster near-duplicates and return each row's `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the smallest `doc_id` in the row's connected component, including its own,
    and is null only if every id in the component is null. Long texts are hashed in chunks, without
    truncation. Empty input produces empty output.
    """
    rows, points = _cluster_fingerprints(documents, shingle_words, grids)
    min_ids = points.groupBy("component").agg(
        F.min("first_row.doc_id").alias("component_id")
    )
    labels = points.join(save(min_ids, "firsts"), "component").select(
        "fingerprint", "component_id"
    )
    labeled = rows.join(save(labels, "labels"), "fingerprint")
    return labeled.select("row.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, grids: GridBlocking = GridBlocking()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component: the smallest `doc_id`, nulls last.

    Duplicates are resolved on keys, and only the keys to drop are joined to the texts. The texts
    are shuffled at most once, and not at all if those keys are small enough for a broadcast join.
    """
    rows, points = _cluster_fingerprints(documents, shingle_words, grids)
    key = unique_column_name(documents, "row")
    canonical = points.groupBy("component").agg(F.min("first_row").alias("row"))
    flagged = rows.selectExpr("row", "false AS stays").union(
        canonical.selectExpr("row", "true")
    )
    key_stats = flagged.groupBy(col("row").alias(key)).agg(
        bool_or("stays").alias("stays"), count_if(~col("stays")).alias("copies")
    )
    duplicate_keys = save(key_stats.filter("NOT stays OR copies > 1"), "losers")
    keyed = documents.withColumn(key, document_key("text"))
    deduped = keyed.join(duplicate_keys.select(key), key, "left_anti")

    # Copies of a canonical row share its key, so the anti join drops them all. Add one back.
    tied_keys = duplicate_keys.filter("stays").select(key)
    if not tied_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed.join(tied_keys, key, "left_semi").dropDuplicates([key])
        )
    return deduped.drop(key)


def build_similarity_edges(
    fingerprints: DataFrame, grids: GridBlocking = GridBlocking()
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct values of `fingerprint`.

    The edges have the same connected components as the full set of matching pairs. Each task
    reduces its pairs to a forest, so a dense cluster yields about one edge per member.
    """
    masks = array(
        *(lit(mask).cast("long") for mask in grids.masks(fingerprints.count()))
    )
    with_cells = (
        fingerprints.select(
            "fingerprint", grids.embed(col("fingerprint")).alias("point")
        )
        .select("*", explode(masks).alias("grid"))
        .withColumn("cell", xxhash64("grid", col("point").bitwiseAND(col("grid"))))
    )
    salts_per_cell = ceil(F.count("*") / grids.tile_points).alias("parts")
    skewed_cells = save(
        with_cells.groupBy("cell").agg(salts_per_cell).filter("parts > 1"),
        "crowded-cells",
    )

    # Salt skewed cells and create one tile per pair of salts, so no candidate pair is missed.
    n_salts = coalesce("parts", lit(1))
    salt = pmod(xxhash64("fingerprint"), n_salts)
    tiled = (
        with_cells.join(skewed_cells, "cell", "left")
        .select("*", explode(sequence(lit(0), n_salts - 1)).alias("other"))
        .filter(isnull("parts") | (salt != col("other")))
        .select(
            xxhash64("cell", least(salt, "other"), greatest(salt, "other")).alias(
                "tile"
            ),
            "point",
            "fingerprint",
        )
    )
    ordered = tiled.repartition("tile").sortWithinPartitions(
        "tile", bit_count("fingerprint")
    )
    return ordered.mapInArrow(
        partial(_find_tile_edges, grids), "a long, b long"
    ).distinct()


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, grids: GridBlocking
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's first row and component."""
    simhash_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    rows = save(
        documents.select(document_key("text").alias("row"), simhash_col), "fingerprints"
    )
    points = save(
        rows.groupBy("fingerprint").agg(F.min("row").alias("first_row")), "points"
    )
    components = connected_components(build_similarity_edges(points, grids)).toDF(
        "fingerprint", "component"
    )
    labeled = points.join(components, "fingerprint", "left")
    return rows, labeled.withColumn("component", coalesce("component", "fingerprint"))


def _compute_bit_weights(words: Words, shingle_words: int) -> np.ndarray:
    """Sum SimHash weights per text and bit: +1 for each shingle hash with the bit set, else -1."""
    n_shingles = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_idx = repeat_indices(n_shingles)
    starts = runs(words.offsets[:-1], n_shingles)
    text_end = words.offsets[text_idx + 1]
    word_columns = (
        words.values.take(pa.array(starts + offset, mask=starts + offset >= text_end))
        for offset in range(shingle_words)
    )
    space = pa.scalar(b" ", pa.large_binary())
    shingles = pc.binary_join_element_wise(*word_columns, space, null_handling="skip")
    hash_bytes = (
        hash_values(shingles, _SEED).astype("<u8").view(np.uint8).reshape(-1, 8)
    )
    bit_counts = [
        np.bincount(256 * text_idx + byte, minlength=256 * len(n_shingles)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hash_bytes.T
    ]
    return 2 * np.hstack(bit_counts) - n_shingles[:, None]


def _find_tile_edges(
    grids: GridBlocking, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the similarity edges within each tile.

    A tile may span batches, so the last tile of each batch is scanned again with the next batch.
    """
    last_tile = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([last_tile, [column.to_numpy() for column in batch.columns]])
        last_tile = rows[:, rows[0] == rows[0, -1]]
        src, dst = _find_close_pairs(grids, *rows)
        yield pa.record_batch({"a": src[src != dst], "b": dst[src != dst]})


def _find_close_pairs(
    grids: GridBlocking, tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the matching fingerprint pairs in each tile and reduce them to a forest.

    Each point is compared with later points whose bit count is within `max_distance` of its own.
    """
    bit_counts = np.bitwise_count(fingerprints.view(np.uint64)).astype(np.int64)
    src = dst = np.empty(0, np.int64)
    left, gap = np.arange(len(tiles)), 0
    while len(left):
        gap += 1
        left = left[left + gap < len(tiles)]
        in_range = bit_counts[left + gap] - bit_counts[left] <= grids.max_distance
        left = left[in_range & (tiles[left + gap] == tiles[left])]
        candidates = left[
            grids.manhattan(points[left], points[left + gap]) <= grids.max_distance
        ]
        hamming = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + gap]).view(np.uint64)
        )
        matches = candidates[hamming <= grids.max_distance]
        src = np.append(src, fingerprints[matches])
        dst = np.append(dst, fingerprints[matches + gap])
        if len(src) > 2 * len(tiles):
            src, dst = local_connected_components(src, dst)
    return local_connected_components(src, dst)
