"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import bit_count, col, lit, xxhash64
from xxhash import xxh64_intdigest

from gavelworks.llm.simhash import (
    GridBlocking,
    build_similarity_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tests.llm.samples import prose, with_conflicting_columns, words
from tests.support import collect_mapping, collect_tuples


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def is_close(a, b):
    return ((a ^ b) % 2**64).bit_count() <= 3


def simhash(text):
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - 2, bool(tokens)))
    hashes = [xxh64_intdigest(b" ".join(tokens[i : i + 3]), 42) for i in starts]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in set_bits))


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_fingerprints_match_reference_in_multi_block_batch(corpus):
    passages = [f"{prose(n, 3000 + 97 * n)} THE END" for n in range(7)]
    fingerprints_df = corpus(passages * 60, partitions=1).withColumn(
        "bits", fingerprint(col("text"))
    )
    assert (
        list(collect_mapping(fingerprints_df, "doc_id", "bits").values())
        == [*map(simhash, passages)] * 60
    )


def test_groups_match_all_pairs_comparison(corpus):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "a B",
        "A\tb",
        "É x y",
        "é x y",
        prose(0, 200_000),
    ]
    for seed in range(6):
        tokens = words(prose(seed, 400))
        for _ in range(8):
            tokens[rng.randrange(400)] = "changed"
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    fingerprints = [simhash(text) for text in texts]
    ids = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if is_close(fingerprints[a], fingerprints[b])
    ]
    component_ids = connected_components(ids, pairs)
    groups_df = find_near_duplicates(with_conflicting_columns(corpus(texts)))
    assert collect_mapping(groups_df, "doc_id", "fingerprint", "component_id") == {
        n: (fingerprints[n], component_ids[n]) for n in ids
    }
    assert len(set(component_ids.values())) < len(set(fingerprints))


@pytest.mark.parametrize(
    "grids", [GridBlocking(tile_points=7), GridBlocking(segment_bits=8)]
)
def test_edges_preserve_connectivity_in_dense_cells_and_across_batches(
    spark, frame, grids
):
    rng = random.Random(2)
    fingerprints = {
        signed(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for center in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(90)
    }
    fingerprints |= {
        signed(x ^ 7 << shift) for shift in range(62) for x in [rng.getrandbits(64)]
    }
    fingerprints |= {
        signed(x ^ sum(1 << bit for bit in rng.sample(range(64), 3)))
        for x in fingerprints
    }
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        edges = collect_tuples(
            build_similarity_edges(
                frame("fingerprint long", [(x,) for x in fingerprints]), grids
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    pairs = [pair for pair in combinations(fingerprints, 2) if is_close(*pair)]
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, pairs
    )


def test_manhattan_distance_is_lower_bound_on_hamming_distance(spark):
    grids = GridBlocking(segment_bits=4)
    a, b = xxhash64("id"), xxhash64("id", "id")
    df = spark.range(200).select(
        grids.embed(a), grids.embed(b), bit_count(a.bitwiseXOR(b))
    )
    left, right, hamming_distance = (
        column.to_numpy() for column in df.toArrow().columns
    )
    manhattan_distance = grids.manhattan(left, right)
    assert ((0 < manhattan_distance) & (manhattan_distance <= hamming_distance)).all()


@pytest.mark.parametrize("n_points", [0, 10**5, 10**10])
def test_any_three_changed_segments_leave_a_blocking_key_unchanged(n_points):
    masks = GridBlocking().masks(n_points)
    for shifts in combinations(range(0, 64, 2), 3):
        assert any(not mask & sum(3 << shift for shift in shifts) for mask in masks)


def test_deduplication_keeps_exactly_one_row_per_group(corpus):
    a, b, c = (prose(seed, 60) for seed in range(3))
    rows = [
        (5, a),
        (2, a),
        (2, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (7, ""),
    ]
    documents = with_conflicting_columns(corpus(rows))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (2, a),
        (5, b),
        (7, ""),
    ]


def test_deduplication_avoids_shuffling_texts_when_duplicates_are_few(
    spark, corpus, tmp_path, capsys
):
    corpus([prose(n % 20, 60) for n in range(25)]).write.parquet(
        str(tmp_path / "documents")
    )
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_tuples(deduplicated_df, "doc_id") == [(n,) for n in range(20)]


def test_deduplicates_repeated_rows_without_broadcast_joins(corpus, large_tables):
    a, b = prose(0, 60), prose(1, 60)
    documents = corpus([(1, a)] * 300 + [(2, a)] * 300 + [(3, b)]).withColumn(
        "stays", lit(0)
    )
    assert collect_tuples(drop_near_duplicates(documents)) == [(1, a, 0), (3, b, 0)]


def test_empty_input_returns_no_groups(corpus):
    assert collect_tuples(find_near_duplicates(corpus([]))) == []
