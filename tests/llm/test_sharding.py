"""Tests for consistent-hash sharding against a per-key reference implementation."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from gavelworks.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import collect_mapping, collect_tuples


def assign_keys_to_ring(ring, key_hashes):
    """Assign keys to shards, probing one ring node per key per round until a shard has capacity."""
    nodes = ring.nodes()
    remaining_capacity = ring.capacities(len(key_hashes))
    assignments, step = {}, 0
    while unassigned := sorted(
        key_hashes.keys() - assignments.keys(), key=key_hashes.get
    ):
        for key in unassigned:
            _, shard = nodes[
                (bisect_left(nodes, (key_hashes[key], 0)) + step) % len(nodes)
            ]
            if remaining_capacity[shard]:
                remaining_capacity[shard] -= 1
                assignments[key] = shard
        step += 1
    return assignments


def shard_sizes(sharded_df):
    slots = collect_tuples(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    return sorted(counts.values())


@pytest.mark.parametrize(
    "ring, most", [(HashRing(16), 63), (HashRing(5, 1, slack=0.25), 251)]
)
def test_shard_assignments_match_reference(spark, ring, most):
    df = spark.range(1003).toDF("doc_id")
    sharded_df = assign_shards(df, ring)
    key_hashes = collect_mapping(
        df.withColumn("place", xxhash64("doc_id")), "doc_id", "place"
    )
    assert collect_mapping(sharded_df, "doc_id", "shard") == assign_keys_to_ring(
        ring, key_hashes
    )
    assert max(shard_sizes(sharded_df)) == most


def test_adding_a_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_mapping(assign_shards(df, HashRing(n)), "doc_id", "shard")
        for n in (16, 17)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * len(before) / 17


def test_hot_key_overflows_to_other_shards_and_edge_case_rows_get_slots(corpus):
    rows = [(n, "copy") for n in range(40)]
    rows += [(None, None), (1, ""), (1, ""), (2, prose(0, 50_000))]
    documents = with_conflicting_columns(corpus(rows)).withColumn("shard", lit("old"))
    sharded_df = assign_shards(documents, HashRing(8), key="text")
    assert shard_sizes(sharded_df) == [5] * 4 + [6] * 4
    assert sharded_df.columns == [*documents.columns, "slot"]
    assert collect_tuples(sharded_df.drop("shard", "slot")) == collect_tuples(
        documents.drop("shard")
    )


def test_shards_are_written_as_partition_directories(spark, corpus, tmp_path):
    write_shards(corpus(["a", "b", "c", "d", "e"]), str(tmp_path / "out"), HashRing(2))
    assert shard_sizes(spark.read.parquet(str(tmp_path / "out"))) == [2, 3]


def test_empty_input_produces_no_shards(corpus, tmp_path):
    write_shards(corpus([]), str(tmp_path / "out"), HashRing(16))
    assert (tmp_path / "out").is_dir() and not list(tmp_path.glob("out/shard=*"))
    assert collect_tuples(assign_shards(corpus([]), HashRing(16))) == []
