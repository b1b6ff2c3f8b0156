"""Sharding by consistent hashing with virtual nodes and bounded loads.

A row is assigned to the first virtual node clockwise from its key's hash. If that node's shard is
full, probing continues clockwise (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with
bounded loads", 2018). All rows in an arc of the ring share a probe sequence, so assignments are
computed from per-arc row counts, and a row's shard is looked up by its rank on the ring alone.
"""

import json
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    from_json,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gavelworks.llm.staging import running_sums, save


@dataclass(frozen=True)
class HashRing:
    """A ring of signed 64-bit hashes with `n_shards` shards and `virtual_nodes` positions per shard.

    Each shard is capped at `1 + slack` times the mean row count, rounded up. With zero slack, row
    counts differ by at most one; with more slack, fewer rows move when a shard is added.
    """

    n_shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self):
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node and no negative slack"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return `(position, shard)` for each virtual node, in clockwise order.

        A node's position does not depend on the other shards.
        """
        return sorted(
            (xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(self.n_shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [
                math.ceil((1 + self.slack) * n_rows / self.n_shards)
            ] * self.n_shards
        base_capacity, remainder = divmod(n_rows, self.n_shards)
        return [base_capacity + (shard < remainder) for shard in range(self.n_shards)]

    def allot(self, arc_sizes: dict[int, int]) -> list[tuple[int, int, int]]:
        """Assign contiguous rank ranges to shards, as `(first_rank, shard, first_slot)` tuples.

        Arc `i` ends at node `i`. All arcs probe in lockstep, so rows at their primary node take
        priority over rows that overflowed from other arcs.
        """
        node_shards = [shard for _, shard in self.nodes()]
        unassigned = dict(sorted(arc_sizes.items()))
        arc_ends = dict(zip(unassigned, accumulate(unassigned.values())))
        capacities = self.capacities(sum(unassigned.values()))
        loads = [0] * self.n_shards
        assignments, probe = [], 0
        while unassigned:
            for arc, n_rows in unassigned.items():
                shard = node_shards[(arc + probe) % len(node_shards)]
                if n_assigned := min(n_rows, capacities[shard] - loads[shard]):
                    assignments.append((arc_ends[arc] - n_rows, shard, loads[shard]))
                    loads[shard] += n_assigned
                    unassigned[arc] -= n_assigned
            unassigned, probe = {
                arc: n_rows for arc, n_rows in unassigned.items() if n_rows
            }, probe + 1
        return sorted(assignments)


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add or overwrite `shard` and `slot`, the row's contiguous zero-based index within its shard.

    Rows with equal keys, including nulls, go to the same shard in content-hash order until it is
    full. Duplicate rows each get their own slot. Empty input produces empty output.
    """
    node_positions = _array_literal(
        [position for position, _ in ring.nodes()], "array<long>"
    )
    hashed = df.select(struct("*").alias("row"), xxhash64(key).alias("place"))
    hashed = save(
        hashed.withColumn("tie", xxhash64(col("row").cast("string"))), "placed"
    )
    arc_counts = hashed.groupBy(
        _bisect_left(node_positions, col("place")).alias("arc")
    ).count()
    assignments = ring.allot(dict(arc_counts.collect()))

    ranked = running_sums(hashed, [], ["place", "tie"], number=lit(1))
    first_ranks = _array_literal(
        [first_rank for first_rank, _, _ in assignments], "array<long>"
    )
    assignment = get(_array_literal(assignments, "array<array<long>>"), col("run"))
    assigned = ranked.withColumn("run", _bisect_left(first_ranks, col("number")) - 1)
    row = col("row").withField("shard", assignment[1].cast("int"))
    row = row.withField("slot", assignment[2] + col("number") - 1 - assignment[0])
    return assigned.select(inline(array(row)))


def write_shards(df: DataFrame, path: str, ring: HashRing, key: str = "doc_id") -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot.

    Empty input produces a directory with no partitions.
    """
    ordered = assign_shards(df, ring, key).orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _array_literal(values: list, data_type: str) -> Column:
    """Build a single literal for a list whose length scales with the ring size, not the data size."""
    return from_json(lit(json.dumps(values)), data_type)


def _bisect_left(sorted_array: Column, value: Column) -> Column:
    """Count the elements smaller than `value` using binary search."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index - 1) < value, next_index).otherwise(
            index
        )

    highest_bit = length(F.bin(size(sorted_array))) - 1
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)
