"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, xxhash64

from gavelworks.functions.binding import named_struct
from gavelworks.operators.skew import salted_join
from gavelworks.sources.folders import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a `component` label to each `node` of the edges (`a`, `b`), ignoring self-loops.

    Each iteration contracts every node into the node with the lowest hash among itself and its
    neighbors (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Reseeding the hash each time shrinks any graph by a constant factor, so even a long chain needs
    only a logarithmic number of progressively smaller iterations. Intermediate results are
    materialized to keep query plans short. Once at most `links_per_task` edges remain, a single
    task processes them.
    """
    edges = materialize(input_edges.select("a", "b").filter("a != b"), "links")
    contractions = []
    while edges.count() > links_per_task:
        contraction = materialize(
            _find_min_hash_neighbors(edges, seed=len(contractions)), "merges"
        )
        contractions.append(contraction)
        hashed_edges = edges.withColumn("edge", xxhash64("a", "b"))
        remaining = _relabel(
            _relabel(hashed_edges, "a", contraction), "b", contraction
        ).filter("a != b")
        undirected = remaining.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges = materialize(undirected, "links")

    schema = edges.toDF("node", "component").schema
    labels = materialize(
        edges.coalesce(1).mapInArrow(_label_partition_components, schema), "components"
    )
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels), "components")
    return labels


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _label_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        a, b = pa.Table.from_batches(all_batches).columns
        nodes, labels = local_connected_components(a.to_numpy(), b.to_numpy())
        yield pa.record_batch(
            {"node": pa.array(nodes, a.type), "component": pa.array(labels, a.type)}
        )


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        named_struct(rank=xxhash64(lit(seed), name), node=col(name))
        for name in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("end")
    )
    return candidates.groupBy("node").agg(F.min("end")["node"].alias("component"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `node_col` with their labels, leaving unlabeled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    labeled = salted_join(df, label_lookup, [node_col], spread_by=df.columns)
    return labeled.withColumn(node_col, coalesce("_label", node_col)).drop("_label")
