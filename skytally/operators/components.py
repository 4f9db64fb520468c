"""Connected components by iterative graph contraction.

The method follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018). Each pass shrinks every component by a constant factor, even a long chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from skytally.operators.frames import join_skewed
from skytally.session import materialize

# Maximum number of edges to label in a single task (4 MB of ids).
MAX_EDGES_PER_TASK = 250_000


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes ``0..num_nodes-1`` with the smallest node in their component, given edges ``(src[i], dst[i])``."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def _label_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = label_local_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at its lowest-hash neighbour (itself included), then follow two pointers to its leader."""

    def hash_rank(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("rank"), col(endpoint).alias("id")
        )

    parents = materialize(
        edges.select(
            explode(array("src", "dst")).alias("node"),
            least(hash_rank("src"), hash_rank("dst")).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("via"))
    )
    return join_skewed(parents, parents.toDF("via", "leader"), ["via"]).select(
        "node", "leader"
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for a graph of bigint ``(src, dst)`` edges.

    Each component is identified by one of its node ids. Nodes with no edge to another node are omitted. The
    graph is contracted with joins until at most ``max_edges_per_task`` edges remain, then labelled in one task.
    """
    edges = materialize(
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )
    edge_count = edges.count()
    if edge_count <= max_edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(_label_edges, "node bigint, component bigint")
        )

    leaders = materialize(_choose_leaders(edges, seed=edge_count))
    for endpoint in ("src", "dst"):
        relabelled = join_skewed(edges, leaders.toDF(endpoint, "leader"), [endpoint])
        edges = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components = connected_components(edges, max_edges_per_task).toDF(
        "leader", "component"
    )
    return join_skewed(leaders, leader_components, ["leader"], "left").select(
        "node", coalesce("component", "leader").alias("component")
    )
