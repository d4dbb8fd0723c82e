"""Connected components by graph contraction, with an iteration count independent of the graph's diameter.

Each iteration sorts the edges by locality, splits them into blocks of bounded size, and finds the components within
each block. Every node is then merged into the root with the lowest random priority among its blocks, and the next
iteration processes the remaining edges between roots. In a spatial graph, only nodes on block boundaries remain
after an iteration; in any other graph, a constant fraction of the nodes is expected to be eliminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.batches import rebatch
from mainwatch.operators.joins import salted_join
from mainwatch.session import materialize, ship_package

EDGES_PER_BLOCK = 1_000_000

_ROOTS_SCHEMA = "node long, root long, priority long, locality double"


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, identified by one of the component's nodes.

    ``edges`` has endpoints ``a`` and ``b``, and a numeric ``locality`` sort key that is similar for nearby edges.
    """
    ship_package(edges.sparkSession)
    edges, mappings = materialize(edges), []
    while (edge_count := edges.count()) > edges_per_block:
        node_mapping, edges = _contract_graph(
            _find_local_roots(edges, len(mappings), edge_count, edges_per_block)
        )
        mappings.append(node_mapping)

    final_roots = _find_local_roots(edges, len(mappings), edge_count, edges_per_block)
    components = materialize(
        final_roots.select("node", F.col("root").alias("component"))
    )
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "merged_into")
        joined = salted_join(mapping, resolved, ["component"], "left")
        components = joined.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _find_local_roots(
    edges: DataFrame, step: int, edge_count: int, edges_per_block: int
) -> DataFrame:
    """Find each node's root in each of its blocks. Small partitions are coalesced, as fuller blocks merge more nodes."""
    blocks = edges.orderBy("locality", "a", "b").coalesce(
        max(-(-edge_count // edges_per_block), 1)
    )
    return blocks.mapInArrow(
        partial(_find_block_roots, step, edges_per_block), _ROOTS_SCHEMA
    )


def _contract_graph(roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step, returning the ``node`` to ``component`` mapping and the edges between components."""
    min_priority_root = F.min_by("root", "priority").over(Window.partitionBy("node"))
    assignments = materialize(roots.withColumn("component", min_priority_root))

    member_components = assignments.groupBy("root", F.col("component").alias("a")).agg(
        F.min("locality").alias("locality")
    )
    root_components = (
        assignments.filter(F.col("node") == F.col("root"))
        .select("root", F.col("component").alias("b"))
        .distinct()
    )
    remaining_edges = (
        member_components.join(root_components, "root")
        .filter(F.col("a") != F.col("b"))
        .drop("root")
    )
    return assignments.select("node", "component").distinct(), materialize(
        remaining_edges
    )


def _find_block_roots(
    step: int, edges_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Multiplying by an odd number permutes the 64-bit integers, so no two nodes have the same priority.
    multiplier = np.random.default_rng(step).integers(2**63) | 1
    for block in rebatch(batches, edges_per_block):
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        priorities, first_indices, ranks = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _min_component_labels(*np.split(ranks, 2), len(priorities))
        locality = np.full(len(nodes), float(block["locality"][0].as_py()))
        columns = {
            "node": nodes,
            "root": nodes[roots],
            "priority": priorities[roots],
            "locality": locality,
        }
        yield pa.record_batch(columns)


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its component. Nodes are numbered from 0."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
