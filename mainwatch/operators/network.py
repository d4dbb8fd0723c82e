"""Graph operations on the pipe network. Pipes are adjacent if they share an endpoint, not if they cross or lie close.

Pipes are linked through their junctions rather than pairwise, so a junction of n pipes needs only n links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.batches import lengths_to_offsets, concat_ranges
from mainwatch.operators.components import EDGES_PER_BLOCK, connected_components
from mainwatch.operators.joins import salted_join
from mainwatch.operators.mains import TRANSMISSION
from mainwatch.operators.ordering import with_row_number
from mainwatch.operators.shapes import with_endpoints
from mainwatch.session import materialize, ship_package
from mainwatch.settings import DEFAULT_UTM_ZONE
from mainwatch.sources.warehouse import Warehouse, get_partition_values

PIPES_PER_BLOCK = 50_000
BAND_SIZE_DEGREES = 0.2

_JUNCTION_KEY = ("end_lon", "end_lat")
_UNREACHED_HOPS = 2**31 - 2
_HOP_INCREMENT = 2**32
_LINKS_SCHEMA = "block bigint, pipe_id bigint, end_lon double, end_lat double, hops int, source bigint, gained boolean"


def network_components(
    pipes: DataFrame,
    utm_zone: int = DEFAULT_UTM_ZONE,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return each valid pipe's connected component: its lowest pipe id, size, and whether it has a transmission main."""
    endpoints = materialize(
        with_endpoints(pipes.select("pipe_id", "source_dataset", "geom"), utm_zone)
    )
    links = endpoints.select(F.col("pipe_id").alias("a"), F.inline("ends"))
    min_pipe_ids = links.groupBy(*_JUNCTION_KEY).agg(F.min("a").alias("b"))
    edges = salted_join(links, min_pipe_ids, _JUNCTION_KEY).filter(
        F.col("a") != F.col("b")
    )
    components = connected_components(
        edges.select("a", "b", F.col("end_lat").alias("locality")), edges_per_block
    )

    labelled = endpoints.join(
        components.withColumnRenamed("node", "pipe_id"), "pipe_id", "left"
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "pipe_id")).drop(
            "ends"
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("pipe_id").alias("component_id"),
        F.count("*").alias("component_pipes"),
        F.max(F.col("source_dataset").eqNullSafe(TRANSMISSION)).alias(
            "has_transmission"
        ),
    )
    return salted_join(
        members.drop("source_dataset"), component_stats, ["component"]
    ).drop("component")


def hops_to_sources(
    pipes: DataFrame,
    sources: DataFrame,
    utm_zone: int = DEFAULT_UTM_ZONE,
    pipes_per_block: int = PIPES_PER_BLOCK,
) -> DataFrame:
    """Return each valid pipe's minimum ``hops`` to any of the ``sources``, and the nearest source (lowest id on ties).

    Pipes are partitioned into spatially compact blocks, and each block runs a breadth-first search to completion in
    one task. Improved routes are then propagated to blocks that share a junction, and only blocks that improve as a
    result are searched and rewritten. The number of Spark iterations therefore depends on how many block boundaries
    a route crosses, not on its length.
    """
    ship_package(pipes.sparkSession)
    seeded = with_endpoints(pipes.select("pipe_id", "geom"), utm_zone).join(
        sources.select("pipe_id", F.lit(0).alias("hops")).distinct(), "pipe_id", "left"
    )
    start = F.col("ends")[0]
    spatial_order = [
        F.floor(start["end_lat"] / BAND_SIZE_DEGREES),
        start["end_lon"],
        "pipe_id",
    ]
    pending = with_row_number(materialize(seeded), "place", spatial_order).select(
        F.expr(f"(place - 1) div {pipes_per_block}").alias("block"),
        "pipe_id",
        F.inline("ends"),
        F.coalesce("hops", F.lit(_UNREACHED_HOPS)).alias("hops"),
        F.col("pipe_id").alias("source"),
    )
    junction_blocks = pending.groupBy(*_JUNCTION_KEY).agg(
        F.collect_set("block").alias("blocks")
    )
    boundaries = materialize(junction_blocks.filter(F.size("blocks") > 1))
    partition_col = F.col("block")
    pending = pending.withColumn("gained", F.col("hops") == 0)
    with Warehouse.temporary(pipes.sparkSession).transaction() as txn:
        while True:
            searched = pending.groupBy("block").applyInArrow(
                _run_block_bfs, _LINKS_SCHEMA
            )
            candidates = materialize(
                _propagate_boundary_routes(
                    txn.replace_partitions("links", searched, partition_col), boundaries
                )
            )
            target_links = txn.read(
                "links", get_partition_values(candidates, partition_col)
            )
            current_routes = target_links.select(
                "block", *_JUNCTION_KEY, "pipe_id", _route_struct().alias("known")
            )
            improved = current_routes.join(
                candidates, ["block", *_JUNCTION_KEY]
            ).filter(_route_struct() < F.col("known"))
            updates = materialize(
                improved.drop("known").withColumn("gained", F.lit(True))
            )
            if not (updated_blocks := get_partition_values(updates, partition_col)):
                break
            pending = (
                txn.read("links", updated_blocks)
                .withColumn("gained", F.lit(False))
                .unionByName(updates)
            )

    route = F.when(
        F.col("hops") < _UNREACHED_HOPS,
        F.struct("hops", F.col("source").alias("source_pipe_id")),
    )
    return (
        txn.read("links")
        .withColumn("route", route)
        .select("pipe_id", "route.*")
        .distinct()
    )


def _route_struct() -> Column:
    return F.struct("hops", "source")


def _propagate_boundary_routes(links: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Emit the best newly improved route at each boundary junction, plus one hop, to every block at that junction."""
    best = (
        links.filter("gained")
        .groupBy(*_JUNCTION_KEY)
        .agg(F.min(_route_struct()).alias("best"))
        .join(boundaries, list(_JUNCTION_KEY))
    )
    next_hops = (F.col("best.hops") + 1).alias("hops")
    return best.select(
        F.explode("blocks").alias("block"), *_JUNCTION_KEY, next_hops, "best.source"
    )


class _AdjacencyList:
    """Adjacency list for one direction of the bipartite pipe-junction graph. Both node sets are indexed from 0."""

    def __init__(self, origins: np.ndarray, targets: np.ndarray) -> None:
        self._counts = np.bincount(origins)
        self._targets = targets[np.argsort(origins)]
        self._starts = lengths_to_offsets(self._counts)

    def spread(
        self, origins: np.ndarray, routes: np.ndarray, best_routes: np.ndarray
    ) -> np.ndarray:
        """Relax the edges from ``origins``, update ``best_routes`` in place, and return the improved neighbours."""
        counts = self._counts[origins]
        targets = self._targets[concat_ranges(self._starts[origins], counts)]
        candidates = np.repeat(routes, counts)
        improved = np.unique(targets[candidates < best_routes[targets]])
        np.minimum.at(best_routes, targets, candidates)
        return improved


def _run_block_bfs(block: pa.Table) -> pa.Table:
    """Run a vectorized breadth-first search over one block from its ``gained`` links, and flag the links that improve.

    Each route is packed into one integer, with hops in the high bits and the source's rank in the low bits, so the
    minimum is the best route. Duplicate links are merged.
    """
    pipe_ids, pipe_idx = np.unique(block["pipe_id"], return_inverse=True)
    coords, junction_idx = np.unique(
        block["end_lon"].to_numpy() + 1j * block["end_lat"].to_numpy(),
        return_inverse=True,
    )
    sources, ranks = np.unique(block["source"], return_inverse=True)
    to_junctions = _AdjacencyList(pipe_idx, junction_idx)
    to_pipes = _AdjacencyList(junction_idx, pipe_idx)
    pipe_routes, junction_routes = (
        np.full(len(nodes), np.iinfo(np.int64).max) for nodes in (pipe_ids, coords)
    )
    np.minimum.at(
        pipe_routes,
        pipe_idx,
        block["hops"].to_numpy().astype(np.int64) * _HOP_INCREMENT + ranks,
    )

    frontier = np.unique(pipe_idx[block["gained"].to_numpy()])
    improved = np.zeros(len(pipe_ids), bool)
    while len(frontier):
        improved[frontier] = True
        junction_frontier = to_junctions.spread(
            frontier, pipe_routes[frontier] + _HOP_INCREMENT, junction_routes
        )
        frontier = to_pipes.spread(
            junction_frontier, junction_routes[junction_frontier], pipe_routes
        )

    link_idx = np.unique(pipe_idx * len(coords) + junction_idx, return_index=True)[1]
    hops, source_ranks = np.divmod(pipe_routes[pipe_idx[link_idx]], _HOP_INCREMENT)
    route_cols = {
        "hops": hops.astype(np.int32),
        "source": sources[source_ranks],
        "gained": improved[pipe_idx[link_idx]],
    }
    return pa.table(
        {
            name: block[name].take(link_idx)
            for name in ("block", "pipe_id", *_JUNCTION_KEY)
        }
        | route_cols
    )
