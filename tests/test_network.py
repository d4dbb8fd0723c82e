"""Tests for connected components, hop counts and DBSCAN hotspots against pure Python reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from mainwatch.operators import hotspots, network
from mainwatch.operators.components import connected_components
from mainwatch.operators.frames import create_local_df
from mainwatch.queries import network as queries
from mainwatch.queries.spatial_sql import matches_cte
from mainwatch.sources.warehouse import Transaction
from tests.support import feature, make_pipes_df


def search(adjacency, sources):
    """Run a multi-source BFS, mapping each reachable node to ``(hops, nearest source)``. Ties use the lowest source ID."""
    routes, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        routes |= frontier
        candidates = [
            (neighbour, (hops + 1, source))
            for node, (hops, source) in frontier.items()
            for neighbour in adjacency[node]
        ]
        frontier = dict(
            sorted(
                (candidate for candidate in candidates if candidate[0] not in routes),
                reverse=True,
            )
        )
    return routes


def reference_connected_components(adjacency):
    component_ids = {}
    for node in sorted(adjacency):
        if node not in component_ids:
            component_ids |= dict.fromkeys(search(adjacency, [node]), node)
    return component_ids


def query_pipe_adjacency(duck, condition="true"):
    junctions = duck.sql(
        f"WITH {matches_cte()} SELECT list(pipe_id) FROM vertices v JOIN pipes USING (pipe_id) "
        f"WHERE place IN (1, line_size) AND {condition} GROUP BY v.lon, v.lat"
    )
    adjacency = defaultdict(set)
    for (junction_pipes,) in junctions.fetchall():
        for pipe in junction_pipes:
            adjacency[pipe].update(junction_pipes)
    return adjacency


def reference_dbscan(points):
    ids = np.array([row[0] for row in points])
    coords = np.array([row[1:] for row in points])
    neighbours = {
        leak: ids[np.sqrt(((coords - xy) ** 2).sum(axis=1)) <= 25].tolist()
        for leak, *xy in points
    }
    core_ids = {leak for leak in neighbours if len(neighbours[leak]) >= 5}
    core_clusters = reference_connected_components(
        {leak: core_ids.intersection(neighbours[leak]) for leak in core_ids}
    )
    assignments = {
        leak: min(
            (core_clusters[other] for other in neighbours[leak] if other in core_ids),
            default=None,
        )
        for leak in neighbours
    }
    return sorted(
        (
            leak,
            "core" if leak in core_ids else "noise" if cluster_id is None else "border",
            cluster_id,
        )
        for leak, cluster_id in assignments.items()
    )


def test_network_components(spark, data_dir, duck):
    component_ids = reference_connected_components(query_pipe_adjacency(duck))
    sizes = dict(
        zip(*np.unique(list(component_ids.values()), return_counts=True), strict=True)
    )
    transmission_components = {
        component_ids.get(pipe)
        for (pipe,) in duck.sql(
            "SELECT pipe_id FROM pipes WHERE source_dataset = 'transmission'"
        ).fetchall()
    }
    expected = [
        (pipe, component, sizes[component], component in transmission_components)
        for pipe, component in component_ids.items()
    ]
    assert sorted(queries.pipe_network_components(spark, data_dir).collect()) == sorted(
        expected
    )


def test_hops_to_leaking_pipes(spark, data_dir, duck):
    adjacency = query_pipe_adjacency(duck, "coalesce(installation_year, 0) <= 2025")
    leaking_pipes = duck.sql(
        f"WITH {matches_cte()} SELECT pipe_id FROM matches WHERE leak_year = 2025"
    ).fetchall()
    routes = search(adjacency, [pipe for (pipe,) in leaking_pipes])
    expected = [(pipe, *routes.get(pipe, (None, None))) for pipe in sorted(adjacency)]
    assert sorted(queries.hops_to_leaking_pipe(spark, data_dir).collect()) == expected


def test_hotspots_match_reference_dbscan(spark, data_dir, duck):
    points = duck.sql(
        f"WITH {matches_cte()} SELECT leak_id, x, y FROM points WHERE leak_year BETWEEN 2016 AND 2026"
    )
    assert sorted(
        queries.leak_hotspot_clusters(spark, data_dir).collect()
    ) == reference_dbscan(points.fetchall())


@pytest.mark.usefixtures("many_partitions")
def test_components_of_path_star_and_random_graphs_with_small_blocks(spark):
    rng = np.random.default_rng(2)
    node_ids = rng.integers(-(2**63), 2**63, 4_000).tolist()
    edges = [(n, n + 1) for n in range(2_000)] + [
        (2_100, n) for n in range(2_100, 3_000)
    ]
    edges += rng.integers(3_000, 4_000, (500, 2)).tolist()
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[node_ids[a]].add(node_ids[b])
        adjacency[node_ids[b]].add(node_ids[a])
    edges_df = create_local_df(
        spark,
        [(node_ids[a], node_ids[b], rng.random()) for a, b in edges],
        "a long, b long, locality double",
    )
    actual_pdf = (
        connected_components(edges_df, edges_per_block=100).toArrow().to_pandas()
    )
    assert len(actual_pdf) == len(adjacency)
    min_node_ids = actual_pdf.groupby("component").node.transform("min")
    assert dict(
        zip(actual_pdf.node, min_node_ids, strict=True)
    ) == reference_connected_components(adjacency)


def test_each_iteration_rewrites_only_updated_blocks(spark, monkeypatch):
    original_write = Transaction._write
    written_blocks = []
    monkeypatch.setattr(
        Transaction,
        "_write",
        lambda *args: written_blocks.append(original_write(*args))
        or written_blocks[-1],
    )
    chain_df = make_pipes_df(
        spark,
        {
            pipe: feature([[-123 + x / 1000, 45] for x in (pipe, pipe + 1)])
            for pipe in range(9)
        },
    )
    actual_df = network.hops_to_sources(
        chain_df, create_local_df(spark, [(0,)], "pipe_id long"), pipes_per_block=3
    )
    assert sorted(actual_df.collect()) == [(pipe, pipe, 0) for pipe in range(9)]
    assert list(map(sorted, written_blocks)) == [["0", "1", "2"], ["1"], ["2"]]


def test_shortest_paths_cross_blocks_and_break_ties_by_lowest_source_id(spark):
    rng = np.random.default_rng(4)
    grid_edges = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in range(12)
        for y in range(12)
        for dx in (0, 1)
        if rng.random() < 0.6
    ]
    endpoints = dict(
        zip(rng.permutation(len(grid_edges)).tolist(), grid_edges, strict=True)
    )
    pipes_df = make_pipes_df(
        spark,
        {
            pipe: feature([[-123 + x / 1000, 45 + y / 1000] for x, y in edge])
            for pipe, edge in endpoints.items()
        },
    )
    routes = search(
        {
            pipe: [other for other in endpoints if set(endpoints[other]) & set(edge)]
            for pipe, edge in endpoints.items()
        },
        [3, 40, 90],
    )
    actual_df = network.hops_to_sources(
        pipes_df,
        create_local_df(spark, [(3,), (40,), (40,), (90,)], "pipe_id long"),
        pipes_per_block=45,
    )
    assert sorted(actual_df.collect()) == [
        (pipe, *routes.get(pipe, (None, None))) for pipe in sorted(endpoints)
    ]


def test_pipes_connect_only_at_shared_endpoints(spark):
    west = [-123.002, 45]
    middle = [-123.001, 45]
    east = [-123, 45]
    north = [-123.001, 45.001]
    geometries = {
        5: feature([west, middle, east]),
        2: feature([middle, north]),
        9: feature([-123.0, 45.0], "Point"),
        1: "{}",
    }
    assert sorted(
        network.network_components(make_pipes_df(spark, geometries)).collect()
    ) == [
        (2, 2, 1, False),
        (5, 5, 2, False),
        (9, 5, 2, False),
    ]


def test_dense_clusters_just_inside_and_outside_dbscan_radius(spark):
    """Diagonal lines of leaks have overlapping bounding boxes, so the boxes must be split to determine connectivity."""
    rng = np.random.default_rng(6)
    direction = np.array([0.6, 0.8])
    normal = np.array([0.8, -0.6])
    lines = [
        offset * normal + rng.uniform(0, 30, (700, 1)) * direction
        for offset in (0, 24.99999, 50.0001)
    ]
    duplicate_coords = [
        np.tile(xy, (40, 1)) for xy in ([200, 0], [215, 20], [230.001, 40])
    ]
    coords = np.vstack([*lines, *duplicate_coords, rng.uniform(-300, 300, (500, 2))])
    points = [
        (leak, *xy)
        for leak, xy in zip(
            rng.permutation(len(coords)).tolist(), coords.tolist(), strict=True
        )
    ]
    actual = sorted(
        hotspots.cluster_leaks(
            create_local_df(spark, points, "leak_id long, x_m double, y_m double")
        ).collect()
    )
    assert actual == reference_dbscan(points)
    assert {row.kind for row in actual} == {"core", "border", "noise"}
