"""Tests for distance joins on projected coordinates in metres."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mainwatch.operators import matching
from mainwatch.operators.frames import create_local_df
from mainwatch.operators.nearest_search import find_nearest_pipes
from mainwatch.operators.spatial_join import (
    nearest_join,
    normalize_segment_direction,
    explode_segment_cells,
    within_distance_join,
)
from mainwatch.queries import spatial, spatial_sql
from mainwatch.sources.tables import read_tables
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    open_duckdb,
    get_executed_plan,
)


def make_points_df(spark, rows):
    return create_local_df(
        spark, rows, "leak_id long, leak_year int, x_m double, y_m double"
    )


def make_segments_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        "pipe_id long, installation_year int, x1_m double, y1_m double, x2_m double, y2_m double",
    )


def collect_matches(joined_df):
    return joined_df.select("leak_id", "pipe_id", "distance_m").collect()


def test_nearest_join_matches_closest_in_service_pipe_within_radius(spark):
    segments = [
        (1, 1960, 0, 0, 100, 0),
        (2, None, 0, 20, 100, 20),
        (3, 2020, 0, 8, 100, 8),
        (4, 1990, 200, 0, 200, 50),
        (4, 1990, 200, 50, 250, 50),
        (5, 1990, 400, 0, 400, 0),
    ]
    cases = {
        "a tie, with a nearer pipe not yet laid": ((2018, 50, 10), (1, 10)),
        "the year of installation counts": ((2020, 50, 10), (3, 2)),
        "exactly on the radius": ((2018, 50, 45), (2, 25)),
        "just beyond it": ((2018, 50, 45.01), None),
        "past an end, in a negative cell": ((2018, -3, -4), (1, 5)),
        "a second segment": ((2018, 230, 53), (4, 3)),
        "a segment of no length": ((2018, 403, 4), (5, 5)),
    }
    points_df = make_points_df(
        spark, [(i, *point) for i, (point, _) in enumerate(cases.values())]
    )
    matches = {
        row.leak_id: row[1:]
        for row in collect_matches(
            nearest_join(points_df, make_segments_df(spark, segments), 25)
        )
    }
    assert {name: matches.get(i) for i, name in enumerate(cases)} == {
        name: case[1] for name, case in cases.items()
    }


def test_reversed_duplicate_segment_ties_on_distance(spark):
    rng = np.random.default_rng(1)
    endpoints = (431042.207, 5150083.431, 431141.956, 5150114.566)
    points_df = make_points_df(
        spark,
        [
            (i, 2020, 431050 + 80 * rng.random(), 5150090 + 15 * rng.random())
            for i in range(200)
        ],
    )
    segments_df = make_segments_df(
        spark, [(7, 1950, *endpoints), (3, 1990, *endpoints[2:], *endpoints[:2])]
    )
    assert {
        row.pipe_id for row in collect_matches(nearest_join(points_df, segments_df, 25))
    } == {3}


@pytest.fixture(scope="module")
def scattered():
    """Return random points (near and far), segments (short, long, vertical, horizontal) and all leak-pipe distances."""
    rng = np.random.default_rng(7)
    starts = rng.uniform(-600, 600, (150, 2)).round()
    deltas = (
        rng.normal(size=(150, 2))
        * rng.choice([0, 30, 400], (150, 2), p=[0.2, 0.7, 0.1])
    ).round()
    years = [[None, 1990, 2021, 2030][i // 2 % 4] for i in range(150)]
    segments = [
        (i // 2, years[i], *starts[i], *(starts + deltas)[i]) for i in range(150)
    ]
    positions = rng.normal(size=(400, 2)) * rng.choice(
        [400, 5_000, 300_000], (400, 1), p=[0.8, 0.15, 0.05]
    )
    points = [(i, 2018 + i % 6, *position) for i, position in enumerate(positions)]

    distances = {}
    for leak_id, leak_year, *position in points:
        fractions = (
            ((position - starts) * deltas).sum(axis=1)
            / np.maximum((deltas**2).sum(axis=1), 1e-9)
        ).clip(0, 1)
        for (pipe_id, installation_year, *_), distance in zip(
            segments,
            np.hypot(*(position - starts - fractions[:, None] * deltas).T),
            strict=True,
        ):
            key = (
                leak_id,
                pipe_id,
                installation_year is None or installation_year <= leak_year,
            )
            distances[key] = min(float(distance), distances.get(key, np.inf))
    return points, segments, distances


def brute_force_nearest_matches(distances, radius_m):
    nearest_by_leak = {}
    for (leak_id, pipe_id, in_service), distance in sorted(
        distances.items(), key=lambda item: (item[1], item[0])
    ):
        if in_service and distance <= radius_m:
            nearest_by_leak.setdefault(leak_id, (leak_id, pipe_id, distance))
    return nearest_by_leak.values()


@pytest.mark.parametrize("cell_m", [7.0, None, 5_000.0])
def test_grid_joins_match_brute_force(spark, scattered, cell_m):
    points_df = make_points_df(spark, scattered[0])
    segments_df = make_segments_df(spark, scattered[1])
    distances = scattered[2]
    pairs_df = within_distance_join(points_df, segments_df, 25, cell_m).select(
        "leak_id", "pipe_id", "in_service", "distance_m"
    )
    assert_rows_equal(
        pairs_df.collect(),
        [(*key, distance) for key, distance in distances.items() if distance <= 25],
    )
    assert_rows_equal(
        collect_matches(nearest_join(points_df, segments_df, 25, cell_m)),
        brute_force_nearest_matches(distances, 25),
    )


@pytest.mark.parametrize("cell_m", [3.0, 100.0])
def test_unbounded_search_matches_brute_force(spark, scattered, cell_m):
    points, segments, distances = scattered
    matches_df = find_nearest_pipes(
        make_points_df(spark, points), make_segments_df(spark, segments), cell_m=cell_m
    )
    assert_rows_equal(
        collect_matches(matches_df), brute_force_nearest_matches(distances, np.inf)
    )


@pytest.mark.parametrize("segments", [[], [(1, 2030, 0, 0, 10, 0)]])
def test_unbounded_search_returns_empty_without_in_service_pipes(spark, segments):
    assert find_nearest_pipes(
        make_points_df(spark, [(1, 2020, 5, 5)]), make_segments_df(spark, segments)
    ).isEmpty()


def test_long_diagonal_segment_explodes_to_nearby_cells_only(spark):
    diagonal_df = normalize_segment_direction(
        make_segments_df(spark, [(1, None, 10_000, 10_000, 0, 0)])
    )
    assert explode_segment_cells(diagonal_df, 25, 100).count() < 4 * 100


@pytest.fixture(scope="module")
def crowded_dir(spark, small_dir, tmp_path_factory):
    """Write a skewed copy of the small tables: a third of the pipes share the geometry with the most leaks."""
    output_dir = tmp_path_factory.mktemp("crowded")
    pipes_df, leaks_df = read_tables(spark, small_dir, "pipes", "leaks")
    most_matched_geom = (
        matching.match_leaks(pipes_df, leaks_df)
        .join(pipes_df, "pipe_id")
        .agg(F.mode("geom"))
        .first()[0]
    )
    is_duplicate = F.col("pipe_id") % 3 == 0
    installation_year = F.get(F.lit([2021, 1950]), F.col("pipe_id") % 4)
    overrides = {
        "geom": F.lit(most_matched_geom),
        "installation_year": installation_year,
    }
    skewed_df = pipes_df.withColumns(
        {
            name: F.when(is_duplicate, expr).otherwise(F.col(name))
            for name, expr in overrides.items()
        }
    )
    skewed_df.write.parquet(str(output_dir / "pipes.parquet"))
    leaks_df.write.parquet(str(output_dir / "leaks.parquet"))
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (spatial.link_leaks_to_pipes, spatial_sql.DESCRIBED_MATCHES),
        (spatial.ambiguous_matches, spatial_sql.AMBIGUOUS_MATCHES),
        (spatial.nearby_leak_counts, spatial_sql.NEARBY_LEAKS),
    ],
    ids=["matches", "close calls", "nearby leaks"],
)
def test_geometry_deduplication_still_counts_pipes_separately(
    spark, crowded_dir, query, sql
):
    assert_tables_equal(
        query(spark, crowded_dir).toArrow(),
        open_duckdb(crowded_dir).sql(sql).to_arrow_table(),
    )


def test_matching_uses_jvm_only_equi_join_with_pruned_scans(spark, small_dir):
    plan = get_executed_plan(
        matching.match_leaks(*read_tables(spark, small_dir, "pipes", "leaks"))
    )
    assert "SortMergeJoin [cell_x" in plan
    assert not any(
        operator in plan
        for operator in ("Cartesian", "NestedLoop", "Python", "BroadcastExchange")
    )
    assert "GreaterThanOrEqual(leak_year,2016)" in plan
    assert (
        "ReadSchema: struct<pipe_id:bigint,installation_year:int,geom:string>" in plan
    )


@pytest.mark.parametrize("join", [nearest_join, within_distance_join])
def test_pairs_are_aggregated_without_shuffle_after_join(spark, join):
    points_df = make_points_df(spark, [(1, 2020, 5, 5)])
    segments_df = make_segments_df(spark, [(1, 1960, 0, 0, 100, 0)])
    plan = get_executed_plan(join(points_df, segments_df, 25))
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
