"""Tests for UTM projection and geometry validation. The invalid geometries are synthetic."""

import math

import numpy as np
import pytest

from mainwatch.functions.geometry import FLATTENING, SCALE_FACTOR, SEMI_MAJOR_AXIS_M
from mainwatch.operators import shapes
from mainwatch.operators.frames import create_local_df
from tests.support import feature, make_pipes_df

A = [-123.0, 45.0]
B = [-123.0, 45.001]
C = [-123.001, 45.001]


def project_to_utm(spark, *positions, utm_zone=10):
    points_df = shapes.project_points(
        create_local_df(spark, positions, "longitude double, latitude double"), utm_zone
    )
    return [(row.x_m, row.y_m) for row in points_df.collect()]


def test_projection_matches_known_utm_coordinates(spark):
    assert project_to_utm(spark, (-123.1, 49.25)) == [
        pytest.approx((492722.425, 5455252.511), abs=1e-3)
    ]
    assert project_to_utm(spark, (8.9, 49.25), utm_zone=32) == [
        pytest.approx((492722.425, 5455252.511), abs=1e-3)
    ]


@pytest.mark.parametrize("latitude", [0.0, 23.5, 49.0, 84.0])
def test_central_meridian_northing_equals_scaled_meridian_arc(spark, latitude):
    squared_eccentricity = FLATTENING * (2 - FLATTENING)
    half_lat_rad = math.radians(latitude) / 2
    nodes, weights = np.polynomial.legendre.leggauss(40)
    curvature = (1 - squared_eccentricity) / (
        1 - squared_eccentricity * np.sin(half_lat_rad * (nodes + 1)) ** 2
    ) ** 1.5
    arc_length_m = SEMI_MAJOR_AXIS_M * half_lat_rad * weights @ curvature
    assert project_to_utm(spark, (-123.0, latitude)) == [
        pytest.approx((500_000, SCALE_FACTOR * arc_length_m), abs=1e-5)
    ]


def test_positions_outside_utm_zone_project_to_null(spark):
    invalid_positions = [
        (0.0, 0.0),
        (49.25, -123.1),
        (math.nan, 45.0),
        (-123.0, math.nan),
        (-123.0, 84.01),
        (-126.01, 45.0),
        (None, 45.0),
    ]
    assert project_to_utm(spark, *invalid_positions) == [(None, None)] * len(
        invalid_positions
    )
    assert (None, None) not in project_to_utm(spark, (-126.0, 0.0), (-120.0, 84.0))


def test_classifies_valid_and_invalid_shapes(spark):
    cases = [
        *(
            (shape, "not_object")
            for shape in ("null", "[]", '{"type": "Feature", "geom', "")
        ),
        *(
            (shape, "not_feature")
            for shape in (
                {},
                feature([A, B])["geometry"],
                feature([A, B]) | {"type": "feature"},
            )
        ),
        ({"type": "Feature", "geometry": None}, "no_geometry"),
        ({"type": "Feature", "geometry": {"type": "LineString"}}, "no_geometry"),
        (feature([A, B], None), "no_geometry"),
        *(
            (feature(line), "unusable")
            for line in (
                None,
                [],
                [A],
                A,
                [A, [0, 0]],
                [A, [-123.0]],
                [A, None],
                [A, ["-123", "45"]],
                [[A, B]],
            )
        ),
        *(
            (feature(lines, "MultiLineString"), "unusable")
            for lines in ([], [[]], [[A, B], [C]], [A, B])
        ),
        (feature([[A, B, C, A]], "Polygon"), "unusable"),
        (feature([], "Point"), "unusable"),
        (feature(A, "Point"), "Point"),
        (feature([[-123, 45, 12.5], A]), "LineString"),
        (feature([[A, B], [C, C]], "MultiLineString"), "MultiLineString"),
    ]
    classified_df = shapes.classify_shapes(
        make_pipes_df(spark, {i: shape for i, (shape, _) in enumerate(cases)})
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        expected for _, expected in cases
    ]


def test_segments_connect_consecutive_vertices_and_sum_to_pipe_length(spark):
    pipes_df = make_pipes_df(
        spark,
        {
            1: feature([[A, B, B], [C, A]], "MultiLineString"),
            2: feature(C, "Point"),
            3: "null",
        },
    )
    a, b, c = project_to_utm(spark, A, B, C)
    segments_df = shapes.project_segments(pipes_df.select("pipe_id", "geom"))
    assert sorted(segments_df.collect()) == [
        (1, 1, 1, *a, *b),
        (1, 1, 2, *b, *b),
        (1, 2, 1, *c, *a),
        (2, 1, 1, *c, *c),
    ]
    lengths = dict(shapes.with_length(pipes_df).select("pipe_id", "length_m").collect())
    assert lengths == pytest.approx({1: math.dist(a, b) + math.dist(c, a), 2: 0.0})
