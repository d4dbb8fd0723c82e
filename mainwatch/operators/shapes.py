"""Validate coordinates and GeoJSON pipe shapes and project them to UTM metres.

A *valid shape* is a GeoJSON Feature containing a Point, a LineString or a non-empty MultiLineString, with at
least two positions in every line and every position in the UTM zone. All three are normalized to ``lines``: an
array of lines, each an array of ``[lon, lat]`` positions. A point is stored as a single line with one position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.geometry import (
    conformal_angles,
    angles_to_utm,
    is_in_utm_zone,
    planar_length,
)
from mainwatch.functions.json_values import (
    apply_once,
    may_contain_string,
    get_member,
    parse_object,
)
from mainwatch.operators.frames import fill_derived_column, with_expensive_columns
from mainwatch.settings import DEFAULT_UTM_ZONE

SEGMENT_COLUMNS = ("x1_m", "y1_m", "x2_m", "y2_m")
PROJECTED_SHAPE_COLUMN = "shape_m"

# Coordinate array nesting depth for each supported geometry type, most common type first.
_COORDINATE_DEPTH_BY_TYPE = {"LineString": 2, "MultiLineString": 3, "Point": 1}


def with_utm_coordinates(
    df: DataFrame,
    positions: dict[tuple[str, str], tuple[Column, Column]],
    utm_zone: int,
) -> DataFrame:
    """Add UTM coordinates for positions in the zone, given as ``{(x name, y name): (longitude, latitude)}``."""
    angle_columns, utm_columns = {}, {}
    for (x, y), (lon, lat) in positions.items():
        north, east = f"_north_{y}", f"_east_{x}"
        angle_columns[north], angle_columns[east] = conformal_angles(lon, lat, utm_zone)
        utm_columns[x], utm_columns[y] = angles_to_utm(F.col(north), F.col(east))
    return with_expensive_columns(df.withColumns(angle_columns), **utm_columns).drop(
        *angle_columns
    )


def project_points(leaks: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Add ``x_m`` and ``y_m`` from each row's longitude and latitude; both are null outside the zone."""
    lon, lat = F.col("longitude"), F.col("latitude")
    return with_utm_coordinates(
        leaks,
        {("x_m", "y_m"): (F.when(is_in_utm_zone(lon, lat, utm_zone), lon), lat)},
        utm_zone,
    )


def parse_shape(geom: Column, utm_zone: int = DEFAULT_UTM_ZONE) -> Column:
    """Parse GeoJSON into a struct of ``kind`` (the geometry type) and ``lines``, or null if the shape is invalid."""

    def parse_as_type(geometry_type: str, depth: int) -> Column:
        def is_valid_line(line: Column) -> Column:
            all_in_zone = F.forall(
                line,
                lambda position: is_in_utm_zone(
                    F.get(position, 0), F.get(position, 1), utm_zone
                ),
            )
            return (
                all_in_zone
                if geometry_type == "Point"
                else all_in_zone & (F.size(line) >= 2)
            )

        def extract_valid_shape(feature: Column) -> Column:
            lines = feature["geometry"]["coordinates"]
            for _ in range(3 - depth):
                lines = F.array(lines)
            is_feature = (feature["type"] == "Feature") & (
                feature["geometry"]["type"] == geometry_type
            )
            shape = F.struct(F.lit(geometry_type).alias("kind"), lines.alias("lines"))
            return F.when(
                is_feature & (F.size(lines) > 0) & F.forall(lines, is_valid_line), shape
            )

        schema = f"type string, geometry struct<type string, coordinates {'array<' * depth}double{'>' * depth}>"
        return F.when(
            may_contain_string(geom, geometry_type),
            apply_once(parse_object(geom, schema), extract_valid_shape),
        )

    return F.coalesce(
        *(
            parse_as_type(geometry_type, depth)
            for geometry_type, depth in _COORDINATE_DEPTH_BY_TYPE.items()
        )
    )


def invalid_shape_reason(geom: Column) -> Column:
    """Return why a shape is invalid: ``not_object``, ``not_feature``, ``no_geometry`` or otherwise ``unusable``."""

    def first_failure_reason(feature: Column) -> Column:
        geometry_type = get_member(feature["geometry"], "type", "string")
        coordinates = get_member(feature["geometry"], "coordinates")
        return (
            F.when(feature.isNull(), "not_object")
            .when(~feature["type"].eqNullSafe("Feature"), "not_feature")
            .when(geometry_type.isNull() | coordinates.isNull(), "no_geometry")
            .otherwise("unusable")
        )

    return apply_once(
        parse_object(geom, "type string, geometry variant"), first_failure_reason
    )


def classify_shapes(pipes: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Validate ``geom``, adding ``verdict`` (geometry type or failure reason) and ``lines`` (null if invalid)."""
    geom = F.col("geom")
    verdict = F.coalesce("_shape.kind", invalid_shape_reason(geom)).alias("verdict")
    return with_expensive_columns(pipes, _shape=parse_shape(geom, utm_zone)).select(
        *pipes.columns, verdict, "_shape.lines"
    )


def filter_valid_shapes(
    pipes: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Filter to pipes with a valid shape and replace ``geom`` with ``lines``."""
    parsed = with_expensive_columns(
        pipes, lines=parse_shape(F.col("geom"), utm_zone)["lines"]
    )
    return parsed.filter(F.col("lines").isNotNull()).drop("geom")


def project_segments(pipes: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Explode valid shapes into one row per segment, with endpoints in metres. A point is one zero-length segment."""
    passthrough_columns = [name for name in pipes.columns if name != "geom"]
    line = F.col("_line")
    segment_count = F.greatest(F.size(line) - 1, F.lit(1))
    vertex_pairs = F.arrays_zip(
        F.slice(line, 1, segment_count).alias("start"),
        F.slice(line, -segment_count, segment_count).alias("end"),
    )
    lines = filter_valid_shapes(pipes, utm_zone).select(
        *passthrough_columns, F.posexplode("lines").alias("_line_number", "_line")
    )
    segments = lines.select(
        *passthrough_columns,
        "_line_number",
        F.posexplode(vertex_pairs).alias("_piece_number", "_piece"),
    )
    start = F.col("_piece.start")
    end = F.col("_piece.end")
    projected = with_utm_coordinates(
        segments,
        {
            SEGMENT_COLUMNS[:2]: (start[0], start[1]),
            SEGMENT_COLUMNS[2:]: (end[0], end[1]),
        },
        utm_zone,
    )
    return projected.select(
        *passthrough_columns,
        (F.col("_line_number") + 1).alias("line_index"),
        (F.col("_piece_number") + 1).alias("segment_index"),
        *SEGMENT_COLUMNS,
    )


def project_shape(lines: Column, utm_zone: int = DEFAULT_UTM_ZONE) -> Column:
    """Project every position in ``lines`` to a struct of ``x`` and ``y`` in metres."""

    def to_angles(position: Column) -> Column:
        return F.array(*conformal_angles(position[0], position[1], utm_zone))

    def to_vertex(angles: Column) -> Column:
        x, y = angles_to_utm(angles[0], angles[1])
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(
        lines, lambda line: F.transform(F.transform(line, to_angles), to_vertex)
    )


def shape_length(shape: Column) -> Column:
    """Return the total length of a projected shape's lines."""

    def segment_lengths(line: Column) -> Column:
        def distance_from_previous(vertex: Column, index: Column) -> Column:
            previous = line[F.greatest(index - 1, F.lit(0))]
            return planar_length(
                vertex["x"] - previous["x"], vertex["y"] - previous["y"]
            )

        return F.transform(line, distance_from_previous)

    return F.aggregate(
        F.flatten(F.transform(shape, segment_lengths)),
        F.lit(0.0),
        lambda total, length: total + length,
    )


def shape_extent(shape: Column) -> list[Column]:
    """Return the vertex count and bounding box columns for a projected shape."""
    vertices = F.flatten(shape)
    bound_funcs = {"min": F.array_min, "max": F.array_max}
    return [
        F.array_size(vertices).alias("vertex_count"),
        *(
            func(vertices[axis]).alias(f"{name}_{axis}_m")
            for name, func in bound_funcs.items()
            for axis in "xy"
        ),
    ]


def with_length(pipes: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Filter to pipes with a valid shape and replace ``geom`` with ``length_m``, without a shuffle."""
    length = shape_length(project_shape(F.col("lines"), utm_zone))
    return with_expensive_columns(
        filter_valid_shapes(pipes, utm_zone), length_m=length
    ).drop("lines")


def with_endpoints(pipes: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Filter to pipes with a valid shape and replace ``geom`` with ``ends``, the distinct endpoints of its lines."""

    def line_endpoints(line: Column) -> Column:
        positions = (line[0], F.element_at(line, -1))
        return F.array(
            *(
                F.struct(pos[0].alias("end_lon"), pos[1].alias("end_lat"))
                for pos in positions
            )
        )

    distinct_endpoints = F.array_distinct(
        F.flatten(F.transform("lines", line_endpoints))
    )
    return (
        filter_valid_shapes(pipes, utm_zone)
        .withColumn("ends", distinct_endpoints)
        .drop("lines")
    )


def audit_shapes(pipes: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE) -> DataFrame:
    """Count pipes by source and ``verdict``, with the total vertex count and length of valid shapes."""
    lines = F.col("lines")
    pipes_with_length = with_expensive_columns(
        classify_shapes(pipes, utm_zone),
        length_m=shape_length(project_shape(lines, utm_zone)),
    )
    return pipes_with_length.groupBy("source_dataset", "verdict").agg(
        F.count("*").alias("pipe_count"),
        F.sum(F.array_size(F.flatten(lines))).alias("vertex_count"),
        F.sum("length_m").alias("length_m"),
    )


def backfill_projected_shapes(
    pipes: DataFrame, utm_zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Backfill missing ``shape_m`` values and add a ``status`` of ``kept``, ``filled`` or ``skipped``.

    Pipes that already have a projected shape are not parsed.
    """
    has_shape = F.col(PROJECTED_SHAPE_COLUMN).isNotNull()
    pipes_with_status = pipes.withColumn(
        "status",
        F.when(
            has_shape if PROJECTED_SHAPE_COLUMN in pipes.columns else F.lit(False),
            "kept",
        ),
    )
    shape = project_shape(parse_shape(F.col("geom"), utm_zone)["lines"], utm_zone)
    backfilled = fill_derived_column(
        pipes_with_status,
        PROJECTED_SHAPE_COLUMN,
        shape,
        guard=F.col("geom").isNotNull(),
    )
    return backfilled.withColumn(
        "status", F.coalesce("status", F.when(has_shape, "filled").otherwise("skipped"))
    )
