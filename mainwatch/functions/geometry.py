"""Column expressions for UTM projection and planar distances.

The projection uses the fourth-order Krueger series, which is accurate to a micrometre within a zone (Karney,
"Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85, 2011). It is split into two steps
so that the conformal angles, which the series references many times, can be computed once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parameters of the GRS80 ellipsoid and the northern-hemisphere UTM grid.
SEMI_MAJOR_AXIS_M = 6_378_137.0
FLATTENING = 1 / 298.257222101
SCALE_FACTOR = 0.9996
FALSE_EASTING_M = 500_000.0
ZONE_WIDTH_DEGREES = 6
NORTHERN_LIMIT_DEGREES = 84

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_GRID_RADIUS_M = (
    SCALE_FACTOR
    * SEMI_MAJOR_AXIS_M
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)
_KRUGER_COEFFICIENTS = (
    _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 5 * _THIRD_FLATTENING**3 / 16
    + 41 * _THIRD_FLATTENING**4 / 180,
    13 * _THIRD_FLATTENING**2 / 48
    - 3 * _THIRD_FLATTENING**3 / 5
    + 557 * _THIRD_FLATTENING**4 / 1440,
    61 * _THIRD_FLATTENING**3 / 240 - 103 * _THIRD_FLATTENING**4 / 140,
    49561 * _THIRD_FLATTENING**4 / 161280,
)


def central_meridian(utm_zone: int) -> int:
    return ZONE_WIDTH_DEGREES * utm_zone - 183


def is_in_utm_zone(lon: Column, lat: Column, utm_zone: int) -> Column:
    """Check whether a point is within the zone's inclusive bounds. Zero, swapped and NaN coordinates are rejected."""
    central_lon = central_meridian(utm_zone)
    half_width = ZONE_WIDTH_DEGREES / 2
    return lon.between(
        central_lon - half_width, central_lon + half_width
    ) & lat.between(0.0, float(NORTHERN_LIMIT_DEGREES))


def conformal_angles(lon: Column, lat: Column, utm_zone: int) -> tuple[Column, Column]:
    """Compute a point's (north, east) transverse Mercator angles on the conformal sphere (projection step 1)."""
    sin_lat = F.sin(F.radians(lat))
    tan_conformal = F.sinh(
        F.atanh(sin_lat) - _ECCENTRICITY * F.atanh(_ECCENTRICITY * sin_lat)
    )
    delta_lon = F.radians(lon - central_meridian(utm_zone))
    cos_delta_lon = F.cos(delta_lon)
    return F.atan2(tan_conformal, cos_delta_lon), F.asinh(
        F.sin(delta_lon) / planar_length(tan_conformal, cos_delta_lon)
    )


def angles_to_utm(north_angle: Column, east_angle: Column) -> tuple[Column, Column]:
    """Convert conformal angles to UTM easting and northing (projection step 2)."""
    x, y = east_angle, north_angle
    for order, coefficient in enumerate(_KRUGER_COEFFICIENTS, start=1):
        scaled_north = north_angle * (2.0 * order)
        scaled_east = east_angle * (2.0 * order)
        x = x + F.cos(scaled_north) * F.sinh(scaled_east) * coefficient
        y = y + F.sin(scaled_north) * F.cosh(scaled_east) * coefficient
    return x * _GRID_RADIUS_M + FALSE_EASTING_M, y * _GRID_RADIUS_M


def planar_length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def point_to_segment_distance(
    x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    """Return the distance from a point to a line segment, which may have zero length.

    If the point projects beyond an endpoint, the distance is measured directly to that endpoint, so pipes that share
    a junction tie exactly.
    """
    dx = x2 - x1
    dy = y2 - y1
    offset_x = x - x1
    offset_y = y - y1
    dot_product = offset_x * dx + offset_y * dy
    squared_length = dx * dx + dy * dy
    return (
        F.when(dot_product <= 0, planar_length(offset_x, offset_y))
        .when(dot_product >= squared_length, planar_length(x - x2, y - y2))
        .otherwise(F.abs(offset_x * dy - offset_y * dx) / F.sqrt(squared_length))
    )


def interval_gap(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    """Return the distance between two intervals, or 0 if they overlap."""
    return F.greatest(low_a - high_b, low_b - high_a, F.lit(0.0))


def grid_cell_index(coordinate_m: Column, cell_size_m: float) -> Column:
    """Return the index of the grid row or column that contains a coordinate."""
    return F.floor(coordinate_m / cell_size_m)
