"""Distance joins between leak points and pipe segments, both in metres.

Joining on distance alone would require a cross join. Instead, a square grid serves as a spatial index: each point
maps to one cell, each segment is replicated to every cell within the radius, and the two are equi-joined on the
cell. Skewed cells are salted. Results do not depend on the cell size. All pairs for a point share its cell, so
including the cell in the grouping key lets Spark aggregate an unsalted join without another shuffle.

``points`` have ``leak_id``, ``leak_year``, ``x_m`` and ``y_m``; ``segments`` have ``pipe_id``,
``installation_year`` and both endpoints. Any other point columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.geometry import grid_cell_index, point_to_segment_distance
from mainwatch.operators.joins import salted_join
from mainwatch.operators.shapes import SEGMENT_COLUMNS

CELL_COLUMNS = ("cell_x", "cell_y")
CELLS_PER_RADIUS = 4
MIN_CELL_M = 50.0
ROUNDING_MARGIN_M = 1e-6


def in_service(year: Column | str) -> Column:
    """Return whether a pipe was installed by ``year``. A null installation year counts as always in service."""
    installation_year = F.col("installation_year")
    return installation_year.isNull() | (
        installation_year <= (F.col(year) if isinstance(year, str) else year)
    )


def point_distance() -> Column:
    """Return the point-to-segment distance for a joined row."""
    return point_to_segment_distance(*map(F.col, ("x_m", "y_m", *SEGMENT_COLUMNS)))


def normalize_segment_direction(segments: DataFrame) -> DataFrame:
    """Order each segment's endpoints by (x, y), so that a pipe and its reversed copy give identical distances."""
    x1, y1, x2, y2 = map(F.col, SEGMENT_COLUMNS)
    needs_swap = (x2 < x1) | ((x2 == x1) & (y2 < y1))
    swapped_columns = dict(zip(SEGMENT_COLUMNS, (x2, y2, x1, y1), strict=True))
    return segments.withColumns(
        {
            name: F.when(needs_swap, swapped).otherwise(F.col(name))
            for name, swapped in swapped_columns.items()
        }
    )


def deduplicate_segments(segments: DataFrame, *group_columns: str) -> DataFrame:
    """Keep the lowest pipe ID per segment and installation year, since it always wins the nearest-pipe tie-break."""
    return segments.groupBy(*group_columns, *SEGMENT_COLUMNS, "installation_year").agg(
        F.min("pipe_id").alias("pipe_id")
    )


def default_cell_size(radius_m: float) -> float:
    return max(CELLS_PER_RADIUS * radius_m, MIN_CELL_M)


def with_point_cell(points: DataFrame, cell_m: float) -> DataFrame:
    return points.withColumns(
        {
            "cell_x": grid_cell_index(F.col("x_m"), cell_m),
            "cell_y": grid_cell_index(F.col("y_m"), cell_m),
        }
    )


def explode_segment_cells(
    segments: DataFrame, radius_m: float, cell_m: float
) -> DataFrame:
    """Explode each west-to-east segment into one row per grid cell within ``radius_m`` of it.

    The segment is clipped to one grid column at a time, so a long diagonal covers a band of cells rather than
    its whole bounding box.
    """
    x1, y1, x2, y2 = map(F.col, SEGMENT_COLUMNS)
    buffer_m = radius_m + ROUNDING_MARGIN_M

    def explode_cell_range(low: Column, high: Column) -> Column:
        return F.explode(
            F.sequence(
                grid_cell_index(low - buffer_m, cell_m),
                grid_cell_index(high + buffer_m, cell_m),
            )
        )

    west = F.col("cell_x") * cell_m - buffer_m
    east = (F.col("cell_x") + 1) * cell_m + buffer_m
    slope = F.try_divide(y2 - y1, x2 - x1)
    entry_y = F.coalesce(F.when(west > x1, y1 + slope * (west - x1)), y1)
    exit_y = F.coalesce(F.when(east < x2, y1 + slope * (east - x1)), y2)
    segments_with_cell_x = segments.withColumn("cell_x", explode_cell_range(x1, x2))
    return segments_with_cell_x.withColumn(
        "cell_y",
        explode_cell_range(F.least(entry_y, exit_y), F.greatest(entry_y, exit_y)),
    )


def join_segments_within_radius(
    points: DataFrame, segments: DataFrame, radius_m: float, cell_m: float | None = None
) -> DataFrame:
    """Return one row per point and west-to-east segment at most ``radius_m`` apart, with their ``distance_m``."""
    cell_m = cell_m or default_cell_size(radius_m)
    indexed_points = with_point_cell(points.filter(F.col("x_m").isNotNull()), cell_m)
    return filter_within_radius(
        salted_join(
            indexed_points,
            explode_segment_cells(segments, radius_m, cell_m),
            CELL_COLUMNS,
        ),
        radius_m,
    )


def filter_within_radius(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Add ``distance_m`` to candidate point-segment pairs and keep those within ``radius_m``."""
    return pairs.withColumn("distance_m", point_distance()).filter(
        F.col("distance_m") <= radius_m
    )


def within_distance_join(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float,
    cell_m: float | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per point and pipe at most ``radius_m`` apart, with ``distance_m`` and ``in_service``.

    ``carry`` lists additional pipe columns to pass through.
    """
    pairs = join_segments_within_radius(
        points, normalize_segment_direction(segments), radius_m, cell_m
    )
    grouped = pairs.groupBy(
        *CELL_COLUMNS,
        *points.columns,
        "pipe_id",
        *carry,
        in_service("leak_year").alias("in_service"),
    )
    return grouped.agg(F.min("distance_m").alias("distance_m")).drop(*CELL_COLUMNS)


def nearest_join(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float,
    cell_m: float | None = None,
    eligible: Column | None = None,
) -> DataFrame:
    """Join each point to the nearest eligible pipe within ``radius_m``, dropping unmatched points.

    ``eligible`` is a predicate on the point and the pipe's ``installation_year`` and defaults to the pipe being in
    service. It is applied first, so a closer ineligible pipe cannot mask a match. Ties go to the lowest pipe ID.
    """
    eligible = in_service("leak_year") if eligible is None else eligible
    pairs = join_segments_within_radius(
        points,
        deduplicate_segments(normalize_segment_direction(segments)),
        radius_m,
        cell_m,
    )
    return select_nearest_pipe(
        pairs.filter(eligible), [*CELL_COLUMNS, *points.columns]
    ).drop(*CELL_COLUMNS)


def select_nearest_pipe(pairs: DataFrame, point_columns: list[str]) -> DataFrame:
    """Reduce candidate pairs to the nearest pipe for each point."""
    nearest = pairs.groupBy(*point_columns).agg(
        F.min(F.struct("distance_m", "pipe_id")).alias("_nearest")
    )
    return nearest.select(*point_columns, "_nearest.pipe_id", "_nearest.distance_m")
