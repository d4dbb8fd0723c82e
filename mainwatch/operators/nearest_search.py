"""Nearest-neighbour search for in-service pipes, with no distance limit.

Increasing the radius of a grid join would compare a remote point with every segment in a city. Instead, the
non-empty grid cells are aggregated into a pyramid of increasingly coarse levels. Each point traverses it top-down,
and every level prunes the cells that are farther away than a known pipe (branch and bound). The search is exact
and takes one join per level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.geometry import interval_gap, planar_length
from mainwatch.operators.joins import salted_join
from mainwatch.operators.shapes import SEGMENT_COLUMNS
from mainwatch.operators.spatial_join import (
    CELL_COLUMNS,
    ROUNDING_MARGIN_M,
    in_service,
    nearest_join,
    select_nearest_pipe,
    point_distance,
    normalize_segment_direction,
    explode_segment_cells,
    deduplicate_segments,
)
from mainwatch.session import materialize

# Each cell has up to 8 x 8 child cells.
BITS_PER_LEVEL = 3

_PARENT_CELL_COLUMNS = ("parent_x", "parent_y")
_BBOX_AGGS = {"west": F.min, "south": F.min, "east": F.max, "north": F.max}


def find_nearest_pipes(
    points: DataFrame, segments: DataFrame, near_m: float = 25.0, cell_m: float = 100.0
) -> DataFrame:
    """Join each point to its nearest in-service pipe. Points matched within ``near_m`` skip the pyramid search."""
    segments = materialize(normalize_segment_direction(segments))
    matched = materialize(nearest_join(points, segments, near_m))
    unmatched = (
        points.filter(F.col("x_m").isNotNull())
        .join(matched, "leak_id", "left_anti")
        .select(*points.columns)
    )
    return matched.unionByName(
        _search_grid_pyramid(
            unmatched,
            explode_segment_cells(deduplicate_segments(segments), 0.0, cell_m),
            cell_m,
        )
    )


def _search_grid_pyramid(
    points: DataFrame, segment_cells: DataFrame, cell_m: float
) -> DataFrame:
    cells = materialize(
        _aggregate_cells(
            _clip_bounding_boxes(segment_cells, cell_m), *map(F.col, CELL_COLUMNS)
        )
    )
    extent = cells.agg(
        *(agg_fn(name) for name in CELL_COLUMNS for agg_fn in (F.min, F.max))
    ).first()
    min_x, max_x, min_y, max_y = (value or 0 for value in extent)
    num_levels = max(
        1, math.ceil(max(max_x - min_x, max_y - min_y).bit_length() / BITS_PER_LEVEL)
    )

    # Rebase cell indices on the network's minimum corner so that all cells share one root cell, (0, 0).
    rebased_cols = {
        "cell_x": F.col("cell_x") - min_x,
        "cell_y": F.col("cell_y") - min_y,
    }
    parent_cols = {
        parent: F.shiftright(cell, BITS_PER_LEVEL)
        for parent, cell in zip(_PARENT_CELL_COLUMNS, CELL_COLUMNS, strict=True)
    }
    pyramid = [cells.withColumns(rebased_cols)]
    while len(pyramid) < num_levels:
        pyramid.append(_aggregate_cells(pyramid[-1], *parent_cols.values()))

    candidates = materialize(
        points.withColumns(dict.fromkeys(CELL_COLUMNS, F.lit(0).cast("long")))
    )
    for level in reversed(pyramid):
        parents = candidates.withColumnsRenamed(
            dict(zip(CELL_COLUMNS, _PARENT_CELL_COLUMNS, strict=True))
        )
        children = salted_join(
            parents, level.withColumns(parent_cols), _PARENT_CELL_COLUMNS
        )
        candidates = materialize(
            _prune_candidate_cells(children).select(*points.columns, *CELL_COLUMNS)
        )

    pairs = salted_join(
        candidates, segment_cells.withColumns(rebased_cols), CELL_COLUMNS
    )
    return select_nearest_pipe(
        pairs.filter(in_service("leak_year")).withColumn(
            "distance_m", point_distance()
        ),
        points.columns,
    )


def _clip_bounding_boxes(segment_cells: DataFrame, cell_m: float) -> DataFrame:
    """Add each segment's bounding box, clipped to the row's grid cell."""
    x, y = (F.col(name) * cell_m for name in CELL_COLUMNS)
    return segment_cells.withColumns(
        {
            "west": F.greatest("x1_m", x),
            "east": F.least("x2_m", x + cell_m),
            "south": F.greatest(F.least("y1_m", "y2_m"), y),
            "north": F.least(F.greatest("y1_m", "y2_m"), y + cell_m),
        }
    )


def _aggregate_cells(boxes: DataFrame, cell_x: Column, cell_y: Column) -> DataFrame:
    """Return each cell's overall bounding box and its oldest segment, which is in service if any of its segments is."""
    cells = boxes.groupBy(cell_x.alias("cell_x"), cell_y.alias("cell_y")).agg(
        *(agg_fn(side).alias(side) for side, agg_fn in _BBOX_AGGS.items()),
        F.min(F.struct("installation_year", *SEGMENT_COLUMNS)).alias("oldest"),
    )
    return cells.select(*CELL_COLUMNS, *_BBOX_AGGS, "oldest.*")


def _prune_candidate_cells(pairs: DataFrame) -> DataFrame:
    """Keep the cells whose bounding box is no farther from the point than the nearest of the cells' oldest segments."""
    x, y = F.col("x_m"), F.col("y_m")
    west, south, east, north = map(F.col, _BBOX_AGGS)
    bbox_distance = planar_length(
        interval_gap(x, x, west, east), interval_gap(y, y, south, north)
    )
    distances = pairs.filter(in_service("leak_year")).withColumns(
        {"_to_box": bbox_distance, "_to_oldest": point_distance()}
    )
    with_upper_bound = distances.withColumn(
        "_known", F.min("_to_oldest").over(Window.partitionBy("leak_id"))
    )
    return with_upper_bound.filter(
        F.col("_to_box") <= F.col("_known") + 2 * ROUNDING_MARGIN_M
    )
