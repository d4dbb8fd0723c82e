"""Aggregate the scored pipe network into Web Mercator tiles, where each zoom level halves the tile width.

A pipe's tiles are computed once, at the maximum zoom, and lower zoom levels are derived by halving the tile indices.
A tile therefore contains exactly the pipes of its four children, and a pipe's tiles are deduplicated without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.columns import PREDICTION, PROBABILITY, RISK_RANK
from mainwatch.operators.frames import with_expensive_columns, explode_literals
from mainwatch.operators.shapes import parse_shape
from mainwatch.settings import DEFAULT_UTM_ZONE, Zooms

TILE_COLUMNS = ("zoom", "tile_x", "tile_y")


def with_tiles(
    pipes: DataFrame, zoom: int, utm_zone: int = DEFAULT_UTM_ZONE
) -> DataFrame:
    """Keep pipes with a valid ``geom`` and add all ``tiles`` it intersects, including those between vertices."""

    def to_tile_coords(position: Column) -> Column:
        x = 2**zoom * (position[0] + 180) / 360
        y = 2**zoom * (1 - F.asinh(F.tan(F.radians(position[1]))) / math.pi) / 2
        return F.struct(x.alias("x"), y.alias("y"))

    def rasterize_line(line: Column) -> Column:
        def rasterize_segment(vertex: Column, index: Column) -> Column:
            previous = line[F.greatest(index - 1, F.lit(0))]
            return _segment_tiles(
                F.least(previous, vertex), F.greatest(previous, vertex)
            )

        return F.flatten(F.transform(line, rasterize_segment))

    lines = F.transform(
        parse_shape(F.col("geom"), utm_zone)["lines"],
        lambda line: F.transform(line, to_tile_coords),
    )
    tiled = with_expensive_columns(
        pipes, tiles=F.array_distinct(F.flatten(F.transform(lines, rasterize_line)))
    )
    return tiled.filter(F.col("tiles").isNotNull())


def explode_tiles(pipes: DataFrame, zooms: Zooms) -> DataFrame:
    """Return one row per pipe, zoom level and intersected tile. The input ``tiles`` must be at the maximum zoom."""
    scale = F.expr(f"shiftleft(1L, {zooms.deepest} - zoom)")

    def to_ancestor_tile(tile: Column) -> Column:
        return _pack_tile_key(
            F.floor(F.shiftright(tile, 32) / scale), F.floor(tile % 2**32 / scale)
        )

    per_zoom = explode_literals(pipes, "zoom", range(zooms.coarsest, zooms.deepest + 1))
    exploded = per_zoom.withColumn(
        "_tile", F.explode(F.array_distinct(F.transform("tiles", to_ancestor_tile)))
    )
    indices = {
        "tile_x": F.shiftright("_tile", 32).cast("int"),
        "tile_y": (F.col("_tile") % 2**32).cast("int"),
    }
    return exploded.withColumns(indices).drop("tiles", "_tile")


def summarize_tiles(
    pipes: DataFrame, zooms: Zooms, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a risk list per tile: pipe and flagged counts, mean and max probability, and the highest-risk pipe."""
    tiles = explode_tiles(pipes, zooms).groupBy(*by, *TILE_COLUMNS)
    return tiles.agg(
        F.count("*").alias("pipe_count"),
        F.count_if(F.col(PREDICTION) == 1).alias("flagged_count"),
        F.avg(PROBABILITY).alias("mean_probability"),
        F.max(PROBABILITY).alias("max_probability"),
        F.min_by("pipe_id", RISK_RANK).alias("top_pipe_id"),
    )


def _pack_tile_key(tile_x: Column, tile_y: Column) -> Column:
    """Pack the tile indices into a single long, so that Spark can deduplicate tiles by hashing."""
    return F.shiftleft(tile_x, 32) + tile_y


def _segment_tiles(west: Column, east: Column) -> Column:
    """Return the tiles a segment intersects, one tile column at a time. A column excludes its eastern edge."""
    slope = F.try_divide(east["y"] - west["y"], east["x"] - west["x"])

    def interpolate_y(x: Column) -> Column:
        return F.when(x >= east["x"], east["y"]).otherwise(
            west["y"] + slope * (x - west["x"])
        )

    def rasterize_column(x: Column) -> Column:
        entry_y = F.when(x > west["x"], interpolate_y(x)).otherwise(west["y"])
        exit_y = interpolate_y(x + 1)
        last_y = F.when(
            (x + 1 <= east["x"]) & (exit_y > entry_y), F.ceil(exit_y) - 1
        ).otherwise(F.floor(exit_y))
        return F.transform(
            F.sequence(F.floor(entry_y), last_y), lambda y: _pack_tile_key(x, y)
        )

    return F.flatten(
        F.transform(
            F.sequence(F.floor(west["x"]), F.floor(east["x"])), rasterize_column
        )
    )
