"""Leak hotspot detection using exact grid-based DBSCAN, without enumerating pairs in dense regions.

Grid cells are small enough that any two leaks in a cell are neighbours. Every leak in a dense cell is therefore a
core point without any distance check, and a cell's core points belong to one cluster (Gan and Tao, "DBSCAN revisited",
SIGMOD 2015). Leaks are only compared pairwise against the few leaks in a sparse cell or a small box.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.geometry import interval_gap, planar_length
from mainwatch.operators.audit import count_by
from mainwatch.operators.components import connected_components
from mainwatch.operators.frames import union_all, explode_literals
from mainwatch.operators.joins import salted_join
from mainwatch.session import materialize

MAX_LEAKS_PER_SMALL_BOX = 16

_CELLS_PER_RADIUS = 1.5
# A cell key packs the grid column and row into one integer. A leak's neighbours are at most two cells away.
_CELL_KEY_STRIDE = 2**32
_NEIGHBOUR_CELL_OFFSETS = [
    column * _CELL_KEY_STRIDE + row for column in range(-2, 3) for row in range(-2, 3)
]
_BITS_PER_SPLIT = 2
_MAX_SUBDIVISION_BITS = 36
_BOX_COLUMNS = ("box_x", "box_y")
_BOUND_COLUMN_PAIRS = (("west", "east"), ("south", "north"))


def cluster_leaks(
    points: DataFrame, radius_m: float = 25.0, min_neighbours: int = 5
) -> DataFrame:
    """Run DBSCAN on leaks with projected coordinates, returning each leak's ``kind`` and ``cluster_id``.

    A ``core`` leak has at least ``min_neighbours`` leaks within the radius, including itself. Connected core leaks
    form a cluster, identified by their minimum ``leak_id``. A ``border`` leak is assigned the minimum ``cluster_id``
    among its core neighbours, and all other leaks are ``noise``.
    """
    cell_size_m = radius_m / _CELLS_PER_RADIUS
    cell_key = F.floor(F.col("x_m") / cell_size_m) * _CELL_KEY_STRIDE + F.floor(
        F.col("y_m") / cell_size_m
    )
    leaks = materialize(
        points.filter(F.col("x_m").isNotNull()).select(
            "leak_id", "x_m", "y_m", cell_key.alias("cell")
        )
    )

    with_cell_counts = materialize(
        salted_join(leaks, count_by(leaks, "cell", name="neighbours"), ["cell"])
    )
    is_core = F.col("neighbours") >= min_neighbours
    sparse_counts = count_by(
        _join_neighbours(with_cell_counts.filter(~is_core), leaks, radius_m),
        "leak",
        name="neighbours",
    )
    neighbour_counts = materialize(
        with_cell_counts.filter(is_core).unionByName(
            sparse_counts.select("leak.*", "neighbours")
        )
    )
    core = neighbour_counts.filter(is_core).drop("neighbours")
    non_core = neighbour_counts.filter(~is_core)

    clustered = materialize(
        salted_join(core, _assign_cell_clusters(core, radius_m, cell_size_m), ["cell"])
    )
    core_neighbours = _join_neighbours(non_core, clustered, radius_m)
    border_clusters = core_neighbours.groupBy("leak.leak_id").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    kind = F.when(F.col("cluster_id").isNull(), "noise").otherwise("border")
    border_and_noise = non_core.join(border_clusters, "leak_id", "left").select(
        "leak_id", kind.alias("kind"), "cluster_id"
    )
    return clustered.select(
        "leak_id", F.lit("core").alias("kind"), "cluster_id"
    ).unionByName(border_and_noise)


def _is_within_radius(leak_col: str, radius_m: float) -> Column:
    return (
        planar_length(
            F.col("x_m") - F.col(f"{leak_col}.x_m"),
            F.col("y_m") - F.col(f"{leak_col}.y_m"),
        )
        <= radius_m
    )


def _join_neighbours(
    sparse_leaks: DataFrame, leaks: DataFrame, radius_m: float
) -> DataFrame:
    """Join ``leaks`` to each ``leak`` in ``sparse_leaks`` within the radius. Assumes few ``sparse_leaks`` per cell."""
    exploded = explode_literals(
        sparse_leaks.withColumn("leak", F.struct("leak_id", "x_m", "y_m", "cell")),
        "step",
        _NEIGHBOUR_CELL_OFFSETS,
    )
    neighbour_cells = exploded.select(
        "leak", (F.col("leak.cell") + F.col("step")).alias("cell")
    )
    return salted_join(leaks, neighbour_cells, ["cell"]).filter(
        _is_within_radius("leak", radius_m)
    )


def _assign_cell_clusters(
    core: DataFrame, radius_m: float, cell_size_m: float
) -> DataFrame:
    edges = (
        _find_cell_edges(core, radius_m, cell_size_m)
        .distinct()
        .withColumn("locality", F.col("a").cast("double"))
    )
    cells = core.groupBy("cell").agg(F.min("leak_id").alias("leak_id"))
    joined = cells.join(
        connected_components(edges).withColumnRenamed("node", "cell"), "cell", "left"
    )
    cell_components = materialize(
        joined.withColumn("component", F.coalesce("component", "cell"))
    )
    clusters = cell_components.groupBy("component").agg(
        F.min("leak_id").alias("cluster_id")
    )
    return salted_join(cell_components, clusters, ["component"]).select(
        "cell", "cluster_id"
    )


def _find_cell_edges(core: DataFrame, radius_m: float, cell_size_m: float) -> DataFrame:
    """Find the cell pairs ``a`` and ``b`` that contain core leaks within the radius of each other.

    A box pair is resolved when its representative leaks are within the radius, when the boxes are too far apart, or by
    pairwise comparison once either box is small. Otherwise both boxes are subdivided and the process repeats.
    """
    bits, edge_dfs = 0, []
    boxes = materialize(_aggregate_boxes(core, cell_size_m, bits))
    with_offsets = explode_literals(
        boxes.toDF("one"),
        "step",
        (offset for offset in _NEIGHBOUR_CELL_OFFSETS if offset > 0),
    )
    pairs = with_offsets.join(
        boxes.toDF("other"), F.col("one.cell") + F.col("step") == F.col("other.cell")
    )
    while True:
        classified = materialize(
            _classify_box_pairs(pairs, radius_m, can_split=bits < _MAX_SUBDIVISION_BITS)
        )
        pairwise_edges = _compare_leaks_pairwise(
            classified.filter(F.col("verdict") == "compare"),
            _with_box_index(core, cell_size_m, bits),
            radius_m,
        )
        linked_edges = classified.filter(F.col("verdict") == "linked").select("a", "b")
        edge_dfs += [linked_edges, pairwise_edges]
        unresolved = classified.filter(F.col("verdict") == "split").join(
            linked_edges.distinct(), ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return union_all(edge_dfs)
        bits += _BITS_PER_SPLIT
        pairs = unresolved
        child_boxes = _aggregate_boxes(core, cell_size_m, bits)
        for side in ("one", "other"):
            is_child = [
                F.shiftright(F.col(f"box.{axis}"), _BITS_PER_SPLIT)
                == F.col(f"{side}.{axis}")
                for axis in _BOX_COLUMNS
            ]
            pairs = (
                pairs.join(child_boxes, is_child)
                .drop(side)
                .withColumnRenamed("box", side)
            )


def _with_box_index(core: DataFrame, cell_size_m: float, bits: int) -> DataFrame:
    """Add each leak's ``box_x`` and ``box_y`` index on a grid with ``2 ** bits`` boxes per cell side."""
    x, y = (F.floor(F.col(name) / cell_size_m * 2**bits) for name in ("x_m", "y_m"))
    return core.withColumns({"box_x": x, "box_y": y})


def _aggregate_boxes(core: DataFrame, cell_size_m: float, bits: int) -> DataFrame:
    """Return each non-empty box with its leak count, tight bounds and the coordinates of a representative leak."""
    grouped = _with_box_index(core, cell_size_m, bits).groupBy("cell", *_BOX_COLUMNS)
    boxes = grouped.agg(
        F.count("*").alias("size"),
        F.min("x_m").alias("west"),
        F.max("x_m").alias("east"),
        F.min("y_m").alias("south"),
        F.max("y_m").alias("north"),
        F.min_by("x_m", "leak_id").alias("x_m"),
        F.min_by("y_m", "leak_id").alias("y_m"),
    )
    return boxes.select(F.struct("*").alias("box"))


def _classify_box_pairs(
    pairs: DataFrame, radius_m: float, can_split: bool
) -> DataFrame:
    left, right = F.col("one"), F.col("other")
    gaps = (
        interval_gap(left[low], left[high], right[low], right[high])
        for low, high in _BOUND_COLUMN_PAIRS
    )
    classification = (
        F.when(
            planar_length(left["x_m"] - right["x_m"], left["y_m"] - right["y_m"])
            <= radius_m,
            "linked",
        )
        .when(
            (F.least(left["size"], right["size"]) > MAX_LEAKS_PER_SMALL_BOX)
            & can_split,
            "split",
        )
        .otherwise("compare")
    )
    candidates = pairs.filter(planar_length(*gaps) <= radius_m)
    return candidates.select(
        left["cell"].alias("a"),
        right["cell"].alias("b"),
        "one",
        "other",
        classification.alias("verdict"),
    )


def _compare_leaks_pairwise(
    pairs: DataFrame, indexed_leaks: DataFrame, radius_m: float
) -> DataFrame:
    """Find cell edges by comparing the leaks in each pair's smaller box with those in its larger box."""
    left, right = F.col("one"), F.col("other")
    by_size = F.when(left["size"] <= right["size"], F.array(left, right)).otherwise(
        F.array(right, left)
    )
    ordered_pairs = pairs.select(
        "a",
        "b",
        *(by_size[0][axis].alias(axis) for axis in _BOX_COLUMNS),
        by_size[1].alias("larger"),
    )
    smaller_box_leaks = salted_join(
        indexed_leaks, ordered_pairs, _BOX_COLUMNS
    ).withColumn("leak", F.struct("x_m", "y_m"))
    probe_leaks = smaller_box_leaks.select(
        "a", "b", "leak", "larger.box_x", "larger.box_y"
    )
    return (
        salted_join(indexed_leaks, probe_leaks, _BOX_COLUMNS)
        .filter(_is_within_radius("leak", radius_m))
        .select("a", "b")
    )
