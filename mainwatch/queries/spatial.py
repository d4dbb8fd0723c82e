"""Queries that project leaks and pipes to UTM coordinates and spatially join them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainwatch.operators import matching, shapes
from mainwatch.operators.nearest_search import find_nearest_pipes
from mainwatch.operators.spatial_join import within_distance_join
from mainwatch.plans import tables
from mainwatch.settings import MatchRules
from mainwatch.sources.tables import read_table, read_tables
from mainwatch.sources.warehouse import Warehouse


def project_leak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leak's UTM coordinates in metres, or nulls if it is outside the UTM zone."""
    return shapes.project_points(read_table(spark, data_dir, "leaks")).select(
        "leak_id", "x_m", "y_m"
    )


def project_pipe_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid pipe geometry into line segments with UTM coordinates in metres."""
    return shapes.project_segments(
        read_table(spark, data_dir, "pipes").select("pipe_id", "geom")
    )


def audit_pipe_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pipe counts and network length by geometry validation result."""
    return shapes.audit_shapes(read_table(spark, data_dir, "pipes"))


def link_leaks_to_pipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each leak to the nearest in-service pipe within the match radius."""
    with Warehouse.temporary(spark).transaction() as tx:
        return tables.link_leaks(tx, *read_tables(spark, data_dir, "pipes", "leaks"))


def pipes_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all leak-pipe pairs within the match radius, regardless of year."""
    pipes, leaks = read_tables(spark, data_dir, "pipes", "leaks")
    pairs = within_distance_join(
        matching.project_leaks(leaks),
        matching.pipe_segments(pipes),
        MatchRules().radius_m,
    )
    return pairs.select("leak_id", "pipe_id", "distance_m", "in_service")


def unmatched_leak_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched leak with the reason it was not matched."""
    return matching.explain_unmatched_leaks(
        *read_tables(spark, data_dir, "pipes", "leaks")
    )


def match_radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare match statistics across a range of match radii."""
    return matching.radius_sensitivity(*read_tables(spark, data_dir, "pipes", "leaks"))


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches where the second-nearest pipe is almost as close, for manual review."""
    return matching.find_ambiguous_matches(
        *read_tables(spark, data_dir, "pipes", "leaks")
    )


def nearest_pipe_any_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each leak's nearest in-service pipe at any distance. Large distances suggest gaps in the pipe register."""
    pipes, leaks = read_tables(spark, data_dir, "pipes", "leaks")
    nearest = find_nearest_pipes(
        matching.project_period_leaks(leaks), matching.pipe_segments(pipes)
    )
    return nearest.select("leak_id", "pipe_id", "distance_m")


def match_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize leak counts, match counts and match distances, per year and overall."""
    pipes, leaks = read_tables(spark, data_dir, "pipes", "leaks")
    return matching.summarize_matches(leaks, matching.match_leaks(pipes, leaks))


def nearby_leak_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leaks near each pipe per year, including those matched to neighbouring pipes."""
    return matching.count_nearby_leaks(*read_tables(spark, data_dir, "pipes", "leaks"))


def leak_rate_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leaks per 100 km per year, by material and installation decade."""
    pipes, leaks = read_tables(spark, data_dir, "pipes", "leaks")
    return matching.leak_rates(pipes, matching.match_leaks(pipes, leaks))
