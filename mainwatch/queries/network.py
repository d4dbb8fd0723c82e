"""Queries for pipe network connectivity and leak hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainwatch.operators import hotspots, matching, network
from mainwatch.operators.spatial_join import in_service
from mainwatch.settings import MatchRules, Period, SplitYears
from mainwatch.sources.tables import read_table, read_tables


def pipe_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pipe to a connected component to identify disconnected parts of the registered network."""
    return network.network_components(read_table(spark, data_dir, "pipes"))


def hops_to_leaking_pipe(
    spark: SparkSession, data_dir: str, year: int = SplitYears().score
) -> DataFrame:
    """Compute the hop count from each in-service pipe to the nearest pipe that leaked in the scoring year."""
    pipes_df, leaks_df = read_tables(spark, data_dir, "pipes", "leaks")
    pipes_df = pipes_df.filter(in_service(F.lit(year)))
    return network.hops_to_sources(
        pipes_df,
        matching.match_leaks(pipes_df, leaks_df, MatchRules(period=Period(year, year))),
    )


def leak_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster leaks by density across all study years, regardless of their matched pipes."""
    return hotspots.cluster_leaks(
        matching.project_period_leaks(read_table(spark, data_dir, "leaks"))
    )
