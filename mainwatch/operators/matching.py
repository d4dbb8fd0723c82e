"""Match leaks to pipes and report on match quality.

Each leak in the analysis period is matched to the nearest pipe within the match radius that was in service in the
leak's year. Ties are broken by the lowest pipe id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.columns import PIPE_ATTRIBUTES, UNKNOWN_CATEGORY
from mainwatch.functions.geometry import is_in_utm_zone
from mainwatch.functions.numbers import ratio
from mainwatch.operators.audit import rollup_by_year, count_by
from mainwatch.operators.frames import explode_literals
from mainwatch.operators.joins import salted_join
from mainwatch.operators.shapes import project_points, project_segments, with_length
from mainwatch.operators.spatial_join import (
    in_service,
    nearest_join,
    within_distance_join,
    deduplicate_segments,
)
from mainwatch.session import materialize
from mainwatch.settings import MatchRules

SENSITIVITY_RADII_M = (5, 10, 15, 25, 50, 100)


def project_leaks(leaks: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    """Project leaks from all years to UTM coordinates in metres."""
    return project_points(
        leaks.select("leak_id", "leak_year", "longitude", "latitude"), rules.utm_zone
    )


def project_period_leaks(
    leaks: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Project the leaks in the analysis period, keeping only the columns needed for a distance join."""
    return project_leaks(leaks.filter(rules.period.contains("leak_year")), rules).drop(
        "longitude", "latitude"
    )


def pipe_segments(pipes: DataFrame, rules: MatchRules = MatchRules()) -> DataFrame:
    return project_segments(
        pipes.select("pipe_id", "installation_year", "geom"), rules.utm_zone
    )


def match_leaks(
    pipes: DataFrame, leaks: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matched leak with ``leak_id``, ``leak_year``, ``pipe_id`` and ``distance_m``."""
    return nearest_join(
        project_period_leaks(leaks, rules), pipe_segments(pipes, rules), rules.radius_m
    ).drop("x_m", "y_m")


def enrich_matches(matches: DataFrame, pipes: DataFrame) -> DataFrame:
    """Join pipe attributes onto matches, which must include leak coordinates. Matches may be skewed on ``pipe_id``."""
    attributes = pipes.select("pipe_id", *PIPE_ATTRIBUTES, "lon", "lat")
    return salted_join(materialize(matches), attributes, ["pipe_id"]).select(
        "leak_id",
        "leak_year",
        "pipe_id",
        *PIPE_ATTRIBUTES,
        F.col("lon").alias("pipe_lon"),
        F.col("lat").alias("pipe_lat"),
        F.col("longitude").alias("leak_longitude"),
        F.col("latitude").alias("leak_latitude"),
        "distance_m",
    )


def summarize_matches(leaks: DataFrame, matches: DataFrame) -> DataFrame:
    """Return leak counts, match counts and match distance statistics, per year and overall."""
    combined = leaks.select("leak_year").unionByName(
        matches.select("leak_year", "distance_m"), allowMissingColumns=True
    )
    yearly_stats = combined.groupBy("leak_year").agg(
        F.count_if(F.col("distance_m").isNull()).alias("leaks"),
        F.count("distance_m").alias("matches"),
        F.min("distance_m").alias("least"),
        F.sum("distance_m").alias("total"),
        F.max("distance_m").alias("greatest"),
    )
    return rollup_by_year(
        yearly_stats,
        "leak_year",
        leak_count=F.coalesce(F.sum("leaks"), F.lit(0)),
        matched_leaks=F.coalesce(F.sum("matches"), F.lit(0)),
        min_distance_m=F.min("least"),
        avg_distance_m=F.try_divide(F.sum("total"), F.sum("matches")),
        max_distance_m=F.max("greatest"),
    )


def explain_unmatched_leaks(
    pipes: DataFrame, leaks: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the unmatched leaks, each with the first applicable ``reason``."""
    segments = deduplicate_segments(pipe_segments(pipes, rules))
    pairs = within_distance_join(
        project_period_leaks(leaks, rules), segments, rules.radius_m
    )
    in_range = pairs.groupBy("leak_id").agg(F.max("in_service").alias("matched"))
    reason = (
        F.when(~rules.period.contains("leak_year"), "outside_period")
        .when(
            ~is_in_utm_zone(F.col("longitude"), F.col("latitude"), rules.utm_zone),
            "outside_zone",
        )
        .when(F.col("matched").isNull(), "no_pipe_in_range")
        .when(~F.col("matched"), "not_yet_installed")
    )
    classified = leaks.join(in_range, "leak_id", "left").select(
        "leak_id", "leak_year", reason.alias("reason")
    )
    return classified.filter(F.col("reason").isNotNull())


def radius_sensitivity(
    pipes: DataFrame,
    leaks: DataFrame,
    radii_m: Sequence[int] = SENSITIVITY_RADII_M,
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Count the matched leaks and leaking pipe-years for each match radius.

    A leak's nearest pipe does not depend on the radius, so matching runs once at the largest radius and is filtered.
    """
    matches = match_leaks(pipes, leaks, replace(rules, radius_m=max(radii_m)))
    pipe_years = (
        explode_literals(matches, "radius_m", radii_m)
        .filter(F.col("distance_m") <= F.col("radius_m"))
        .groupBy("radius_m", "pipe_id", "leak_year")
        .agg(F.count("*").alias("matches"), F.sum("distance_m").alias("total"))
    )
    leak_totals = explode_literals(
        count_by(leaks.filter(rules.period.contains("leak_year")), name="leaks"),
        "radius_m",
        radii_m,
    )
    return (
        pipe_years.unionByName(leak_totals, allowMissingColumns=True)
        .groupBy("radius_m")
        .agg(
            F.max("leaks").alias("leaks_in_period"),
            F.coalesce(F.sum("matches"), F.lit(0)).alias("matched_leaks"),
            F.count("matches").alias("leaking_pipe_years"),
            F.try_divide(F.sum("total"), F.sum("matches")).alias("avg_distance_m"),
        )
    )


def _split_duplicate_pipes(pipes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate pipes by geometry and installation year, keeping the lowest id as the original.

    Returns the originals and a mapping from each duplicate to its ``original_id``. Joining leaks to the originals
    only avoids a row explosion where many leaks are near many duplicates.
    """
    keyed = pipes.select(
        "pipe_id",
        F.sha2(F.concat_ws("|", "installation_year", "geom"), 256).alias("key"),
    )
    key_counts = keyed.groupBy("key").agg(
        F.min("pipe_id").alias("original_id"), F.count("*").alias("pipes")
    )
    joined = salted_join(keyed, key_counts.filter(F.col("pipes") > 1), ["key"])
    duplicates = materialize(
        joined.filter(F.col("pipe_id") != F.col("original_id")).select(
            "pipe_id", "original_id"
        )
    )
    return pipes.join(duplicates, "pipe_id", "left_anti"), duplicates


def find_ambiguous_matches(
    pipes: DataFrame,
    leaks: DataFrame,
    margin_m: float = 2.0,
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Return the matched leaks whose second-nearest candidate is at most ``margin_m`` farther than the match."""
    originals, duplicates = _split_duplicate_pipes(pipes)
    # Represent each original's duplicates by the one with the lowest id, since no other duplicate can rank second.
    representatives = duplicates.groupBy(F.col("original_id").alias("pipe_id")).agg(
        F.struct(F.min("pipe_id").alias("pipe_id"), F.count("*").alias("pipes")).alias(
            "stand_in"
        )
    )
    original = F.struct("pipe_id", F.lit(1).cast("long").alias("pipes"))
    candidate_pipes = originals.join(representatives, "pipe_id", "left").select(
        "installation_year",
        "geom",
        F.inline(F.array_compact(F.array(original, "stand_in"))),
    )
    segments = project_segments(candidate_pipes, rules.utm_zone)
    pairs = within_distance_join(
        project_period_leaks(leaks, rules), segments, rules.radius_m, carry=["pipes"]
    )

    distance_window = Window.partitionBy("leak_id").orderBy("distance_m", "pipe_id")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = pairs.filter("in_service").select(
        "leak_id",
        "pipe_id",
        "distance_m",
        F.lead("pipe_id").over(distance_window).alias("runner_up_pipe_id"),
        F.lead("distance_m").over(distance_window).alias("runner_up_distance_m"),
        F.sum("pipes").over(unbounded_window).alias("candidate_count"),
        F.row_number().over(distance_window).alias("place"),
    )
    is_ambiguous = F.col("runner_up_distance_m") - F.col("distance_m") <= margin_m
    return candidates.filter((F.col("place") == 1) & is_ambiguous).drop("place")


def count_nearby_leaks(
    pipes: DataFrame,
    leaks: DataFrame,
    nearby_m: float = 100.0,
    rules: MatchRules = MatchRules(),
) -> DataFrame:
    """Count leaks within ``nearby_m`` per pipe and year in service: in total, matched to it, and matched to others.

    A leak's matched pipe is always one of its nearby pipes, so a single distance join yields all the counts.
    """
    if nearby_m < rules.radius_m:
        raise ValueError(
            f"The neighbourhood of {nearby_m} m must cover the match radius of {rules.radius_m} m"
        )
    originals, duplicates = _split_duplicate_pipes(pipes)
    segments = pipe_segments(originals, rules)
    pairs = within_distance_join(
        project_period_leaks(leaks, rules), segments, nearby_m, cell_m=2 * nearby_m
    )
    candidate = F.when(
        F.col("distance_m") <= rules.radius_m, F.struct("distance_m", "pipe_id")
    )
    nearby = pairs.filter("in_service").withColumn(
        "match", F.min(candidate).over(Window.partitionBy("leak_id"))
    )
    counts = materialize(
        nearby.groupBy("pipe_id", F.col("leak_year").alias("analysis_year")).agg(
            F.count("*").alias("nearby_leaks"),
            F.count_if(F.col("match.pipe_id") == F.col("pipe_id")).alias("own_leaks"),
            F.count_if(F.col("match.pipe_id") != F.col("pipe_id")).alias(
                "neighbour_leaks"
            ),
        )
    )
    # A duplicate has the same nearby leaks as its original, but is never matched because the lower id breaks the tie.
    overrides = {
        "own_leaks": F.lit(0),
        "neighbour_leaks": F.col("own_leaks") + F.col("neighbour_leaks"),
    }
    duplicate_counts = salted_join(
        duplicates, counts.withColumnRenamed("pipe_id", "original_id"), ["original_id"]
    )
    return counts.unionByName(
        duplicate_counts.withColumns(overrides).drop("original_id")
    )


def leak_rates(
    pipes: DataFrame, matches: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Compute leaks per 100 km of pipe per year in service, by material and installation decade."""
    install_year = F.col("installation_year")
    period = rules.period
    pipes_with_length = with_length(
        pipes.filter(in_service(F.lit(period.last))), rules.utm_zone
    )
    years_in_service = period.last + 1 - F.greatest(install_year, F.lit(period.first))
    cohorts = (
        pipes_with_length.join(
            count_by(matches, "pipe_id", name="leaks"), "pipe_id", "left"
        )
        .groupBy(
            F.coalesce("material", F.lit(UNKNOWN_CATEGORY)).alias("material"),
            F.try_subtract(install_year, F.pmod(install_year, F.lit(10))).alias(
                "install_decade"
            ),
        )
        .agg(
            F.count("*").alias("pipe_count"),
            F.coalesce(F.sum("leaks"), F.lit(0)).alias("leak_count"),
            F.sum(F.col("length_m") / 1000 * years_in_service).alias("km_years"),
        )
    )
    return cohorts.withColumn(
        "leaks_per_100km_year", ratio(100 * F.col("leak_count"), "km_years", None)
    )
