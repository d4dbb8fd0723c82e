"""Fast approximations and bootstrap confidence intervals for ranking metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.numbers import ratio
from mainwatch.operators.cases import class_count_aggs
from mainwatch.operators.joins import broadcast_if_small, null_safe_join
from mainwatch.operators.ranking import roc_auc, aggregate_score_levels
from mainwatch.session import materialize, ship_package
from mainwatch.settings import DEFAULT_SEED

MAX_BROADCAST_GROUPS = 2_000
POSITIVES_PER_BUCKET = 2_000


def estimate_ranking_metrics(
    cases: DataFrame, by: Sequence[str], log2_bins: int = 10
) -> DataFrame:
    """Estimate ROC AUC and average precision from a histogram per group, without sorting the cases.

    The bin edges are quantiles of the positives' scores, and each edge gets its own bin. Ties are therefore counted
    exactly, and a bin between two edges holds about ``1 / 2 ** log2_bins`` of the positives regardless of the score
    distribution. With the defaults, both estimates are within 0.005 of the exact values.
    """
    histogram = (
        _with_bins(cases, by, log2_bins)
        .groupBy(*by, "below", "on_edge")
        .agg(*class_count_aggs())
    )
    descending_window = Window.partitionBy(*by).orderBy(
        F.desc("below"), F.desc("on_edge")
    )
    running_sums = {
        f"running_{name}": F.sum(name).over(descending_window)
        for name in ("positives", "negatives")
    }
    levels = histogram.withColumns(running_sums)
    # For bins between two edges, assume each positive ranks at the midpoint of its bin.
    fraction_below = F.when(F.col("on_edge"), 0.0).otherwise(0.5)
    true_positives = F.col("running_positives") - fraction_below * (
        F.col("positives") - 1
    )
    precision = ratio(
        true_positives,
        true_positives
        + F.col("running_negatives")
        - fraction_below * F.col("negatives"),
    )
    return levels.groupBy(*by).agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("case_count"),
        F.sum("positives").alias("positives"),
        roc_auc().alias("approx_roc_auc"),
        ratio(F.sum(F.col("positives") * precision), F.sum("positives")).alias(
            "approx_average_precision"
        ),
    )


def _with_bins(cases: DataFrame, by: Sequence[str], log2_bins: int) -> DataFrame:
    """Bin scores by binary search, adding ``below`` (the group's edges below the score) and the ``on_edge`` flag."""
    num_bins = 2**log2_bins
    fractions = F.expr(
        f"array({', '.join(f'{i / num_bins}D' for i in range(1, num_bins))})"
    )
    quantiles = F.array_distinct(F.percentile_approx("score", fractions, 10 * num_bins))
    edges = cases.filter(F.col("label") == 1).groupBy(*by).agg(quantiles.alias("edges"))
    score = F.col("score")
    edges_below = F.col("below")
    binned = null_safe_join(
        cases, broadcast_if_small(edges, MAX_BROADCAST_GROUPS), by, "left"
    )
    binned = binned.withColumn("below", F.lit(0))
    for stride in (2**power for power in reversed(range(log2_bins))):
        exceeds_edge = F.get("edges", edges_below + (stride - 1)) < score
        binned = binned.withColumn(
            "below", F.when(exceeds_edge, edges_below + stride).otherwise(edges_below)
        )
    return binned.withColumn("on_edge", F.get("edges", edges_below).eqNullSafe(score))


def bootstrap_roc_auc(
    cases: DataFrame,
    by: Sequence[str],
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
    positives_per_band: int = POSITIVES_PER_BUCKET,
) -> DataFrame:
    """Compute exact ROC AUC with a bootstrap standard error and confidence interval for each group with both classes.

    The Poisson bootstrap gives every case a Poisson(1) weight, so any n cases can share a single Poisson(n) draw.
    The ranking is therefore compressed into runs of cases that no positive separates, and split into buckets of
    bounded size. Each bucket is resampled in one task, and the results are combined in rank order.
    """
    runs = materialize(_merge_negative_runs(cases, by))
    tail_probability = (1 - confidence) / 2
    grouped_aucs = _bootstrap_aucs(
        runs, by, num_resamples, seed, positives_per_band
    ).groupBy(*by)
    exact_auc = runs.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        roc_auc().alias("roc_auc"),
    )
    interval = grouped_aucs.agg(
        _sample_stddev(F.sort_array(F.collect_list("auc"))).alias("std_error"),
        F.percentile("auc", tail_probability).alias("low"),
        F.percentile("auc", 1 - tail_probability).alias("high"),
    )
    return null_safe_join(exact_auc, interval, by)


def _merge_negative_runs(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate score levels for groups with both classes, merging consecutive levels that contain only negatives."""
    positives_above = F.col("running_positives") - F.col("positives")
    has_positives = F.col("positives") > 0
    return (
        aggregate_score_levels(cases, by)
        .filter((F.col("total_positives") > 0) & (F.col("total_negatives") > 0))
        .groupBy(*by, positives_above.alias("above"), has_positives.alias("tied"))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        .withColumn("running_positives", F.col("above") + F.col("positives"))
    )


def _bootstrap_aucs(
    runs: DataFrame, by: Sequence[str], num_resamples: int, seed: int, bucket_size: int
) -> DataFrame:
    ship_package(runs.sparkSession)

    @F.arrow_udf("array<array<double>>")
    def resample_udf(
        positives: pa.Array, negatives: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        buckets = zip(
            positives.to_pylist(), negatives.to_pylist(), seeds.to_pylist(), strict=True
        )
        return pa.array(
            [_resample_bucket(*bucket, num_resamples) for bucket in buckets]
        )

    sorted_runs = F.sort_array(
        F.collect_list(F.struct("above", "tied", "positives", "negatives"))
    )
    buckets = runs.groupBy(*by, F.expr(f"above div {bucket_size}").alias("band")).agg(
        sorted_runs.alias("runs")
    )
    resampled_sums = resample_udf(
        "runs.positives", "runs.negatives", F.xxhash64(F.lit(seed), *by, "band")
    )
    positives, negatives, concordant_pairs = (
        F.col("sums")[index] for index in range(3)
    )
    positives_above = (
        F.sum(positives).over(Window.partitionBy(*by, "resample").orderBy("band"))
        - positives
    )
    return (
        buckets.select(
            *by, "band", F.posexplode(resampled_sums).alias("resample", "sums")
        )
        .withColumn("in_order", concordant_pairs + negatives * positives_above)
        .groupBy(*by, "resample")
        .agg(
            F.try_divide(F.sum("in_order"), F.sum(positives) * F.sum(negatives)).alias(
                "auc"
            )
        )
    )


def _resample_bucket(
    positives: list[int], negatives: list[int], seed: int, num_resamples: int
) -> list[list[float]]:
    """Return the counts of positives, negatives and concordant pairs for each resample of a bucket's runs."""
    rng = np.random.default_rng(seed % 2**64)
    positive_draws, negative_draws = (
        rng.poisson(counts, (num_resamples, len(counts)))
        for counts in (positives, negatives)
    )
    concordant_pairs = negative_draws * (
        positive_draws.cumsum(axis=1) - positive_draws / 2
    )
    return (
        np.stack([positive_draws, negative_draws, concordant_pairs])
        .sum(axis=2)
        .T.tolist()
    )


def _sample_stddev(values: Column) -> Column:
    """Compute the sample standard deviation of a short array. Summing in array order makes it bitwise reproducible."""
    mean = F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) ** 2
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.size(values) - 1))
