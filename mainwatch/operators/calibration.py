"""Isotonic calibration: map scores to observed leak rates while preserving their order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.batches import lengths_to_offsets
from mainwatch.operators.cases import NUM_SCORE_BUCKETS
from mainwatch.operators.joins import broadcast_if_small
from mainwatch.session import materialize, ship_package

_STEPS_SCHEMA = "model_name string, score double, positives bigint, cases bigint"


def fit_isotonic_steps(cases: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model and return each step's minimum ``score``, ``positives`` and ``cases``.

    Adjacent violators can be pooled in any order, so each range partition is pooled independently first. The resulting
    steps have distinct rates, so n cases yield only about n^(2/3) of them. A second pass pools those steps per model.
    """
    ship_package(cases.sparkSession)
    levels = cases.groupBy("model_name", "score").agg(
        F.sum("label").alias("positives"), F.count("*").alias("cases")
    )
    partial_steps = levels.orderBy("model_name", "score").mapInArrow(
        _pool_batches, _STEPS_SCHEMA
    )
    return (
        partial_steps.repartition("model_name")
        .sortWithinPartitions("model_name", "score")
        .mapInArrow(_pool_batches, _STEPS_SCHEMA)
    )


def calibrate(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``, the positive rate of each score's step. Scores below all steps use the first.

    Models without steps are dropped. The range join is bucketed by score, so each row is compared with few steps.
    """

    def score_bucket(score: Column) -> Column:
        return F.floor(F.least(score, F.lit(1.0)) * NUM_SCORE_BUCKETS)

    score_window = Window.partitionBy("model_name").orderBy("score")
    intervals = steps.select(
        "model_name",
        F.when(F.row_number().over(score_window) > 1, F.col("score"))
        .otherwise(0.0)
        .alias("_from"),
        F.lead("score", default=float("inf")).over(score_window).alias("_below"),
        (F.col("positives") / F.col("cases")).alias("calibrated_probability"),
    )
    lookup = materialize(
        intervals.withColumn(
            "_band",
            F.explode(
                F.sequence(score_bucket(F.col("_from")), score_bucket(F.col("_below")))
            ),
        )
    )
    candidates = scores.withColumn("_band", score_bucket(F.col("score"))).join(
        broadcast_if_small(lookup), ["model_name", "_band"]
    )
    in_interval = (F.col("score") >= F.col("_from")) & (
        F.col("score") < F.col("_below")
    )
    return candidates.filter(in_interval).select(
        *scores.columns, "calibrated_probability"
    )


def _pool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool adjacent violators within each batch of sorted score levels, then across the combined results."""
    if steps := [pool_adjacent_violators(batch) for batch in batches if len(batch)]:
        yield pool_adjacent_violators(pa.concat_batches(steps))


def pool_adjacent_violators(levels: pa.RecordBatch) -> pa.RecordBatch:
    """Compute isotonic steps from score levels sorted by model and score, vectorized across all models.

    Steps start at the vertices of the lower convex hull of cumulative positives against cumulative cases. Each iteration
    splits every segment at the point farthest below its chord, which is a hull vertex, until no point lies below a chord.
    """
    model_codes = (
        levels["model_name"]
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    cum_positives, cum_cases = (
        lengths_to_offsets(levels[name].to_numpy()) for name in ("positives", "cases")
    )
    if cum_cases[-1] >= 2**31:
        # Use Python integers because the product of two counts this large could overflow int64.
        cum_positives, cum_cases = cum_positives.astype(object), cum_cases.astype(
            object
        )
    vertices, points = np.flatnonzero(
        np.diff(model_codes, prepend=-1, append=-1)
    ), np.arange(len(levels))
    while len(points):
        segments = np.searchsorted(vertices, points, side="right")
        left = vertices[segments - 1]
        right = vertices[segments]
        rise = cum_positives[right] - cum_positives[left]
        run = cum_cases[right] - cum_cases[left]
        heights = (cum_positives[points] - cum_positives[left]) * run - (
            cum_cases[points] - cum_cases[left]
        ) * rise
        points, segments, heights = (
            values[heights < 0] for values in (points, segments, heights)
        )
        _, starts, lengths = np.unique(segments, return_index=True, return_counts=True)
        min_indices = np.flatnonzero(
            heights == np.repeat(np.minimum.reduceat(heights, starts), lengths)
        )
        vertices = np.union1d(
            vertices, points[min_indices[np.searchsorted(min_indices, starts)]]
        )
    totals = (
        np.diff(cumulative[vertices]).astype(np.int64)
        for cumulative in (cum_positives, cum_cases)
    )
    step_starts = levels.select(["model_name", "score"]).take(vertices[:-1])
    return pa.record_batch([*step_starts.columns, *totals], schema=levels.schema)
