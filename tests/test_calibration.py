"""Tests for isotonic calibration against a sequential pool-adjacent-violators reference."""

import numpy as np
import pyarrow as pa
import pytest

from mainwatch.operators.calibration import fit_isotonic_steps, pool_adjacent_violators
from mainwatch.operators.frames import create_local_df
from mainwatch.session import setting


def reference_isotonic_regression(levels):
    steps = []
    for model, score, positives, cases in levels:
        while (
            steps
            and steps[-1][0] == model
            and steps[-1][2] * cases >= positives * steps[-1][3]
        ):
            _, score, prev_positives, prev_cases = steps.pop()
            positives = positives + prev_positives
            cases = cases + prev_cases
        steps.append((model, score, positives, cases))
    return steps


def generate_score_levels(seed, scale=1):
    rng = np.random.default_rng(seed)
    for model, (start_rate, end_rate) in {
        "falling": (1, 0),
        "flat": (0.5, 0.5),
        "never": (0, 0),
        "rising": (0, 1),
    }.items():
        for index, rate in enumerate(
            np.linspace(start_rate, end_rate, rng.integers(1, 200))
        ):
            cases = int(rng.integers(1, 4)) * scale
            yield model, index / 200, int(rng.binomial(cases, rate)), cases


@pytest.mark.parametrize("scale", [1, 1_000, 2**40])
def test_batch_pooling_matches_sequential_reference(scale):
    for seed in range(100):
        levels = list(generate_score_levels(seed, scale))
        batch = pa.record_batch(
            list(map(list, zip(*levels))), ["model_name", "score", "positives", "cases"]
        )
        assert [
            tuple(step.values()) for step in pool_adjacent_violators(batch).to_pylist()
        ] == reference_isotonic_regression(levels)


def test_isotonic_steps_are_independent_of_batching_and_partitioning(
    spark, many_partitions
):
    levels = list(generate_score_levels(7))
    rows = [
        (model, score, int(case < positives))
        for model, score, positives, cases in levels
        for case in range(cases)
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        steps = fit_isotonic_steps(
            create_local_df(spark, rows, "model_name string, score double, label int")
        ).collect()
    assert sorted(map(tuple, steps)) == reference_isotonic_regression(levels)
