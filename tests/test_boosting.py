"""Tests for distributed gradient boosting: parity with a recursive reference and MLlib, and self-consistency."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from mainwatch.settings import TreeSettings


def generate_synthetic_data(seed, num_rows=2_000):
    """Generate low-cardinality features, labels and weights.

    The data includes informative missing values, an interaction, a sparse feature and a constant feature.
    """
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [
            *rng.integers(0, 8, (3, num_rows)),
            rng.random(num_rows) < 0.1,
            np.ones(num_rows),
        ]
    ).astype(float)
    x[rng.random(num_rows) < 0.3, 2] = np.nan
    log_odds = (
        -3
        + 2.5 * ((x[:, 0] > 4) & (x[:, 1] < 3))
        + 1.5 * np.isnan(x[:, 2])
        + 2 * x[:, 3]
    )
    labels = (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(np.int32)
    return x, labels, np.where(labels == 1, 3.0, 1.0)


def make_examples_df(spark, x, labels, weights):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(x))
    return spark.createDataFrame(
        pa.table({"vector": list(x), "label": labels, "weight": weights, "key": keys})
    )


def reference_tree_predictions(x, derivatives, settings):
    """Grow one tree greedily by exhaustive split search and return its prediction for each row.

    ``derivatives`` holds the gradients and Hessians for each level, followed by those for the leaves.
    """
    gradients, hessians = derivatives[0]
    if len(derivatives) == 1:
        return np.full(
            len(x),
            -settings.learning_rate
            * gradients.sum()
            / (hessians.sum() + settings.l2_leaf_reg),
        )

    def leaf_gain(mask):
        return gradients[mask].sum() ** 2 / (
            hessians[mask].sum() + settings.l2_leaf_reg
        )

    def is_valid_leaf(mask):
        return (
            mask.sum() >= settings.min_data_in_leaf
            and hessians[mask].sum() >= settings.min_child_weight
        )

    splits = [
        column > threshold
        for column in x.T
        for threshold in (-np.inf, *np.unique(column))
    ]
    splits = [
        np.zeros(len(x), bool),
        *(right for right in splits if is_valid_leaf(right) and is_valid_leaf(~right)),
    ]
    best_split = max(splits, key=lambda right: leaf_gain(right) + leaf_gain(~right))
    predictions = np.zeros(len(x))
    for child_mask in (best_split, ~best_split):
        predictions[child_mask] = reference_tree_predictions(
            x[child_mask], derivatives[1:, :, child_mask], settings
        )
    return predictions


def reference_boosting(x, labels, weights, base_margin, settings):
    """Run gradient boosting locally and return the final log-odds for each row.

    With ``overlap_trees``, the splits n levels above the last split level ignore the n most recent trees.
    """
    margins = [np.full(len(x), base_margin)]
    for iteration in range(settings.iterations):
        lags = [
            settings.overlap_trees * max(settings.depth - 1 - level, 0)
            for level in range(settings.depth + 1)
        ]
        probs = 1 / (
            1 + np.exp(-np.array([margins[max(iteration - lag, 0)] for lag in lags]))
        )
        derivatives = np.stack(
            [weights * (probs - labels), weights * probs * (1 - probs)], axis=1
        )
        margins.append(
            margins[-1] + reference_tree_predictions(x, derivatives, settings)
        )
    return margins[-1]


@pytest.mark.parametrize(
    "wrong",
    [{"depth": 0}, {"row_sample": 1.5}, {"max_bins": 300}, {"learning_rate": 0}],
)
def test_rejects_out_of_range_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        TreeSettings(**wrong)
