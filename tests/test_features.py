"""Tests for imputation values, one-hot encoding, class weights, undersampling and approximate quantiles."""

import math
from collections import Counter

import numpy as np
import pytest
from mainwatch.operators import features
from mainwatch.operators.frames import create_local_df
from mainwatch.queries import features as queries
from mainwatch.sources.tables import read_table

SCHEMA = "even double, odd double, empty double, kind string, blank string, leaks_next_year int"
NUMERIC = ["even", "odd", "empty"]
CATEGORICAL = ["kind", "blank"]


@pytest.fixture
def train(spark):
    columns = [
        [1, 2, 3, 10, None, math.nan, None],
        [5, 5, 5, 1, 9, 9, 9],
        [None] * 7,
        ["é", "Z", "é", "Z", None, None, None],
        [None] * 7,
        [1, 0, 1, 0, 0, 0, 0],
    ]
    return create_local_df(
        spark, zip(*columns, range(7), strict=True), f"{SCHEMA}, pipe_id long"
    )


@pytest.fixture
def later(spark):
    return create_local_df(
        spark,
        [
            (None, math.nan, 4, None, "x", 0),
            (7, 8, None, "new", None, 0),
            (0, 0, 0, "é", None, 0),
        ],
        SCHEMA,
    )


@pytest.mark.usefixtures("many_partitions")
def test_medians_and_modes(train):
    assert features.exact_medians(train, NUMERIC) == {"even": 2.5, "odd": 5.0}
    assert features.compute_modes(train, CATEGORICAL) == {"kind": "Z"}


def test_one_hot_indices(train, later):
    encoded_df = features.with_one_hot_indices(
        later, train, {"blank": "blank_slot", "kind": "kind_slot"}
    )
    indices = {
        row.even: (row.blank_slot, row.kind_slot, row.slot_count)
        for row in encoded_df.collect()
    }
    assert indices == {None: (None, 0, 2), 7: (None, None, 2), 0: (None, 1, 2)}


def test_class_weights_and_ratio(train):
    assert dict(
        features.with_class_weights(train)
        .groupBy("leaks_next_year")
        .sum("weight")
        .collect()
    ) == {0: 5, 1: 5}
    assert (
        features.class_balance(train.where("leaks_next_year = 0")).first().class_ratio
        == 1
    )


@pytest.mark.parametrize(
    ("positives", "ratio", "expected"), [(3, 1, 6), (3, 20, 8), (0, 20, 0)]
)
def test_undersample_row_counts(spark, positives, ratio, expected):
    df = spark.range(8).selectExpr(
        "id AS pipe_id",
        "2020 AS analysis_year",
        f"int(id < {positives}) AS leaks_next_year",
    )
    assert features.undersample(df, ratio).count() == expected


def test_undersampling_is_exact_uniform_and_deterministic(spark, data_dir):
    sample_df = queries.undersample_training_rows(spark, data_dir)
    train_df = features.filter_training_rows(
        read_table(spark, data_dir, "model_rows")
    ).select(*sample_df.columns)
    sample_rows = sample_df.collect()
    train_rows = train_df.collect()
    sample_labels, train_labels = (
        Counter(row.leaks_next_year for row in rows)
        for rows in (sample_rows, train_rows)
    )
    assert len(set(sample_rows)) == len(sample_rows) and set(sample_rows) <= set(
        train_rows
    )
    assert sample_labels == {1: train_labels[1], 0: 20 * train_labels[1]}

    sample_years, train_years = (
        Counter(row.analysis_year for row in rows if not row.leaks_next_year)
        for rows in (sample_rows, train_rows)
    )
    for year, count in train_years.items():
        expected = count * sample_labels[0] / train_labels[0]
        assert abs(sample_years[year] - expected) <= 3 * math.sqrt(expected)
    assert set(features.undersample(train_df.repartition(5)).collect()) == set(
        sample_rows
    )
    assert set(features.undersample(train_df, seed=1).collect()) != set(sample_rows)


def test_approx_quantile_rank_error_is_within_tolerance(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    train_pdf = (
        features.filter_training_rows(read_table(spark, data_dir, "model_rows"))
        .toArrow()
        .to_pandas()
    )
    estimates = queries.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 55
    for row in estimates:
        values = train_pdf[row.feature].dropna().to_numpy()
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(train_pdf) - len(values),
        )
        assert row.estimate in values
        assert (
            np.mean(values < row.estimate) - 0.001
            <= row.percent / 100
            <= np.mean(values <= row.estimate) + 0.001
        )


def test_all_null_feature_has_null_quantiles(train):
    assert features.estimate_quantiles(train, ["empty"], [50]).collect() == [
        ("empty", 50, 0, 7, None)
    ]
