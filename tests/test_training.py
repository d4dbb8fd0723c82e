"""Tests for training job outputs and which inputs are allowed to affect a model."""

import json
import pickle
from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from mainwatch.models import baselines
from mainwatch.settings import TreeSettings
from mainwatch.sources.tables import read_table

SMALL_MODEL_SETTINGS = TreeSettings(iterations=24, depth=3)


@pytest.fixture(scope="module")
def tables_dir(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture
def rows(spark, tables_dir):
    return read_table(spark, tables_dir, "model_rows")


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def test_baseline_scoring_succeeds_after_job_with_observed_metric(spark, small_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scores_df = baselines.score_baselines(read_table(spark, small_dir, "model_rows"))
    counts_by_model = dict(
        scores_df.where(F.col("score").between(0, 1))
        .groupBy("model_name")
        .count()
        .collect()
    )
    assert counts_by_model["logistic_regression"] == counts_by_model["material"] > 0
