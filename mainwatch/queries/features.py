"""Feature preparation queries: splitting, imputation, encoding, class weighting and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainwatch.columns import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PIPE_YEAR_KEY,
)
from mainwatch.models.encoders import OneHotEncoder
from mainwatch.operators import drift, features, panel
from mainwatch.sources.tables import read_table


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_labelled(read_table(spark, data_dir, "model_rows"))


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_training_rows(read_table(spark, data_dir, "model_rows"))


def repeat_leak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-year leak rate by years since the last leak."""
    return panel.leak_rate_by_recency(_read_labelled_rows(spark, data_dir))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows with their split, cleaned numeric features, and ``Unknown`` for missing categories."""
    df = features.fill_unknown_categories(
        features.normalize_numeric_features(_read_labelled_rows(spark, data_dir))
    )
    return features.with_split(df).select(
        *PIPE_YEAR_KEY, "split", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL
    )


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and class imbalance of each split."""
    return features.class_balance(
        features.with_split(_read_labelled_rows(spark, data_dir)), ["split"]
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight training rows so that leaks and non-leaks have equal total weight."""
    return features.with_class_weights(_read_training_rows(spark, data_dir)).select(
        *PIPE_YEAR_KEY, LABEL, "weight"
    )


def impute_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the exact training set median."""
    df = features.normalize_numeric_features(
        _read_labelled_rows(spark, data_dir)
    ).select(*PIPE_YEAR_KEY, *NUMERIC_FEATURES)
    return features.fill_missing(
        df, features.exact_medians(_read_training_rows(spark, data_dir))
    )


def impute_training_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null categorical features with the training set mode."""
    df = _read_labelled_rows(spark, data_dir).select(
        *PIPE_YEAR_KEY, *CATEGORICAL_FEATURES
    )
    return features.fill_missing(
        df, features.compute_modes(_read_training_rows(spark, data_dir))
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's one-hot index for each categorical feature."""
    encoded = features.with_one_hot_indices(
        _read_labelled_rows(spark, data_dir), _read_training_rows(spark, data_dir)
    )
    return encoded.select(*PIPE_YEAR_KEY, *features.SLOT_COLUMNS.values(), "slot_count")


def encoded_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled row as a dense feature vector with no missing values."""
    encoder = OneHotEncoder.fit(_read_training_rows(spark, data_dir))
    encoded = encoder.encode(_read_labelled_rows(spark, data_dir))
    return encoded.select(
        *PIPE_YEAR_KEY, encoder.dense(encoded["vector"]).alias("features"), LABEL
    )


def undersample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all positive training rows and randomly sample twenty negatives per positive."""
    return features.undersample(
        _read_training_rows(spark, data_dir).select(*PIPE_YEAR_KEY, LABEL)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the numeric training features, for cheap imputation and range checks."""
    return features.estimate_quantiles(_read_training_rows(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's drift from the training period for every later year."""
    return drift.feature_drift(read_table(spark, data_dir, "model_rows"))


def pipe_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate leak-free survival probability by pipe material and age, for renewal planning."""
    return panel.survival_curves(read_table(spark, data_dir, "model_rows"))
