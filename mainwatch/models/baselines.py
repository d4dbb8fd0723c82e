"""Baseline models that a trained model is expected to outperform."""

from __future__ import annotations

from pyspark.ml import feature
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainwatch.columns import LABEL, NUMERIC_FEATURES, PIPE_YEAR_KEY
from mainwatch.functions.numbers import number_or_null
from mainwatch.models.encoders import OneHotEncoder
from mainwatch.operators.cases import filter_years
from mainwatch.operators.features import filter_labelled, filter_training_rows
from mainwatch.operators.joins import broadcast_if_small, null_safe_join
from mainwatch.session import materialize, new_scratch_path
from mainwatch.settings import SplitYears

# SQL grouping expression for each rule-based baseline.
BASELINE_RULES = {
    "age_decade": "floor(pipe_age / 10)",
    "material": "material",
    "leak_recency": "years_since_last_leak",
}
RIDGE_PENALTY = 0.01
MAX_MAGNITUDE = 1e100


def score_baselines(df: DataFrame, years: SplitYears = SplitYears()) -> DataFrame:
    """Score the validation and test rows with each rule-based baseline and a logistic regression."""
    train_df = filter_training_rows(df, years)
    eval_df = filter_years(filter_labelled(df), years.validation, years.test)
    columns = ["model_name", *PIPE_YEAR_KEY, F.col(LABEL).alias("label"), "score"]
    rule_df = _score_rule_baselines(train_df, eval_df)
    regression_df = _score_logistic_regression(train_df, eval_df)
    return materialize(
        rule_df.select(*columns).unionByName(regression_df.select(*columns))
    )


def _score_rule_baselines(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Score each pipe with its group's training leak rate, falling back to the overall rate for unseen groups."""

    def unpivot_rules(df: DataFrame) -> DataFrame:
        group_cols = [
            F.expr(rule).cast("string").alias(name)
            for name, rule in BASELINE_RULES.items()
        ]
        return df.unpivot([*PIPE_YEAR_KEY, LABEL], group_cols, "model_name", "group")

    rates_df = (
        unpivot_rules(train_df)
        .groupBy("model_name", "group")
        .agg(F.avg(LABEL).alias("rate"))
    )
    joined_df = null_safe_join(
        unpivot_rules(eval_df),
        broadcast_if_small(rates_df),
        ["model_name", "group"],
        "left",
    )
    return joined_df.withColumn(
        "score", F.coalesce("rate", train_df.agg(F.avg(LABEL)).scalar())
    )


def _score_logistic_regression(train_df: DataFrame, eval_df: DataFrame) -> DataFrame:
    """Fit and apply a logistic regression.

    Unlike trees, a linear model cannot handle values whose squares overflow, so those are treated as missing.
    """
    sanitized_cols = {
        name: F.when(F.abs(number_or_null(name)) < MAX_MAGNITUDE, F.col(name))
        for name in NUMERIC_FEATURES
    }
    train_df = train_df.withColumns(sanitized_cols)
    eval_df = eval_df.withColumns(sanitized_cols)
    encoder = OneHotEncoder.fit(train_df)
    regression = LogisticRegression(labelCol=LABEL, regParam=RIDGE_PENALTY)
    # Save and reload: a newly fitted model references the session, which is not serializable after observing a metric.
    model_path = new_scratch_path(train_df.sparkSession)
    regression.fit(_with_sparse_features(train_df, encoder)).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        _with_sparse_features(eval_df, encoder)
    )
    leak_probability = 1 - vector_to_array(F.col("probability"))[0]
    return scored_df.withColumns(
        {"model_name": F.lit("logistic_regression"), "score": leak_probability}
    )


def _with_sparse_features(df: DataFrame, encoder: OneHotEncoder) -> DataFrame:
    """Add a sparse MLlib ``features`` column. Unseen categories get the last index, which MLlib encodes as all zeros."""
    vector = F.col("vector")
    indicator_counts = encoder.indicator_counts()
    encoded_df = encoder.encode(df).withColumn(
        "numbers", array_to_vector(F.slice(vector, 1, len(encoder.medians)))
    )
    for index, count in indicator_counts.items():
        metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
        encoded_df = encoded_df.select(
            "*",
            F.nanvl(vector[index], F.lit(count)).alias(
                f"code_{index}", metadata=metadata
            ),
        )
        one_hot_encoder = feature.OneHotEncoder(
            inputCol=f"code_{index}", outputCol=f"indicators_{index}"
        )
        encoded_df = one_hot_encoder.fit(encoded_df).transform(encoded_df)
    input_cols = ["numbers", *(f"indicators_{index}" for index in indicator_counts)]
    size_hinted_df = feature.VectorSizeHint(
        inputCol="numbers", size=len(encoder.medians)
    ).transform(encoded_df)
    return feature.VectorAssembler(
        inputCols=input_cols, outputCol="features"
    ).transform(size_hinted_df)
