"""Model diagnostics: backtesting, permutation feature importance and per-pipe prediction explanations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mainwatch.columns import LABEL, PIPE_YEAR_KEY, PROBABILITY, RISK_RANK
from mainwatch.functions.batches import vectors_to_matrix
from mainwatch.models.bundle import LeakModel
from mainwatch.models.recipes import as_cases, fit_encoded
from mainwatch.operators.audit import count_by
from mainwatch.operators.cases import filter_years, descending_risk_order
from mainwatch.operators.evaluation import evaluate
from mainwatch.operators.features import filter_labelled
from mainwatch.operators.frames import create_local_df, union_all
from mainwatch.operators.ordering import with_row_number
from mainwatch.operators.ranking import ranking_metrics
from mainwatch.session import materialize, run_concurrently
from mainwatch.settings import DEFAULT_SEED, Period, SplitYears

BACKTEST_YEARS = range(2020, 2025)

_BACKTEST_SCHEMA = (
    "test_year int, train_rows bigint, test_rows bigint, test_positives bigint, "
    "threshold double, f1 double, roc_auc double, average_precision double"
)


def backtest(
    df: DataFrame,
    test_years: Sequence[int] = BACKTEST_YEARS,
    first_year: int = Period().first,
    fit: Callable[..., LeakModel] = fit_encoded,
) -> DataFrame:
    """Run an expanding-window backtest: for each test year Y, train through Y - 2, tune on Y - 1 and evaluate on Y.

    Years with an empty training, validation or test split are skipped. The folds are fitted concurrently.
    """
    in_range_df = filter_labelled(df).filter(
        Period(first_year, max(test_years)).contains("analysis_year")
    )
    year_counts = dict(count_by(in_range_df, "analysis_year").collect())
    train_counts = {
        year: sum(count for y, count in year_counts.items() if y <= year - 2)
        for year in test_years
    }
    eligible_years = [
        year
        for year in test_years
        if train_counts[year] and year - 1 in year_counts and year in year_counts
    ]
    if not eligible_years:
        return create_local_df(df.sparkSession, [], _BACKTEST_SCHEMA)

    def run_fold(year: int) -> DataFrame:
        model = fit(
            df, years=SplitYears(Period(first_year, year - 2), year - 1, year, year + 1)
        )
        fold_cols = {
            "test_year": F.lit(year),
            "train_rows": F.lit(train_counts[year]).cast("long"),
        }
        return as_cases(model, df, year).withColumns(fold_cols)

    folds = [partial(run_fold, year) for year in eligible_years]
    positives = F.col("tp") + F.col("fn")
    return evaluate(
        union_all(run_concurrently(df.sparkSession, folds)), ["test_year", "train_rows"]
    ).select(
        "test_year",
        "train_rows",
        (positives + F.col("tn") + F.col("fp")).alias("test_rows"),
        positives.alias("test_positives"),
        "threshold",
        "f1",
        "roc_auc",
        "average_precision",
    )


def permutation_importance(
    model: LeakModel, labelled_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature's values are randomly permuted across rows.

    Rows are numbered in two independent random orders and joined on position, which pairs each row with a donor row.
    This single join is reused for every feature, and all permuted variants are scored and ranked together.
    """
    features = model.encoder.features

    def with_random_position(salt: int) -> DataFrame:
        return with_row_number(
            labelled_df,
            "position",
            [F.xxhash64(F.lit(seed), F.lit(salt), *PIPE_YEAR_KEY), *PIPE_YEAR_KEY],
        )

    def build_variant(permuted_feature: str | None) -> Column:
        values = (
            F.col(f"donor.{name}" if name == permuted_feature else name).alias(name)
            for name in features
        )
        return F.struct(
            F.lit(permuted_feature).cast("string").alias("feature"), *values
        )

    base_df, donor_df = run_concurrently(
        labelled_df.sparkSession,
        [partial(with_random_position, 1), partial(with_random_position, 2)],
    )
    paired_df = base_df.join(
        donor_df.select("position", F.struct(*features).alias("donor")), "position"
    )
    variants_df = paired_df.select(
        F.col(LABEL).alias("label"),
        F.inline(F.array(*map(build_variant, [None, *features]))),
    )
    metrics = {
        row.feature: row
        for row in ranking_metrics(model.score(variants_df), ["feature"]).collect()
    }

    row_count, baseline_auc = (
        (metrics[None].case_count, metrics[None].roc_auc) if metrics else (0, None)
    )
    importance_df = create_local_df(
        labelled_df.sparkSession,
        [
            (name, row_count, baseline_auc, metrics[name].roc_auc if metrics else None)
            for name in features
        ],
        "feature string, test_rows bigint, baseline_roc_auc double, shuffled_roc_auc double",
    ).withColumn("importance", F.col("baseline_roc_auc") - F.col("shuffled_roc_auc"))
    rank_window = Window.partitionBy("test_rows").orderBy(
        F.desc("importance"), "feature"
    )
    return importance_df.withColumn("importance_rank", F.row_number().over(rank_window))


def explain_flagged(
    model: LeakModel,
    df: DataFrame,
    year: int = SplitYears().score,
    max_reasons: int = 3,
) -> DataFrame:
    """Return the top risk-increasing features and their values for each pipe flagged in ``year``.

    ``contribution`` is in log-odds, and ``odds_factor`` is the corresponding multiplier on the odds of a leak. A pipe's
    contributions over all features sum to the difference between its log-odds and the model's average.
    """
    features = model.encoder.features
    flagged_df = materialize(
        model.score(filter_years(df, year)).filter(F.col("score") >= F.col("threshold"))
    )
    ranked_df = with_row_number(flagged_df, RISK_RANK, descending_risk_order())
    contributions_df = model.encoder.encode(ranked_df).withColumn(
        "shares", _feature_contributions(df.sparkSession, model)
    )
    reason_structs = (
        F.struct(
            F.col("shares")[index].alias("contribution"),
            F.lit(name).alias("feature"),
            F.col(name).cast("string").alias("feature_value"),
        )
        for index, name in enumerate(features)
    )
    top_reasons = F.slice(
        F.sort_array(F.array(*reason_structs), asc=False), 1, max_reasons
    )
    reasons_df = contributions_df.select(
        "*", F.posexplode(top_reasons).alias("place", "cause")
    ).filter(F.col("cause.contribution") > 0)
    return reasons_df.select(
        *PIPE_YEAR_KEY,
        RISK_RANK,
        F.col("score").alias(PROBABILITY),
        (F.col("place") + 1).alias("reason_rank"),
        "cause.feature",
        "cause.feature_value",
        "cause.contribution",
        F.exp("cause.contribution").alias("odds_factor"),
    )


def _feature_contributions(spark: SparkSession, model: LeakModel) -> Column:
    """Return an array column of per-feature log-odds contributions. Features dropped by the encoder contribute 0."""
    ensemble_broadcast = spark.sparkContext.broadcast(model.ensemble)
    features = model.encoder.features
    element_to_feature = np.eye(len(features))[
        [features.index(name) for name in model.encoder.sources()]
    ]

    @F.arrow_udf("array<double>")
    def contributions_udf(vectors: pa.Array) -> pa.Array:
        contributions = (
            ensemble_broadcast.value.contributions(vectors_to_matrix(vectors))
            @ element_to_feature
        )
        return pa.ListArray.from_arrays(
            np.arange(len(contributions) + 1) * len(features), contributions.ravel()
        )

    return contributions_udf("vector")
