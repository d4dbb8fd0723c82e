"""Measure feature drift relative to the training years, to detect when a model needs retraining."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from mainwatch.functions.numbers import number_or_null
from mainwatch.operators.audit import count_by
from mainwatch.operators.features import cumulative_counts, filter_training_rows
from mainwatch.operators.frames import create_local_df, explode_literals
from mainwatch.settings import SplitYears

NUMERIC_BINS = 10
MIN_BIN_PROPORTION = 0.0001

_DRIFT_REPORT_SCHEMA = "feature string, analysis_year int, row_count bigint, missing_count bigint, unseen_count bigint, psi double"


def feature_drift(df: DataFrame, years: SplitYears = SplitYears()) -> DataFrame:
    """Compute missing and unseen counts and the population stability index (PSI) per feature and post-training year.

    Numeric features are binned at the exact training deciles. Each category has its own bin, as do missing values.
    """
    train = filter_training_rows(df, years)
    post_train = df.filter(F.col("analysis_year") > years.train.last)
    train_count = train.count()
    counts_by_year = dict(count_by(post_train, "analysis_year").collect())
    if not train_count or not counts_by_year:
        return create_local_df(df.sparkSession, [], _DRIFT_REPORT_SCHEMA)

    deciles = _compute_deciles(train)
    numeric_bins = [_numeric_bin(name, deciles[name]) for name in NUMERIC_FEATURES]
    feature_bins = F.inline(
        F.array(
            *numeric_bins,
            *(
                _bin_struct(name, F.col(name), F.lit(None))
                for name in CATEGORICAL_FEATURES
            ),
        )
    )
    expected = count_by(
        train.select(feature_bins), "feature", "bin", name="in_training"
    )
    grouped = post_train.select("analysis_year", feature_bins).groupBy(
        "feature", "bin", "analysis_year"
    )
    observed = grouped.agg(
        F.count("*").alias("rows"), F.sum(F.col("outside").cast("int")).alias("outside")
    )
    joined = observed.join(
        explode_literals(expected, "analysis_year", counts_by_year),
        ["feature", "bin", "analysis_year"],
        "full",
    )

    year_total = F.map_from_arrays(
        F.lit(list(counts_by_year)), F.lit(list(counts_by_year.values()))
    )[F.col("analysis_year")]
    observed_share = F.greatest(F.col("rows") / year_total, F.lit(MIN_BIN_PROPORTION))
    expected_share = F.greatest(
        F.col("in_training") / train_count, F.lit(MIN_BIN_PROPORTION)
    )
    is_missing = F.col("bin.value").isNull()
    unseen_count = F.coalesce(
        "outside",
        F.when(~is_missing & F.col("in_training").isNull(), F.col("rows")),
        F.lit(0),
    )
    return joined.groupBy("feature", "analysis_year").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(is_missing, F.col("rows"))), F.lit(0)).alias(
            "missing_count"
        ),
        F.sum(unseen_count).alias("unseen_count"),
        F.sum(
            (observed_share - expected_share) * F.log(observed_share / expected_share)
        ).alias("psi"),
    )


def _compute_deciles(train: DataFrame) -> dict[str, list[float]]:
    """Return each numeric feature's minimum, nine decile cut points and maximum; empty if it has no values."""
    counts = explode_literals(
        cumulative_counts(train, NUMERIC_FEATURES), "tenth", range(NUMERIC_BINS + 1)
    )
    rank = F.greatest(
        F.expr(f"(tenth * total_row_count + {NUMERIC_BINS - 1}) div {NUMERIC_BINS}"),
        F.lit(1),
    )
    running_count = F.col("running_row_count")
    decile_rows = counts.filter(
        rank.between(running_count - F.col("row_count") + 1, running_count)
    )
    deciles = defaultdict(list)
    for feature, value in sorted(decile_rows.select("feature", "value").collect()):
        deciles[feature].append(value)
    return deciles


def _numeric_bin(feature: str, deciles: list[float]) -> Column:
    value = number_or_null(feature)
    zero_if_present = F.when(value.isNotNull(), 0)
    bin_index = sum(
        ((value > cut_point).cast("int") for cut_point in deciles[1:-1]),
        zero_if_present,
    )
    return _bin_struct(
        feature,
        bin_index,
        ~value.between(deciles[0], deciles[-1]) if deciles else zero_if_present == 0,
    )


def _bin_struct(feature: str, value: Column, is_out_of_range: Column) -> Column:
    """Build a struct of feature, bin and out-of-range flag. The bin is itself a struct so that null bins match in joins."""
    bin_key = F.struct(value.cast("string").alias("value"))
    return F.struct(
        F.lit(feature).alias("feature"),
        bin_key.alias("bin"),
        is_out_of_range.cast("boolean").alias("outside"),
    )
