"""Feature preparation: label filtering, time-based splits, imputation, categorical encoding and class balancing.

All statistics are computed from a caller-supplied ``train`` DataFrame to prevent data leakage from later years.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.columns import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PIPE_YEAR_KEY,
    UNKNOWN_CATEGORY,
)
from mainwatch.functions.numbers import number_or_null, ratio
from mainwatch.operators.audit import count_by
from mainwatch.operators.joins import broadcast_if_small
from mainwatch.operators.ordering import (
    first_row_per_group,
    with_row_number,
    with_running_sums,
    prefilter_top_n,
)
from mainwatch.session import run_concurrently
from mainwatch.settings import DEFAULT_SEED, SplitYears

QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
SLOT_COLUMNS = {
    "source_dataset": "source_slot",
    "lining_material": "lining_slot",
    "material": "material_slot",
}


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep the rows with a label of 0 or 1."""
    return df.filter(F.col(LABEL).isin(0, 1))


def filter_training_rows(df: DataFrame, years: SplitYears = SplitYears()) -> DataFrame:
    return filter_labelled(df).filter(years.train.contains("analysis_year"))


def with_split(df: DataFrame, years: SplitYears = SplitYears()) -> DataFrame:
    """Add a ``split`` column based only on the year: ``train``, ``validation``, ``test``, ``score`` or ``unused``."""
    year = F.col("analysis_year")
    split = (
        F.when(years.train.contains("analysis_year"), "train")
        .when(year == years.validation, "validation")
        .when(year == years.test, "test")
        .when(year == years.score, "score")
    )
    return df.withColumn("split", split.otherwise("unused"))


def normalize_numeric_features(
    df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Cast numeric features to double, representing all missing values as null."""
    return df.withColumns({name: number_or_null(name) for name in numeric_cols})


def fill_unknown_categories(
    df: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    return df.fillna(UNKNOWN_CATEGORY, list(categorical_cols))


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | str]) -> DataFrame:
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def class_balance(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class counts, the base rate, and the negative-to-positive ratio (1 if there are no positives)."""
    counts = labelled.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )
    ratios = {
        "base_rate": ratio("positives", "row_count"),
        "class_ratio": ratio("negatives", "positives", 1.0),
    }
    return counts.withColumns(ratios)


def class_weight(class_ratio: Column | float) -> Column:
    return F.when(F.col(LABEL) == 1, class_ratio).otherwise(1.0)


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes the same total weight."""
    return train.withColumn(
        "weight", class_weight(class_balance(train).select("class_ratio").scalar())
    )


def undersample(
    train: DataFrame, negatives_per_positive: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all positives and exactly ``negatives_per_positive`` negatives for each, or all negatives if there are fewer.

    The negatives with the lowest key hashes are selected, so the sample is deterministic regardless of input order
    or task retries.
    """
    balance = class_balance(train).first()
    sample_size = balance.positives * negatives_per_positive
    if sample_size >= balance.negatives:
        return train
    key_hash = F.xxhash64(F.lit(seed), *PIPE_YEAR_KEY)
    negatives = train.filter(F.col(LABEL) == 0)
    candidates = prefilter_top_n(negatives, sample_size, F.shiftright(key_hash, 52))
    negatives = with_row_number(candidates, "_drawn", [key_hash, *PIPE_YEAR_KEY])
    return train.filter(F.col(LABEL) == 1).unionByName(
        negatives.filter(F.col("_drawn") <= sample_size).drop("_drawn")
    )


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ``row_count`` per ``feature`` and non-null ``value``, in a single scan for all features."""
    unpivoted = df.unpivot([], list(features), "feature", "value")
    return count_by(unpivoted.filter(F.col("value").isNotNull()), "feature", "value")


def cumulative_counts(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with running totals, for finding exact quantiles without a single-task bottleneck."""
    counts = value_counts(normalize_numeric_features(df, numeric_cols), numeric_cols)
    return with_running_sums(counts, ["row_count"], ["value"], by=["feature"])


def exact_medians(
    train: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, float]:
    """Return the median of each feature with non-null values, averaging the middle two for an even count."""
    running_count = F.col("running_row_count")
    total_count = F.col("total_row_count")
    is_middle_value = (2 * running_count >= total_count) & (
        2 * (running_count - F.col("row_count")) <= total_count
    )
    middle_values = cumulative_counts(train, numeric_cols).filter(is_middle_value)
    return dict(middle_values.groupBy("feature").agg(F.avg("value")).collect())


def compute_modes(
    train: DataFrame, categorical_cols: Sequence[str] = CATEGORICAL_FEATURES
) -> dict[str, str]:
    """Return the mode of each feature with non-null values. Ties go to the first value in code point order."""
    return modes_from_counts(value_counts(train, categorical_cols))


def modes_from_counts(counts: DataFrame) -> dict[str, str]:
    return dict(
        first_row_per_group(counts, [F.desc("row_count"), "value"], by=["feature"])
        .select("feature", "value")
        .collect()
    )


def index_categories(train: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with a zero-based ``code`` for each feature's values, in code point order."""
    indexed = with_row_number(
        value_counts(train, categorical_cols), "code", ["value"], by=["feature"]
    )
    return indexed.withColumn("code", (F.col("code") - 1).cast("int"))


def build_category_lookups(
    codes: DataFrame, categorical_cols: Sequence[str]
) -> dict[str, DataFrame]:
    """Build a ``value`` to ``code`` lookup per feature, so one large vocabulary does not prevent broadcasting the rest."""
    tables = [
        codes.filter(F.col("feature") == name).select("value", "code")
        for name in categorical_cols
    ]
    lookups = run_concurrently(
        codes.sparkSession, [partial(broadcast_if_small, table) for table in tables]
    )
    return dict(zip(categorical_cols, lookups, strict=True))


def with_one_hot_indices(
    df: DataFrame, train: DataFrame, slot_columns: Mapping[str, str] = SLOT_COLUMNS
) -> DataFrame:
    """Add a sparse one-hot encoding: the active index for each categorical feature, and the vector size ``slot_count``.

    Training values are indexed consecutively from 0, feature by feature. Nulls are imputed with the training mode, and
    values unseen in training get a null index. The vocabulary stays in a DataFrame, so it can be of any size.
    """
    vocabulary = index_categories(train, list(slot_columns))
    cardinalities = dict(count_by(vocabulary, "feature").collect())
    offset = 0
    encoded = fill_missing(df, modes_from_counts(vocabulary))
    for feature, lookup in build_category_lookups(
        vocabulary, list(slot_columns)
    ).items():
        slots = lookup.select("value", F.col("code") + offset).toDF(
            feature, slot_columns[feature]
        )
        encoded = encoded.join(slots, feature, "left")
        offset = offset + cardinalities.get(feature, 0)
    return encoded.withColumn("slot_count", F.lit(offset))


def estimate_quantiles(
    train: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    percents: Sequence[int] = QUANTILE_PERCENTS,
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate each feature's quantiles in one pass using mergeable sketches, with rank error at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.count_if(F.col(name).isNull()).alias("missing_count"),
            F.percentile_approx(name, fractions, accuracy).alias("estimates"),
        )
        for name in numeric_cols
    ]
    feature_stats = (
        normalize_numeric_features(train, numeric_cols)
        .agg(F.array(*summaries).alias("all"))
        .select(F.inline("all"))
    )
    return feature_stats.select(
        "*", F.posexplode(F.lit(list(percents))).alias("index", "percent")
    ).select(
        "feature",
        "percent",
        "value_count",
        "missing_count",
        F.get("estimates", "index").alias("estimate"),
    )
