"""Exact ranking metrics that measure how well scores rank leaking pipes above the rest.

Cases are first counted per distinct score, which collapses ties into one row, and then accumulated in descending
score order with a distributed running sum. No group is sorted in a single task, and no score is rounded or binned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.numbers import ratio
from mainwatch.operators.cases import (
    class_count_aggs,
    top_k_by_risk,
    descending_risk_order,
)
from mainwatch.operators.frames import explode_literals
from mainwatch.operators.joins import null_safe_join
from mainwatch.operators.ordering import with_row_number, with_running_sums

# Top-k cutoffs for reporting ranking metrics and for comparing two models' rankings, respectively.
TOP_K_VALUES = (100, 250, 500, 1000, 2500, 5000, 10000)
AGREEMENT_K_VALUES = (100, 1000, 5000)

RANKING_METRIC_COLUMNS = ("roc_auc", "average_precision", "base_rate", "lift")


def aggregate_score_levels(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return class counts per group and distinct score, with cumulative counts at or above it and group totals."""
    levels = cases.groupBy(*by, "score").agg(*class_count_aggs())
    return with_running_sums(levels, ["positives", "negatives"], [F.desc("score")], by)


def roc_auc() -> Column:
    """Aggregate score levels into ROC AUC: the fraction of concordant positive-negative pairs, counting ties as half."""
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("running_positives") - F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def _precision() -> Column:
    return ratio(
        "running_positives", F.col("running_positives") + F.col("running_negatives")
    )


def summarize_score_levels(
    levels: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate score levels into each group's counts and ranking metrics, plus any ``extra_aggs``.

    ``average_precision`` is the mean, over the positives, of the precision at their own score. It is not the
    trapezoidal area under the precision-recall curve, which overestimates performance on rare events.
    """
    case_count = F.col("positives") + F.col("negatives")
    metrics = levels.groupBy(*by).agg(
        F.sum(case_count).alias("case_count"),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(F.sum(F.col("score") * case_count), F.sum(case_count)).alias(
            "mean_probability"
        ),
        roc_auc().alias("roc_auc"),
        ratio(F.sum(F.col("positives") * _precision()), F.sum("positives")).alias(
            "average_precision"
        ),
        ratio(F.sum("positives"), F.sum(case_count)).alias("base_rate"),
        *extra_aggs,
    )
    return metrics.withColumn("lift", ratio("average_precision", "base_rate", None))


def ranking_metrics(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ROC AUC (null unless both classes are present), average precision and lift."""
    return summarize_score_levels(aggregate_score_levels(cases, by), by)


def curve_points(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    return aggregate_score_levels(cases, by).select(
        *by,
        "score",
        F.col("running_positives").alias("tp"),
        F.col("running_negatives").alias("fp"),
        _precision().alias("precision"),
        ratio("running_positives", "total_positives").alias("recall"),
        ratio("running_negatives", "total_negatives").alias("false_positive_rate"),
    )


def leaks_in_top_k(
    cases: DataFrame, by: Sequence[str], k_values: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Compute leak count, precision, recall and lift for each group's top k cases. k is capped at the group size."""
    top_k = top_k_by_risk(
        cases.select(*by, "pipe_id", "score", "label"), max(k_values), "rank", by
    )
    hits = (
        explode_literals(top_k, "requested_k", k_values)
        .filter(F.col("rank") <= F.col("requested_k"))
        .groupBy(*by, "requested_k")
        .agg(F.count("*").alias("k"), F.sum("label").alias("leaks_found"))
    )
    precision = F.col("leaks_found") / F.col("k")
    positives = F.col("positives")
    return null_safe_join(hits, cases.groupBy(*by).agg(*class_count_aggs()), by).select(
        *hits.columns,
        positives.alias("total_actual_leaks"),
        precision.alias("precision_at_k"),
        ratio("leaks_found", positives).alias("recall_at_k"),
        ratio(precision, positives / (positives + F.col("negatives")), None).alias(
            "lift_over_baseline"
        ),
    )


def decile_gains(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the predicted and observed leak rates and the cumulative recall for each group's risk deciles."""
    ranked = with_row_number(
        cases.select(*by, "pipe_id", "score", "label"),
        "rank",
        descending_risk_order(),
        by,
        "size",
    )
    deciles = ranked.groupBy(
        *by, F.expr("int(1 + 10 * (rank - 1) div size)").alias("decile")
    ).agg(
        F.count("*").alias("case_count"),
        F.sum("label").alias("positives"),
        F.avg("score").alias("mean_probability"),
        F.avg("label").alias("leak_rate"),
    )
    group_window = Window.partitionBy(*by)
    recall = ratio(
        F.sum("positives").over(group_window.orderBy("decile")),
        F.sum("positives").over(group_window),
    )
    return deciles.withColumn("cumulative_recall", recall)


def top_list_agreement(
    scores: DataFrame, k_values: Sequence[int] = AGREEMENT_K_VALUES
) -> DataFrame:
    """Compute the overlap and Jaccard similarity of the top k pipes for each pair of models and each k.

    Pipes are first counted per set of models that rank them in the top k, so pairs are generated per set, not per pipe.
    """
    scores = scores.select("model_name", "pipe_id", "score")
    ranked = top_k_by_risk(scores, max(k_values), "rank", ["model_name"])
    top_k = explode_literals(ranked, "k", k_values).filter(F.col("rank") <= F.col("k"))

    model_sets = top_k.groupBy("k", "pipe_id").agg(
        F.sort_array(F.collect_set(F.struct("model_name"))).alias("models")
    )
    join_keys = ["model_a", "model_b", "k"]
    shared_counts = (
        _explode_model_pairs(model_sets.groupBy("k", "models").count())
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("shared"))
    )
    sizes = top_k.groupBy("k", "model_name").count()
    all_models = sizes.groupBy("k").agg(
        F.collect_list(F.struct("model_name", "count")).alias("models")
    )

    size_a = F.col("a.count")
    size_b = F.col("b.count")
    intersection_size = F.coalesce("shared", F.lit(0))
    overlaps = _explode_model_pairs(all_models).join(shared_counts, join_keys, "left")
    return overlaps.select(
        *join_keys,
        size_a.alias("size_a"),
        size_b.alias("size_b"),
        intersection_size.alias("shared_pipes"),
        (intersection_size / (size_a + size_b - intersection_size)).alias("jaccard"),
    )


def _explode_model_pairs(df: DataFrame) -> DataFrame:
    """Explode each row into one row per pair of its ``models``, as ``a`` and ``b`` ordered by model name."""
    exploded = df.withColumn("a", F.explode("models"))
    pairs = exploded.withColumn(
        "b", F.explode(F.filter("models", lambda model: model > F.col("a")))
    )
    return pairs.withColumns(
        {"model_a": F.col("a.model_name"), "model_b": F.col("b.model_name")}
    )
