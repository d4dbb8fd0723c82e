"""Classification metrics and decision threshold selection. A case is predicted positive if ``score >= threshold``.

Ratios with a zero denominator evaluate to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.numbers import ratio
from mainwatch.operators.cases import class_count_aggs
from mainwatch.operators.ordering import first_row_per_group

THRESHOLD_STEPS = 100
MIN_THRESHOLD = 1 / THRESHOLD_STEPS

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}
THRESHOLD_METRIC_COLUMNS = ("precision", "recall", "f1", "predicted_positive_count")


def predict_label(threshold: Column | float) -> Column:
    return (F.col("score") >= threshold).cast("int")


def compute_confusion_counts(
    cases: DataFrame, threshold: Column | float, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``tp``, ``tn``, ``fp`` and ``fn`` counts for each group."""
    return cases.groupBy(*group_columns).agg(
        *(
            F.count_if(
                (F.col("label") == actual) & (predict_label(threshold) == predicted)
            ).alias(cell)
            for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
        )
    )


def confusion_count_aggs(prediction: Column) -> list[Column]:
    """Return the four confusion count aggregates for rows with pre-aggregated ``positives`` and ``negatives``."""
    return [
        F.sum(
            F.when(
                prediction == predicted, F.col("positives" if actual else "negatives")
            ).otherwise(0)
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    ]


def _class_metrics(tp_column: str, fp_column: str, fn_column: str) -> dict[str, Column]:
    tp = F.col(tp_column)
    fp = F.col(fp_column)
    fn = F.col(fn_column)
    return {
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def with_classification_metrics(counts: DataFrame) -> DataFrame:
    """Add the leak class's precision, recall and F1, and the predicted positive count, to confusion counts."""
    return counts.withColumns(
        _class_metrics("tp", "fp", "fn")
        | {"predicted_positive_count": F.col("tp") + F.col("fp")}
    )


def descending_f1_order() -> Column:
    """Sort by descending F1 to 24 decimal places, as doubles cannot distinguish close ratios of very large counts."""
    twice_tp = 2 * F.col("tp")
    denominator = twice_tp + F.col("fp") + F.col("fn")
    f1 = F.try_divide(
        twice_tp.cast("decimal(26, 12)"), denominator.cast("decimal(14, 0)")
    )
    return F.coalesce(f1, F.lit(0)).desc()


def confusion_matrix(counts: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, including zero counts."""
    cells = (
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("case_count"),
        )
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    )
    return counts.select(*group_columns, F.inline(F.array(*cells)))


def classification_report(
    counts: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Report precision, recall, F1 and support per class, followed by accuracy and the macro and weighted averages."""

    def build_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
        values = (value.alias(metric) for metric, value in metrics.items())
        return F.struct(
            F.lit(name).alias("report_row"), *values, support.alias("support")
        )

    no_leak_metrics = _class_metrics("tn", "fn", "fp")
    leak_metrics = _class_metrics("tp", "fp", "fn")
    negatives = F.col("tn") + F.col("fp")
    positives = F.col("tp") + F.col("fn")
    total = negatives + positives
    accuracy = dict.fromkeys(leak_metrics, F.lit(None).cast("double")) | {
        "f1": ratio(F.col("tp") + F.col("tn"), total)
    }
    macro_avg = {
        metric: (no_leak_metrics[metric] + leak_metrics[metric]) / 2
        for metric in leak_metrics
    }
    weighted_avg = {
        metric: ratio(
            no_leak_metrics[metric] * negatives + leak_metrics[metric] * positives,
            total,
        )
        for metric in leak_metrics
    }
    report_rows = F.array(
        build_row("0", no_leak_metrics, negatives),
        build_row("1", leak_metrics, positives),
        build_row("accuracy", accuracy, total),
        build_row("macro avg", macro_avg, total),
        build_row("weighted avg", weighted_avg, total),
    )
    return counts.select(*group_columns, F.inline(report_rows))


def sweep_thresholds(
    cases: DataFrame, group_columns: Sequence[str] = (), steps: int = THRESHOLD_STEPS
) -> DataFrame:
    """Compute confusion counts and metrics at every threshold ``i / steps`` strictly between 0 and 1.

    Cases are scanned once and bucketed into a histogram by the highest threshold their score meets.
    """
    score = F.col("score")
    # Check the nearest step against the threshold itself to avoid floating-point error: 0.29 * 100 is just under 29.
    nearest_step = F.rint(score * steps)
    score_bucket = nearest_step - (score < nearest_step / steps).cast("int")
    histogram = cases.groupBy(*group_columns, score_bucket.alias("reached")).agg(
        *class_count_aggs()
    )

    count_aggs = confusion_count_aggs((F.col("reached") >= F.col("step")).cast("int"))
    histogram_by_step = histogram.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(steps - 1)))
    )
    return with_classification_metrics(
        histogram_by_step.groupBy(
            *group_columns, (F.col("step") / steps).alias("threshold")
        ).agg(*count_aggs)
    )


def select_best_thresholds(
    sweep: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the sweep row with the highest F1 in each group, breaking ties by lowest threshold."""
    return first_row_per_group(
        sweep, [descending_f1_order(), "threshold"], group_columns
    )
