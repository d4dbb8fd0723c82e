"""Model-agnostic queries that evaluate and export the scores in ``model_scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainwatch.columns import (
    PIPE_YEAR_KEY,
    PREDICTION,
    PROBABILITY,
    RISK_LIST_COLUMNS,
    RISK_RANK,
)
from mainwatch.operators import (
    calibration,
    estimates,
    evaluation,
    ranking,
    risk,
    thresholds,
)
from mainwatch.operators.cases import (
    filter_years,
    join_outcomes,
    top_k_by_risk,
    filter_valid_scores,
)
from mainwatch.operators.features import fill_unknown_categories
from mainwatch.operators.frames import union_all
from mainwatch.plans import exports
from mainwatch.settings import SplitYears
from mainwatch.sources.published_files import read_json_arrays
from mainwatch.sources.site import summarize_site
from mainwatch.sources.tables import read_table, read_tables
from mainwatch.sources.warehouse import Warehouse

SPLIT_YEARS = SplitYears()

_MODEL_KEY = ("model_name",)
_MODEL_YEAR_KEY = ("model_name", "analysis_year")


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_outcomes(*read_tables(spark, data_dir, "model_scores", "model_rows"))


def _read_scoring_year_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.scoring_year(_read_cases(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's validation precision, recall and F1 at 99 thresholds."""
    with Warehouse.temporary(spark).transaction() as tx:
        return exports.publish_threshold_curves(
            tx, filter_years(_read_cases(spark, data_dir), SPLIT_YEARS.validation)
        )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes validation F1 for each model."""
    sweep_df = thresholds.sweep_thresholds(
        filter_years(_read_cases(spark, data_dir), SPLIT_YEARS.validation), _MODEL_KEY
    )
    return thresholds.select_best_thresholds(sweep_df, _MODEL_KEY).select(
        "model_name", "threshold", *thresholds.THRESHOLD_METRIC_COLUMNS
    )


def confusion_counts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix per model and year."""
    counts_df = thresholds.compute_confusion_counts(
        _read_cases(spark, data_dir), threshold, _MODEL_YEAR_KEY
    )
    return thresholds.confusion_matrix(counts_df, _MODEL_YEAR_KEY)


def per_class_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and averages, per model and year."""
    counts_df = thresholds.compute_confusion_counts(
        _read_cases(spark, data_dir), threshold, _MODEL_YEAR_KEY
    )
    return thresholds.classification_report(counts_df, _MODEL_YEAR_KEY)


def roc_auc_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and year."""
    metrics_df = ranking.ranking_metrics(_read_cases(spark, data_dir), _MODEL_YEAR_KEY)
    return metrics_df.select(*_MODEL_YEAR_KEY, "positives", "negatives", "roc_auc")


def average_precision_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision and its lift over the base leak rate, per model and year."""
    metrics_df = ranking.ranking_metrics(_read_cases(spark, data_dir), _MODEL_YEAR_KEY)
    return metrics_df.select(
        *_MODEL_YEAR_KEY, "case_count", "base_rate", "average_precision", "lift"
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall and ROC curves per model and year."""
    return ranking.curve_points(_read_cases(spark, data_dir), _MODEL_YEAR_KEY)


def ranking_quality_by_material(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-year ranking metrics and mean score by pipe material to show where each model underperforms."""
    cases_df = fill_unknown_categories(
        filter_years(_read_cases(spark, data_dir), SPLIT_YEARS.test)
    )
    group_cols = ["model_name", "material"]
    metrics_df = ranking.ranking_metrics(cases_df, group_cols)
    return metrics_df.select(
        *group_cols,
        "case_count",
        "positives",
        "mean_probability",
        "roc_auc",
        "average_precision",
    )


def top_k_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the number of actual leaks among each model's top-k pipes by risk."""
    with Warehouse.temporary(spark).transaction() as tx:
        return exports.publish_top_k_report(tx, _read_cases(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at its tuned threshold on the validation and test years, and flag the best model."""
    return evaluation.compare_models(_read_cases(spark, data_dir))


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed leaks by risk decile, per model and year."""
    return ranking.decile_gains(_read_cases(spark, data_dir), _MODEL_YEAR_KEY)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per model and year without sorting."""
    return estimates.estimate_ranking_metrics(
        _read_cases(spark, data_dir), _MODEL_YEAR_KEY
    )


def roc_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test ROC AUC with a bootstrap confidence interval, since there are few positives."""
    return estimates.bootstrap_roc_auc(
        filter_years(_read_cases(spark, data_dir), SPLIT_YEARS.test), _MODEL_KEY
    )


def top_risk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the models' highest-risk pipes in the scoring year."""
    return ranking.top_list_agreement(
        filter_years(
            filter_valid_scores(read_table(spark, data_dir, "model_scores")),
            SPLIT_YEARS.score,
        )
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's positive and negative predictions in the scoring year."""
    predictions_df = _read_scoring_year_cases(spark, data_dir).withColumn(
        PREDICTION, thresholds.predict_label(F.col("threshold"))
    )
    return risk.count_predictions(predictions_df, _MODEL_KEY)


def export_risk_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's ranked pipes and predictions for the scoring year as CSV."""
    ranked_df = risk.rank_by_risk(_read_scoring_year_cases(spark, data_dir), _MODEL_KEY)
    with Warehouse.temporary(spark).transaction() as tx:
        exports.publish_risk_list(tx, ranked_df)
    return ranked_df.select("model_name", *RISK_LIST_COLUMNS)


def export_top_risk_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's highest-risk pipes as a JSON array, and read the files back as a web client would."""
    scored_df = _read_scoring_year_cases(spark, data_dir)
    top_risks_df = risk.as_risk_list(
        top_k_by_risk(scored_df, exports.TOP_RISK_COUNT, RISK_RANK, _MODEL_KEY)
    )
    with Warehouse.temporary(spark).transaction() as tx:
        exports.publish_top_risks(tx, top_risks_df)
    item_schema = top_risks_df.select(
        "pipe_id",
        RISK_RANK,
        "material",
        "years_since_last_leak",
        PROBABILITY,
        PREDICTION,
    ).schema
    return read_json_arrays(spark, *tx.folders("exports/top_risks"), _MODEL_KEY).select(
        "model_name",
        F.col("position").alias("array_index"),
        F.inline(F.array(F.from_json("item", item_schema))),
        F.size(F.json_object_keys("item")).alias("field_count"),
    )


def export_risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's flagged pipes with their geometries as GeoJSON."""
    ranked_df = risk.rank_by_risk(_read_scoring_year_cases(spark, data_dir), _MODEL_KEY)
    with Warehouse.temporary(spark).transaction() as tx:
        return exports.publish_risk_map(
            tx, ranked_df, read_table(spark, data_dir, "pipe_shapes")
        )


def build_risk_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's full scored network as web map tiles, and return a summary per tile."""
    ranked_df = risk.rank_by_risk(_read_scoring_year_cases(spark, data_dir), _MODEL_KEY)
    with Warehouse.temporary(spark).transaction() as tx:
        return exports.publish_map_tiles(
            tx, ranked_df, read_table(spark, data_dir, "pipe_shapes")
        )


def inspection_plan_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-risk pipes within an inspection budget of 5% of the total network length."""
    scores_df, shapes_df = read_tables(spark, data_dir, "model_scores", "pipe_shapes")
    return risk.plan_inspections(
        filter_years(filter_valid_scores(scores_df), SPLIT_YEARS.score), shapes_df
    )


def calibrate_leak_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and calibrated probabilities, using isotonic regression fitted per model on the validation year."""
    steps_df = calibration.fit_isotonic_steps(
        filter_years(_read_cases(spark, data_dir), SPLIT_YEARS.validation)
    )
    calibrated_df = calibration.calibrate(
        filter_valid_scores(read_table(spark, data_dir, "model_scores")), steps_df
    )
    raw_probability = F.col("score").alias("leak_probability")
    return calibrated_df.select(
        "model_name", *PIPE_YEAR_KEY, raw_probability, "calibrated_probability"
    )


def publish_risk_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the test year and then the scoring year to one site, reading each release back via the site index."""
    site = Warehouse.temporary(spark)
    release_summaries = []
    for year in (SPLIT_YEARS.test, SPLIT_YEARS.score):
        exports.publish_site(
            site,
            *read_tables(spark, data_dir, "model_scores", "model_rows", "pipe_shapes"),
            year,
        )
        release_summaries.append(
            summarize_site(spark, str(site.root)).filter(F.col("scoring_year") == year)
        )
    return union_all(release_summaries)
