"""Tests for threshold and ranking metrics on worked examples, and for approximate metrics against exact values."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from mainwatch.operators import estimates, ranking, thresholds
from mainwatch.operators.cases import filter_valid_scores
from mainwatch.operators.frames import create_local_df
from mainwatch.queries import scores, scores_sql
from tests.support import reference_average_precision, pairwise_auc, get_executed_plan

GROUP_COLUMNS = ["model_name"]


def make_predictions_df(spark, **models):
    rows = [
        (name, pipe_id, int(label), float(score))
        for name, (labels, model_scores) in models.items()
        for pipe_id, (label, score) in enumerate(zip(labels, model_scores, strict=True))
    ]
    return create_local_df(
        spark, rows, "model_name string, pipe_id long, label int, score double"
    )


def collect_by_model(df):
    return {row.model_name: row for row in df.collect()}


@pytest.fixture
def worked(spark):
    return make_predictions_df(
        spark, m=([1, 0, 1, 0, 0, 1, 0, 0], [0.9, 0.8, 0.7, 0.7, 0.4, 0.3, 0.2, 0.1])
    )


def test_classification_metrics_at_threshold(worked):
    metrics = thresholds.with_classification_metrics(
        thresholds.compute_confusion_counts(worked, 0.5)
    ).first()
    assert tuple(metrics) == (2, 3, 2, 1, 1 / 2, 2 / 3, 4 / 7, 4)


def test_f1_ties_select_lowest_threshold(worked):
    best = thresholds.select_best_thresholds(
        thresholds.sweep_thresholds(worked, GROUP_COLUMNS), GROUP_COLUMNS
    ).first()
    assert (best.threshold, best.f1) == (0.21, 2 / 3)


def test_threshold_comparison_is_inclusive_and_exact(spark):
    grid_scores = np.arange(101) / 100
    boundary_scores = np.concatenate([grid_scores, np.nextafter(grid_scores[1:], 0)])
    sweep = thresholds.sweep_thresholds(
        make_predictions_df(spark, m=(np.ones(len(boundary_scores)), boundary_scores)),
        GROUP_COLUMNS,
    ).collect()
    assert {row.threshold: row.tp for row in sweep} == {
        step / 100: (boundary_scores >= step / 100).sum() for step in range(1, 100)
    }


def test_f1_is_compared_exactly_when_doubles_are_equal(spark):
    counts = [("m", 0.1, 3 * 10**10, 1, 0), ("m", 0.2, 3 * 10**10 + 1, 1, 0)]
    sweep_df = thresholds.with_classification_metrics(
        create_local_df(
            spark,
            counts,
            "model_name string, threshold double, tp long, fp long, fn long",
        )
    )
    assert sweep_df.select("f1").distinct().count() == 1
    assert (
        thresholds.select_best_thresholds(sweep_df, GROUP_COLUMNS).first().threshold
        == 0.2
    )


def test_ranking_metrics(worked):
    row = ranking.ranking_metrics(worked, GROUP_COLUMNS).first()
    assert (
        row.roc_auc,
        row.average_precision,
        row.base_rate,
        row.lift,
    ) == pytest.approx((0.7, 2 / 3, 3 / 8, 16 / 9))
    assert row.roc_auc == pytest.approx(
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            worked
        )
    )


def test_top_k_is_capped_at_row_count(worked):
    actual = sorted(
        ranking.leaks_in_top_k(worked, GROUP_COLUMNS, [3, 100])
        .drop("model_name")
        .collect()
    )
    assert actual == [
        pytest.approx((3, 3, 2, 3, 2 / 3, 2 / 3, 16 / 9)),
        pytest.approx((100, 8, 3, 3, 3 / 8, 1, 1)),
    ]


def test_groups_with_single_class_or_constant_score(spark):
    predictions_df = make_predictions_df(
        spark,
        dry=([0, 0], [0.2, 0.9]),
        wet=([1, 1], [0.2, 0.9]),
        flat=([1, 0, 0, 0], [0.29] * 4),
    )
    exact = {
        name: (row.roc_auc, row.average_precision, row.lift)
        for name, row in collect_by_model(
            ranking.ranking_metrics(predictions_df, GROUP_COLUMNS)
        ).items()
    }
    assert exact == {
        "dry": (None, 0, None),
        "wet": (None, 1, 1),
        "flat": (0.5, 0.25, 1),
    }
    estimated = collect_by_model(
        estimates.estimate_ranking_metrics(predictions_df, GROUP_COLUMNS)
    )
    assert {name: row[-2:] for name, row in estimated.items()} == {
        name: metrics[:2] for name, metrics in exact.items()
    }
    assert estimates.bootstrap_roc_auc(predictions_df, GROUP_COLUMNS).collect() == [
        ("flat", 1, 3, 0.5, 0, 0.5, 0.5)
    ]
    assert (
        collect_by_model(
            thresholds.select_best_thresholds(
                thresholds.sweep_thresholds(predictions_df, GROUP_COLUMNS),
                GROUP_COLUMNS,
            )
        )["dry"].threshold
        == 0.01
    )


def test_filter_valid_scores_keeps_only_probabilities(spark):
    scores_df = create_local_df(
        spark,
        [(score,) for score in (0.0, 1.0, -0.1, 1.1, np.nan, None)],
        "leak_probability double",
    )
    assert [row.score for row in filter_valid_scores(scores_df).collect()] == [0, 1]


@pytest.fixture(scope="module")
def awkward():
    """Return edge cases for fixed-width binning: tightly clustered scores, ties, and positives only at the top ranks."""
    rng = np.random.default_rng(3)
    risk = rng.normal(size=20_000)
    labels = rng.random(len(risk)) < 1 / (1 + np.exp(1.5 - 2 * risk))
    smooth_scores = 1 / (1 + np.exp(-risk))
    return {
        "smooth": (labels, smooth_scores),
        "bunched": (labels, 0.5 + smooth_scores * 1e-11),
        "tied": (labels, np.where(risk < 0.5, 0.3, smooth_scores.round(3))),
        "rare": ((risk > 3) & (rng.random(len(risk)) < 0.5), smooth_scores),
    }


@pytest.mark.usefixtures("many_partitions")
def test_exact_and_approx_metrics_on_edge_case_scores(spark, awkward):
    predictions_df = make_predictions_df(spark, **awkward)
    exact = collect_by_model(ranking.ranking_metrics(predictions_df, GROUP_COLUMNS))
    estimated = collect_by_model(
        estimates.estimate_ranking_metrics(predictions_df, GROUP_COLUMNS)
    )
    for name, labels_and_scores in awkward.items():
        expected = pairwise_auc(*labels_and_scores), reference_average_precision(
            *labels_and_scores
        )
        assert (exact[name].roc_auc, exact[name].average_precision) == pytest.approx(
            expected
        )
        assert estimated[name][-2:] == pytest.approx(expected, abs=0.002)


def test_approx_ranking_metrics_match_sql_within_tolerance(spark, data_dir, duck):
    exact = duck.sql(
        f"FROM ({scores_sql.ROC_AUC}) NATURAL JOIN ({scores_sql.AVERAGE_PRECISION})"
    )
    expected = exact.select(
        "model_name, analysis_year, case_count, positives, roc_auc, average_precision"
    ).fetchall()
    actual = scores.approx_ranking_metrics(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == [
        pytest.approx(row, abs=0.005) for row in sorted(expected)
    ]


def delong_standard_error(labels, model_scores):
    concordance = (
        np.sign(model_scores[labels == 1, None] - model_scores[labels == 0]) + 1
    ) / 2
    return np.sqrt(
        sum(
            concordance.mean(axis=axis).var(ddof=1) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
    )


def assert_interval_matches_delong(row, labels, model_scores):
    auc = pairwise_auc(labels, model_scores)
    std_error = delong_standard_error(labels, model_scores)
    assert (row.positives, row.negatives, row.roc_auc) == pytest.approx(
        (labels.sum(), (labels == 0).sum(), auc)
    )
    assert row.std_error == pytest.approx(std_error, rel=0.2)
    assert (row.low, row.high) == pytest.approx(
        (auc - 1.96 * std_error, auc + 1.96 * std_error), abs=std_error + 1e-12
    )


def test_bootstrap_across_multiple_score_bands_matches_delong(spark, awkward):
    actual = collect_by_model(
        estimates.bootstrap_roc_auc(
            make_predictions_df(spark, **awkward), GROUP_COLUMNS, positives_per_band=300
        )
    )
    for name in ("smooth", "tied"):
        assert_interval_matches_delong(actual[name], *awkward[name])


def test_bootstrap_intervals_match_delong_and_are_deterministic(spark, data_dir, duck):
    predictions_pdf = duck.sql(
        "SELECT * FROM model_scores JOIN model_rows USING (pipe_id, analysis_year) "
        "WHERE analysis_year = 2024 AND leak_probability BETWEEN 0 AND 1 AND leaks_next_year IN (0, 1)"
    ).df()
    predictions_by_model = {
        name: pdf
        for name, pdf in predictions_pdf.groupby("model_name")
        if pdf.leaks_next_year.nunique() == 2
    }
    actual = collect_by_model(scores.roc_auc_interval(spark, data_dir))
    assert (
        actual == collect_by_model(scores.roc_auc_interval(spark, data_dir))
        and actual.keys() == predictions_by_model.keys()
    )
    for name, pdf in predictions_by_model.items():
        if pdf.leaks_next_year.sum() >= 10:
            assert_interval_matches_delong(
                actual[name],
                pdf.leaks_next_year.to_numpy(),
                pdf.leak_probability.to_numpy(),
            )


@pytest.mark.parametrize(
    "report",
    [
        scores.average_precision_lift,
        scores.confusion_counts,
        scores.per_class_report,
        scores.precision_recall_points,
        scores.risk_decile_gains,
        scores.roc_auc_by_year,
        scores.approx_ranking_metrics,
    ],
)
def test_outcome_join_does_not_broadcast_even_small_inputs(
    spark, small_dir, monkeypatch, report
):
    join_outcomes, plans = scores.join_outcomes, []

    def join_and_capture_plan(*dfs):
        joined_df = join_outcomes(*dfs)
        plans.append(get_executed_plan(joined_df))
        return joined_df

    monkeypatch.setattr(scores, "join_outcomes", join_and_capture_plan)
    report(spark, small_dir)
    assert plans and not any("Broadcast" in plan for plan in plans)
