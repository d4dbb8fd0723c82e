"""Check that each query with a reference SQL statement returns the same result as DuckDB."""

import pytest

from mainwatch.queries import (
    features,
    features_sql,
    feeds,
    feeds_sql,
    scores,
    scores_sql,
    spatial,
    spatial_sql,
    streams,
    streams_sql,
)
from tests.support import assert_tables_equal

QUERY_TO_SQL = {
    feeds.clean_leak_requests: feeds_sql.DISTINCT_LEAKS,
    feeds.clean_water_mains: feeds_sql.PIPE_REGISTER,
    feeds.filter_source_requests: feeds_sql.WATER_LEAK_CASES,
    feeds.validate_export_responses: feeds_sql.RESPONSE_VERDICTS,
    feeds.read_main_export_files: feeds_sql.TYPED_MAIN_EXPORTS,
    feeds.type_request_records: feeds_sql.TYPED_REQUESTS,
    feeds.type_main_records: feeds_sql.TYPED_MAINS,
    feeds.find_bad_values: feeds_sql.BAD_VALUES,
    feeds.request_drop_reasons: feeds_sql.REQUEST_OUTCOMES,
    feeds.repeat_reports_by_place: feeds_sql.REPEATED_LOCATIONS,
    feeds.pipes_in_both_feeds: feeds_sql.CROSS_FEED_DUPLICATES,
    feeds.merge_new_requests: feeds_sql.MERGED_LEAKS,
    feeds.carry_pipe_ids_across_reloads: feeds_sql.PIPE_ID_CHANGES,
    spatial.link_leaks_to_pipes: spatial_sql.DESCRIBED_MATCHES,
    spatial.project_leak_points: spatial_sql.LEAK_POINTS,
    spatial.project_pipe_segments: spatial_sql.PIPE_SEGMENTS,
    spatial.audit_pipe_shapes: spatial_sql.SHAPE_AUDIT,
    spatial.pipes_within_radius: spatial_sql.PAIRS_IN_RANGE,
    spatial.unmatched_leak_reasons: spatial_sql.UNMATCHED_LEAKS,
    spatial.match_radius_sensitivity: spatial_sql.MATCHES_BY_RADIUS,
    spatial.ambiguous_matches: spatial_sql.AMBIGUOUS_MATCHES,
    spatial.nearest_pipe_any_distance: spatial_sql.NEAREST_PIPES,
    spatial.match_summary_by_year: spatial_sql.MATCH_SUMMARY,
    spatial.leak_rate_by_material: spatial_sql.LEAK_RATES,
    spatial.nearby_leak_counts: spatial_sql.NEARBY_LEAKS,
    features.repeat_leak_rates: features_sql.LEAK_RATE_BY_RECENCY,
    features.prepare_features: features_sql.PREPARED_ROWS,
    features.class_balance_by_split: features_sql.CLASS_BALANCE,
    features.balanced_class_weights: features_sql.CLASS_WEIGHTS,
    features.impute_training_medians: features_sql.MEDIAN_FILLED,
    features.impute_training_modes: features_sql.MODE_FILLED,
    features.one_hot_categories: features_sql.INDICATOR_SLOTS,
    features.encoded_feature_vectors: features_sql.FEATURE_VECTORS,
    scores.threshold_sweep: scores_sql.THRESHOLD_CURVES,
    scores.best_threshold: scores_sql.BEST_THRESHOLDS,
    scores.confusion_counts: scores_sql.CONFUSION_CELLS,
    scores.per_class_report: scores_sql.CLASS_REPORT,
    scores.roc_auc_by_year: scores_sql.ROC_AUC,
    scores.average_precision_lift: scores_sql.AVERAGE_PRECISION,
    scores.top_k_report: scores_sql.LEAKS_IN_TOP_K,
    scores.evaluation_report: scores_sql.MODEL_COMPARISON,
    scores.precision_recall_points: scores_sql.CURVE_POINTS,
    scores.ranking_quality_by_material: scores_sql.QUALITY_BY_MATERIAL,
    scores.export_risk_list: scores_sql.RISK_LIST,
    scores.export_top_risk_json: scores_sql.TOP_RISKS,
    scores.build_risk_map_tiles: scores_sql.MAP_TILE_SUMMARIES,
    scores.prediction_summary: scores_sql.PREDICTION_COUNTS,
    scores.risk_decile_gains: scores_sql.DECILE_GAINS,
    scores.top_risk_agreement: scores_sql.TOP_LIST_OVERLAPS,
    scores.inspection_plan_by_length: scores_sql.INSPECTION_PLAN,
    scores.calibrate_leak_probabilities: scores_sql.CALIBRATED_SCORES,
    features.feature_drift_report: features_sql.FEATURE_DRIFT,
    features.pipe_survival_curves: features_sql.SURVIVAL_CURVES,
    streams.stream_clean_leaks: streams_sql.LIVE_LEAKS,
    streams.stream_link_requests: streams_sql.LINKED_REPORTS,
    streams.stream_daily_leak_reports: streams_sql.DAILY_REPORTS,
    streams.stream_leak_episodes: streams_sql.EPISODES,
    streams.stream_pipe_leak_state: streams_sql.PIPE_LEAK_STATE,
}


@pytest.mark.parametrize("query", QUERY_TO_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, result, duck):
    assert_tables_equal(result, duck.sql(QUERY_TO_SQL[query]).to_arrow_table())
