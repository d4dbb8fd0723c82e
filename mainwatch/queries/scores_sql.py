"""DuckDB SQL equivalents of the ``scores`` queries, computed per row instead of from histograms or per-score aggregates."""

from __future__ import annotations

from mainwatch.queries.spatial_sql import shapes_cte


def _ranking_metrics_sql(group_by: str, cases: str = "cases") -> str:
    """Return SQL for ROC AUC (from the positives' average ranks) and average precision (from precision at each positive)."""
    return f"""
SELECT {group_by}, count(*) AS case_count, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    avg(score) AS mean_probability, avg(label) AS base_rate,
    (sum(label * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc,
    coalesce(avg(share_above) FILTER (label = 1), 0) AS average_precision,
    average_precision / nullif(base_rate, 0) AS lift
FROM (
    SELECT *, avg(label) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS share_above,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM {cases} WINDOW upwards AS (PARTITION BY {group_by} ORDER BY score)
) GROUP BY {group_by}"""


_CONFUSION_METRICS_SQL = """
    count(*) FILTER (label = 1 AND score >= threshold) AS tp, count(*) FILTER (label = 0 AND score < threshold) AS tn,
    count(*) FILTER (label = 0 AND score >= threshold) AS fp, count(*) FILTER (label = 1 AND score < threshold) AS fn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, tp + fp AS predicted_positive_count"""

_CASES_CTE = f"""
scores AS (
    SELECT *, leak_probability AS score FROM model_scores WHERE leak_probability BETWEEN 0 AND 1
),
cases AS (
    SELECT * REPLACE (coalesce(material, 'Unknown') AS material), leaks_next_year AS label,
        row_number() OVER (PARTITION BY model_name, analysis_year ORDER BY score DESC, pipe_id) AS risk_rank,
        count(*) OVER (PARTITION BY model_name, analysis_year) AS group_size
    FROM scores JOIN model_rows USING (pipe_id, analysis_year) WHERE leaks_next_year IN (0, 1)
),
sweep AS (
    SELECT model_name, threshold, {_CONFUSION_METRICS_SQL}
    FROM (SELECT *, unnest(range(1, 100)) / 100 AS threshold FROM cases WHERE analysis_year = 2023)
    GROUP BY model_name, threshold
),
best AS (SELECT * FROM sweep QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1),
evaluated AS (
    SELECT cases.*, threshold, (score >= threshold)::INTEGER AS flagged FROM cases JOIN best USING (model_name)
)"""

THRESHOLD_CURVES = f"WITH {_CASES_CTE} SELECT * FROM sweep"

BEST_THRESHOLDS = f"WITH {_CASES_CTE} SELECT * EXCLUDE (tp, tn, fp, fn) FROM best"

CONFUSION_CELLS = f"""
WITH {_CASES_CTE}
SELECT model_name, analysis_year, cell // 2 AS actual, cell % 2 AS predicted,
    count(*) FILTER (2 * label + (score >= 0.5)::INTEGER = cell) AS case_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS cell FROM cases) GROUP BY model_name, analysis_year, cell"""

CLASS_REPORT = f"""
WITH {_CASES_CTE},
classes AS (
    SELECT model_name, analysis_year, class, count(*) FILTER (label = class) AS support,
        count(*) FILTER (label = class AND predicted = class) AS correct,
        coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, (score >= 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class FROM cases)
    GROUP BY model_name, analysis_year, class
)
SELECT model_name, analysis_year, class::VARCHAR AS report_row, p AS "precision", r AS recall, f AS f1, support
FROM classes
UNION ALL SELECT model_name, analysis_year, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY ALL
UNION ALL SELECT model_name, analysis_year, 'weighted avg',
    weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support), sum(support)::BIGINT
FROM classes GROUP BY model_name, analysis_year
UNION ALL SELECT model_name, analysis_year, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY ALL"""

ROC_AUC = f"""
WITH {_CASES_CTE}
SELECT model_name, analysis_year, positives, negatives, roc_auc FROM ({_ranking_metrics_sql("model_name, analysis_year")})"""

AVERAGE_PRECISION = f"""
WITH {_CASES_CTE}
SELECT model_name, analysis_year, case_count, base_rate, average_precision, lift
FROM ({_ranking_metrics_sql("model_name, analysis_year")})"""

QUALITY_BY_MATERIAL = f"""
WITH {_CASES_CTE}
SELECT model_name, material, case_count, positives, mean_probability, roc_auc, average_precision
FROM ({_ranking_metrics_sql("model_name, material", "(FROM cases WHERE analysis_year = 2024)")})"""

CURVE_POINTS = f"""
WITH {_CASES_CTE}
SELECT DISTINCT model_name, analysis_year, score,
    (sum(label) OVER downwards)::BIGINT AS tp, (sum(1 - label) OVER downwards)::BIGINT AS fp,
    tp / (tp + fp) AS "precision",
    coalesce(tp / nullif(sum(label) OVER whole, 0), 0) AS recall,
    coalesce(fp / nullif(sum(1 - label) OVER whole, 0), 0) AS false_positive_rate
FROM cases
WINDOW whole AS (PARTITION BY model_name, analysis_year),
    downwards AS (PARTITION BY model_name, analysis_year ORDER BY score DESC)"""

LEAKS_IN_TOP_K = f"""
WITH {_CASES_CTE}
SELECT model_name, if(analysis_year = 2023, 'Validation', 'Test') AS split, requested_k,
    least(requested_k, count(*)) AS k, count(*) FILTER (label = 1 AND risk_rank <= requested_k) AS leaks_found,
    count(*) FILTER (label = 1) AS total_actual_leaks,
    leaks_found / k AS precision_at_k, coalesce(leaks_found / nullif(total_actual_leaks, 0), 0) AS recall_at_k,
    precision_at_k / nullif(avg(label), 0) AS lift_over_baseline
FROM (SELECT *, unnest([100, 250, 500, 1000, 2500, 5000, 10000]) AS requested_k FROM cases)
WHERE analysis_year IN (2023, 2024) GROUP BY model_name, analysis_year, requested_k"""

MODEL_COMPARISON = f"""
WITH {_CASES_CTE}
SELECT model_name, if(analysis_year = 2023, 'validation', 'test') AS split,
    counts.* EXCLUDE (model_name, analysis_year), roc_auc, average_precision, base_rate, lift,
    model_name = (SELECT model_name FROM best ORDER BY f1 DESC, model_name LIMIT 1) AS selected
FROM (
    SELECT model_name, analysis_year, threshold, {_CONFUSION_METRICS_SQL}
    FROM evaluated GROUP BY model_name, analysis_year, threshold
) AS counts JOIN ({_ranking_metrics_sql("model_name, analysis_year")}) USING (model_name, analysis_year)
WHERE analysis_year IN (2023, 2024)"""

DECILE_GAINS = f"""
WITH {_CASES_CTE}
SELECT *, coalesce(sum(positives) OVER (whole ORDER BY decile) / nullif(sum(positives) OVER whole, 0), 0)
    AS cumulative_recall
FROM (
    SELECT model_name, analysis_year, (1 + 10 * (risk_rank - 1) // group_size)::INTEGER AS decile,
        count(*) AS case_count, count(*) FILTER (label = 1) AS positives,
        avg(score) AS mean_probability, avg(label) AS leak_rate
    FROM cases GROUP BY ALL
) WINDOW whole AS (PARTITION BY model_name, analysis_year)"""

TOP_LIST_OVERLAPS = f"""
WITH {_CASES_CTE},
lists AS (
    SELECT model_name, k, list(pipe_id ORDER BY score DESC, pipe_id)[:k] AS top
    FROM (SELECT *, unnest([100, 1000, 5000]) AS k FROM scores WHERE analysis_year = 2025) GROUP BY model_name, k
)
SELECT a.model_name AS model_a, b.model_name AS model_b, k, len(a.top) AS size_a, len(b.top) AS size_b,
    len(list_intersect(a.top, b.top)) AS shared_pipes, shared_pipes / list_unique(a.top || b.top) AS jaccard
FROM lists a JOIN lists b USING (k) WHERE a.model_name < b.model_name"""

PREDICTION_COUNTS = f"""
WITH {_CASES_CTE}
SELECT model_name, if(flagged = 1, 'predicted_leak', 'predicted_no_leak') AS prediction, threshold,
    count(*) AS pipe_count
FROM evaluated WHERE analysis_year = 2025 GROUP BY ALL"""

RISK_LIST = f"""
WITH {_CASES_CTE}
SELECT model_name, pipe_id, analysis_year, coalesce(source_dataset, 'Unknown') AS source_dataset, diameter_mm,
    installation_year, coalesce(lining_material, 'Unknown') AS lining_material, material,
    nullif(lon, 'nan') AS lon, nullif(lat, 'nan') AS lat, pipe_age, leaked_that_year, leak_count_that_year,
    years_since_last_leak, most_recent_leak_year, nullif(nearest_leak_distance_m, 'nan') AS nearest_leak_distance_m,
    nullif(average_leak_distance_m, 'nan') AS average_leak_distance_m,
    score AS leak_probability_next_year, flagged AS predicted_leak_next_year, risk_rank
FROM evaluated WHERE analysis_year = 2025"""

# Each zoom level is computed independently. A segment intersects a tile in its bounding box
# unless all of the tile's corners are on the same side of the segment.
MAP_TILE_SUMMARIES = f"""
WITH {shapes_cte("pipe_shapes")},
mapped AS (
    SELECT *, 2 ^ zoom * (lon + 180) / 360 AS x, 2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2 AS y
    FROM (SELECT *, unnest(range(10, 16))::INTEGER AS zoom FROM positions)
),
pieces AS (
    SELECT pipe_id, zoom, x, y, lag(x, 1, x) OVER line AS x0, lag(y, 1, y) OVER line AS y0 FROM mapped
    WINDOW line AS (PARTITION BY pipe_id, zoom, line_index ORDER BY place)
),
touched AS (
    SELECT DISTINCT pipe_id, zoom, tile_x::INTEGER AS tile_x, tile_y::INTEGER AS tile_y FROM (
        SELECT *, [(x - x0) * (tile_y + it % 2 - y0) - (y - y0) * (tile_x + it // 2 - x0) FOR it IN range(4)] AS sides
        FROM pieces, generate_series(floor(least(x, x0))::BIGINT, floor(greatest(x, x0))::BIGINT) across(tile_x),
            generate_series(floor(least(y, y0))::BIGINT, floor(greatest(y, y0))::BIGINT) down(tile_y)
    ) WHERE list_min(sides) <= 0 AND list_max(sides) >= 0
)
SELECT model_name, zoom, tile_x, tile_y, count(*) AS pipe_count,
    count(*) FILTER (predicted_leak_next_year = 1) AS flagged_count,
    avg(leak_probability_next_year) AS mean_probability, max(leak_probability_next_year) AS max_probability,
    arg_min(pipe_id, risk_rank) AS top_pipe_id
FROM ({RISK_LIST}) JOIN touched USING (pipe_id) GROUP BY ALL"""

TOP_RISKS = f"""
SELECT model_name, risk_rank::INTEGER AS array_index, pipe_id, risk_rank, material, years_since_last_leak,
    leak_probability_next_year, predicted_leak_next_year, 19 AS field_count
FROM ({RISK_LIST}) WHERE risk_rank <= 5000"""

INSPECTION_PLAN = f"""
WITH {_CASES_CTE}, {shapes_cte("pipe_shapes")}
SELECT model_name, pipe_id, row_number() OVER riskiest AS plan_rank, length_m,
    sum(length_m) OVER riskiest AS cumulative_length_m
FROM scores JOIN lengths USING (pipe_id) WHERE analysis_year = 2025
WINDOW riskiest AS (PARTITION BY model_name ORDER BY score DESC, pipe_id)
QUALIFY cumulative_length_m <= 0.05 * sum(length_m) OVER (PARTITION BY model_name)"""

# Isotonic regression via the max-min formula: fit(s) = max over a <= s of min over b >= s of the mean label on [a, b].
CALIBRATED_SCORES = """
WITH used AS (FROM model_scores WHERE leak_probability BETWEEN 0 AND 1),
levels AS (
    SELECT model_name, leak_probability AS score, count(*) AS cases, sum(leaks_next_year) AS leaks,
        sum(cases) OVER upwards AS cases_through, sum(leaks) OVER upwards AS leaks_through
    FROM used JOIN model_rows USING (pipe_id, analysis_year) WHERE analysis_year = 2023 AND leaks_next_year IN (0, 1)
    GROUP BY model_name, leak_probability WINDOW upwards AS (PARTITION BY model_name ORDER BY leak_probability)
),
means AS (
    SELECT model_name, b.score,
        min((b.leaks_through - a.leaks_through + a.leaks) / (b.cases_through - a.cases_through + a.cases))
            OVER (PARTITION BY model_name, a.score ORDER BY b.score DESC) AS least
    FROM levels a JOIN levels b USING (model_name) WHERE a.score <= b.score
),
fitted AS (
    SELECT model_name, if(score = min(score) OVER (PARTITION BY model_name), 0, score) AS leak_probability,
        max(least) AS calibrated_probability
    FROM means GROUP BY model_name, score
)
SELECT model_name, pipe_id, analysis_year, used.leak_probability, calibrated_probability
FROM used ASOF JOIN fitted USING (model_name, leak_probability)"""
