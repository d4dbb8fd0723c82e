"""DuckDB SQL equivalents of the ``history`` queries, joining matches directly instead of using window functions."""

from __future__ import annotations

from mainwatch.queries.feeds_sql import MAINS_CTE, REQUESTS_CTE, RESPONSES_CTE
from mainwatch.queries.spatial_sql import matches_cte


def _pipe_years_sql(pipes: str = "pipes") -> str:
    return f"""
SELECT pipe_id, year::INTEGER AS analysis_year, source_dataset, diameter_mm, installation_year, lining_material,
    material, lon, lat, analysis_year - installation_year AS pipe_age
FROM {pipes} JOIN range(2016, 2027) AS years(year) ON coalesce(installation_year, 0) <= year"""


def _history_sql(pipes: str = "pipes", matches: str = "matches") -> str:
    """Return SQL for each pipe-year's leak history features and label. The label is null in the final year."""
    return f"""
SELECT p.*, (leak_count > 0)::INTEGER AS leaked_that_year, leak_count AS leak_count_that_year,
    analysis_year - latest AS years_since_last_leak, latest AS most_recent_leak_year,
    nearest AS nearest_leak_distance_m, average AS average_leak_distance_m,
    if(analysis_year < 2026, (next_count > 0)::INTEGER, NULL) AS leaks_next_year
FROM ({_pipe_years_sql(pipes)}) p JOIN (
    SELECT pipe_id, analysis_year,
        count(*) FILTER (leak_year = analysis_year) AS leak_count,
        count(*) FILTER (leak_year = analysis_year + 1) AS next_count,
        max(leak_year) FILTER (leak_year <= analysis_year) AS latest,
        min(distance_m) FILTER (leak_year = analysis_year) AS nearest,
        avg(distance_m) FILTER (leak_year = analysis_year) AS average
    FROM ({_pipe_years_sql(pipes)}) LEFT JOIN {matches} USING (pipe_id) GROUP BY ALL
) USING (pipe_id, analysis_year)"""


_HISTORY_CTE = f"{matches_cte()}, history AS ({_history_sql()})"
_FROM_RAW_CTE = f"{MAINS_CTE}, {REQUESTS_CTE}, {matches_cte('clean_pipes', 'clean_leaks')}, history AS ({_history_sql('clean_pipes')})"

PIPE_YEARS = _pipe_years_sql()

LEAKING_PIPE_YEARS = f"""
WITH {_HISTORY_CTE}
SELECT pipe_id, analysis_year, leak_count_that_year, nearest_leak_distance_m, average_leak_distance_m
FROM history WHERE leaked_that_year = 1"""

LEAK_HISTORY = f"WITH {_HISTORY_CTE} SELECT * EXCLUDE leaks_next_year FROM history"

NEXT_YEAR_LABELS = f"""
WITH {_HISTORY_CTE}
SELECT pipe_id, analysis_year, leaked_that_year, leaks_next_year FROM history WHERE analysis_year < 2026"""

MODEL_TABLE = f"WITH {_HISTORY_CTE} SELECT * FROM history WHERE analysis_year < 2026"

MODEL_TABLE_FROM_RAW = (
    f"WITH {_FROM_RAW_CTE} SELECT * FROM history WHERE analysis_year < 2026"
)

_LEAK_CASE_PREDICATE = """(raw_json ->> '$.department') = 'ENG - Waterworks Operations'
    AND (raw_json ->> '$.service_request_type') = 'Water Leak Case'
    AND (raw_json ->> '$.closure_reason') IN ('Service provided', 'Dispatched to Crew')"""
_LANDED_FEED_TEMPLATE = """raw_{0} AS (
    SELECT row_number() OVER (ORDER BY response_id, record_index) AS id, raw_json, fetched_at AS imported_at
    FROM landed WHERE dataset = '{0}' AND {1}
)"""

MODEL_TABLE_FROM_DOWNLOADS = f"""
WITH {RESPONSES_CTE},
{_LANDED_FEED_TEMPLATE.format("distribution_mains", "true")}, {_LANDED_FEED_TEMPLATE.format("transmission_mains", "true")},
{_LANDED_FEED_TEMPLATE.format("requests_archive", _LEAK_CASE_PREDICATE)}, {_LANDED_FEED_TEMPLATE.format("requests_current", _LEAK_CASE_PREDICATE)},
{_FROM_RAW_CTE}
SELECT * FROM history WHERE analysis_year < 2026"""

STAGE_COUNTS = f"""
WITH {_FROM_RAW_CTE}
SELECT 'raw_distribution_mains' AS stage, count(*) AS row_count FROM raw_distribution_mains
UNION ALL SELECT 'raw_transmission_mains', count(*) FROM raw_transmission_mains
UNION ALL SELECT 'raw_requests_archive', count(*) FROM raw_requests_archive
UNION ALL SELECT 'raw_requests_current', count(*) FROM raw_requests_current
UNION ALL SELECT 'clean_pipes', count(*) FROM clean_pipes
UNION ALL SELECT 'clean_leaks', count(*) FROM clean_leaks
UNION ALL SELECT 'matches', count(*) FROM matches
UNION ALL SELECT 'leaking_pipe_years', count(DISTINCT (pipe_id, leak_year)) FROM matches
UNION ALL SELECT 'pipe_years', count(*) FROM history
UNION ALL SELECT 'model_table', count(leaks_next_year) FROM history"""

YEARLY_SUMMARY = f"""
WITH {_HISTORY_CTE}
SELECT analysis_year, count(*) AS pipe_year_rows, sum(leaked_that_year)::BIGINT AS pipe_years_with_leak,
    sum(leak_count_that_year)::BIGINT AS total_matched_leaks
FROM history GROUP BY ALL"""

FLAG_COUNTS = f"""
WITH {_HISTORY_CTE}
SELECT flag_name, flag_value, count(*) AS row_count
FROM (UNPIVOT history ON leaked_that_year, leaks_next_year INTO NAME flag_name VALUE flag_value) GROUP BY ALL"""

ROWS_CHANGED_BY_LATE_LEAKS = f"""
WITH {_HISTORY_CTE}, earlier AS ({_history_sql(matches="(FROM matches WHERE leak_year <> 2021)")})
SELECT pipe_id, analysis_year, h.leaked_that_year, h.leak_count_that_year, h.years_since_last_leak,
    h.most_recent_leak_year, h.nearest_leak_distance_m, h.average_leak_distance_m, h.leaks_next_year
FROM history h JOIN earlier e USING (pipe_id, analysis_year)
WHERE (h.leak_count_that_year, h.most_recent_leak_year, h.nearest_leak_distance_m, h.leaks_next_year)
    IS DISTINCT FROM (e.leak_count_that_year, e.most_recent_leak_year, e.nearest_leak_distance_m, e.leaks_next_year)"""
