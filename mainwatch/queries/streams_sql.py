"""DuckDB SQL equivalents of the ``streams`` queries, computing each final table in one batch over the full input."""

from __future__ import annotations

from mainwatch.queries.feeds_sql import (
    MAINS_CTE,
    REQUESTS_CTE,
    RESPONSES_CTE,
    canonical_json_sql,
)
from mainwatch.queries.spatial_sql import matches_cte

_LIVE_CTE = f"{REQUESTS_CTE}, live AS (SELECT *, id AS leak_id FROM reports WHERE feed = 'current')"

LANDED_RECORDS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, record_index, dataset, fetched_at, {canonical_json_sql("raw_json")} AS raw_json FROM landed"""

LIVE_LEAKS = (
    f"WITH {_LIVE_CTE} SELECT DISTINCT leak_year, longitude, latitude, geom FROM live"
)

LINKED_REPORTS = f"""
WITH {MAINS_CTE}, {_LIVE_CTE}, {matches_cte("clean_pipes", "live")}
SELECT id AS request_id, leak_year, pipe_id, distance_m FROM live LEFT JOIN matches USING (leak_id, leak_year)"""

DAILY_REPORTS = f"""
WITH {_LIVE_CTE}
SELECT timezone('UTC', opened_at)::DATE AS report_day, count(*) AS report_count,
    count(DISTINCT (longitude, latitude)) AS place_count,
    count(*) FILTER (imported_at > opened_at + INTERVAL 72 HOUR) AS late_reports
FROM live GROUP BY ALL"""

EPISODES = f"""
WITH {_LIVE_CTE},
starts AS (
    SELECT DISTINCT longitude, latitude, opened_at AS started_at FROM live a
    WHERE NOT EXISTS (
        FROM live b WHERE a.longitude = b.longitude AND a.latitude = b.latitude
            AND b.opened_at < a.opened_at AND b.opened_at >= a.opened_at - INTERVAL 72 HOUR
    )
)
SELECT s.longitude, s.latitude, started_at, max(opened_at) AS ended_at, count(*) AS report_count
FROM live r ASOF JOIN starts s ON r.longitude = s.longitude AND r.latitude = s.latitude AND opened_at >= started_at
GROUP BY ALL"""

PIPE_LEAK_STATE = f"""
WITH {matches_cte()}
SELECT pipe_id, count(*) AS leak_count, count(DISTINCT leak_year)::INTEGER AS leak_years,
    min(leak_year) AS first_leak_year, max(leak_year) AS most_recent_leak_year,
    count(*) FILTER (leak_year = latest) AS latest_year_leaks, min(distance_m) AS nearest_leak_distance_m
FROM (SELECT *, max(leak_year) OVER (PARTITION BY pipe_id) AS latest FROM matches) GROUP BY pipe_id"""
