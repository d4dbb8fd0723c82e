"""DuckDB SQL equivalents of the ``feeds`` queries. Names ending in ``_CTE`` are WITH clause fragments."""

from __future__ import annotations

from mainwatch.columns import PIPE_ATTRIBUTES
from mainwatch.queries.spatial_sql import shapes_cte


def canonical_json_sql(json_expr: str) -> str:
    """Return SQL that canonicalizes a JSON value: sorted keys, no spaces, and no ``.0`` on whole numbers."""
    return rf"""regexp_replace(json_normalize({json_expr}), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g')"""


def _parse_integer_sql(text_expr: str) -> str:
    return rf"if(regexp_full_match({text_expr}, '\s*[+-]?\d+\s*'), try_cast({text_expr} AS INTEGER), NULL)"


def _parse_decimal_sql(text_expr: str) -> str:
    cast_expr = f"try_cast({text_expr} AS DOUBLE)"
    is_numeric = rf"regexp_full_match({text_expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    return f"if({is_numeric} AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _bad_values_sql(field_to_column: dict[str, str]) -> str:
    check_exprs = (
        f"if({column} IS NULL AND {column}_text <> '', {{field: '{field}', bad_value: {column}_text}}, NULL)"
        for field, column in field_to_column.items()
    )
    return f"list_filter([{', '.join(check_exprs)}], lambda it: it IS NOT NULL)"


_MAIN_FIELDS = {
    "diameter_mm": "diameter_mm",
    "installation_date": "installation_date",
    "geo_point_2d.lon": "lon",
    "geo_point_2d.lat": "lat",
}
_REQUEST_FIELDS = {
    "service_request_open_timestamp": "opened_at",
    "longitude": "longitude",
    "latitude": "latitude",
}
_PARSE_RECORD_SQL = "if(json_valid(raw_json), raw_json, NULL)::JSON AS record"


def _typed_mains_cte(source: str) -> str:
    return rf"""
main_texts AS (
    SELECT *, {_PARSE_RECORD_SQL},
        record ->> '$.diameter_mm' AS diameter_mm_text, record ->> '$.installation_date' AS installation_date_text,
        record ->> '$.geo_point_2d.lon' AS lon_text, record ->> '$.geo_point_2d.lat' AS lat_text
    FROM {source}
),
typed_mains AS (
    SELECT *, {_parse_integer_sql("diameter_mm_text")} AS diameter_mm,
        try_strptime(installation_date_text, ['%Y-%m-%d', '%B %d, %Y'])::DATE AS installation_date,
        nullif(record ->> '$.lining_material', '') AS lining_material,
        nullif(record ->> '$.material', '') AS material,
        {_parse_decimal_sql("lon_text")} AS lon,
        {_parse_decimal_sql("lat_text")} AS lat,
        if(json_exists(record, '$.geom'), coalesce({canonical_json_sql("json_extract(record, '$.geom')")}, 'null'), NULL)
            AS geom,
        {_bad_values_sql(_MAIN_FIELDS)} AS bad_values
    FROM main_texts
)"""


RESPONSES_CTE = """
classified AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
        CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 399 THEN 'http_error'
             WHEN document IS NULL THEN 'not_json'
             WHEN json_type(document) = 'ARRAY' THEN 'list'
             WHEN json_type(document, '$.results') = 'ARRAY' THEN 'results'
             ELSE 'bad_shape' END AS verdict,
        CASE verdict WHEN 'list' THEN json_extract(document, '$[*]')
                     WHEN 'results' THEN json_extract(document, '$.results[*]') END AS records
    FROM export_responses
),
landed AS (
    SELECT response_id, dataset, fetched_at, generate_subscripts(records, 1)::INTEGER AS record_index,
        coalesce(unnest(records)::VARCHAR, 'null') AS raw_json
    FROM classified
)"""

REQUESTS_CTE = rf"""
request_texts AS (
    SELECT *, {_PARSE_RECORD_SQL}, record ->> '$.service_request_open_timestamp' AS opened_at_text,
        record ->> '$.longitude' AS longitude_text, record ->> '$.latitude' AS latitude_text
    FROM (SELECT 'archive' AS feed, * FROM raw_requests_archive UNION ALL SELECT 'current', * FROM raw_requests_current)
),
typed_requests AS (
    SELECT *, record ->> '$.service_request_type' AS service_request_type,
        record ->> '$.closure_reason' AS closure_reason,
        if(regexp_full_match(opened_at_text, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'),
           timezone('UTC', try_cast(opened_at_text AS TIMESTAMP)), NULL) AS unshifted,
        if(unshifted IS NOT NULL AND regexp_matches(opened_at_text, '[+-]\d\d:\d\d$'),
           try_cast(opened_at_text AS TIMESTAMPTZ), unshifted) AS opened_at,
        {_parse_decimal_sql("longitude_text")} AS longitude,
        {_parse_decimal_sql("latitude_text")} AS latitude,
        CASE json_type(record, '$.geom') = 'NULL' WHEN true THEN 'null' WHEN false THEN 'value' ELSE 'absent' END
            AS geom_state,
        {_bad_values_sql(_REQUEST_FIELDS)} AS bad_values,
        CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN service_request_type IS DISTINCT FROM 'Water Leak Case' THEN 'other_type'
             WHEN closure_reason IS DISTINCT FROM 'Service provided' THEN 'other_closure'
             WHEN len(bad_values) > 0 THEN 'malformed'
             WHEN opened_at IS NULL THEN 'no_time'
             WHEN longitude IS NULL OR latitude IS NULL THEN 'no_place'
             ELSE 'kept' END AS outcome
    FROM request_texts
),
reports AS (
    SELECT feed, id, imported_at, opened_at, year(timezone('UTC', opened_at))::INTEGER AS leak_year,
        longitude, latitude,
        CASE geom_state WHEN 'null' THEN 'null'
            WHEN 'value' THEN {canonical_json_sql("json_extract(record, '$.geom')")}
            ELSE {canonical_json_sql("json_object('type', 'Point', 'coordinates', [longitude, latitude])")} END AS geom
    FROM typed_requests WHERE outcome = 'kept'
),
clean_leaks AS (
    SELECT row_number() OVER (ORDER BY leak_year, longitude, latitude, geom) AS leak_id, *
    FROM (SELECT DISTINCT leak_year, longitude, latitude, geom FROM reports)
)"""

MAINS_CTE = f"""
raw_mains AS (
    SELECT 'distribution' AS source_dataset, * FROM raw_distribution_mains
    UNION ALL SELECT 'transmission', * FROM raw_transmission_mains
),
{_typed_mains_cte("raw_mains")},
clean_pipes AS (
    SELECT row_number() OVER (ORDER BY source_dataset, first_id) AS pipe_id, * EXCLUDE first_id
    FROM (
        SELECT source_dataset, diameter_mm, year(installation_date)::INTEGER AS installation_year, lining_material,
            material, lon, lat, geom, min(id) AS first_id, count(*) AS record_count
        FROM typed_mains
        WHERE geom IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND len(bad_values) = 0
        GROUP BY ALL
    )
)"""

RESPONSE_VERDICTS = f"""
WITH {RESPONSES_CTE}
SELECT response_id, dataset, verdict, len(records)::INTEGER AS record_count FROM classified"""

NUMBERED_RECORDS = f"""
WITH {RESPONSES_CTE}
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY response_id, record_index) AS id,
    response_id, record_index, {canonical_json_sql("raw_json")} AS raw_json
FROM landed"""

TYPED_MAIN_EXPORTS = f"""
WITH {RESPONSES_CTE}, {_typed_mains_cte("landed")}
SELECT response_id, record_index, replace(dataset, '_mains', '') AS source_dataset, diameter_mm, installation_date,
    lining_material, material, lon, lat, len(bad_values) > 0 AS has_malformed
FROM typed_mains
WHERE dataset IN ('distribution_mains', 'transmission_mains')
    AND geom IS NOT NULL AND json_exists(record, '$.geo_point_2d')"""

WATER_LEAK_CASES = f"""
WITH {REQUESTS_CTE}
SELECT feed, id, closure_reason, raw_json FROM typed_requests
WHERE (record ->> '$.department') = 'ENG - Waterworks Operations' AND service_request_type = 'Water Leak Case'
    AND closure_reason IN ('Service provided', 'Dispatched to Crew')"""

TYPED_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT feed, id, service_request_type, closure_reason, opened_at, longitude, latitude, geom_state FROM typed_requests"""

TYPED_MAINS = f"""
WITH {MAINS_CTE}
SELECT source_dataset, id, diameter_mm, installation_date, lining_material, material, lon, lat,
    geom IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND len(bad_values) = 0 AS registered
FROM typed_mains"""

BAD_VALUES = f"""
WITH {REQUESTS_CTE}, {MAINS_CTE}
SELECT 'raw_requests_' || feed AS table_name, id, unnest(bad_values, recursive := true) FROM typed_requests
UNION ALL SELECT 'raw_' || source_dataset || '_mains', id, unnest(bad_values, recursive := true) FROM typed_mains"""

REQUEST_OUTCOMES = f"""
WITH {REQUESTS_CTE}
SELECT feed, outcome, count(*) AS record_count, count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM typed_requests GROUP BY feed, outcome"""

REPEATED_LOCATIONS = f"""
WITH {REQUESTS_CTE}
SELECT leak_year, longitude, latitude,
    count(*) FILTER (feed = 'archive') AS archive_reports, count(*) FILTER (feed = 'current') AS current_reports,
    count(DISTINCT opened_at) AS distinct_times,
    count(DISTINCT (feed, opened_at)) - count(DISTINCT opened_at) AS times_in_both,
    min(opened_at) AS first_opened_at, max(opened_at) AS last_opened_at
FROM reports GROUP BY leak_year, longitude, latitude HAVING count(*) >= 2"""

EXACT_LOCATION_COUNTS = f"""
WITH {REQUESTS_CTE}
SELECT coalesce(leak_year::VARCHAR, 'all') AS period, count(*) AS report_count,
    count(DISTINCT (longitude, latitude)) AS places
FROM reports GROUP BY ROLLUP (leak_year)"""

DISTINCT_LEAKS = f"WITH {REQUESTS_CTE} SELECT * FROM clean_leaks"

PIPE_REGISTER = f"WITH {MAINS_CTE} SELECT * EXCLUDE record_count FROM clean_pipes"

CROSS_FEED_DUPLICATES = f"""
WITH {MAINS_CTE}
SELECT d.pipe_id AS distribution_pipe_id, t.pipe_id AS transmission_pipe_id, lon, lat,
    d.record_count + t.record_count AS record_count
FROM clean_pipes d JOIN clean_pipes t USING (lon, lat, geom)
WHERE d.source_dataset = 'distribution' AND t.source_dataset = 'transmission'
    AND (d.diameter_mm, d.installation_year, d.lining_material, d.material)
        IS NOT DISTINCT FROM (t.diameter_mm, t.installation_year, t.lining_material, t.material)"""

MERGED_LEAKS = f"""
WITH {REQUESTS_CTE}
SELECT row_number() OVER (ORDER BY added_in, leak_year, longitude, latitude, geom) AS leak_id, *
FROM (
    SELECT leak_year, longitude, latitude, geom,
        min(if(feed = 'archive', 0, year(timezone('UTC', imported_at))))::INTEGER AS added_in,
        count(*) AS report_count, max(imported_at) AS last_imported_at
    FROM reports GROUP BY ALL
)"""


def _count_differences_sql(*columns: str) -> str:
    return " + ".join(
        f"(earlier.{name} IS DISTINCT FROM later.{name})::INTEGER" for name in columns
    )


# Negate the second load's pipe IDs so geometries from both loads can be measured together without ID collisions.
PIPE_ID_CHANGES = f"""
WITH first_load AS ({PIPE_REGISTER}),
second_load AS (
    WITH raw_distribution_mains AS (FROM reload_distribution_mains),
        raw_transmission_mains AS (FROM reload_transmission_mains)
    SELECT * REPLACE (-pipe_id AS pipe_id) FROM ({PIPE_REGISTER})
),
versions AS (
    SELECT * EXCLUDE pipe_id, max(pipe_id) AS pipe_id, min(pipe_id) AS twin
    FROM (FROM first_load UNION ALL FROM second_load) GROUP BY ALL
),
unpaired AS (FROM versions WHERE pipe_id = twin),
{shapes_cte("unpaired")},
gaps AS (
    SELECT child, parent, max(distance) AS gap FROM (
        SELECT child, parent, min(sqrt((x - x1_m - t * dx) ^ 2 + (y - y1_m - t * dy) ^ 2)) AS distance FROM (
            SELECT v.pipe_id AS child, s.pipe_id AS parent, x, y, x1_m, y1_m, x2_m - x1_m AS dx, y2_m - y1_m AS dy,
                least(1, greatest(0, ((x - x1_m) * dx + (y - y1_m) * dy) / nullif(dx * dx + dy * dy, 0))) AS t
            FROM vertices v JOIN segments s ON v.pipe_id < 0 AND s.pipe_id > 0
        ) GROUP BY child, parent, x, y
    ) GROUP BY ALL
),
descents AS (
    SELECT later.pipe_id AS child, earlier.pipe_id AS parent, later.geom = earlier.geom AS same_shape,
        {_count_differences_sql(*PIPE_ATTRIBUTES, "lon", "lat", "geom")} AS differences
    FROM unpaired later JOIN unpaired earlier USING (source_dataset)
    LEFT JOIN gaps ON gaps.child = later.pipe_id AND gaps.parent = earlier.pipe_id
    WHERE later.pipe_id < 0 AND earlier.pipe_id > 0
        AND ({_count_differences_sql("lon", "lat", "geom")} = 0 OR gap <= if({_count_differences_sql(*PIPE_ATTRIBUTES)} = 0, 5, 2))
    QUALIFY row_number() OVER (PARTITION BY later.pipe_id ORDER BY differences, earlier.pipe_id) = 1
),
fates AS (
    SELECT parent, -pipe_id AS reloaded, parent IS NOT NULL AND row_number() OVER claims = 1 AS inherits,
        CASE WHEN parent IS NULL THEN 'new' WHEN count(*) OVER (PARTITION BY parent) > 1 THEN 'split'
             WHEN same_shape THEN 'corrected' ELSE 'redrawn' END AS change
    FROM unpaired LEFT JOIN descents ON child = pipe_id LEFT JOIN lengths USING (pipe_id) WHERE pipe_id < 0
    WINDOW claims AS (PARTITION BY parent ORDER BY differences, round(100 * length_m) DESC, -pipe_id)
)
SELECT pipe_id, pipe_id AS previous_pipe_id, -twin AS reload_pipe_id, 'unchanged' AS change
FROM versions WHERE pipe_id <> twin
UNION ALL SELECT pipe_id, pipe_id, NULL, 'retired' FROM unpaired ANTI JOIN fates ON parent = pipe_id WHERE pipe_id > 0
UNION ALL SELECT parent, parent, reloaded, change FROM fates WHERE inherits
UNION ALL SELECT (SELECT count(*) FROM first_load) + row_number() OVER (ORDER BY reloaded), parent, reloaded, change
FROM fates WHERE NOT inherits"""
