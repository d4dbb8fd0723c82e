"""DuckDB SQL equivalents of the ``spatial`` queries, using bounding boxes and distances instead of a grid index."""

from __future__ import annotations


def projection_cte(name: str, source: str) -> str:
    """Build a CTE that projects ``lon``/``lat`` to ``x``/``y`` in UTM zone 10N, dropping rows outside the zone."""
    return f"""
{name} AS (
    SELECT * EXCLUDE (n, e, t, xi, eta, a, radius),
        500000 + radius * (eta + list_sum([a[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS x,
        radius * (xi + list_sum([a[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS y
    FROM (
        SELECT *, 1 / (2 * 298.257222101::DOUBLE - 1) AS n, 2 * sqrt(n) / (1 + n) AS e,
            sinh(atanh(sin(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t,
            atan(t / cos(radians(lon + 123))) AS xi, atanh(sin(radians(lon + 123)) / sqrt(1 + t * t)) AS eta,
            [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180,
             13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440,
             61 * n ^ 3 / 240 - 103 * n ^ 4 / 140,
             49561 * n ^ 4 / 161280] AS a,
            0.9996 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius
        FROM {source} WHERE lon BETWEEN -126 AND -120 AND lat BETWEEN 0 AND 84
    )
)"""


def shapes_cte(pipes_table: str = "pipes") -> str:
    """Build CTEs for validated ``shapes`` and the ``vertices``, ``segments`` and ``lengths`` of valid geometries."""
    return f"""
parsed_shapes AS (
    SELECT pipe_id, if(json_valid(geom), geom, NULL)::JSON AS shape, shape ->> '$.geometry.type' AS kind,
        json_extract(shape, '$.geometry.coordinates') AS coordinates,
        CASE kind WHEN 'Point' THEN [[try_cast(coordinates AS DOUBLE[])]]
                  WHEN 'LineString' THEN [try_cast(coordinates AS DOUBLE[][])]
                  WHEN 'MultiLineString' THEN try_cast(coordinates AS DOUBLE[][][]) END AS lines
    FROM {pipes_table}
),
shapes AS (
    SELECT pipe_id, lines, kind,
        CASE WHEN json_type(shape) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN (shape ->> '$.type') IS DISTINCT FROM 'Feature' THEN 'not_feature'
             WHEN kind IS NULL OR NOT json_exists(shape, '$.geometry.coordinates') THEN 'no_geometry'
             WHEN list_bool_and([kind = 'Point' OR (len(line) >= 2) IS TRUE FOR line IN lines])
                 AND list_bool_and([(p[1] BETWEEN -126 AND -120 AND p[2] BETWEEN 0 AND 84) IS TRUE
                                    FOR p IN flatten(lines)]) THEN kind
             ELSE 'unusable' END AS verdict
    FROM parsed_shapes
),
positions AS (
    SELECT pipe_id, line_index, len(line) AS line_size, generate_subscripts(line, 1) AS place,
        unnest(line)[1] AS lon, unnest(line)[2] AS lat
    FROM (SELECT pipe_id, generate_subscripts(lines, 1) AS line_index, unnest(lines) AS line
          FROM shapes WHERE verdict = kind)
),
{projection_cte("vertices", "positions")},
segments AS (
    SELECT a.pipe_id, a.line_index::INTEGER AS line_index, a.place::INTEGER AS segment_index,
        a.x AS x1_m, a.y AS y1_m, b.x AS x2_m, b.y AS y2_m
    FROM vertices a JOIN vertices b
        ON a.pipe_id = b.pipe_id AND a.line_index = b.line_index AND b.place = if(a.line_size = 1, 1, a.place + 1)
),
lengths AS (
    SELECT pipe_id, sum(sqrt((x2_m - x1_m) ^ 2 + (y2_m - y1_m) ^ 2)) AS length_m FROM segments GROUP BY pipe_id
)"""


def matches_cte(
    pipes_table: str = "pipes", leaks_table: str = "leaks", reach_m: float = 25
) -> str:
    """Build CTEs for leak-pipe ``pairs`` within ``reach_m``, ``candidates`` ranked by distance, and ``matches``."""
    return f"""{shapes_cte(pipes_table)},
{projection_cte("points", f"(SELECT leak_id, leak_year, longitude AS lon, latitude AS lat FROM {leaks_table})")},
undirected AS (
    SELECT pipe_id, least([x1_m, y1_m], [x2_m, y2_m]) AS a, greatest([x1_m, y1_m], [x2_m, y2_m]) AS b,
        b[1] - a[1] AS dx, b[2] - a[2] AS dy
    FROM segments
),
pairs AS (
    SELECT leak_id, leak_year, pipe_id, min(distance) AS distance_m,
        installation_year IS NULL OR installation_year <= leak_year AS in_service
    FROM (
        SELECT *, greatest(0, ((x - a[1]) * dx + (y - a[2]) * dy) / nullif(dx * dx + dy * dy, 0)) AS t,
            if(t >= 1, sqrt((x - b[1]) ^ 2 + (y - b[2]) ^ 2), sqrt((x - a[1] - t * dx) ^ 2 + (y - a[2] - t * dy) ^ 2))
                AS distance
        FROM points JOIN undirected ON x BETWEEN a[1] - {reach_m} AND b[1] + {reach_m}
            AND y BETWEEN least(a[2], b[2]) - {reach_m} AND greatest(a[2], b[2]) + {reach_m}
    ) JOIN {pipes_table} USING (pipe_id)
    WHERE distance <= {reach_m}
    GROUP BY ALL
),
candidates AS (
    SELECT *, row_number() OVER (PARTITION BY leak_id ORDER BY distance_m, pipe_id) AS place
    FROM pairs WHERE in_service AND leak_year BETWEEN 2016 AND 2026
),
matches AS (SELECT leak_id, leak_year, pipe_id, distance_m FROM candidates WHERE place = 1 AND distance_m <= 25)"""


LEAK_POINTS = f"""
WITH {matches_cte()}
SELECT leak_id, x AS x_m, y AS y_m FROM leaks LEFT JOIN points USING (leak_id)"""

PIPE_SEGMENTS = f"WITH {shapes_cte()} SELECT * FROM segments"

SHAPE_AUDIT = f"""
WITH {shapes_cte()}
SELECT source_dataset, verdict, count(*) AS pipe_count,
    sum(len(flatten(lines))) FILTER (verdict = kind)::BIGINT AS vertex_count, sum(length_m) AS length_m
FROM pipes JOIN shapes USING (pipe_id) LEFT JOIN lengths USING (pipe_id) GROUP BY ALL"""

DESCRIBED_MATCHES = f"""
WITH {matches_cte()}
SELECT leak_id, leak_year, pipe_id, source_dataset, diameter_mm, installation_year, lining_material, material,
    lon AS pipe_lon, lat AS pipe_lat, longitude AS leak_longitude, latitude AS leak_latitude, distance_m
FROM matches JOIN pipes USING (pipe_id) JOIN leaks USING (leak_id, leak_year)"""

PAIRS_IN_RANGE = (
    f"WITH {matches_cte()} SELECT leak_id, pipe_id, distance_m, in_service FROM pairs"
)

UNMATCHED_LEAKS = f"""
WITH {matches_cte()}
SELECT leak_id, leak_year,
    CASE WHEN leak_year NOT BETWEEN 2016 AND 2026 THEN 'outside_period'
         WHEN leak_id NOT IN (SELECT leak_id FROM points) THEN 'outside_zone'
         WHEN leak_id NOT IN (SELECT leak_id FROM pairs) THEN 'no_pipe_in_range'
         ELSE 'not_yet_installed' END AS reason
FROM leaks ANTI JOIN matches USING (leak_id)"""

MATCHES_BY_RADIUS = f"""
WITH {matches_cte(reach_m=100)}
SELECT radius_m, (SELECT count(*) FROM leaks WHERE leak_year BETWEEN 2016 AND 2026) AS leaks_in_period,
    count(leak_id) AS matched_leaks,
    count(DISTINCT (pipe_id, leak_year)) FILTER (leak_id IS NOT NULL) AS leaking_pipe_years,
    avg(distance_m) AS avg_distance_m
FROM unnest([5, 10, 15, 25, 50, 100]) AS radii(radius_m) LEFT JOIN candidates ON place = 1 AND distance_m <= radius_m
GROUP BY radius_m"""

AMBIGUOUS_MATCHES = f"""
WITH {matches_cte()}
SELECT leak_id, a.pipe_id, a.distance_m, b.pipe_id AS runner_up_pipe_id, b.distance_m AS runner_up_distance_m,
    (SELECT count(*) FROM candidates c WHERE c.leak_id = a.leak_id) AS candidate_count
FROM candidates a JOIN candidates b USING (leak_id)
WHERE a.place = 1 AND b.place = 2 AND b.distance_m - a.distance_m <= 2"""

NEAREST_PIPES = f"WITH {matches_cte(reach_m=1e8)} SELECT leak_id, pipe_id, distance_m FROM candidates WHERE place = 1"

MATCH_SUMMARY = f"""
WITH {matches_cte()}
SELECT coalesce(leak_year::VARCHAR, 'all') AS period, count(*) AS leak_count, count(pipe_id) AS matched_leaks,
    min(distance_m) AS min_distance_m, avg(distance_m) AS avg_distance_m, max(distance_m) AS max_distance_m
FROM leaks LEFT JOIN matches USING (leak_id, leak_year) GROUP BY ROLLUP (leak_year)"""

NEARBY_LEAKS = f"""
WITH {matches_cte(reach_m=100)}
SELECT c.pipe_id, c.leak_year AS analysis_year, count(*) AS nearby_leaks,
    count(*) FILTER (m.pipe_id = c.pipe_id) AS own_leaks, count(*) FILTER (m.pipe_id <> c.pipe_id) AS neighbour_leaks
FROM candidates c LEFT JOIN matches m USING (leak_id) GROUP BY ALL"""

LEAK_RATES = f"""
WITH {matches_cte()}
SELECT *, 100 * leak_count / nullif(km_years, 0) AS leaks_per_100km_year
FROM (
    SELECT coalesce(material, 'Unknown') AS material, (floor(installation_year / 10) * 10)::INTEGER AS install_decade,
        count(*) AS pipe_count, coalesce(sum(leaks), 0)::BIGINT AS leak_count,
        sum(length_m / 1000 * (2027 - greatest(installation_year, 2016))) AS km_years
    FROM pipes JOIN lengths USING (pipe_id)
        LEFT JOIN (SELECT pipe_id, count(*) AS leaks FROM matches GROUP BY pipe_id) USING (pipe_id)
    WHERE installation_year IS NULL OR installation_year <= 2026
    GROUP BY ALL
)"""
