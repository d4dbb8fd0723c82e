"""DuckDB reference queries for ``features``."""

from __future__ import annotations

from mainwatch.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _render_for_columns(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    return separator.join(
        template.format(name=name, place=index) for index, name in enumerate(columns)
    )


_MEDIAN_FILL_TEMPLATE = "coalesce({name}, (SELECT median({name}) FROM train)) AS {name}"
_MODE_FILL_TEMPLATE = (
    "coalesce({name}, (SELECT {name} FROM train WHERE {name} IS NOT NULL "
    "GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"
)
_OPTIONAL_FEATURE_TEMPLATE = "if((SELECT count({name}) FROM train) > 0, [{name}], [])"
_SLOT_LOOKUP_TEMPLATE = (
    "(SELECT slot FROM slots WHERE block = {place} AND value = {name})"
)

_ROWS_CTE = f"""
labelled AS (
    SELECT * REPLACE ({_render_for_columns("if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE) AS {name}", NUMERIC_FEATURES)}),
        CASE WHEN analysis_year BETWEEN 2016 AND 2022 THEN 'train' WHEN analysis_year = 2023 THEN 'validation'
             WHEN analysis_year = 2024 THEN 'test' WHEN analysis_year = 2025 THEN 'score' ELSE 'unused' END AS split
    FROM model_rows WHERE leaks_next_year IN (0, 1)
),
train AS (SELECT * FROM labelled WHERE split = 'train'),
filled AS (SELECT * REPLACE ({_render_for_columns(_MEDIAN_FILL_TEMPLATE, NUMERIC_FEATURES)}, {_render_for_columns(_MODE_FILL_TEMPLATE, CATEGORICAL_FEATURES)}) FROM labelled),
slots AS (
    SELECT *, (row_number() OVER (ORDER BY block, value) - 1)::INTEGER AS slot
    FROM ({_render_for_columns("SELECT {place} AS block, {name} AS value FROM train", CATEGORICAL_FEATURES, " UNION ")})
    WHERE value IS NOT NULL
),
encoded AS (
    SELECT *, [{_render_for_columns(_SLOT_LOOKUP_TEMPLATE, CATEGORICAL_FEATURES)}] AS set_slots, (SELECT count(*) FROM slots)::INTEGER AS slot_count
    FROM filled
)"""

LEAK_RATE_BY_RECENCY = """
SELECT years_since_last_leak, count(*) AS row_count, sum(leaks_next_year)::BIGINT AS positives,
    avg(leaks_next_year) AS leak_rate,
    avg(leaks_next_year) / nullif(sum(sum(leaks_next_year)) OVER () / sum(count(*)) OVER (), 0) AS lift
FROM model_rows WHERE leaks_next_year IN (0, 1) GROUP BY years_since_last_leak"""

PREPARED_ROWS = f"""
WITH {_ROWS_CTE}
SELECT pipe_id, analysis_year, split, {_render_for_columns("{name}", NUMERIC_FEATURES)},
    {_render_for_columns("coalesce({name}, 'Unknown') AS {name}", CATEGORICAL_FEATURES)}, leaks_next_year
FROM labelled"""

CLASS_BALANCE = f"""
WITH {_ROWS_CTE}
SELECT split, count(*) AS row_count, count(*) FILTER (leaks_next_year = 1) AS positives,
    count(*) FILTER (leaks_next_year = 0) AS negatives, positives / row_count AS base_rate,
    if(positives = 0, 1, negatives / positives) AS class_ratio
FROM labelled GROUP BY split"""

CLASS_WEIGHTS = f"""
WITH {_ROWS_CTE}
SELECT pipe_id, analysis_year, leaks_next_year,
    if(leaks_next_year = 1, sum(1 - leaks_next_year) OVER () / sum(leaks_next_year) OVER (), 1) AS weight
FROM train"""

MEDIAN_FILLED = f"WITH {_ROWS_CTE} SELECT pipe_id, analysis_year, {', '.join(NUMERIC_FEATURES)} FROM filled"

MODE_FILLED = f"WITH {_ROWS_CTE} SELECT pipe_id, analysis_year, {', '.join(CATEGORICAL_FEATURES)} FROM filled"

INDICATOR_SLOTS = f"""
WITH {_ROWS_CTE}
SELECT pipe_id, analysis_year, set_slots[1] AS source_slot, set_slots[2] AS lining_slot, set_slots[3] AS material_slot,
    slot_count
FROM encoded"""

FEATURE_VECTORS = f"""
WITH {_ROWS_CTE}
SELECT pipe_id, analysis_year,
    flatten([{_render_for_columns(_OPTIONAL_FEATURE_TEMPLATE, NUMERIC_FEATURES)}])
        || [list_contains(set_slots, slot)::DOUBLE FOR slot IN range(slot_count)] AS features,
    leaks_next_year
FROM encoded"""

SURVIVAL_CURVES = """
SELECT coalesce(material, 'Unknown') AS material, pipe_age, count(*) AS at_risk,
    count(*) FILTER (leaked_that_year = 1) AS first_leaks, first_leaks / at_risk AS hazard,
    product(1 - hazard) OVER (PARTITION BY coalesce(material, 'Unknown') ORDER BY pipe_age) AS survival
FROM model_rows now
WHERE pipe_age >= 0 AND NOT EXISTS (
    FROM model_rows WHERE pipe_id = now.pipe_id AND analysis_year < now.analysis_year AND leaked_that_year = 1
)
GROUP BY 1, 2"""

_NUMERIC_VALUES_TEMPLATE = "SELECT year, '{name}' AS feature, nullif({name}::DOUBLE, 'NaN') AS value FROM compared"
_CATEGORICAL_VALUES_TEMPLATE = (
    "SELECT year, '{name}' AS feature, {name} AS value FROM compared"
)

FEATURE_DRIFT = f"""
WITH compared AS (
    SELECT *, if(analysis_year > 2022, analysis_year, 0) AS year FROM model_rows
    WHERE analysis_year > 2022 OR analysis_year >= 2016 AND leaks_next_year IN (0, 1)
),
numbers AS ({_render_for_columns(_NUMERIC_VALUES_TEMPLATE, NUMERIC_FEATURES, " UNION ALL ")}),
categories AS ({_render_for_columns(_CATEGORICAL_VALUES_TEMPLATE, CATEGORICAL_FEATURES, " UNION ALL ")}),
ordered AS (
    SELECT feature, list(value ORDER BY value) AS seen FROM numbers WHERE year = 0 AND value NOTNULL GROUP BY feature
),
cuts AS (
    SELECT feature, seen[1] AS low, seen[-1] AS high, [seen[(i * len(seen) + 9) // 10] FOR i IN range(1, 10)] AS cuts
    FROM ordered
),
binned AS (
    SELECT year, feature, if(value ISNULL, NULL, coalesce(len([1 FOR cut IN cuts IF cut < value]), 0))::VARCHAR AS bin,
        value NOTNULL AND coalesce(value NOT BETWEEN low AND high, true) AS unseen
    FROM numbers LEFT JOIN cuts USING (feature)
    UNION ALL SELECT year, feature, value,
        value NOTNULL AND NOT EXISTS (FROM categories WHERE year = 0 AND feature = c.feature AND value = c.value)
    FROM categories c
),
shares AS (
    SELECT feature, analysis_year, bin, count(*) FILTER (year > 0) AS rows, count(*) FILTER (unseen) AS unseen,
        greatest(rows / sum(rows) OVER whole, 0.0001) AS a,
        greatest((count(*) - rows) / sum(count(*) - rows) OVER whole, 0.0001) AS b
    FROM binned JOIN (SELECT DISTINCT analysis_year FROM compared WHERE year > 0) ON year IN (0, analysis_year)
    WHERE EXISTS (FROM compared WHERE year = 0)
    GROUP BY feature, analysis_year, bin WINDOW whole AS (PARTITION BY feature, analysis_year)
)
SELECT feature, analysis_year, sum(rows)::BIGINT AS row_count, sum(if(bin ISNULL, rows, 0))::BIGINT AS missing_count,
    sum(unseen)::BIGINT AS unseen_count, sum((a - b) * ln(a / b)) AS psi
FROM shares GROUP BY feature, analysis_year"""
