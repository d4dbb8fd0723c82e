"""Helpers for comparing tables and building small test inputs. All records returned by the builders are synthetic."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa

from mainwatch.operators.frames import create_local_df
from mainwatch.sources.tables import RAW_RECORD_SCHEMA, SCHEMAS

LOADED_AT = datetime(2027, 1, 5, 9, tzinfo=UTC)
ABSENT = object()


def open_duckdb(data_dir):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _value_sort_key(value, digits):
    if isinstance(value, list | tuple):
        return [_value_sort_key(item, digits) for item in value]
    return value is not None, (
        round(value, digits) if isinstance(value, float) else value
    )


def _row_sort_key(row):
    """Sort by coarsely rounded values to limit the effect of floating-point noise, breaking ties at higher precision."""
    return _value_sort_key(row, 4), _value_sort_key(row, 9)


def _is_close(actual, expected):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows_equal(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    differences = [
        pair for pair in zip(actual, expected, strict=True) if not _is_close(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first (actual, expected): {differences[0]}"


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows."""

    def get_column_types(table):
        return [
            (
                field.name,
                [field.type.value_type] if pa.types.is_list(field.type) else field.type,
            )
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_rows_equal(
        *(zip(*table.to_pydict().values(), strict=True) for table in (actual, expected))
    )


def normalize_raw_json(table):
    """Return the Arrow table with its ``raw_json`` column, if present, converted to canonical JSON."""
    if "raw_json" not in table.column_names:
        return table
    normalized = [
        json.dumps(json.loads(text, parse_int=float), sort_keys=True)
        for text in table["raw_json"].to_pylist()
    ]
    return table.set_column(
        table.column_names.index("raw_json"),
        "raw_json",
        pa.array(normalized, pa.string()),
    )


def collect_as_dicts(df):
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_published_files(snapshot, name, pattern):
    """List the files of a published dataset that match ``pattern``, sorted by name."""
    (folder,) = snapshot.folders(name)
    return sorted(Path(urlparse(folder).path).glob(pattern))


def _record(defaults, overrides):
    return json.dumps(
        {
            key: value
            for key, value in (defaults | overrides).items()
            if value is not ABSENT
        }
    )


def feature(coordinates, geometry_type="LineString"):
    return {
        "type": "Feature",
        "geometry": {"type": geometry_type, "coordinates": coordinates},
        "properties": {},
    }


def make_water_main_record(**overrides):
    defaults = {
        "diameter_mm": 150,
        "installation_date": "January 1, 1962",
        "lining_material": "",
        "material": "Cast iron",
        "geo_point_2d": {"lon": -123.1, "lat": 45.25},
        "geom": feature([[-123.1005, 45.25], [-123.0995, 45.25]]),
    }
    return _record(defaults, overrides)


def make_request_record(opened_at="2018-03-04T09:30:00-08:00", **overrides):
    defaults = {
        "department": "ENG - Waterworks Operations",
        "service_request_type": "Water Leak Case",
        "closure_reason": "Service provided",
        "service_request_open_timestamp": opened_at,
        "longitude": -123.1,
        "latitude": 45.2501,
    }
    return _record(defaults, overrides)


def make_raw_df(spark, records, imported_at=LOADED_AT, first_id=1):
    return create_local_df(
        spark,
        [
            (record_id, raw_json, imported_at)
            for record_id, raw_json in enumerate(records, first_id)
        ],
        RAW_RECORD_SCHEMA,
    )


def make_pipes_df(spark, geometries):
    """Build pipes of unknown age from ``{pipe_id: geometry}``, where a geometry is a JSON string or serializable value."""
    json_by_id = {
        pipe_id: geom if isinstance(geom, str) else json.dumps(geom)
        for pipe_id, geom in geometries.items()
    }
    rows = [
        (pipe_id, "distribution", 150, None, None, "PVC", -123.0, 45.0, geom_json)
        for pipe_id, geom_json in json_by_id.items()
    ]
    return create_local_df(spark, rows, SCHEMAS["pipes"])


def pairwise_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def reference_average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def generate_export_body(rng):
    """Generate a random export body: a bare or wrapped JSON array whose strings contain JSON delimiters.

    About half of the bodies are corrupted at one position.
    """

    def random_value(depth):
        kind = rng.randrange(3 if depth else 1)
        if kind == 0:
            return rng.choice(
                [None, True, -1.5e-7, 10, "", "\\", '",[', "é},{", '\\"]', "a:\n"]
            )
        items = [random_value(depth - 1) for _ in range(rng.randrange(4))]
        return (
            items
            if kind == 1
            else {rng.choice(["results", "a,b", '"']): item for item in items}
        )

    def random_json(depth):
        items = (
            [random_value(depth) for _ in range(rng.randrange(7))]
            if rng.random() < 0.8
            else random_value(depth)
        )
        return json.dumps(
            items, indent=rng.choice([None, None, 0]), ensure_ascii=rng.random() < 0.5
        )

    members = (
        f'"{rng.choice(["results", "other"])}" :{random_json(2)}'
        for _ in range(rng.randrange(4))
    )
    body = random_json(3) if rng.random() < 0.4 else f" {{{','.join(members)}}}\n"
    offset = rng.randrange(len(body) + 1)
    corrupted = (
        body[:offset]
        + rng.choice(["", *'[]{},:"\\1'])
        + body[offset + rng.choice([0, 1, 1, len(body)]) :]
    )
    return rng.choice([body, corrupted])


def reference_parse_export(body):
    """Parse an export body with Python's ``json`` module and return its parse status and records."""
    try:
        value = json.loads(body)
    except ValueError:
        return "not_json", []
    shape, items = (
        ("results", value.get("results"))
        if isinstance(value, dict)
        else ("list", value)
    )
    return (shape, items) if isinstance(items, list) else ("bad_shape", [])
