"""Tests for export files and records at the JSON parser's limits. All inputs, including malformed ones, are synthetic."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F
from mainwatch.queries import feeds
from tests.support import LOADED_AT, make_water_main_record

STRAY_COMMA_BODIES = [
    "[1,2],",
    "[,1]",
    "[1,]",
    "[1, ,2]",
    '{"results":[,1]}',
    '{"results":[1,]}',
    ",[1]",
    ",",
    "",
    " ",
]


def test_large_archived_responses_are_read_without_losing_records(spark, tmp_path):
    record = make_water_main_record(note="x" * 10_000)
    body = F.concat(
        F.lit("["),
        F.repeat(F.lit(f"{record},"), F.col("response_id") - 1),
        F.lit(f"{record}]"),
    )
    responses_df = spark.range(2_500, 15_001, 12_500).toDF("response_id")
    metadata = {
        "dataset": F.lit("distribution_mains"),
        "fetched_at": F.lit(LOADED_AT),
        "http_status": F.lit(200),
    }
    responses_df.withColumns(metadata | {"body": body}).write.parquet(
        str(tmp_path / "export_responses.parquet")
    )
    parsed_df = feeds.read_main_export_files(spark, str(tmp_path))
    assert dict(parsed_df.groupBy("response_id").count().collect()) == {
        2_500: 2_500,
        15_000: 15_000,
    }


def make_boundary_records(make_record, make_location_fields):
    """Build records at the parser's limits: five parseable, three valid but unparseable, and one invalid JSON."""

    def nested_array(depth):
        return "[" * depth + "]" * depth

    parseable = [
        ("note", nested_array(1_100)),
        ("note", nested_array(20_000)),
        ("note", "1" * 5_000),
        ("geom", nested_array(999)),
    ]
    parseable.append(("lining_material", json.dumps("x" * 21_000_000)))
    unparseable = [
        ("geom", nested_array(1_100)),
        ("geom", nested_array(50_000)),
        ("k" * 60_000, "1"),
        ("note", nested_array(2_000)[1:]),
    ]
    cases = enumerate(parseable + unparseable)
    return [
        make_record(**make_location_fields(-123 - index / 100) | {key: "@"}).replace(
            '"@"', value
        )
        for index, (key, value) in cases
    ]
