"""Tests for ingesting downloaded exports. All response bodies, including malformed ones, are synthetic."""

import json

import pytest

from mainwatch.operators.frames import create_local_df
from mainwatch.queries import feeds, feeds_sql, streams, streams_sql
from mainwatch.sources.tables import SCHEMAS
from tests.support import LOADED_AT, assert_tables_equal, normalize_raw_json


def make_responses_df(spark, *responses):
    rows = [
        (response_id, dataset, LOADED_AT, status, body)
        for response_id, (dataset, status, body) in enumerate(responses, 1)
    ]
    return create_local_df(spark, rows, SCHEMAS["export_responses"])


def test_imported_records_match_sql(spark, data_dir, duck):
    imported_df = feeds.import_exports(spark, data_dir)
    expected = duck.sql(feeds_sql.NUMBERED_RECORDS).to_arrow_table()
    assert_tables_equal(
        normalize_raw_json(imported_df.drop("imported_at").toArrow()),
        normalize_raw_json(expected),
    )
    assert imported_df.select("imported_at").distinct().dropna().count() == 1


def test_streamed_records_match_sql(spark, data_dir, duck):
    expected = duck.sql(streams_sql.LANDED_RECORDS).to_arrow_table()
    assert_tables_equal(
        normalize_raw_json(streams.stream_land_exports(spark, data_dir).toArrow()),
        normalize_raw_json(expected),
    )
