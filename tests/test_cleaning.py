"""Tests for cleaning the raw feeds. All records, including malformed ones, are synthetic."""

import json

import pytest

from mainwatch.operators import requests
from mainwatch.queries import feeds, feeds_sql
from tests.support import ABSENT, make_raw_df, make_request_record


def test_request_outcome_uses_first_matching_rule(spark):
    expected = {
        None: "not_object",
        "[]": "not_object",
        make_request_record()[:-1]: "not_object",
        "{}": "other_type",
        make_request_record(
            service_request_type="Water Leak Case ", note="Water Leak Case"
        ): "other_type",
        make_request_record(
            "pending", closure_reason="Dispatched to Crew"
        ): "other_closure",
        make_request_record("", latitude="45,25"): "malformed",
        make_request_record(None, latitude=None): "no_time",
        make_request_record(longitude=""): "no_place",
        make_request_record(longitude=" -123.1 ", department=ABSENT): "kept",
    }
    parsed_df = requests.parse_requests(make_raw_df(spark, expected))
    assert (
        dict(parsed_df.select("raw_json", requests.request_outcome()).collect())
        == expected
    )


def test_dispatched_requests_pass_source_filter_but_are_not_leak_reports(spark):
    escaped = make_request_record().replace("Water Leak", "Water\\u0020Leak")
    raw_df = make_raw_df(
        spark,
        [
            make_request_record(closure_reason="Dispatched to Crew"),
            make_request_record(department="Parks"),
            escaped,
        ],
    )
    assert sorted(row.id for row in requests.filter_raw_requests(raw_df).collect()) == [
        1,
        3,
    ]
    assert sorted(
        row.id for row in requests.extract_leak_reports(raw_df).collect()
    ) == [2, 3]


def test_approx_distinct_locations_are_within_five_percent(spark, data_dir, duck):
    exact = {
        period: counts
        for period, *counts in duck.sql(feeds_sql.EXACT_LOCATION_COUNTS).fetchall()
    }
    actual = feeds.approx_distinct_leak_places(spark, data_dir).collect()
    assert {row.period for row in actual} == set(exact)
    for row in actual:
        report_count, location_count = exact[row.period]
        assert row.report_count == report_count and row.approx_places == pytest.approx(
            location_count, rel=0.05, abs=2
        )


def test_overall_estimate_is_returned_when_there_are_no_reports(spark):
    assert requests.estimate_distinct_locations(
        requests.extract_leak_reports(make_raw_df(spark, ["{}"]))
    ).collect() == [("all", 0, 0)]
