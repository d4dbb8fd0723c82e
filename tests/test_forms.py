"""Tests for type conversion and JSON parsing. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from mainwatch.functions import forms
from mainwatch.functions.json_values import (
    to_canonical_json,
    may_contain_string,
    parse_object,
    parse_value,
)
from mainwatch.operators.frames import create_local_df
from tests.support import collect_as_dicts


def assert_column_function_results(spark, column_fn, expected):
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    actual = collect_as_dicts(
        input_df.select("text", column_fn(F.col("text")).alias("value"))
    )
    assert {row["text"]: row["value"] for row in actual} == expected


def test_integer_parsing(spark):
    valid = {"150": 150, " +7 ": 7, "-007": -7, "2147483647": 2**31 - 1}
    assert_column_function_results(
        spark,
        forms.as_integer,
        valid
        | dict.fromkeys(["2147483648", "150.0", "1e2", "150 mm", "1 5", "-", "", None]),
    )


def test_decimal_parsing(spark):
    valid = {"-123.5": -123.5, " 49.25 ": 49.25, "1E-3": 0.001, ".5": 0.5, "7": 7.0}
    assert_column_function_results(
        spark,
        forms.as_decimal,
        valid
        | dict.fromkeys(
            ["49,25", "NaN", "Infinity", "1e999", "1d", "0x1p3", "true", ""]
        ),
    )


def test_date_parsing(spark):
    valid = {
        "1962-01-31": date(1962, 1, 31),
        "January 31, 1962": date(1962, 1, 31),
        "May 05, 1890": date(1890, 5, 5),
    }
    invalid = [
        "1962",
        "1962-1-3",
        "1962-02-30",
        "February 30, 1962",
        "Jan 31, 1962",
        "1962-01-31T00:00",
        "0000-01-01",
    ]
    assert_column_function_results(spark, forms.as_date, valid | dict.fromkeys(invalid))


def test_timestamp_parsing(spark):
    valid = {
        "2020-12-31T20:00:00-08:00": datetime(2021, 1, 1, 4, tzinfo=UTC),
        "2020-06-01 10:00:00": datetime(2020, 6, 1, 10, tzinfo=UTC),
        "2020-06-01T10:00:00.123456789Z": datetime(
            2020, 6, 1, 10, 0, 0, 123456, tzinfo=UTC
        ),
    }
    invalid = [
        "2020-06-01",
        "2020-06-01T10:00",
        "2021-02-29T10:00:00Z",
        "2020-06-01T24:00:00",
        "2020-06-01 10:00:00 PST",
    ]
    assert_column_function_results(
        spark, forms.as_instant, valid | dict.fromkeys(invalid)
    )


def test_to_local_date_uses_given_time_zone(spark):
    def make_date_parser(time_zone):
        return lambda text: forms.to_local_date(forms.as_instant(text), time_zone)

    new_year = "2020-12-31T20:00:00-08:00"
    before_epoch = "1969-12-31T23:59:59.5Z"
    assert_column_function_results(
        spark,
        make_date_parser("UTC"),
        {new_year: date(2021, 1, 1), before_epoch: date(1969, 12, 31)},
    )
    assert_column_function_results(
        spark, make_date_parser("America/Los_Angeles"), {new_year: date(2020, 12, 31)}
    )


def test_parse_value_requires_single_complete_json_value(spark):
    valid = {
        "[1]\n": "[1]",
        "null": "null",
        '"ok"': '"ok"',
        '{"a": 1, "a": 2}': '{"a":2}',
    }
    invalid = [
        "[1] x",
        "[1][2]",
        "[1]]",
        "[1],2",
        "[1,",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "",
        " ",
        None,
    ]
    assert_column_function_results(
        spark, lambda text: F.to_json(parse_value(text)), valid | dict.fromkeys(invalid)
    )


def test_parse_object_requires_single_complete_json_object(spark):
    valid = {'{"a": 1.50}': True, "{}": True, ' {"b": [1]} ': True}
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},"b":2',
        '{"a": 1, "b": {"c"',
        '[{"a": 1}]',
        "null",
        "5",
        '""',
        "",
        None,
    ]
    assert_column_function_results(
        spark,
        lambda text: parse_object(text, "a string").isNotNull(),
        valid | dict.fromkeys(invalid, False),
    )


def test_equivalent_json_has_same_canonical_form(spark):
    equivalent_inputs = [
        '{"b": [100, 0.00001], "a": "é 1.0"}',
        '{"a":"\\u00e9 1.0","b":[100.00,1e-05]}',
        '{"b":[1e2,0.000010],"a":"é 1.0"}',
    ]
    expected = dict.fromkeys(equivalent_inputs, '{"a":"é 1.0","b":[100,0.00001]}') | {
        "[1e300, -0.0, 1e-30]": "[1.0E300,0,1.0E-30]"
    }
    assert_column_function_results(
        spark, lambda text: to_canonical_json(parse_value(text)), expected
    )
    assert all(
        json.loads(text) == json.loads(canonical)
        for text, canonical in expected.items()
    )


def test_may_contain_string_handles_unicode_escapes(spark):
    expected = {
        '{"a": "Leak"}': True,
        '{"a": "\\u004ceak"}': True,
        '{"a": "Flood"}': False,
    }
    assert_column_function_results(
        spark, lambda text: may_contain_string(text, "Leak"), expected
    )
