"""Parse raw fields into typed columns and track the values that fail to parse."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.json_text import extract_raw_value
from mainwatch.functions.json_values import exceeds_parser_limits
from mainwatch.operators.frames import with_expensive_columns
from mainwatch.session import ship_package

BAD_VALUES_COLUMN = "bad_values"
ROOT_JSON_PATH = "$"
PARSER_LIMITS_EXCEEDED = "exceeds_parser_limits"


class RejectedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class RawField(NamedTuple):
    """A field's source path, its raw text, and the parser (``form``) that converts it to a typed value."""

    path: str
    text: Column
    form: Callable[[Column], Column]


def with_typed_fields(df: DataFrame, record: Column, **fields: RawField) -> DataFrame:
    """Add a typed column per field, plus ``bad_values``, which lists the non-empty fields that failed to parse.

    ``record`` is the parsed ``raw_json``. If it is null due to a parser limit, the whole record is one bad value.
    """

    def error_if(is_invalid: Column, path: str, value: Column) -> Column:
        entry = F.struct(F.lit(path).alias("field"), value.alias("bad_value"))
        return F.when(is_invalid, F.array(entry)).otherwise(F.array())

    typed_columns = {name: field.form(field.text) for name, field in fields.items()}
    typed = with_expensive_columns(
        with_expensive_columns(
            df, _unread=exceeds_parser_limits(F.col("raw_json"), record)
        ),
        **typed_columns,
    )
    field_errors = [
        error_if(F.col(name).isNull() & (field.text != ""), field.path, field.text)
        for name, field in fields.items()
    ]
    parser_limit_error = error_if(
        F.col("_unread"), ROOT_JSON_PATH, F.lit(PARSER_LIMITS_EXCEEDED)
    )
    return typed.withColumn(
        BAD_VALUES_COLUMN, F.concat(parser_limit_error, *field_errors)
    ).drop("_unread")


def is_beyond_limits() -> Column:
    return F.array_contains(f"{BAD_VALUES_COLUMN}.field", ROOT_JSON_PATH)


def is_malformed() -> Column:
    return F.size(BAD_VALUES_COLUMN) > 0


def explode_bad_values(typed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per malformed value, with the given columns, ``raw_json``, ``field`` and ``bad_value``.

    The value is extracted from the raw JSON text so that it can be searched for in the source data.
    """
    ship_package(typed.sparkSession)

    @F.arrow_udf("string")
    def extract_raw_values(records: pa.Array, paths: pa.Array) -> pa.Array:
        record_path_pairs = zip(records.to_pylist(), paths.to_pylist(), strict=True)
        raw_values = (
            (
                PARSER_LIMITS_EXCEEDED
                if path == ROOT_JSON_PATH
                else extract_raw_value(record, path.split("."))
            )
            for record, path in record_path_pairs
        )
        return pa.array(
            [value.encode(errors="replace") for value in raw_values], pa.string()
        )

    bad_values = typed.select(*columns, "raw_json", F.inline(BAD_VALUES_COLUMN))
    return bad_values.withColumn("bad_value", extract_raw_values("raw_json", "field"))


def raise_if_any(violations: DataFrame, description: str) -> None:
    """Raise ``RejectedInputError`` with an example row if ``violations`` is not empty."""
    example = violations.first()
    if example is not None:
        raise RejectedInputError(
            f"Strict mode found {description}, for example {example.asDict(recursive=True)}"
        )
