"""Strict parsers that convert raw feed strings to typed values.

Each ``as_*`` function returns null for text that does not match its format. Values are validated with a regex
before casting because Spark's casts accept more than the feeds allow, such as a bare year for a date or ``1d`` for
a number. Results are independent of the session time zone and ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LONG_DATE_PATTERN = r"\A[A-Z][a-z]+ \d\d?, (?!0000)\d{4}\z"
_LOCAL_DATETIME_PATTERN = rf"\A{_ISO_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_SECONDS_PER_DAY = 86_400


def as_text(text: Column) -> Column:
    """Convert empty strings to null, preserving the case and whitespace of all other values."""
    return F.nullif(text, F.lit(""))


def as_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def as_decimal(text: Column) -> Column:
    """Parse a finite number as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def as_date(text: Column) -> Column:
    """A real day, written ``1962-01-31`` or ``January 31, 1962``."""
    iso_date = F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))
    return iso_date.when(
        text.rlike(_LONG_DATE_PATTERN), F.try_to_date(text, "MMMM d, yyyy")
    )


def as_instant(text: Column) -> Column:
    """Parse a valid timestamp with an optional ``Z`` or offset suffix, defaulting to UTC."""
    zoned_text = F.when(
        text.rlike(rf"{_LOCAL_DATETIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text
    )
    return zoned_text.when(
        text.rlike(rf"{_LOCAL_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def to_local_date(timestamp: Column, time_zone: str = "UTC") -> Column:
    """Return the date of a timestamp in ``time_zone``."""
    local_timestamp = (
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_timestamp) / _SECONDS_PER_DAY).cast("int")
    )
