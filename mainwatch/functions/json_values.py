"""Strict JSON parsing that distinguishes a missing key from a JSON null.

Spark's parsers stop after the first value and ignore trailing content, so they accept a download that was truncated
and restarted. Both parsers here wrap the text in an envelope and check that its end sentinel is reached.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED = str(2**31 - 1)
UNLIMITED_SIZE_OPTIONS = {"maxStringLen": _UNLIMITED, "maxNumLen": _UNLIMITED}
MAX_DEPTH = 1_000

_END_SENTINEL = "end_of_document"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_PATTERN = r'"(?:[^"\\]|\\.)*+"'
_JSON_SEGMENT_PATTERN = rf'{_STRING_PATTERN}|-?\d[-\d.E]*|[^-\d"]+'
_DOUBLE_MARKERS = ("E", ".0,", ".0]", ".0}")


def parse_object(text: Column, fields: str, max_depth: int | str = MAX_DEPTH) -> Column:
    """Parse ``text`` into a struct of ``fields``, or null unless it is exactly one JSON object within ``max_depth``.

    A ``string`` field contains the decoded string, or the JSON text of any other value. A ``variant`` field is SQL
    null only if its key is missing.
    """
    envelope = F.concat(F.lit('{"items":['), text, F.lit(f'],"{_END_SENTINEL}":true}}'))

    def unwrap_envelope(parsed: Column) -> Column:
        is_valid = (
            parsed[_END_SENTINEL]
            & parsed["corrupt"].isNull()
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    schema = f"items array<struct<{fields}>>, {_END_SENTINEL} boolean, corrupt string"
    options = (
        _STRICT_JSON_OPTIONS
        | UNLIMITED_SIZE_OPTIONS
        | {"maxNestingDepth": str(max_depth)}
    )
    return apply_once(F.from_json(envelope, schema, options), unwrap_envelope)


def parse_record(text: Column, fields: str) -> Column:
    """Parse like ``parse_object``, but allow unlimited nesting in members that are not listed in ``fields``.

    The parser skips such members iteratively but builds variants recursively. The depth limit is therefore lifted only
    if the requested members can first be parsed as strings, which fails beyond ``MAX_DEPTH`` levels.
    """
    can_lift_limit = (
        _may_exceed_limits(text)
        & parse_object(
            text, fields.replace("variant", "string"), _UNLIMITED
        ).isNotNull()
    )
    return F.coalesce(
        parse_object(text, fields),
        F.when(can_lift_limit, parse_object(text, fields, _UNLIMITED)),
    )


def exceeds_parser_limits(text: Column, record: Column) -> Column:
    """Check whether ``parse_record`` returned a null ``record`` for text that is structurally a single JSON object.

    This happens if a requested member is nested too deeply or is too large for a variant, or if a key is too long.
    """
    parsed_structure = parse_object(
        F.regexp_replace(text, _STRING_PATTERN, '""'), "absent string", _UNLIMITED
    )
    return F.when(
        _may_exceed_limits(text) & record.isNull(), parsed_structure.isNotNull()
    ).otherwise(False)


def _may_exceed_limits(text: Column) -> Column:
    return F.octet_length(text) > MAX_DEPTH


def parse_value(text: Column) -> Column:
    """Parse ``text`` into a variant, or null unless it is exactly one JSON value of any type."""
    envelope = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))

    def unwrap_envelope(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2)
            & (F.get(items, 1).try_cast("string") == _END_SENTINEL),
            F.get(items, 0),
        )

    return apply_once(
        F.try_parse_json(envelope).try_cast("array<variant>"), unwrap_envelope
    )


def apply_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def get_member(value: Column, key: str, data_type: str = "variant") -> Column:
    """Return a member cast to ``data_type``, or null if it is missing, the cast fails or ``value`` is not an object."""
    return F.try_variant_get(value, f"$.{key}", data_type)


def to_canonical_json(value: Column) -> Column:
    """Serialize a variant to canonical JSON for use as a grouping key: sorted keys, no spaces, no trailing zeros.

    A variant stores a number in exponent notation as a double, which serializes differently from the same number
    in plain notation. Numbers are normalized only in the few values that may contain such a double.
    """

    def normalize_number(token: Column) -> Column:
        decimal_value = token.try_cast("decimal(38, 22)")
        is_lossless = decimal_value.cast("double") == token.try_cast("double")
        return F.when(is_lossless, F.to_json(decimal_value.cast("variant"))).otherwise(
            token
        )

    def normalize_json(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_JSON_SEGMENT_PATTERN), 0)
        may_contain_double = reduce(
            or_, map(text.contains, _DOUBLE_MARKERS), text.endswith(".0")
        )
        return F.when(
            may_contain_double, F.array_join(F.transform(tokens, normalize_number), "")
        ).otherwise(text)

    return apply_once(F.to_json(value), normalize_json)


def may_contain_string(text: Column, target: str) -> Column:
    """Build a cheap prefilter that is false only if the JSON ``text`` cannot contain ``target``, escaped or not."""
    return text.contains(f'"{target}"') | text.contains("\\")
