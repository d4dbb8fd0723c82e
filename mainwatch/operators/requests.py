"""Extract leak reports and deduplicated leaks from raw service requests.

A *leak report* is a water leak request closed as "Service provided" that has a timestamp and a location. A *leak*
is a distinct location and year, regardless of how many times it was reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.forms import as_decimal, as_instant, to_local_date
from mainwatch.functions.json_values import (
    apply_once,
    to_canonical_json,
    exceeds_parser_limits,
    may_contain_string,
    parse_record,
)
from mainwatch.operators.audit import rollup_by_year
from mainwatch.operators.frames import union_with_source, with_expensive_columns
from mainwatch.operators.ordering import with_row_number
from mainwatch.operators.validation import (
    RawField,
    is_beyond_limits,
    is_malformed,
    with_typed_fields,
)

# Labels that identify water leaks in the service request system.
WATER_DEPARTMENT = "ENG - Waterworks Operations"
LEAK_REQUEST_TYPE = "Water Leak Case"
CLOSURE_SERVICE_PROVIDED = "Service provided"
CLOSURE_DISPATCHED = "Dispatched to Crew"

LOCATION_COLUMNS = ("longitude", "latitude")
LEAK_DEDUP_COLUMNS = ("leak_year", *LOCATION_COLUMNS, "geom")

_OPENED_AT_FIELD = "service_request_open_timestamp"
_LABEL_SCHEMA = "service_request_type string, closure_reason string"
_SOURCE_FILTER_SCHEMA = f"department string, {_LABEL_SCHEMA}"


def combine_feeds(archive: DataFrame, current: DataFrame) -> DataFrame:
    return union_with_source({"archive": archive, "current": current}, "feed")


def matching_closure_reason(
    department: str = WATER_DEPARTMENT,
    request_type: str = LEAK_REQUEST_TYPE,
    closure_reasons: Sequence[str] = (CLOSURE_SERVICE_PROVIDED, CLOSURE_DISPATCHED),
) -> Column:
    """Return a raw record's closure reason if its department, type and closure reason all match, otherwise null."""

    def extract_closure_reason(record: Column) -> Column:
        is_match = (record["department"] == department) & (
            record["service_request_type"] == request_type
        )
        return F.when(
            is_match & record["closure_reason"].isin(*closure_reasons),
            record["closure_reason"],
        )

    raw_json = F.col("raw_json")
    return F.when(
        may_contain_string(raw_json, request_type),
        apply_once(
            parse_record(raw_json, _SOURCE_FILTER_SCHEMA), extract_closure_reason
        ),
    )


def is_leak_case_candidate() -> Column:
    """Return whether a raw record has a ``matching_closure_reason``, or may have one but exceeds parser limits."""
    raw_json = F.col("raw_json")
    exceeds_limits = exceeds_parser_limits(
        raw_json, parse_record(raw_json, _SOURCE_FILTER_SCHEMA)
    )
    return matching_closure_reason().isNotNull() | (
        may_contain_string(raw_json, LEAK_REQUEST_TYPE) & exceeds_limits
    )


def filter_raw_requests(raw: DataFrame, **filters: str | Sequence[str]) -> DataFrame:
    """Filter to raw records with a ``matching_closure_reason`` and add it as ``closure_reason``."""
    return with_expensive_columns(
        raw, closure_reason=matching_closure_reason(**filters)
    ).filter(F.col("closure_reason").isNotNull())


def parse_requests(raw: DataFrame) -> DataFrame:
    """Parse each request into typed columns. Records that are not JSON objects get nulls."""
    schema = f"{_LABEL_SCHEMA}, {_OPENED_AT_FIELD} string, longitude string, latitude string, geom variant"
    record = F.col("_record")
    typed = with_typed_fields(
        with_expensive_columns(raw, _record=parse_record(F.col("raw_json"), schema)),
        record,
        opened_at=RawField(_OPENED_AT_FIELD, record[_OPENED_AT_FIELD], as_instant),
        longitude=RawField("longitude", record["longitude"], as_decimal),
        latitude=RawField("latitude", record["latitude"], as_decimal),
    )
    geom = record["geom"]
    return typed.withColumns(
        {
            "is_object": record.isNotNull(),
            "service_request_type": record["service_request_type"],
            "closure_reason": record["closure_reason"],
            "geom_state": F.when(geom.isNull(), "absent")
            .when(F.is_variant_null(geom), "null")
            .otherwise("value"),
            "geom": to_canonical_json(F.coalesce(geom, _geojson_point())),
        }
    ).drop("_record")


def _geojson_point() -> Column:
    point = F.struct(
        F.lit("Point").alias("type"), F.array(*LOCATION_COLUMNS).alias("coordinates")
    )
    return F.parse_json(F.to_json(point))


def request_outcome() -> Column:
    """Return ``kept`` if a parsed request is a leak report, otherwise its first rejection reason."""
    return (
        F.when(is_beyond_limits(), "malformed")
        .when(~F.col("is_object"), "not_object")
        .when(
            ~F.col("service_request_type").eqNullSafe(LEAK_REQUEST_TYPE), "other_type"
        )
        .when(
            ~F.col("closure_reason").eqNullSafe(CLOSURE_SERVICE_PROVIDED),
            "other_closure",
        )
        .when(is_malformed(), "malformed")
        .when(F.col("opened_at").isNull(), "no_time")
        .when(F.col("longitude").isNull() | F.col("latitude").isNull(), "no_place")
        .otherwise("kept")
    )


def extract_leak_requests(raw: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return leak reports, plus serviced leak requests that were rejected for a malformed value.

    Only malformed rows retain ``raw_json``, so they can be quarantined. ``leak_year`` is the year in
    ``time_zone``.
    """
    raw_json = F.col("raw_json")
    candidates = raw.filter(
        may_contain_string(raw_json, LEAK_REQUEST_TYPE)
        & may_contain_string(raw_json, CLOSURE_SERVICE_PROVIDED)
    )
    return (
        parse_requests(candidates)
        .filter(request_outcome().isin("kept", "malformed"))
        .withColumn("leak_year", F.year(to_local_date(F.col("opened_at"), time_zone)))
        .withColumn("raw_json", F.when(is_malformed(), raw_json))
        .drop("is_object", "service_request_type", "closure_reason", "geom_state")
    )


def extract_leak_reports(raw: DataFrame, time_zone: str = "UTC") -> DataFrame:
    return extract_leak_requests(raw, time_zone).filter(~is_malformed())


def deduplicate_leaks(reports: DataFrame) -> DataFrame:
    return reports.select(*LEAK_DEDUP_COLUMNS).distinct()


def assign_leak_ids(
    leaks: DataFrame, id_offset: int = 0, leading_sort_columns: Sequence[str] = ()
) -> DataFrame:
    """Assign deterministic, sequential IDs to distinct leaks, starting at ``id_offset + 1``."""
    numbered = with_row_number(
        leaks, "leak_id", [*leading_sort_columns, *LEAK_DEDUP_COLUMNS]
    )
    return numbered.select(
        (F.col("leak_id") + id_offset).alias("leak_id"), *leaks.columns
    )


def count_request_outcomes(requests: DataFrame) -> DataFrame:
    """Count raw requests by feed and outcome (``kept`` or the rejection reason)."""
    grouped = parse_requests(requests).groupBy(
        "feed", request_outcome().alias("outcome")
    )
    counts = grouped.agg(F.count("*").alias("record_count"))
    return counts.withColumn(
        "share",
        F.col("record_count") / F.sum("record_count").over(Window.partitionBy("feed")),
    )


def find_duplicate_reports(reports: DataFrame) -> DataFrame:
    """Find locations with multiple reports in a year and count the timestamps that appear in both feeds."""
    archive_count = F.col("archive_reports")
    current_count = F.col("current_reports")
    counts_by_timestamp = reports.groupBy(
        "leak_year", *LOCATION_COLUMNS, "opened_at"
    ).agg(
        F.count_if(F.col("feed") == "archive").alias("archive_reports"),
        F.count_if(F.col("feed") == "current").alias("current_reports"),
    )
    counts_by_location = counts_by_timestamp.groupBy(
        "leak_year", *LOCATION_COLUMNS
    ).agg(
        F.sum(archive_count).alias("archive_reports"),
        F.sum(current_count).alias("current_reports"),
        F.count("*").alias("distinct_times"),
        F.count_if((archive_count > 0) & (current_count > 0)).alias("times_in_both"),
        F.min("opened_at").alias("first_opened_at"),
        F.max("opened_at").alias("last_opened_at"),
    )
    return counts_by_location.filter(archive_count + current_count >= 2)


def estimate_distinct_locations(
    reports: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Count reports and estimate their distinct locations, per year and overall.

    Builds one HyperLogLog sketch per year and unions them for the overall estimate. The default sketch size has a
    standard error under one percent and is nearly exact at low cardinality.
    """
    yearly_sketches = reports.groupBy("leak_year").agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg(F.xxhash64(*LOCATION_COLUMNS), log2_buckets).alias("places"),
    )
    return rollup_by_year(
        yearly_sketches,
        "leak_year",
        report_count=F.coalesce(F.sum("reports"), F.lit(0)),
        approx_places=F.coalesce(
            F.hll_sketch_estimate(F.hll_union_agg("places", True)), F.lit(0)
        ),
    )
