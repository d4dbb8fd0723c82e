"""Parse, validate and deduplicate raw pipe records into the pipe register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.columns import PIPE_ATTRIBUTES
from mainwatch.functions.forms import as_date, as_decimal, as_integer, as_text
from mainwatch.functions.json_values import to_canonical_json, get_member, parse_record
from mainwatch.operators.frames import union_with_source, with_expensive_columns
from mainwatch.operators.ordering import with_row_number
from mainwatch.operators.validation import RawField, is_malformed, with_typed_fields

DISTRIBUTION = "distribution"
TRANSMISSION = "transmission"
TYPED_FIELDS = (
    "diameter_mm",
    "installation_date",
    "lining_material",
    "material",
    "lon",
    "lat",
)
PIPE_DEDUP_COLUMNS = (*PIPE_ATTRIBUTES, "lon", "lat", "geom")
REGISTER_COLUMNS = ("pipe_id", *PIPE_DEDUP_COLUMNS)

_RECORD_SCHEMA = (
    "diameter_mm string, installation_date string, lining_material string, material string, "
    "geo_point_2d variant, geom variant"
)


def union_feeds(distribution: DataFrame, transmission: DataFrame) -> DataFrame:
    return union_with_source(
        {DISTRIBUTION: distribution, TRANSMISSION: transmission}, "source_dataset"
    )


def parse_mains(raw: DataFrame) -> DataFrame:
    """Parse each raw pipe record into typed columns. A JSON null ``geom`` becomes the string ``null``."""
    record = F.col("_record")
    geo_point = record["geo_point_2d"]
    parsed = with_typed_fields(
        with_expensive_columns(
            raw, _record=parse_record(F.col("raw_json"), _RECORD_SCHEMA)
        ),
        record,
        diameter_mm=RawField("diameter_mm", record["diameter_mm"], as_integer),
        installation_date=RawField(
            "installation_date", record["installation_date"], as_date
        ),
        lon=RawField(
            "geo_point_2d.lon", get_member(geo_point, "lon", "string"), as_decimal
        ),
        lat=RawField(
            "geo_point_2d.lat", get_member(geo_point, "lat", "string"), as_decimal
        ),
    )
    return parsed.withColumns(
        {
            "lining_material": as_text(record["lining_material"]),
            "material": as_text(record["material"]),
            "geom": to_canonical_json(record["geom"]),
            "has_location_keys": record["geom"].isNotNull() & geo_point.isNotNull(),
        }
    ).drop("_record")


def is_valid_pipe_record() -> Column:
    """Return a predicate for parsed records that have a geometry, coordinates and no malformed values."""
    return (
        F.col("geom").isNotNull()
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & ~is_malformed()
    )


def build_pipe_register(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid records to one row per pipe, with a ``pipe_id`` and the ``record_count`` of merged records.

    The feeds have no natural key, so records are duplicates if all fields match, comparing installation dates by year.
    IDs follow the load order within each source, which keeps them, and any tie-breaking based on them, deterministic.
    """
    valid_records = parsed.filter(is_valid_pipe_record()).withColumn(
        "installation_year", F.year("installation_date")
    )
    pipes = valid_records.groupBy(*PIPE_DEDUP_COLUMNS).agg(
        F.min("id").alias("first_id"), F.count("*").alias("record_count")
    )
    return with_row_number(pipes, "pipe_id", ["source_dataset", "first_id"]).select(
        *REGISTER_COLUMNS, "record_count"
    )


def find_cross_feed_duplicates(register: DataFrame) -> DataFrame:
    """Find pairs of distribution and transmission pipes that are identical except for their source."""
    source_filters = {
        f"{source}_pipe_id": F.col("source_dataset") == source
        for source in (DISTRIBUTION, TRANSMISSION)
    }
    candidates = register.groupBy(
        *(name for name in PIPE_DEDUP_COLUMNS if name != "source_dataset")
    ).agg(
        *(
            F.min(F.when(is_from_source, F.col("pipe_id"))).alias(name)
            for name, is_from_source in source_filters.items()
        ),
        F.sum("record_count").alias("record_count"),
    )
    return candidates.dropna(subset=list(source_filters)).select(
        *source_filters, "lon", "lat", "record_count"
    )
