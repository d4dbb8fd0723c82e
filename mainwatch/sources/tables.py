"""Schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from mainwatch.session import configure_session
from mainwatch.sources.filesystem import StoragePath
from mainwatch.sources.warehouse import Warehouse

RAW_MAINS_TABLES = ("raw_distribution_mains", "raw_transmission_mains")
RELOADED_MAINS_TABLES = ("reload_distribution_mains", "reload_transmission_mains")
RAW_REQUESTS_TABLES = ("raw_requests_archive", "raw_requests_current")

RAW_RECORD_SCHEMA = "id bigint, raw_json string, imported_at timestamp"
_PIPE_SCHEMA = (
    "source_dataset string, diameter_mm int, installation_year int, lining_material string, material string, "
    "lon double, lat double"
)
SCHEMAS = {
    "export_responses": "response_id bigint, dataset string, fetched_at timestamp, http_status int, body string",
    **dict.fromkeys(
        (*RAW_MAINS_TABLES, *RELOADED_MAINS_TABLES, *RAW_REQUESTS_TABLES),
        RAW_RECORD_SCHEMA,
    ),
    "pipes": f"pipe_id bigint, {_PIPE_SCHEMA}, geom string",
    "leaks": "leak_id bigint, leak_year int, longitude double, latitude double, geom string",
    "model_rows": (
        f"id bigint, pipe_id bigint, analysis_year int, {_PIPE_SCHEMA}, pipe_age int, leaked_that_year int, "
        "leak_count_that_year bigint, years_since_last_leak int, most_recent_leak_year int, "
        "nearest_leak_distance_m double, average_leak_distance_m double, leaks_next_year int"
    ),
    "pipe_shapes": "pipe_id bigint, geom string",
    "model_scores": "pipe_id bigint, analysis_year int, model_name string, leak_probability double",
}


class TableSource(Protocol):
    """A source of named tables, such as a directory of Parquet tables or a warehouse snapshot."""

    def __contains__(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...

    def version(self, name: str) -> str: ...


class ParquetTableSource:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = configure_session(spark)
        self.location = str(location).rstrip("/")

    def __contains__(self, name: str) -> bool:
        return StoragePath(self.spark, self._path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a file stream, picking up new files regardless of their modification time."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The streaming file source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")

    def version(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table is modified."""
        return StoragePath(self.spark, self._path(name)).signature()

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"


class SearchPath:
    """A composite source that reads each table from the first source containing it."""

    def __init__(self, sources: Sequence[TableSource]) -> None:
        self.sources = sources

    def __contains__(self, name: str) -> bool:
        return any(name in source for source in self.sources)

    def read(self, name: str) -> DataFrame:
        return self._holder(name).read(name)

    def version(self, name: str) -> str:
        return self._holder(name).version(name)

    def _holder(self, name: str) -> TableSource:
        for source in self.sources:
            if name in source:
                return source
        raise LookupError(f"No input holds the table {name}")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return ParquetTableSource(spark, location).read(name)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    source = ParquetTableSource(spark, location)
    return [source.read(name) for name in names]


def open_table_source(spark: SparkSession, location: str) -> TableSource:
    """Open ``location`` as a warehouse snapshot or a Parquet directory, so that a job can read another job's output."""
    snapshot = Warehouse(spark, location).snapshot()
    return snapshot if snapshot.names() else ParquetTableSource(spark, location)
