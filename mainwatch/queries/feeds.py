"""Queries that ingest, validate and clean the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainwatch.operators import landing, mains, requests
from mainwatch.plans import incremental, ingest
from mainwatch.session import new_scratch_path
from mainwatch.sources.export_files import read_download_archive, write_download_archive
from mainwatch.sources.tables import (
    RAW_MAINS_TABLES,
    RAW_REQUESTS_TABLES,
    RELOADED_MAINS_TABLES,
    read_table,
    read_tables,
)
from mainwatch.sources.warehouse import Warehouse


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.combine_feeds(*read_tables(spark, data_dir, *RAW_REQUESTS_TABLES))


def pipe_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated pipes from the raw feeds without writing a table."""
    return mains.build_pipe_register(
        mains.parse_mains(
            mains.union_feeds(*read_tables(spark, data_dir, *RAW_MAINS_TABLES))
        )
    )


def leak_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the leak reports from both request feeds."""
    return requests.extract_leak_reports(_read_requests(spark, data_dir))


def validate_export_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download by HTTP status and JSON structure, and count its records before ingestion."""
    classified_df = landing.classify_responses(
        read_table(spark, data_dir, "export_responses")
    )
    return classified_df.select("response_id", "dataset", "verdict", "record_count")


def import_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted downloads into one raw table per dataset."""
    return ingest.land_exports(
        Warehouse.temporary(spark), read_table(spark, data_dir, "export_responses")
    )


def read_main_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the successful pipe downloads as JSON files, and load typed records from the archive."""
    downloads_df = read_table(spark, data_dir, "export_responses").filter(
        F.col("dataset").isin(*ingest.MAIN_DATASETS)
        & F.col("http_status").between(*landing.ACCEPTED_STATUS)
    )
    archive_path = new_scratch_path(spark)
    write_download_archive(downloads_df, archive_path)
    with Warehouse.temporary(spark).transaction() as tx:
        return ingest.type_main_exports(
            tx, read_download_archive(spark, archive_path)
        ).drop("geom")


def filter_source_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw requests to the water department's serviced or dispatched leak cases."""
    return requests.filter_raw_requests(_read_requests(spark, data_dir)).select(
        "feed", "id", "closure_reason", "raw_json"
    )


def type_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw request into typed columns."""
    return requests.parse_requests(_read_requests(spark, data_dir)).select(
        "feed",
        "id",
        "service_request_type",
        "closure_reason",
        "opened_at",
        *requests.LOCATION_COLUMNS,
        "geom_state",
    )


def type_main_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw pipe record into typed columns and flag whether it is valid for the register."""
    parsed_df = mains.parse_mains(
        mains.union_feeds(*read_tables(spark, data_dir, *RAW_MAINS_TABLES))
    )
    return parsed_df.select(
        "source_dataset",
        "id",
        *mains.TYPED_FIELDS,
        mains.is_valid_pipe_record().alias("registered"),
    )


def find_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed values in all four feeds so they can be fixed at the source."""
    main_tables, request_tables = (
        {name: read_table(spark, data_dir, name) for name in names}
        for names in (RAW_MAINS_TABLES, RAW_REQUESTS_TABLES)
    )
    with Warehouse.temporary(spark).transaction() as tx:
        return ingest.list_bad_values(tx, main_tables, request_tables)


def request_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw requests kept as leak reports and those dropped for each reason."""
    return requests.count_request_outcomes(_read_requests(spark, data_dir))


def repeat_reports_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations reported more than once in a year, with the overlap between feeds at each."""
    return requests.find_duplicate_reports(leak_reports(spark, data_dir))


def approx_distinct_leak_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct leak locations with a cardinality sketch, per year and overall."""
    return requests.estimate_distinct_locations(leak_reports(spark, data_dir))


def clean_leak_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated leak table."""
    with Warehouse.temporary(spark).transaction() as tx:
        return ingest.clean_leaks(
            tx, *read_tables(spark, data_dir, *RAW_REQUESTS_TABLES)
        )


def clean_water_mains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated pipe register."""
    with Warehouse.temporary(spark).transaction() as tx:
        return ingest.clean_mains(tx, *read_tables(spark, data_dir, *RAW_MAINS_TABLES))


def pipes_in_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pipes that are duplicated in the register because they appear in both feeds."""
    return mains.find_cross_feed_duplicates(pipe_register(spark, data_dir))


def merge_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge new requests into the leak table built from the archive, preserving existing IDs."""
    return incremental.merge_requests(
        Warehouse.temporary(spark), *read_tables(spark, data_dir, *RAW_REQUESTS_TABLES)
    )


def carry_pipe_ids_across_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe feeds, reload them from a later export, and return each pipe's ID mapping and change type."""
    warehouse = Warehouse.temporary(spark)
    for table_names in (RAW_MAINS_TABLES, RELOADED_MAINS_TABLES):
        with warehouse.transaction() as tx:
            changes_df = incremental.reload_mains(
                tx, *read_tables(spark, data_dir, *table_names)
            )
    return changes_df
