"""Micro-batch jobs for the live download and service request feeds."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.functions.forms import to_local_date
from mainwatch.functions.partitions import partition_of
from mainwatch.operators import landing, requests
from mainwatch.operators.audit import count_by
from mainwatch.operators.requests import LOCATION_COLUMNS
from mainwatch.operators.validation import is_malformed
from mainwatch.plans.ingest import quarantined_requests
from mainwatch.session import materialize
from mainwatch.sources.warehouse import Transaction, get_partition_values

LATE_ARRIVAL_THRESHOLD = timedelta(hours=72)
EPISODE_GAP = timedelta(hours=72)
TILE_SIZE_DEGREES = 0.25

LANDED_RECORDS = "landed_records"
LIVE_LEAKS = "live_leaks"
DAILY_REPORTS = "daily_reports"
DAILY_PLACES = "daily_places"
EPISODES = "episodes"


def land_responses(tx: Transaction, responses: DataFrame) -> None:
    """Append records from accepted responses to ``landed_records``, partitioned by dataset, and quarantine the rest."""
    parsed_df = materialize(landing.unwrap_responses(responses), tx.spark)
    columns = ("response_id", "record_index", "dataset", "fetched_at", "raw_json")
    tx.append(
        LANDED_RECORDS,
        landing.accepted_records(parsed_df).select(*columns),
        F.col("dataset"),
    )
    tx.append("quarantine/live_responses", landing.refused_responses(parsed_df))


def add_new_leaks(tx: Transaction, raw: DataFrame) -> None:
    """Append leaks that are not already in ``live_leaks``, and quarantine malformed leak requests."""
    candidates_df = materialize(requests.extract_leak_requests(raw), tx.spark)
    partition_by = partition_of(*_get_tile_columns(), F.col("leak_year"))
    leaks_df = requests.deduplicate_leaks(candidates_df.filter(~is_malformed()))
    tx.append(
        LIVE_LEAKS,
        _filter_new_rows(tx, LIVE_LEAKS, leaks_df, partition_by),
        partition_by,
    )
    tx.append("quarantine/live_requests", quarantined_requests(candidates_df))


def count_daily_reports(
    tx: Transaction, raw: DataFrame, late_after: timedelta = LATE_ARRIVAL_THRESHOLD
) -> None:
    """Merge a batch's counts into ``daily_reports``. Late-arriving reports count toward the day they were opened.

    Distinct counts are not additive across batches, so ``daily_places`` tracks the locations already counted.
    """
    is_late = F.unix_micros("imported_at") - F.unix_micros(
        "opened_at"
    ) > late_after // timedelta(microseconds=1)
    grouped = requests.extract_leak_reports(raw).groupBy(
        to_local_date(F.col("opened_at")).alias("report_day"), *LOCATION_COLUMNS
    )
    aggregated_df = grouped.agg(
        F.count("*").alias("report_count"), F.count_if(is_late).alias("late_reports")
    )
    report_counts_df = materialize(aggregated_df, tx.spark)

    partition_by = partition_of(*_get_tile_columns(), F.trunc("report_day", "quarter"))
    new_locations_df = _filter_new_rows(
        tx,
        DAILY_PLACES,
        report_counts_df.select("report_day", *LOCATION_COLUMNS),
        partition_by,
    )
    tx.append(DAILY_PLACES, new_locations_df, partition_by)
    location_counts_df = count_by(new_locations_df, "report_day", name="place_count")
    increments_df = report_counts_df.drop(*LOCATION_COLUMNS).unionByName(
        location_counts_df, allowMissingColumns=True
    )
    sum_exprs = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("report_count", "place_count", "late_reports")
    )
    tx.merge(
        DAILY_REPORTS,
        increments_df,
        F.year("report_day"),
        lambda df: df.groupBy("report_day").agg(*sum_exprs),
    )


def update_episodes(
    tx: Transaction, raw: DataFrame, gap: timedelta = EPISODE_GAP
) -> None:
    """Merge a batch into ``episodes``: per-location sessions whose consecutive reports are at most ``gap`` apart.

    Reports in the same ``gap``-sized time bucket always share an episode, so they are pre-aggregated. This limits
    even a high-volume location to one row per bucket.
    """
    gap_micros = gap // timedelta(microseconds=1)
    opened_at = F.col("opened_at")
    interval_columns = {
        "started_at": opened_at,
        "ended_at": opened_at,
        "report_count": F.lit(1),
    }
    time_bucket = F.unix_micros(opened_at) - F.pmod(
        F.unix_micros(opened_at), F.lit(gap_micros)
    )
    spans = _merge_intervals(
        requests.extract_leak_reports(raw).withColumns(interval_columns), time_bucket
    )
    tx.merge(
        EPISODES,
        spans,
        partition_of(*_get_tile_columns()),
        partial(_sessionize_intervals, gap_micros=gap_micros),
    )


def _get_tile_columns() -> list[Column]:
    return [F.floor(F.col(name) / TILE_SIZE_DEGREES) for name in LOCATION_COLUMNS]


def _sessionize_intervals(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each location's time intervals that overlap or are at most ``gap_micros`` apart."""
    window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "starts", F.unix_micros("started_at") - F.unix_micros(previous_end) > gap_micros
    )
    return _merge_intervals(flagged_df, F.count_if("starts").over(window))


def _merge_intervals(spans: DataFrame, group_key: Column) -> DataFrame:
    grouped = spans.withColumn("group", group_key).groupBy(*LOCATION_COLUMNS, "group")
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("report_count").alias("report_count"),
    ).drop("group")


def _filter_new_rows(
    tx: Transaction, table: str, df: DataFrame, partition_by: Column
) -> DataFrame:
    if table not in tx:
        return df
    return df.join(
        tx.read(table, get_partition_values(df, partition_by)), df.columns, "left_anti"
    )
