"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainwatch.models.recipes import fit_encoded
from mainwatch.plans import training
from mainwatch.queries.feeds import pipe_register
from mainwatch.sources.tables import ParquetTableSource, read_table
from mainwatch.sources.warehouse import Warehouse
from mainwatch.streaming import feeds, pipes, runner


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source_table: str,
    job: runner.BatchJob,
    output_table: str,
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    runner.start(
        warehouse,
        output_table,
        ParquetTableSource(spark, data_dir).stream(source_table),
        job,
    ).awaitTermination()
    return warehouse.read(output_table)


def stream_land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export responses as they arrive, writing each record exactly once."""
    return _run_stream_to_completion(
        spark, data_dir, "export_responses", feeds.land_responses, feeds.LANDED_RECORDS
    )


def stream_clean_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated table of leaks from the live request feed."""
    return _run_stream_to_completion(
        spark, data_dir, "raw_requests_current", feeds.add_new_leaks, feeds.LIVE_LEAKS
    )


def stream_daily_leak_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily leak report counts, including late-arriving records."""
    return _run_stream_to_completion(
        spark,
        data_dir,
        "raw_requests_current",
        feeds.count_daily_reports,
        feeds.DAILY_REPORTS,
    )


def stream_leak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports by location into episodes, so that crews see one incident instead of many calls."""
    return _run_stream_to_completion(
        spark, data_dir, "raw_requests_current", feeds.update_episodes, feeds.EPISODES
    )


def stream_link_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming leak report with the nearest in-service pipe."""
    job = pipes.make_report_linking_job(pipe_register(spark, data_dir))
    return _run_stream_to_completion(
        spark, data_dir, "raw_requests_current", job, pipes.LINKED_REPORTS
    )


def stream_pipe_leak_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each pipe's leak count and latest leak year as leaks arrive."""
    job = pipes.make_pipe_state_job(read_table(spark, data_dir, "pipes"))
    return _run_stream_to_completion(
        spark, data_dir, "leaks", job, pipes.PIPE_LEAK_STATE
    )


def stream_score_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the encoded model, then score incoming model rows with the saved bundle."""
    with Warehouse.temporary(spark).transaction() as tx:
        training.save_model(tx, fit_encoded(read_table(spark, data_dir, "model_rows")))
    return _run_stream_to_completion(
        spark,
        data_dir,
        "model_rows",
        pipes.make_scoring_job(training.load_model(tx)),
        pipes.LIVE_SCORES,
    )
