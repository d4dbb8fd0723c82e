"""Check that streaming output matches the reference SQL regardless of batching, arrival order or crashes."""

import os
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mainwatch.queries import streams_sql
from mainwatch.queries.feeds import pipe_register
from mainwatch.sources.tables import ParquetTableSource, read_table
from mainwatch.sources.warehouse import Transaction
from mainwatch.streaming import feeds, pipes, runner
from tests.support import (
    LOADED_AT,
    assert_tables_equal,
    feature,
    open_duckdb,
    make_pipes_df,
    make_raw_df,
    collect_as_dicts,
    make_request_record,
    normalize_raw_json,
)

# Output table -> (source table, job factory, reference SQL for the final output).
STREAM_CASES = {
    feeds.LANDED_RECORDS: (
        "export_responses",
        lambda *_: feeds.land_responses,
        streams_sql.LANDED_RECORDS,
    ),
    feeds.LIVE_LEAKS: (
        "raw_requests_current",
        lambda *_: feeds.add_new_leaks,
        streams_sql.LIVE_LEAKS,
    ),
    feeds.DAILY_REPORTS: (
        "raw_requests_current",
        lambda *_: feeds.count_daily_reports,
        streams_sql.DAILY_REPORTS,
    ),
    feeds.EPISODES: (
        "raw_requests_current",
        lambda *_: feeds.update_episodes,
        streams_sql.EPISODES,
    ),
    pipes.LINKED_REPORTS: (
        "raw_requests_current",
        lambda *args: pipes.make_report_linking_job(pipe_register(*args)),
        streams_sql.LINKED_REPORTS,
    ),
    pipes.PIPE_LEAK_STATE: (
        "leaks",
        lambda *args: pipes.make_pipe_state_job(read_table(*args, "pipes")),
        streams_sql.PIPE_LEAK_STATE,
    ),
}


@pytest.mark.parametrize("output", STREAM_CASES)
def test_stream_matches_sql_with_out_of_order_batches_and_commit_crashes(
    spark, warehouse, small_dir, tmp_path, monkeypatch, output
):
    source, make_job, sql = STREAM_CASES[output]
    table = pq.read_table(f"{small_dir}/{source}.parquet")
    input_dir = tmp_path / f"{source}.parquet"
    input_dir.mkdir()
    for i, row_indices in enumerate(
        np.array_split(np.random.default_rng(5).permutation(len(table)), 3)
    ):
        pq.write_table(table.take(row_indices), input_dir / f"{i}.parquet")
    job = make_job(spark, small_dir)
    original_commit = Transaction.commit
    crash_points = [None, "before", "after"]

    def commit_or_crash(tx):
        crash_point = crash_points.pop(0) if crash_points else None
        if crash_point != "before":
            original_commit(tx)
        if crash_point:
            raise InterruptedError

    def run_stream():
        runner.start(
            warehouse,
            "test",
            ParquetTableSource(spark, str(tmp_path)).stream(source, 1),
            job,
        ).awaitTermination()

    monkeypatch.setattr(Transaction, "commit", commit_or_crash)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            run_stream()
    pq.write_table(table.slice(0, 0), input_dir / "old and empty.parquet")
    os.utime(input_dir / "old and empty.parquet", (1, 1))
    run_stream()
    assert warehouse.snapshot().notes["streams/test/batch"] == 3
    expected = open_duckdb(small_dir).sql(sql).to_arrow_table()
    assert_tables_equal(
        normalize_raw_json(warehouse.read(output).toArrow()),
        normalize_raw_json(expected),
    )


def test_single_leak_batch_prunes_register_and_state_reads_to_one_tile(
    spark, warehouse, monkeypatch
):
    latitudes = {pipe_id: 45.1 + pipe_id for pipe_id in range(4)}
    pipes_df = make_pipes_df(
        spark,
        {
            pipe_id: feature([[-123.1001, lat], [-123.0999, lat]])
            for pipe_id, lat in latitudes.items()
        },
    )
    jobs = [
        pipes.make_report_linking_job(pipes_df),
        feeds.add_new_leaks,
        feeds.count_daily_reports,
    ]
    with warehouse.transaction() as tx:
        for job in jobs[1:]:
            job(
                tx,
                make_raw_df(
                    spark,
                    [make_request_record(latitude=lat) for lat in latitudes.values()],
                ),
            )
    original_folders = Transaction.folders
    folders_read = {}
    monkeypatch.setattr(
        Transaction,
        "folders",
        lambda tx, name, *args: folders_read.setdefault(
            name, original_folders(tx, name, *args)
        ),
    )
    with warehouse.transaction() as tx:
        for job in jobs:
            job(tx, make_raw_df(spark, [make_request_record(latitude=latitudes[2])]))
    assert [
        len(folders_read[name])
        for name in ("cells", feeds.LIVE_LEAKS, feeds.DAILY_PLACES)
    ] == [1, 1, 1]
    assert (
        warehouse.read(pipes.LINKED_REPORTS).first().pipe_id == 2
        and warehouse.read(feeds.LIVE_LEAKS).count() == 4
    )


def test_stream_raises_when_checkpoint_is_lost(spark, warehouse):
    def append_batch(tx, batch_df):
        tx.append("rows", batch_df)

    runner.apply_batch_idempotently(warehouse, "test", append_batch, spark.range(1), 4)
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        runner.apply_batch_idempotently(
            warehouse, "test", append_batch, spark.range(1), 0
        )


def test_late_report_merges_two_episodes(spark, warehouse):
    start = datetime(2022, 12, 29, 5, tzinfo=UTC)
    gap = timedelta(hours=72)
    epsilon = timedelta(microseconds=1)

    def update_and_collect_episodes(*offsets):
        with warehouse.transaction() as tx:
            feeds.update_episodes(
                tx,
                make_raw_df(
                    spark,
                    [
                        make_request_record((start + offset).isoformat())
                        for offset in offsets
                    ],
                ),
            )
        return sorted(
            (row["started_at"] - start, row["ended_at"] - start, row["report_count"])
            for row in collect_as_dicts(tx.read(feeds.EPISODES))
        )

    assert update_and_collect_episodes(0 * gap, gap, gap, 2 * gap + epsilon) == [
        (0 * gap, gap, 3),
        (2 * gap + epsilon, 2 * gap + epsilon, 1),
    ]
    assert update_and_collect_episodes(gap + epsilon) == [
        (0 * gap, 2 * gap + epsilon, 5)
    ]


def test_report_is_late_only_when_delay_exceeds_three_days(spark, warehouse):
    opened_times = [
        LOADED_AT - timedelta(hours=72, seconds=extra_seconds)
        for extra_seconds in (0, 1)
    ]
    with warehouse.transaction() as tx:
        feeds.count_daily_reports(
            tx,
            make_raw_df(
                spark, [make_request_record(ts.isoformat()) for ts in opened_times]
            ),
        )
    assert warehouse.read(feeds.DAILY_REPORTS).collect() == [
        (opened_times[0].date(), 2, 1, 1)
    ]


def test_malformed_requests_are_quarantined(spark, warehouse):
    # The unparseable timestamp is synthetic.
    with warehouse.transaction() as tx:
        feeds.add_new_leaks(
            tx,
            make_raw_df(spark, [make_request_record(), make_request_record("pending")]),
        )
    assert warehouse.read(feeds.LIVE_LEAKS).count() == 1
    assert [row.id for row in warehouse.read("quarantine/live_requests").collect()] == [
        2
    ]
