"""Micro-batch jobs that match incoming rows to a static pipe register or score them with a fixed model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainwatch.columns import PIPE_YEAR_KEY, PREDICTION, PROBABILITY
from mainwatch.functions.partitions import partition_of
from mainwatch.models.bundle import LeakModel
from mainwatch.operators import requests
from mainwatch.operators.spatial_join import CELL_COLUMNS, deduplicate_segments
from mainwatch.operators.thresholds import predict_label
from mainwatch.operators.tile_grid import TileGrid
from mainwatch.session import materialize
from mainwatch.settings import MatchRules
from mainwatch.sources.warehouse import Transaction, Warehouse
from mainwatch.streaming.runner import BatchJob

PIPE_IDS_PER_RANGE = 100_000
CELLS_PER_TILE_SIDE = 128

LINKED_REPORTS = "linked_reports"
PIPE_YEAR_LEAKS = "pipe_year_leaks"
PIPE_LEAK_STATE = "pipe_leak_state"
LIVE_SCORES = "live_scores"


class TiledSegmentIndex:
    """A grid index of pipe segments, built once and partitioned by tile so each batch reads only the tiles it needs."""

    def __init__(self, pipes: DataFrame, rules: MatchRules) -> None:
        self._grid = TileGrid(rules, CELLS_PER_TILE_SIDE)
        with Warehouse.temporary(pipes.sparkSession).transaction() as tx:
            tx.append(
                "cells",
                deduplicate_segments(self._grid.cells(pipes), *CELL_COLUMNS),
                self._grid.tile,
            )
        self._store = tx

    def match(self, leaks_df: DataFrame) -> DataFrame:
        """Match leaks to the indexed pipes, with the same result as ``matching.match_leaks``."""
        points_df = materialize(self._grid.points(leaks_df), self._store.spark)
        return self._grid.nearest(
            points_df, partial(self._store.read, "cells"), "leak_id", "leak_year"
        )


def make_report_linking_job(
    pipes: DataFrame, rules: MatchRules = MatchRules()
) -> BatchJob:
    """Create a job that appends each leak report and its matched pipe (null if unmatched) to ``linked_reports``."""
    segment_index = TiledSegmentIndex(pipes, rules)

    def link_reports(tx: Transaction, raw_df: DataFrame) -> None:
        reports_df = requests.extract_leak_reports(raw_df).select(
            F.col("id").alias("leak_id"), "leak_year", *requests.LOCATION_COLUMNS
        )
        reports_df = materialize(reports_df, tx.spark)
        matches_df = segment_index.match(reports_df).drop("leak_year")
        linked_df = reports_df.join(matches_df, "leak_id", "left").withColumnRenamed(
            "leak_id", "request_id"
        )
        tx.append(
            LINKED_REPORTS,
            linked_df.select("request_id", "leak_year", "pipe_id", "distance_m"),
        )

    return link_reports


def make_pipe_state_job(pipes: DataFrame, rules: MatchRules = MatchRules()) -> BatchJob:
    """Create a job that maintains each pipe's leak count and leak years in ``pipe_leak_state``.

    The state is derived from counts per pipe and year, so leaks may arrive in any order.
    """
    segment_index = TiledSegmentIndex(pipes, rules)

    def update_pipe_state(tx: Transaction, leaks_df: DataFrame) -> None:
        matches_df = segment_index.match(leaks_df)
        id_range = partition_of(F.floor(F.col("pipe_id") / PIPE_IDS_PER_RANGE))
        increments_df = matches_df.select(
            "pipe_id", "leak_year", F.lit(1).cast("long").alias("leaks"), "distance_m"
        )
        merged_df = tx.merge(
            PIPE_YEAR_LEAKS, increments_df, id_range, _aggregate_by_pipe_year
        )
        tx.replace_partitions(
            PIPE_LEAK_STATE, _aggregate_pipe_state(merged_df), id_range
        )

    return update_pipe_state


def _aggregate_by_pipe_year(rows: DataFrame) -> DataFrame:
    return rows.groupBy("pipe_id", "leak_year").agg(
        F.sum("leaks").alias("leaks"), F.min("distance_m").alias("distance_m")
    )


def _aggregate_pipe_state(pipe_years_df: DataFrame) -> DataFrame:
    return pipe_years_df.groupBy("pipe_id").agg(
        F.sum("leaks").alias("leak_count"),
        F.count("*").cast("int").alias("leak_years"),
        F.min("leak_year").alias("first_leak_year"),
        F.max("leak_year").alias("most_recent_leak_year"),
        F.max_by("leaks", "leak_year").alias("latest_year_leaks"),
        F.min("distance_m").alias("nearest_leak_distance_m"),
    )


def make_scoring_job(model: LeakModel) -> BatchJob:
    """Create a job that scores each feature row and appends the results to ``live_scores``."""

    def score_batch(tx: Transaction, rows: DataFrame) -> None:
        scored_df = model.score(rows).withColumns(
            {PROBABILITY: F.col("score"), PREDICTION: predict_label(model.threshold)}
        )
        tx.append(
            LIVE_SCORES,
            scored_df.select(*PIPE_YEAR_KEY, PROBABILITY, "threshold", PREDICTION),
        )

    return score_batch
