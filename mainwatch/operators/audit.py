"""Counts that let a person check a stage at a glance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.operators.frames import union_with_source

OVERALL_PERIOD = "all"


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stage with its ``row_count``, which may be 0."""
    return union_with_source(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in stages.items()},
        "stage",
    )


def count_by(
    df: DataFrame, *columns: Column | str, name: str = "row_count"
) -> DataFrame:
    """Rows per value, such as per year or per label."""
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def rollup_by_year(yearly: DataFrame, year: str, **measures: Column) -> DataFrame:
    """Aggregate a table of yearly figures per ``period``: each year as text, and ``all``.

    A rollup gives no row for empty input. One row of nulls, which aggregates ignore, keeps ``all`` present.
    """
    periods = F.explode(F.array(F.col(year).cast("string"), F.lit(OVERALL_PERIOD)))
    placeholder = yearly.sparkSession.range(1, numPartitions=1).select(
        F.lit(OVERALL_PERIOD).alias("period")
    )
    rows = yearly.withColumn("period", periods).unionByName(
        placeholder, allowMissingColumns=True
    )
    return rows.groupBy("period").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
