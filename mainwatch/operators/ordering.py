"""Row numbers, running sums and top-N rows that scale to arbitrarily large groups.

A window function processes each group in a single task. Here the rows are range-partitioned instead, so a large
group spans many tasks; each partition is numbered or summed locally and then offset by the preceding partitions.
The partitions are materialized first, because range boundaries are sampled and would differ between evaluations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    null_safe_join,
    collect_if_small,
)
from mainwatch.session import materialize

Ordering = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Ordering,
    by: Sequence[str] = (),
    group_size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group's row count in the ``group_size`` column if given.

    If ``order_by`` is a total order, the row numbers do not depend on how the input is partitioned.
    """
    position_cols = {
        _SLICE_COLUMN: F.spark_partition_id(),
        _POSITION_COLUMN: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*by, *order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy(*by, _SLICE_COLUMN).agg(
        F.count("*").alias("_rows"), F.max(_POSITION_COLUMN).alias("_last")
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_stats.select(
        *by,
        _SLICE_COLUMN,
        (
            F.sum("_rows").over(group_window.orderBy(_SLICE_COLUMN)) - F.col("_last")
        ).alias("_shift"),
        F.sum("_rows").over(group_window).alias("_size"),
    )
    size_cols = [F.col("_size").alias(group_size)] if group_size else []
    joined = null_safe_join(
        sorted_df, broadcast_if_small(offsets), [*by, _SLICE_COLUMN]
    )
    return joined.select(
        *df.columns,
        (F.col(_POSITION_COLUMN) + F.col("_shift")).alias(output_col),
        *size_cols,
    )


def with_row_number_by_run(
    df: DataFrame,
    output_col: str,
    run_keys: Sequence[str],
    by: Sequence[str] = (),
    max_runs: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``run_keys``, by sorting run lengths instead of rows.

    ``df`` must have been persisted after ``with_row_id``, with the rows of each run contiguous within one task. Up to
    ``max_runs`` run lengths are summed in a single task; beyond that, a distributed running sum is used.
    """
    runs = df.groupBy(*by, *run_keys).agg(
        F.count("*").alias("_rows"), F.max("id").alias("_last")
    )
    offset_cols = [
        *by,
        *run_keys,
        (F.col("running__rows") - F.col("_last")).alias("_shift"),
    ]
    running_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy(*run_keys))
    collected = collect_if_small(
        runs.limit(max_runs + 1)
        .withColumn("running__rows", running_count)
        .select(*offset_cols),
        max_runs,
    )
    offsets = (
        with_running_sums(runs, ["_rows"], run_keys, by).select(*offset_cols)
        if collected is None
        else F.broadcast(collected)
    )
    return (
        null_safe_join(df, offsets, [*by, *run_keys])
        .withColumn(output_col, F.col("id") + F.col("_shift"))
        .drop("_shift")
    )


def with_running_sums(
    df: DataFrame, columns: Sequence[str], order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<column>``, the inclusive cumulative sum within each group, and ``total_<column>``, the group total.

    The summed columns must not contain nulls.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(*by, _SLICE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sums.select(
        *by,
        _SLICE_COLUMN,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
    )
    running_window = (
        Window.partitionBy(*by, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(
        partitioned, broadcast_if_small(offsets), [*by, _SLICE_COLUMN]
    ).select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in columns
        ),
        *(f"total_{name}" for name in columns),
    )


def prefilter_top_n(
    df: DataFrame, limit: int, bucket: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that could be in their group's top ``limit``, using bucket counts to avoid sorting the rest.

    ``bucket`` must be non-null, non-decreasing in the sort order, and have at most a few thousand distinct values.
    """
    bucket_counts = df.groupBy(*by, bucket.alias("_band")).agg(
        F.count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*by).orderBy("_band")
    ) - F.col("_rows")
    top_buckets = bucket_counts.withColumn("_before", preceding_rows).filter(
        F.col("_before") < limit
    )
    cutoffs = top_buckets.groupBy(*by).agg(F.max("_band").alias("_band"))
    if not by:
        return df.filter(bucket <= cutoffs.scalar())
    return (
        null_safe_join(df, broadcast_if_small(cutoffs), by)
        .filter(bucket <= F.col("_band"))
        .drop("_band")
    )


def top_n_per_group(
    df: DataFrame,
    limit: int,
    output_col: str,
    order_by: Ordering,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows of each group under a total order, with a 1-based rank in ``output_col``.

    Each group is first salted into hash buckets that are each reduced to their own top rows, so the final step
    processes at most ``limit`` rows per bucket regardless of group size.
    """

    def take_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(output_col, row_number).filter(
            F.col(output_col) <= limit
        )

    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(
        _SLICE_COLUMN, F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets))
    )
    top_per_bucket = take_top_n(salted, *by, _SLICE_COLUMN).drop(_SLICE_COLUMN)
    return take_top_n(top_per_bucket, *by).withColumn(
        output_col, F.col(output_col).cast("long")
    )


def first_row_per_group(
    df: DataFrame, order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row of each group. Spark keeps only one row per group and partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        df.withColumn(_POSITION_COLUMN, row_number)
        .filter(F.col(_POSITION_COLUMN) == 1)
        .drop(_POSITION_COLUMN)
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add an ``id`` that is unique within one persisted copy of a table and consecutive within a task."""
    return df.withColumn("id", F.monotonically_increasing_id())


def preview(df: DataFrame, limit: int = 20, order_by: Ordering = ()) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, or arbitrary rows if no ordering is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(limit)
