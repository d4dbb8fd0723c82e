"""Tests that distributed ranking, running sums and skew-resistant joins match their built-in Spark equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mainwatch.operators.joins import broadcast_if_small, salted_join
from mainwatch.operators.ordering import (
    first_row_per_group,
    with_row_number_by_run,
    top_n_per_group,
    with_row_id,
    with_row_number,
    with_running_sums,
    prefilter_top_n,
)
from mainwatch.session import materialize
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with a hot key, a null key, many small groups and many tied values."""
    group = F.when(F.col("id") % 2 == 0, "hot").when(
        F.col("id") % 3 > 0, (F.col("id") % 41).cast("string")
    )
    return spark.range(3000).select(
        "id", group.alias("group"), (F.hash("id") % 20).alias("value")
    )


def make_ranking_window():
    return Window.partitionBy("group").orderBy(F.desc("value"), "id")


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers(rows, partitions):
    actual_df = with_row_number(
        rows.repartition(partitions), "n", [F.desc("value"), "id"], ["group"], "size"
    )
    expected_df = rows.select(
        "*",
        F.row_number().over(make_ranking_window()),
        F.count("*").over(Window.partitionBy("group")),
    )
    assert_rows_equal(actual_df.collect(), expected_df.collect())


def test_row_numbers_on_ungrouped_and_empty_input(rows):
    assert all(
        row.n == 3000 - row.id
        for row in with_row_number(rows, "n", [F.desc("id")]).collect()
    )
    assert with_row_number(rows.filter("id < 0"), "n", ["id"]).collect() == []


def test_running_sums(rows):
    actual_df = with_running_sums(rows, ["value"], [F.desc("value"), "id"], ["group"])
    expected_df = rows.select(
        "*",
        F.sum("value").over(make_ranking_window()),
        F.sum("value").over(Window.partitionBy("group")),
    )
    assert_rows_equal(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("limit", [5, 1200])
def test_top_n_per_group(rows, limit):
    expected_df = rows.withColumn(
        "n", F.row_number().over(make_ranking_window())
    ).filter(F.col("n") <= limit)
    assert_rows_equal(
        top_n_per_group(rows, limit, "n", [F.desc("value"), "id"], ["group"]).collect(),
        expected_df.collect(),
    )


def test_first_row_per_group(rows):
    expected_df = (
        rows.withColumn("n", F.row_number().over(make_ranking_window()))
        .filter("n = 1")
        .drop("n")
    )
    assert_rows_equal(
        first_row_per_group(rows, [F.desc("value"), "id"], ["group"]).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(rows, how):
    lookup_df = rows.filter("id < 30").select("group", F.col("id").alias("other"))
    joined_df = salted_join(rows, lookup_df, ["group"], how, rows_per_salt=100)
    assert_rows_equal(joined_df.collect(), rows.join(lookup_df, "group", how).collect())
    hot_partitions_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("group = 'hot'")
        .select("task")
        .distinct()
    )
    assert hot_partitions_df.count() > 3


def test_broadcasts_only_small_tables(rows):
    assert broadcast_if_small(rows, max_rows=2999) is rows
    assert_rows_equal(broadcast_if_small(rows, max_rows=3000).collect(), rows.collect())


def test_prefilter_top_n_keeps_only_buckets_needed_to_reach_limit(spark):
    df = spark.range(1_000).withColumn("odd", F.nullif(F.col("id") % 2, F.lit(0)))
    bucket = F.expr("id div 10")
    assert prefilter_top_n(df, 11, bucket, ["odd"]).agg(
        F.count("*"), F.max("id")
    ).first() == (30, 29)
    assert prefilter_top_n(df, 20, bucket).agg(F.count("*"), F.max("id")).first() == (
        20,
        19,
    )


@pytest.mark.parametrize("few_runs", [29, 30])
def test_row_number_by_run_matches_window_in_single_task_and_distributed_modes(
    spark, few_runs
):
    runs_df = spark.range(300, numPartitions=3).selectExpr(
        "id AS place", "-(id div 10) AS run", "id div 10 % 2 AS side"
    )
    numbered_df = with_row_number_by_run(
        materialize(with_row_id(runs_df)), "number", ["run"], ["side"], few_runs
    )
    expected_row_number = F.row_number().over(
        Window.partitionBy("side").orderBy("run", "place")
    )
    assert_rows_equal(
        numbered_df.select("place", "number").collect(),
        runs_df.select("place", expected_row_number).collect(),
    )
