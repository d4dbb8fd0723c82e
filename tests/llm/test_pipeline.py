"""Tests for each corpus pipeline stage, using a synthetic corpus and the sample documents."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mainwatch.llm.frames import stored
from mainwatch.operators.frames import create_local_df
from mainwatch.session import run_concurrently
from tests.llm.corpora import COLUMNS, make_corpus_df, replace_random_words
from tests.support import get_executed_plan

WORDS = "the old pump lifts cold water from a deep well into our small town and then it runs on to the sea".split()
BENCHMARK_ITEM = "which of the three valves must be closed first when the tower tank is about to run over"


def generate_document(seed, num_words=120):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def test_stages_handle_duplicates_contamination_and_edge_cases(spark, tmp_path):
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [
        (doc_id, generate_document(doc_id), "en", ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    clean += [
        (None, generate_document("no id"), None, "a"),
        (5, generate_document("same id"), "en", "a"),
    ]
    clean += [(60, generate_document("long", 3_000), "en", "b")]
    unknown_language = [(100, None), (101, ""), (102, "12 34"), (103, "漢字 漢字")]
    duplicates = [
        clean[0],
        (110, generate_document(1)),
        (111, replace_random_words(generate_document(2), 1, 1)),
        (None, generate_document(3)),
    ]
    contaminated = [(120, f"{generate_document('leak')} {BENCHMARK_ITEM}")]

    docs_df = make_corpus_df(
        spark, clean + unknown_language + duplicates + contaminated
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == COLUMNS
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        results[name] = Counter(docs_df.select("doc_id", "text").collect())

    def count_documents(rows):
        return Counter(row[:2] for row in rows)

    assert results["language_id"] == count_documents(clean + duplicates + contaminated)
    assert results["jaccard_join"] == count_documents(clean + contaminated)
    assert results["decontamination"] == count_documents(clean)
    assert (
        results["mixing"].keys() < count_documents(clean).keys()
        and 1 < max(results["mixing"].values()) <= 3
    )
    assert results["sharding"] == results["mixing"]


def test_stages_handle_empty_table(spark, small_dir):
    stages = [
        partial(stage, spark, make_corpus_df(spark, []), small_dir)
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in run_concurrently(spark, stages)] == [0] * len(stages)


@pytest.mark.parametrize("name", ["jaccard_join", "mixing", "sharding"])
def test_texts_are_not_reshuffled_after_join(spark, small_dir, name):
    docs_df = stored(make_corpus_df(spark, [(1, generate_document(1), "en", "a")]))
    plan = get_executed_plan(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


@pytest.mark.parametrize("name", ["mixing", "sharding"])
def test_duplicate_rows_are_distributed_across_partitions(
    spark, many_partitions, small_dir, name
):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus_df(spark, [(1, "one text", "en", "a")] * 20_000), small_dir
    )
    result_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(result_pdf) == 20_000 and result_pdf.task.value_counts().max() <= 10_000
    assert name == "mixing" or sorted(result_pdf.slot) == list(range(20_000))


def test_stages_handle_text_exceeding_batch_and_block_size(spark, small_dir):
    docs_df = stored(
        make_corpus_df(
            spark,
            [
                (1, generate_document("huge", 1_600_000), "en", "a"),
                (2, generate_document(2), "en", "a"),
            ],
        )
    )
    stages = [
        partial(stage, spark, docs_df, small_dir) for _, stage in corpus_pipeline.STAGES
    ]
    text_lengths = [
        sorted(df.select(F.length("text")).collect())
        for df in [docs_df, *run_concurrently(spark, stages)]
    ]
    assert text_lengths[0][1][0] > 7_000_000 and text_lengths == [
        text_lengths[0]
    ] * len(text_lengths)


def test_pipeline_produces_balanced_shards(spark, small_dir):
    shards_pdf = corpus_pipeline.run(spark, small_dir).toPandas()
    shard_sizes = shards_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16 and shard_sizes.median() < 1.02 * shard_sizes.min()
    assert shards_pdf.groupby("text").doc_id.nunique().max() == 1
