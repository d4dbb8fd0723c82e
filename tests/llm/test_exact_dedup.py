"""Tests for exact deduplication with Grace hashing, checked against a dictionary-based reference."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mainwatch.llm import exact_dedup
from mainwatch.llm.exact_dedup import (
    TextHashTable,
    DuplicateGroup,
    grace_hash,
    mark_duplicates,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.support import assert_rows_equal


def test_spills_recursively_and_cleans_up_files(tmp_path, monkeypatch):
    levels = []
    monkeypatch.setattr(
        exact_dedup,
        "grace_hash",
        lambda *args: levels.append(args[-1]) or grace_hash(*args),
    )
    records = [DuplicateGroup(b"%d" % (i % 700), i, 1) for i in range(2_100)] + [
        DuplicateGroup(b"x" * 9_000, 1, 1)
    ] * 2
    expected = [(b"%d" % i, i + 1_400, 3) for i in range(700)] + [(b"x" * 9_000, 1, 2)]
    assert sorted(grace_hash(iter(records), 4_000, f"file:{tmp_path}")) == sorted(
        expected
    )
    assert max(levels) >= 3 and not list(tmp_path.iterdir())


def test_hash_collisions_do_not_merge_distinct_texts(monkeypatch):
    monkeypatch.setattr(exact_dedup.xxhash, "xxh3_64_intdigest", lambda text: 15)
    table = TextHashTable()
    assert table.fill(
        (DuplicateGroup(b"%d" % (i % 50), i, 1) for i in range(100)), 10**6
    )
    assert sorted(table.drain()) == sorted((b"%d" % i, i + 50, 2) for i in range(50))


@pytest.mark.parametrize("table_bytes", [2_000, exact_dedup.HASH_TABLE_BYTES])
def test_keeps_one_row_per_distinct_text(spark, table_bytes):
    long_text = generate_text("long", 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "A",
        "a ",
        long_text,
        long_text,
        f"{long_text}.",
        *["hot"] * 200,
    ]
    texts += [generate_text(i % 150, 9) for i in range(400)]
    rows = [
        *enumerate(texts),
        (900, "hot"),
        (900, "hot"),
        (900, "other"),
        (None, "hot"),
        *[(None, "no id")] * 2,
    ]
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: -1 if doc_id is None else doc_id, reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    assert_rows_equal(
        mark_duplicates(make_corpus_df(spark, rows), table_bytes).collect(), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_duplicates_are_distributed_across_partitions(spark):
    docs_df = spark.range(160_000).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text")
    )
    partition_counts = (
        mark_duplicates(docs_df)
        .groupBy(F.spark_partition_id())
        .agg(F.count_if("kept").alias("kept"))
        .collect()
    )
    assert len(partition_counts) > 1 and sum(row.kept for row in partition_counts) == 1


def test_empty_table(spark):
    assert mark_duplicates(make_corpus_df(spark, [])).collect() == []
