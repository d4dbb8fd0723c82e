"""Tests for importance resampling: weights, sampling distribution and selection quality on held-out labels."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from mainwatch.llm import importance, queries
from mainwatch.llm.frames import read_corpus_table
from mainwatch.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.support import pairwise_auc


def features(text):
    return [*text.split(), *pairwise(text.split())]


def test_log_weights_match_target_to_raw_log_likelihood_ratios(spark):
    raw_rows = [
        (doc_id, generate_text(doc_id, 20 + 300 * doc_id, vocabulary=4 + doc_id % 3))
        for doc_id in range(12)
    ]
    target_counts, raw_counts = (
        Counter(feature for _, text in rows for feature in features(text))
        for rows in (raw_rows[::3], raw_rows)
    )
    num_buckets = 2**18

    def compute_log_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[feature] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    log_ratios = importance.fit_log_ratios(
        make_corpus_df(spark, raw_rows[::3]),
        make_corpus_df(spark, raw_rows),
        num_buckets,
    )
    log_weights = dict(
        importance.resample(make_corpus_df(spark, raw_rows), log_ratios, 3)
        .select("doc_id", "log_weight")
        .collect()
    )
    assert log_weights == pytest.approx(
        {
            doc_id: sum(map(compute_log_ratio, features(text)))
            for doc_id, text in raw_rows
        }
    )


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    # Each feature multiplies the weight by sqrt(3), and documents with odd IDs have two extra features.
    rows = [(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(20_000)] + [
        (None, text) for text in EDGE_CASE_TEXTS * 2
    ]
    docs_df = make_corpus_df(spark, rows)
    log_ratios = np.full(16, math.log(3) / 2)
    sample_dfs = (
        importance.resample(df, log_ratios, 1_000)
        for df in (docs_df, docs_df.coalesce(1))
    )
    sample_pdf, coalesced_pdf = (df.toPandas().sort_values("rank") for df in sample_dfs)
    assert (
        sample_pdf["rank"].tolist() == list(range(1, len(rows) + 1))
        and sample_pdf.selected.sum() == 1_000
    )
    assert (sample_pdf[sample_pdf.selected].doc_id % 2).mean() == pytest.approx(
        0.75, abs=0.05
    )
    assert (
        sample_pdf.doc_id.fillna(-1).tolist()
        == coalesced_pdf.doc_id.fillna(-1).tolist()
    )
    assert (
        sample_pdf.n_features.tolist()[-6:] == [0] * 6
        and sample_pdf.quality.isna().sum() == 6
    )


def test_sample_matches_reference_gumbel_top_k(spark):
    def compute_gumbel_key(doc_id, text):
        # Spark hashes the fields in order, each hash seeding the next: null-ID flag, ID, text hash, seed.
        state = 42
        for value, num_bytes in (
            (0, 4),
            (doc_id, 8),
            (xxhash.xxh64_intdigest(text.encode(), 42), 8),
            (7, 4),
        ):
            state = xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), state)
        return 0.05 * len(features(text)) - math.log(
            -math.log(((state >> 12) + 0.5) / 2**52)
        )

    rows = [(doc_id, generate_text(doc_id, 1 + doc_id % 30)) for doc_id in range(500)]
    sample_df = (
        importance.resample(make_corpus_df(spark, rows), np.full(16, 0.05), 60, seed=7)
        .where("selected")
        .orderBy("rank")
    )
    assert [row.doc_id for row in sample_df.collect()] == [
        row[0] for row in sorted(rows, key=lambda doc: -compute_gumbel_key(*doc))[:60]
    ]


def test_handles_null_duplicate_conflicting_and_missing_labels(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, None, 0),
        (3, 1, 1),
        (4, 0, 0),
        (4, 1, 0),
        (None, 1, 0),
    ]
    labels_df = create_local_df(spark, rows, "doc_id long, quality int, toxic int")
    docs_df = make_corpus_df(spark, [(doc_id, "text") for doc_id in (None, *range(6))])
    assert sorted(
        row.doc_id
        for row in importance.sample_target_documents(docs_df, labels_df).collect()
    ) == [0, 1, 4]
    assert importance.sample_target_documents(docs_df, labels_df.limit(0)).isEmpty()


def test_quality_score_predicts_held_out_labels(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir)
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    log_ratios = importance.fit_log_ratios(
        importance.sample_target_documents(docs_df, labels_df.where("doc_id % 3 > 0")),
        docs_df,
    )
    held_out_labels_df = labels_df.where("doc_id % 3 = 0").withColumnRenamed(
        "quality", "good"
    )
    scored_df = importance.resample(docs_df, log_ratios, 0).join(
        held_out_labels_df, "doc_id"
    )
    held_out_pdf = scored_df.select("good", "quality").dropna().toPandas()
    assert pairwise_auc(held_out_pdf.good, held_out_pdf.quality) > 0.85


def test_selection_size_matches_positive_label_rate(spark, corpus_dir, documents):
    selection = dict(
        queries.quality_selection(spark, corpus_dir)
        .select("doc_id", "selected")
        .collect()
    )
    labels_pdf = read_corpus_table(spark, corpus_dir, "labels").toPandas()
    assert selection.keys() == documents.keys()
    assert sum(selection.values()) == round(labels_pdf.quality.mean() * len(documents))


def test_empty_tables(spark):
    empty_df = make_corpus_df(spark, [])
    log_ratios = importance.fit_log_ratios(
        empty_df, make_corpus_df(spark, [(1, "some text"), (2, None)])
    )
    assert (
        not log_ratios.any()
        and importance.resample(empty_df, log_ratios, 5).collect() == []
    )
