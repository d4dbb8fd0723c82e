"""Tests that Python workers receive size-limited Arrow batches and that results are independent of batch boundaries."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mainwatch.llm import queries
from mainwatch.llm.language_id import count_ngrams
from mainwatch.llm.workers import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    prepare_workers,
)
from mainwatch.session import run_concurrently


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session = spark.newSession()
    text_length = 100_000
    num_rows = 120
    prepare_workers(session)

    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = session.range(num_rows, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), text_length, "x")
    )
    batch_sizes = [
        row.rows for row in texts_df.mapInArrow(count_batch_rows, "rows long").collect()
    ]
    assert sum(batch_sizes) == num_rows
    assert max(batch_sizes) * text_length <= ARROW_BATCH_BYTES + text_length


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "32m")
    prepare_workers(session)
    assert session.conf.get(ARROW_BATCH_SETTING) == "32m"


@pytest.mark.parametrize(
    "query",
    [
        queries.predicted_languages,
        queries.similar_document_groups,
        queries.repeated_passages,
        queries.identical_documents,
        queries.token_file_round_trip,
        queries.balanced_shards,
    ],
)
def test_results_are_independent_of_batch_size(spark, small_dir, query):
    def run_query(batch_bytes):
        session = spark.newSession()
        session.conf.set(ARROW_BATCH_SETTING, batch_bytes)
        return sorted(query(session, small_dir).collect())

    small_batch_rows, large_batch_rows = run_concurrently(
        spark, [lambda: run_query("1k"), lambda: run_query("64m")]
    )
    assert small_batch_rows and small_batch_rows == large_batch_rows


@settings(deadline=None)
@given(st.text("abÉ字 .1", max_size=40), st.integers(1, 9))
def test_ngram_counts_are_independent_of_chunk_size(text, chunk_size):
    np.testing.assert_array_equal(count_ngrams(text, chunk_size), count_ngrams(text))
