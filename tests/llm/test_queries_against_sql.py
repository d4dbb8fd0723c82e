"""Tests that corpus queries with a SQL equivalent exactly match the results of running that SQL in DuckDB."""

import duckdb
import pytest

from mainwatch.llm import queries, queries_sql
from tests.support import assert_tables_equal

QUERY_TO_SQL = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.similar_document_groups: queries_sql.SIMILAR_DOCUMENT_GROUPS,
    queries.identical_documents: queries_sql.IDENTICAL_DOCUMENTS,
}


@pytest.mark.parametrize("query", QUERY_TO_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    assert_tables_equal(
        query(spark, corpus_dir).toArrow(),
        conn.sql(QUERY_TO_SQL[query]).to_arrow_table(),
    )
