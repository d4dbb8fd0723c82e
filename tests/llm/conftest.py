"""Fixtures for the document corpus under TEST_DATA_DIR."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(tables_root):
    """Return the corpus directory, preferring the variant with nulls if available."""
    return str(tables_root / ("odd" if (tables_root / "odd").exists() else "sf0.01"))


@pytest.fixture(scope="session")
def documents(corpus_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
