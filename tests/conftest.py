"""Shared fixtures for the Spark session and the test tables under TEST_DATA_DIR."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from mainwatch.session import create_session
from mainwatch.sources.warehouse import Warehouse
from tests.support import open_duckdb


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, tables_root):
    """Parametrize over the standard dataset and, if available, its variant with extra nulls and duplicates."""
    folder = tables_root / request.param
    if request.param == "odd" and not folder.exists():
        pytest.skip("TEST_DATA_DIR holds no odd tables")
    return str(folder)


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return open_duckdb(data_dir)


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run the queries of the module's selected tests concurrently; running them serially leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query):
    """Return the result of the test's ``query`` on the tables in ``data_dir`` as an Arrow table."""
    return running_queries[query].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables exercise the same code paths as large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
