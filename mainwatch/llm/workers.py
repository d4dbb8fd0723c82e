"""Spark session setup for Python workers that process full document texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from mainwatch.session import ship_package

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the user has already configured it.

    Spark's default batch of 10,000 rows can hold tens of megabytes of text. Each batch is copied several times outside
    the JVM heap, where memory is untracked, and reused workers retain that memory. The setting is not restored because
    the DataFrames that need it are evaluated lazily. It does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
