"""Corpus table access and DataFrame helpers that run no Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainwatch.operators.joins import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from mainwatch.session import materialize, setting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_ROWS_PER_SALT = 1_000


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Return a composite key that distinguishes documents even with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        doc_id(),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add the given helper ``columns``.

    Helper structs are cast to have nullable fields, as they do once materialized. Otherwise a join with a materialized
    table would add a cast, and a window on the same key would not reuse the partitioning and would reshuffle the text.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
    struct_fields = [
        field for field in packed.schema[1:] if isinstance(field.dataType, StructType)
    ]
    return packed.withColumns(
        {
            field.name: F.col(field.name).cast(field.dataType.toNullable())
            for field in struct_fields
        }
    )


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the original columns and append ``result_columns``, which replace any columns of the same name."""
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *result_columns
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its shuffle files without waiting for garbage collection."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def has_few_rows(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether a materialized table is within both the row and byte limits for broadcasting."""
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    num_rows, total_bytes = (
        table.limit(max_rows + 1).agg(F.count("*"), F.sum(row_bytes)).first()
    )
    return num_rows <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, else a sort-merge join, where Spark splits skewed keys."""
    return table.hint("broadcast" if has_few_rows(table, max_rows) else "merge")


def salt_and_count_keys(
    rows: DataFrame, key: str, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys, and return the rows and a materialized table of the count (``rows``) and ``aggregates`` per key.

    ``key`` names a struct column whose salt field, ``share``, is initially 0. Hashing cannot split identical rows, so a
    key with more than twice the target rows per task is salted by row position. The salted rows are materialized so
    that later scans see the same salts. There are always fewer hot keys than shuffle partitions.
    """

    def count_by_key(df: DataFrame) -> DataFrame:
        return stored(df.groupBy(key).agg(F.count("*").alias("rows"), *aggregates))

    counts = count_by_key(rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, max_key_rows = counts.agg(F.sum("rows"), F.max("rows")).first()
    target_rows = max((total_rows or 0) // num_partitions, MIN_ROWS_PER_SALT)
    if (max_key_rows or 0) <= 2 * target_rows:
        return rows, counts
    hot_keys = counts.filter(F.col("rows") > 2 * target_rows).select(
        key, F.ceil(F.col("rows") / target_rows).alias("shares")
    )
    salt = F.coalesce(F.monotonically_increasing_id() % F.col("shares"), F.lit(0)).cast(
        "int"
    )
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        key, F.col(key).withField("share", salt)
    )
    materialized = stored(salted.drop("shares"))
    return materialized, count_by_key(materialized)
