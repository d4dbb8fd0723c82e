"""Join helpers for skewed keys, null-safe matching and size-aware broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.session import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 50_000
MAX_HOT_KEYS = 2_000


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect ``df`` into a local relation, or return ``None`` if it exceeds the row or byte limit."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return df.sparkSession.createDataFrame(head, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect ``df`` and mark it for broadcast if it is small; otherwise return it unchanged for a shuffle join."""
    local_df = collect_if_small(df, max_rows)
    return df if local_df is None else F.broadcast(local_df)


def materialize_distinct_keys(df: DataFrame, key: Column) -> DataFrame:
    """Materialize an integer key's distinct values for filtering a table. Broadcast them unless there are too many."""
    keys = materialize(df.select(key).distinct())
    return (
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys.hint("merge")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``df`` to spread them across tasks.

    Keys are counted first, so ``df`` should be cheap to scan twice. Rows with a hot key are salted by a hash of
    their columns, and only that key's ``lookup`` rows are replicated for each salt. Keys outside the top
    ``MAX_HOT_KEYS`` each hold too few of the rows to cause skew and are joined without salting.
    """
    spark, keys = df.sparkSession, list(keys)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_counts = df.groupBy(*keys).count().filter(F.col("count") > rows_per_salt)
    top_keys = key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS)
    salt_counts = top_keys.select(
        *keys,
        F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(num_partitions)).alias(
            "_salts"
        ),
    )
    salt_table = salt_counts.toArrow()
    # Size estimates are unreliable after an explode, so force a sort-merge join to prevent an automatic broadcast.
    if salt_table.num_rows == 0:
        return df.join(lookup.hint("merge"), keys, how)

    hot_keys = F.broadcast(spark.createDataFrame(salt_table, salt_counts.schema))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts) + 1
    )
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(1), num_salts))
    )
    return (
        salted_df.drop("_salts")
        .join(salted_lookup.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )
