"""General-purpose DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are expensive to compute, evaluating each once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter and join key that uses it.
    It does not push those through a generator, so the columns are produced by a single-row generator.
    """
    struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct)))


def explode_literals(df: DataFrame, name: str, values: Iterable) -> DataFrame:
    """Replicate each row once per value in a small collection of literals, storing the value in column ``name``."""
    return df.withColumn(name, F.explode(F.array(*map(F.lit, values))))


def fill_derived_column(
    df: DataFrame, name: str, value: Column, guard: Column
) -> DataFrame:
    """Set a column to ``value`` where it is null and ``guard`` is true, adding the column if it is absent."""
    derived = F.when(guard, value)
    return df.withColumn(
        name, F.coalesce(name, derived) if name in df.columns else derived
    )


def row_hash(*columns: str) -> Column:
    """Return a null-safe SHA-256 hash of the given columns, for use as a compact row key."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark can plan and read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
