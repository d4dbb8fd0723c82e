"""Pipeline that turns raw documents into balanced training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the input table directory. All stages but the last preserve the input columns, including arbitrary names and nulls.
Every stage processes texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mainwatch.llm.decontamination import drop_contaminated
from mainwatch.llm.frames import read_corpus_table, stored
from mainwatch.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from mainwatch.llm.language_id import filter_by_language, learn_profiles
from mainwatch.llm.mixing import assign_cyclic_weights, mix_sources
from mainwatch.llm.sharding import assign_shards


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are outliers for the nearest labelled language, relative to its texts of similar length.

    This removes texts in other or mixed languages, as well as null and empty texts. A null ``lang`` only excludes a
    document from training the language profiles. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, learn_profiles(docs), min_score=None)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.8 on five-word shingles and keep the lowest id per cluster.

    Duplicate rows are kept once, null ids sort last, and null and empty texts never match other documents.
    """
    return drop_near_duplicates(
        docs, JaccardJoinConfig(shingle_words=5, similarity=0.8)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even if its numbers, names or units were changed.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that the original total word count is split across sources by weights 1, 2, 3, ...

    Each document is sampled at most three times and copies keep their id. A null source sorts last, a text with no
    words is sampled once, and ties are broken by hash.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to 16 shards, adding or overwriting the ``size``, ``shard`` and ``slot`` columns.

    ``slot`` is the row's position within its shard. Identical texts go to the same shard, with null treated as empty,
    and each duplicate row gets its own slot.
    """
    return assign_shards(docs, shards=16)


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
