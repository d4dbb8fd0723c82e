"""Queries that run the corpus operators with standard settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainwatch.llm import importance, language_id, mixing, token_files
from mainwatch.llm.decontamination import flag_contamination
from mainwatch.llm.exact_dedup import mark_duplicates
from mainwatch.llm.frames import read_corpus_table, stored, text_or_empty, word_count
from mainwatch.llm.html_extraction import extract_main_text
from mainwatch.llm.jaccard_join import JaccardJoinConfig, find_jaccard_components
from mainwatch.llm.lm_scoring import score_documents
from mainwatch.llm.sharding import assign_shards
from mainwatch.llm.substring_dedup import remove_repeated_substrings
from mainwatch.llm.subwords import Vocabulary, get_vocabulary_path
from mainwatch.session import new_scratch_path

NUM_FOLDS = 5
NUM_SHARDS = 16


def is_in_fold(fold: int) -> Column:
    """Check whether a document is in ``fold`` (of five), by the CRC-32 of its id as a string. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def attention_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under attention and word-count models trained with fold 1 held out."""
    vocabulary = Vocabulary(spark, get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return score_documents(
        read_corpus_table(spark, data_dir), vocabulary, held_out=is_in_fold(1)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words; return per-document counts and a digest of the remaining text."""
    deduped = remove_repeated_substrings(
        read_corpus_table(spark, data_dir), min_words=35
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest,
        F.size("repeats").cast("long").alias("n_repeats"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    doc_sizes = stored(
        read_corpus_table(spark, data_dir).select(
            "doc_id", "source", word_count().alias("words")
        )
    )
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes), size=F.col("words")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality, and resample at the labels' positive rate."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    log_ratios = importance.fit_log_ratios(
        importance.sample_target_documents(docs, labels), docs
    )
    positive_rate = labels.agg(
        F.coalesce(F.avg((F.col("quality") == 1).cast("double")), F.lit(1.0))
    ).first()[0]
    return importance.resample(
        docs, log_ratios, round(positive_rate * docs.count())
    ).drop("row_key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark)
    vocabulary = Vocabulary(spark, get_vocabulary_path("word_bpe_49k.json"))
    layout = token_files.TokenFileLayout(end_id=2)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), output_dir, vocabulary, layout, by_word=True
    )
    tokenized = token_files.read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with fold 0 held out."""
    docs = read_corpus_table(spark, data_dir)
    profiles = language_id.learn_profiles(docs.filter(~is_in_fold(0)))
    texts = docs.select("doc_id", is_in_fold(0).alias("held_out"), "text")
    return language_id.identify_languages(texts, profiles).drop("text")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.9 on three-word shingles."""
    components = find_jaccard_components(
        read_corpus_table(spark, data_dir),
        JaccardJoinConfig(shingle_words=3, similarity=0.9),
    )
    return components.select("doc_id", "n_shingles", "component_id")


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the copy to keep."""
    return mark_duplicates(read_corpus_table(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by bytes, with identical texts co-located."""
    doc_stats = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("bytes"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    sharded = assign_shards(
        stored(doc_stats), NUM_SHARDS, group=F.col("text_hash"), size=F.col("bytes")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a wrapper induced from the pages of the same host."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )
