"""Select documents that resemble a target corpus using importance resampling.

Two generative bag-of-n-grams models over hashed unigrams and bigrams are fitted, one on the target and one on the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.batches import lengths_to_offsets
from mainwatch.llm.arrays import segment_sums
from mainwatch.llm.blocks import sum_over_partitions
from mainwatch.llm.frames import doc_id, row_key, stored, text_or_empty
from mainwatch.llm.words import WordSpans, mix64, split_batches
from mainwatch.operators.ordering import with_row_number
from mainwatch.session import ship_package

# Low enough for a small target corpus to populate every bucket; more buckets would overfit the target model.
NUM_BUCKETS = 10_000

_PRIOR_PER_BUCKET = 1.0


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``target_docs`` to its probability in ``raw_docs``.

    The target model is smoothed towards the raw model, so ratios stay near 1 when data is sparse. With no target text,
    every ratio is 1. Null text is treated as empty, and duplicate rows are counted separately.
    """
    count_fn = partial(_count_features, buckets)
    target_counts, raw_counts = (
        sum_over_partitions(docs.select(text_or_empty()), count_fn, buckets)
        for docs in (target_docs, raw_docs)
    )
    prior = _PRIOR_PER_BUCKET * buckets
    raw_probs = (raw_counts + _PRIOR_PER_BUCKET) / (raw_counts.sum() + prior)
    return np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 42
) -> DataFrame:
    """Compute each document's importance weight and sample ``k`` documents, or all of them if there are fewer.

    Returns one row per input row with ``doc_id``, ``selected``, ``rank``, ``log_weight``, ``quality`` (log weight per
    feature, comparable across text lengths), ``n_features``, ``gumbel_key`` and ``row_key``.

    Null or empty text has no features, gets a null quality and ranks last. Text is never truncated. The noise is derived
    from a hash of the id and text, so results are deterministic; duplicate rows tie and get consecutive ranks. Null ids
    are preserved. Other columns are ignored, and empty input yields empty output.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("log_weight double, n_features long")
    def log_weight_udf(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_compute_log_weights(log_ratios, batch) for batch in batches]
        )

    weighted = docs.select(
        row_key().alias("row_key"), log_weight_udf(text_or_empty()).alias("found")
    ).select("row_key", "found.*")
    gumbel_key = F.when(
        F.col("n_features") > 0,
        F.col("log_weight") + _gumbel_noise(F.col("row_key"), seed),
    )
    ranked = with_row_number(
        stored(weighted.withColumn("gumbel_key", gumbel_key)),
        "rank",
        [F.desc("gumbel_key"), "row_key"],
    )
    return ranked.select(
        "row_key.doc_id",
        (F.col("rank") <= k).alias("selected"),
        "rank",
        "log_weight",
        F.try_divide("log_weight", "n_features").alias("quality"),
        "n_features",
        "gumbel_key",
        "row_key",
    )


def sample_target_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 200_000
) -> DataFrame:
    """Deterministically sample up to ``max_documents`` ids labelled high ``quality`` and not ``toxic``; return their rows.

    A null ``quality`` counts as low quality, a null ``toxic`` counts as non-toxic, and null ids never match. With
    duplicate or conflicting labels, one qualifying label is enough and the document is not duplicated. The result is
    empty if no labels qualify.
    """
    eligible_ids = (
        labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
        .select(doc_id())
        .distinct()
    )
    sampled_ids = with_row_number(
        eligible_ids, "draw", [F.xxhash64("doc_id"), "doc_id"]
    ).filter(F.col("draw") <= max_documents)
    return docs.join(F.broadcast(sampled_ids.select("doc_id")), "doc_id", "left_semi")


def _gumbel_noise(key: Column, seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / 2**52
    return -F.log(-F.log(uniform))


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(bucket indices, per-text offsets)`` for unigrams, then for bigrams."""
    words = WordSpans(texts, punctuation_apart=True)
    bigram_starts = words.window_starts(2)
    bigram_hashes = mix64(
        words.hashes[bigram_starts] * 3 + words.hashes[bigram_starts + 1]
    )
    for hashes, width in ((words.hashes, 1), (bigram_hashes, 2)):
        yield ((hashes >> 32) * buckets >> 32).view(np.int64), lengths_to_offsets(
            words.window_counts(width)
        )


def _count_features(buckets: int, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(buckets, np.int64)
    for batch in split_batches(batches):
        for features, _ in _hash_ngram_features(batch["text"], buckets):
            counts += np.bincount(features, minlength=buckets)
    return counts


def _compute_log_weights(
    log_ratios: np.ndarray, batch: pa.RecordBatch
) -> pa.StructArray:
    log_weights = np.zeros(len(batch))
    feature_counts = np.zeros(len(batch), np.int64)
    for features, offsets in _hash_ngram_features(batch["text"], len(log_ratios)):
        log_weights += segment_sums(log_ratios[features], offsets)
        feature_counts += np.diff(offsets)
    return pa.StructArray.from_arrays(
        [log_weights, feature_counts], ["log_weight", "n_features"]
    )
