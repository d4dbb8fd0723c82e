"""Identify languages using rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a text or language in descending order of frequency. The out-of-place
distance between two profiles sums the rank differences of the text's n-grams, and the nearest language is predicted.
N-grams are one to three lowercase characters from a single word, with word boundaries counted as characters.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.batches import concat_ranges
from mainwatch.llm.arrays import add_tallies, run_offsets, count_unique
from mainwatch.llm.frames import (
    broadcast_if_small,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
)
from mainwatch.llm.words import to_bytes_list, split_batches
from mainwatch.llm.workers import prepare_workers
from mainwatch.operators.ordering import top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 400

# An n-gram is encoded by bit-packing its code points into one integer.
_CODE_POINT_BITS = sys.maxunicode.bit_length()
_WORD_BOUNDARY = ord(" ")
_CHARACTERS_PER_STEP = 131_072
# Texts are bucketed by the bit length of their character count and compared within a bucket.
_NUM_LENGTH_BUCKETS = 32
_MIN_TEXTS_PER_BUCKET = 10
_MEDIAN_CUTOFF_RATIO = 2 / 3
_CUTOFF_DECAY_PER_BUCKET = 0.7
_MAX_CUTOFF = 0.5


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as an inverted index, with at most ``size`` entries per language.

    The postings for ``ngrams[i]`` run from ``starts[i]`` to ``starts[i + 1]``. For each posting, ``owners`` holds an
    index into ``languages`` and ``ranks`` holds the n-gram's rank in that language. ``ngrams`` is sorted in ascending
    order and ends with a sentinel that cannot occur in any text.
    """

    languages: tuple[str, ...]
    ngrams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def classify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / max_distance``. Break ties by code point."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        indices = np.searchsorted(self.ngrams, profile)
        match_counts = (self.starts[indices + 1] - self.starts[indices]) * (
            self.ngrams[indices] == profile
        )
        postings = concat_ranges(self.starts[indices], match_counts)
        # An n-gram missing from a language's profile incurs the maximum penalty, the profile size.
        similarities = self.size - np.abs(
            self.ranks[postings] - np.repeat(np.arange(len(profile)), match_counts)
        )
        distances = self.size * len(profile) - np.bincount(
            self.owners[postings], similarities, len(self.languages)
        )
        nearest = distances.argmin()
        return self.languages[nearest], 1 - distances[nearest] / (
            self.size * len(profile)
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for a column of non-null texts."""

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            results = [
                self.classify(text.as_py().decode(errors="replace"))
                for text in texts.cast(pa.large_binary())
            ]
            return pa.array(
                results,
                pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
            )

        return predict_language(text)


def learn_profiles(
    labelled_df: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams across all texts of each ``lang``.

    Ties go to the lower n-gram. Rows with a null ``lang`` or no letters are ignored, and duplicates are all counted.
    """
    prepare_workers(labelled_df.sparkSession)
    texts = labelled_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    partial_counts = texts.mapInArrow(
        _count_by_language, "lang string, ngram long, count long"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    top = (
        top_n_per_group(counts, size, "rank", [F.desc("count"), "ngram"], ["lang"])
        .toArrow()
        .sort_by("ngram")
    )
    languages, lang_ids = np.unique(top["lang"].to_numpy(), return_inverse=True)
    ngrams = np.append(top["ngram"].to_numpy(), np.iinfo(np.int64).max)
    starts = run_offsets(ngrams)
    return LanguageProfiles(
        tuple(languages),
        ngrams[starts[:-1]],
        starts,
        lang_ids,
        top["rank"].to_numpy() - 1,
        size,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing existing columns with those names.

    Only ``text`` is used, and it is never truncated. A text that is null, empty or has no letters gets ``und`` and 0,
    as does every text if no profiles were learned. Duplicate rows get the same result, other columns pass through
    unchanged, including nulls, and empty input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    return unpack_rows(
        pack_rows(docs, found=profiles.predict(text_or_empty())).select(
            "row", "found.*"
        ),
        "lang_pred",
        "score",
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float | None = 0.25,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all learned languages. Text in another script or made of random letters scores lower, but
    so do short texts and languages with large alphabets. Pass ``min_score=None`` to derive per-language cutoffs from
    the rows labelled with each ``lang`` instead. If no profiles were learned, every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    length_bucket = F.length(F.bin(F.length(text_or_empty())))
    predictions = identify_languages(
        pack_rows(docs, text=text_or_empty(), band=length_bucket), profiles
    ).drop("text")
    if min_score is None:
        predictions = stored(predictions)
        predictions = predictions.join(
            broadcast_if_small(_compute_score_cutoffs(predictions)),
            ["lang_pred", "band"],
            "left",
        )
        meets_cutoff = (F.col("score") > 0) & (
            F.col("score") >= F.coalesce("cutoff", F.lit(0))
        )
    else:
        meets_cutoff = F.col("score") >= min_score
    is_target_language = F.col("lang_pred").isin(
        *(profiles.languages if languages is None else languages)
    )
    return unpack_rows(predictions.filter(is_target_language & meets_cutoff))


def _compute_score_cutoffs(predictions: DataFrame) -> DataFrame:
    """Compute a score cutoff for each language and length bucket (``band``).

    A score below the cutoff is both an outlier and far below the median. A text within half the maximum distance
    always passes. A bucket with too few labelled texts falls back to the nearest bucket with enough, and the cutoff is
    relaxed if that bucket holds longer texts.
    """
    correct = predictions.filter(
        (F.col("row.lang").cast("string") == F.col("lang_pred")) & (F.col("score") > 0)
    )
    # Round first so the exact percentile only has to count about a thousand distinct values.
    quartiles = F.percentile(F.round("score", 3), [0.25, 0.5, 0.75])
    lower_fence = quartiles[0] - 1.5 * (quartiles[2] - quartiles[0])
    cutoff = F.least(
        lower_fence, _MEDIAN_CUTOFF_RATIO * quartiles[1], F.lit(_MAX_CUTOFF)
    )
    is_sparse = (F.count("*") < _MIN_TEXTS_PER_BUCKET).alias("is_thin")
    bucket_stats = correct.groupBy("lang_pred", F.col("band").alias("measured")).agg(
        cutoff.alias("cutoff"), is_sparse
    )
    candidates = bucket_stats.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(_NUM_LENGTH_BUCKETS)))
    )
    bucket_gap = F.col("measured") - F.col("band")
    relaxed_cutoff = F.col("cutoff") * F.pow(
        _CUTOFF_DECAY_PER_BUCKET, F.greatest(bucket_gap, F.lit(0))
    )
    nearest_cutoff = F.min_by(
        relaxed_cutoff, F.struct("is_thin", F.abs(bucket_gap), "measured")
    )
    return stored(
        candidates.groupBy("lang_pred", "band").agg(nearest_cutoff.alias("cutoff"))
    )


def count_ngrams(
    text: str, chunk_size: int = _CHARACTERS_PER_STEP
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-grams, sorted by length and then code point, and their counts.

    The text is processed ``chunk_size`` characters at a time to bound working memory regardless of its length.
    """
    padded = f" {text}  "
    chunks = (
        padded[start : start + chunk_size + 2]
        for start in range(0, len(padded) - 2, chunk_size)
    )
    trigrams, counts = reduce(add_tallies, map(_count_trigrams, chunks))
    bigrams, bigram_counts = _count_ngram_prefixes(trigrams, counts)
    unigrams, unigram_counts = _count_ngram_prefixes(bigrams, bigram_counts)
    middle_chars = (trigrams >> _CODE_POINT_BITS) & (2**_CODE_POINT_BITS - 1)
    in_one_word = np.concatenate(
        [
            unigrams != _WORD_BOUNDARY,
            bigrams != (_WORD_BOUNDARY << _CODE_POINT_BITS | _WORD_BOUNDARY),
            middle_chars != _WORD_BOUNDARY,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    return (
        ngrams[in_one_word],
        np.concatenate([unigram_counts, bigram_counts, counts])[in_one_word],
    )


def _count_trigrams(stretch: str) -> tuple[np.ndarray, np.ndarray]:
    codes = _build_lowercase_table().take(
        np.frombuffer(stretch.encode("utf-32-le"), np.uint32)
    )
    return count_unique(
        codes[:-2] << 2 * _CODE_POINT_BITS | codes[1:-1] << _CODE_POINT_BITS | codes[2:]
    )


def _count_ngram_prefixes(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop each n-gram's last character and sum the counts per prefix. ``ngrams`` must be in ascending order."""
    prefixes = ngrams >> _CODE_POINT_BITS
    run_starts = run_offsets(prefixes)[:-1]
    return prefixes[run_starts], np.add.reduceat(counts, run_starts)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to the word boundary."""
    table = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.int64)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(
            batch["lang"].to_pylist(), to_bytes_list(batch["text"]), strict=True
        ):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(b" ".join(texts).decode(errors="replace"))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "ngram": ngrams,
                    "count": counts,
                }
            )
