"""Tests for word tokenization and hashing against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mainwatch.llm.arrays import factorize, segment_sums
from mainwatch.llm.words import RollingHash, WordSpans, split_batches
from tests.llm.corpora import words_of

FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "\t", "\r\n", "\x1c", "\x00", "a", "é", ".", "abcdefg", "z" * 31, " "]
)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join), max_size=5
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, width):
    spans = WordSpans(pa.array(texts, pa.string()))
    expected_words = list(map(words_of, texts))
    assert spans.spelled(np.arange(len(spans))) == [
        word.encode() for words in expected_words for word in words
    ]
    windows = [
        tuple(words[start : start + width])
        for words in expected_words
        for start in range(len(words) - width + 1)
    ]
    hashes = RollingHash(spans.hashes)(spans.window_starts(width), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_splits_punctuation_into_separate_tokens():
    spans = WordSpans(pa.array(["a,é... (c)", "", "!"]), punctuation_apart=True)
    assert (
        b" ".join(spans.spelled(np.arange(len(spans)))).decode() == "a , é ... ( c ) !"
    )
    assert spans.counts.tolist() == [7, 0, 1]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)))
def test_factorize_distinguishes_values_differing_only_in_low_bits(numbers):
    values = np.array(numbers, np.uint64)
    unique_indices, codes = factorize(values)
    assert (
        values[unique_indices].tolist() == sorted(set(numbers))
        and values[unique_indices][codes].tolist() == numbers
    )


def test_empty_segments_sum_to_zero():
    assert segment_sums(
        np.array([True, True, True]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 2, 0, 1, 0]


def test_splits_batches_by_byte_size_without_dropping_rows():
    batch = pa.record_batch({"text": ["aaaa", "", "b" * 30, "cc", "dd"]})
    assert [len(chunk) for chunk in split_batches([batch, batch[:0]], size=10)] == [
        3,
        2,
    ]
