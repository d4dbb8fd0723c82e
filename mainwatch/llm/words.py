"""Vectorized word splitting and n-gram hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mainwatch.functions.batches import lengths_to_offsets, concat_ranges
from mainwatch.llm.arrays import run_offsets

BATCH_BYTES = 2 * 1024 * 1024

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_SHORT_WORD_BYTES = 32
_WORDS_PER_STEP = 32_768
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_IS_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``size`` bytes plus one value, which bounds memory usage."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // size)):
            yield batch.slice(start, end - start)


def to_bytes_list(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class WordSpans:
    """Byte spans of the words in non-null texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    With ``punctuation_apart``, each run of ASCII punctuation is treated as a separate word.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, punctuation_apart: bool = False
    ) -> None:
        byte_strings = to_bytes_list(texts)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        self.data = b" ".join([b"", *byte_strings, b" " * 8])
        data = np.frombuffer(self.data, np.uint8)
        is_space = (data == 0x20) | (data - 0x09 < 5)
        if punctuation_apart:
            char_classes = (
                np.frombuffer(self.data.translate(_IS_PUNCTUATION), np.uint8) - is_space
            )
            boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
            word_indices = np.flatnonzero(~is_space[boundaries])
            self.starts = boundaries[word_indices]
            self.ends = boundaries[word_indices + 1]
        else:
            boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
            self.starts = boundaries[0::2] + 1
            self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in byte_strings])
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.data[start:end] for start, end in spans]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _ROLLING_HASH_BASE
        for chunk_start in range(0, len(self), _WORDS_PER_STEP):
            pending = np.arange(
                chunk_start, min(chunk_start + _WORDS_PER_STEP, len(self))
            )
            for byte_offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
                remaining_bytes = lengths[pending] - byte_offset
                block = (
                    uint64_view[self.starts[pending] + byte_offset]
                    & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
                )
                hashes[pending] = mix64(hashes[pending] ^ block)
                pending = pending[remaining_bytes > 8]
            hashes[pending] = [
                xxhash.xxh3_64_intdigest(word) for word in self.spelled(pending)
            ]
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of n-grams of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each n-gram of ``width`` words that does not cross a text boundary."""
        return concat_ranges(self.offsets[:-1], self.window_counts(width))


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash a window of any length in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._rising = np.cumprod(np.full(len(values), _ROLLING_HASH_BASE, np.uint64))
        inverse_power_terms = np.cumprod(
            np.full(len(values), pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
        )
        inverse_power_terms *= values
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(inverse_power_terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        hashes = np.empty(len(starts), np.uint64)
        ends = starts + width
        for chunk_start in range(0, len(starts), _WORDS_PER_STEP):
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_STEP)
            hashes[chunk] = mix64(
                (self._sums[ends[chunk]] - self._sums[starts[chunk]])
                * self._rising[starts[chunk]]
            )
        return hashes
