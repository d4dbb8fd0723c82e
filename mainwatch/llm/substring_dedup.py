"""Remove long duplicate substrings, detected using fixed-size anchors.

Each document is split into non-overlapping *anchors* of half the minimum repeat length, so every repeat contains a
full anchor. The anchors are indexed and probed with every rolling window of the same length, at four bytes per window.
Only the text around a hit is compared further: each hit is extended in both directions up to the minimum repeat length,
and extensions that occur more than once are merged into maximal repeats. Occurrences are counted rather than joined
pairwise, so a passage shared by a third of the corpus costs no more than the same amount of other text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mainwatch.functions.batches import lengths_to_offsets
from mainwatch.llm.arrays import factorize, segment_sums, to_binary
from mainwatch.llm.blocks import BLOCK_BYTES, DistributedLookup, map_blocks
from mainwatch.llm.frames import doc_id, text_or_empty
from mainwatch.llm.words import RollingHash, WordSpans, mix64

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"

# The two low bits of a 32-bit key are block-local flags (repeated, anchor); the rest are hash bits.
_TWICE, _ANCHOR, _FLAG_BITS = 1, 2, 2


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs elsewhere, in the same or another document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal removed spans, as
    half-open word ranges) and ``text`` (the remaining words, joined by single spaces). Words are compared without
    normalization, using 94-bit fingerprints within buckets of about two million. All occurrences are removed,
    including the first.

    Null or empty text has no words. Texts of any length are searched in full. Duplicate rows count as repeats of each
    other regardless of id, and null ids are passed through. Other columns are ignored. Empty input produces empty
    output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    finder = _RepeatFinder(min_words)
    anchor_lookup = DistributedLookup(
        finder.probes, [np.uint32], _find_anchor_hits, bool
    )
    extension_lookup = DistributedLookup(
        finder.extensions, [np.uint64, np.uint32], _is_duplicated, bool
    )
    return map_blocks(
        docs.select(doc_id(), text_or_empty()),
        [anchor_lookup, extension_lookup],
        finder.cut,
        _RESULT_SCHEMA,
        block_bytes,
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Implements the three passes over a block of documents: probe anchors, extend hits and remove repeats."""

    min_words: int

    @property
    def anchor_words(self) -> int:
        return (self.min_words + 1) // 2

    def probes(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and keys for the distinct rolling windows, flagging anchors and repeats within the block."""
        words = WordSpans(block["text"])
        starts = words.window_starts(self.anchor_words)
        hashes = RollingHash(words.hashes)(starts, self.anchor_words)
        unique_idx, codes = factorize(hashes)
        keys = _pack_keys_with_repeat_flag(hashes[unique_idx], codes)
        relative_starts = starts - np.repeat(
            words.offsets[:-1], words.window_counts(self.anchor_words)
        )
        keys[codes[relative_starts % self.anchor_words == 0]] |= _ANCHOR
        return hashes[unique_idx], keys

    def extensions(
        self, block: pa.Table, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct extensions of the hits, each fingerprinted with two independent hashes."""
        words = WordSpans(block["text"])
        starts, hashes = self._extend(words, hits)
        unique_idx, codes = factorize(hashes)
        secondary_hashes = RollingHash(mix64(words.hashes))(
            starts[unique_idx], self.min_words
        )
        return (
            hashes[unique_idx],
            secondary_hashes,
            _pack_keys_with_repeat_flag(hashes[unique_idx], codes),
        )

    def cut(
        self, block: pa.Table, hits: np.ndarray, is_repeated: np.ndarray
    ) -> pa.Table:
        words = WordSpans(block["text"])
        starts, hashes = self._extend(words, hits)
        is_removed = _coverage_mask(
            starts[is_repeated[factorize(hashes)[1]]], self.min_words, len(words)
        )
        columns = {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.offsets),
            "repeats": _spans(words, is_removed),
            "text": _join_kept_words(words, ~is_removed),
        }
        return pa.table(columns)

    def _extend(
        self, words: WordSpans, hits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of every window of ``min_words`` words that contains a hit."""
        rolling_hash = RollingHash(words.hashes)
        probe_starts = words.window_starts(self.anchor_words)
        hit_starts = probe_starts[
            hits[factorize(rolling_hash(probe_starts, self.anchor_words))[1]]
        ]
        max_extension = self.min_words - self.anchor_words
        starts = words.window_starts(self.min_words)
        starts = starts[
            _coverage_mask(hit_starts, max_extension + 1, len(words) + 1)[
                starts + max_extension
            ]
        ]
        return starts, rolling_hash(starts, self.min_words)


def _pack_keys_with_repeat_flag(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32) << _FLAG_BITS | (np.bincount(codes) > 1)


def _find_anchor_hits(keys: np.ndarray) -> np.ndarray:
    """Flag windows that occur more than once, at least once as an anchor. False positives only cost extra time."""
    codes = factorize(keys >> _FLAG_BITS)[1]
    occurrences = np.bincount(codes, 1 + (keys & _TWICE))
    has_anchor = np.bincount(codes, keys & _ANCHOR) > 0
    return (has_anchor & (occurrences > 1))[codes]


def _is_duplicated(fingerprints: np.ndarray, keys: np.ndarray) -> np.ndarray:
    codes = factorize(
        factorize(fingerprints)[1].astype(np.int64) << 32 | keys >> _FLAG_BITS
    )[1]
    return (np.bincount(codes, 1 + (keys & _TWICE)) > 1)[codes]


def _coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions marking the windows of ``width`` at ``starts``, which must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _spans(words: WordSpans, mask: np.ndarray) -> pa.Array:
    """Return the maximal spans of words selected by ``mask`` in each text."""
    is_continuation = np.concatenate([[False], mask[1:] & mask[:-1], [False]])[
        : len(words) + 1
    ]
    is_continuation[words.offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    inclusive_ends = np.flatnonzero(mask & ~is_continuation[1:])
    offsets = np.searchsorted(starts, words.offsets)
    text_offsets = np.repeat(words.offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, inclusive_ends + 1 - text_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _join_kept_words(words: WordSpans, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild each text from the words selected by ``keep_mask``, joined by single spaces."""
    data = np.frombuffer(words.data, np.uint8).copy()
    data[words.ends] = 0x20
    deltas = np.zeros(len(data), np.int8)
    deltas[words.starts[keep_mask]] = 1
    deltas[words.ends[keep_mask] + 1] -= 1
    byte_lengths = segment_sums(
        (words.ends + 1 - words.starts) * keep_mask, words.offsets
    )
    joined = to_binary(
        data[np.cumsum(deltas, dtype=np.int8).view(bool)],
        lengths_to_offsets(byte_lengths),
    )
    return pc.ascii_rtrim(joined.view(pa.string()), " ")
