"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, ICDE 2008).

A set can reach the similarity threshold only if it appears in at least T of the query's posting lists. All but the L
longest lists are merged with a heap to find the sets that appear in at least T - L of them. Only those candidates are
then looked up in the long lists, by binary search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from mainwatch.functions.batches import concat_ranges
from mainwatch.llm.arrays import factorize

# Coefficient from the paper that weighs the cost of a binary search against a heap operation.
_MU = 0.0085
_SETS_PER_RUN = 128
_PROBES_PER_STEP = 8_192


class InvertedIndex:
    """An inverted index over a small collection of shingle sets, with set ids starting at 0.

    A set's size may exceed the number of shingles passed for it, since shingles unique to that set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: Sequence[int]) -> None:
        self._sizes = np.array(sizes, np.int64)
        self._count = len(sets)
        shingles = np.concatenate(sets)
        unique_indices, list_ids = factorize(shingles)
        self._shingles = shingles[unique_indices]
        self._lengths = np.bincount(list_ids)
        # All posting lists share one sorted array, encoded as list_id * count + set_id and terminated by a sentinel.
        entries = list_ids.astype(np.int64) * self._count + np.repeat(
            np.arange(self._count), list(map(len, sets))
        )
        self._entries = np.sort(np.append(entries, len(unique_indices) * self._count))

    def search(
        self, shingles: np.ndarray, query_size: int, threshold: Fraction, id_limit: int
    ) -> np.ndarray:
        """Return the set ids below ``id_limit`` whose Jaccard similarity with the query is at least ``threshold``."""
        list_ids = np.searchsorted(self._shingles, shingles)
        list_ids = list_ids[self._shingles.take(list_ids, mode="clip") == shingles]
        sizes, (numerator, denominator) = (
            self._sizes[:id_limit],
            threshold.as_integer_ratio(),
        )
        required_overlap = -(
            -numerator * (sizes + query_size) // (numerator + denominator)
        )
        feasible = required_overlap <= np.minimum(sizes, len(list_ids))
        matches = [np.empty(0, np.int64)]
        if feasible.any():
            min_overlap = int(required_overlap[feasible].min())
            list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
            num_long = min(
                int(min_overlap / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
                min_overlap - 1,
            )
            short_lists = list_ids[: len(list_ids) - num_long]
            long_lists = list_ids[len(list_ids) - num_long :]
            for set_ids, occurrences in self._merge_skip(
                short_lists, min_overlap - num_long, id_limit
            ):
                matches.append(
                    self._probe(
                        long_lists,
                        set_ids,
                        occurrences + num_long - required_overlap[set_ids],
                    )
                )
        return np.concatenate(matches)

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, id_limit: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and occurrence counts of sets in at least ``min_count`` lists, one id range at a time."""
        heap = self._heads(
            list_ids * self._count,
            np.searchsorted(self._entries, list_ids * self._count),
            id_limit,
        )
        heapq.heapify(heap)
        while len(heap) >= min_count:
            popped = [heapq.heappop(heap) for _ in range(min_count)]
            # Any set id below the last popped head appears in too few lists, so skip all popped lists ahead to it.
            low = popped[-1][0]
            high = min(low + _SETS_PER_RUN, id_limit)
            while heap and heap[0][0] < high:
                popped.append(heapq.heappop(heap))
            bases = np.array([base for _, base in popped])
            starts, ends = np.searchsorted(self._entries, [bases + low, bases + high])
            occurrences = np.bincount(
                self._entries[concat_ranges(starts, ends - starts)] % self._count
            )
            set_ids = np.flatnonzero(occurrences >= min_count)
            yield set_ids, occurrences[set_ids]
            for head in self._heads(bases, ends, id_limit):
                heapq.heappush(heap, head)

    def _heads(
        self, bases: np.ndarray, positions: np.ndarray, id_limit: int
    ) -> list[tuple[int, int]]:
        """Return ``(next set id, base)`` for each posting list that is not exhausted at its position."""
        set_ids = self._entries[positions] - bases
        return list(
            zip(
                set_ids[set_ids < id_limit].tolist(),
                bases[set_ids < id_limit].tolist(),
                strict=True,
            )
        )

    def _probe(
        self, list_ids: np.ndarray, set_ids: np.ndarray, allowed_misses: np.ndarray
    ) -> np.ndarray:
        """Return the set ids missing from at most ``allowed_misses`` lists. Lists that contain every set are skipped."""
        list_ids = list_ids[self._lengths[list_ids] < self._count]
        while True:
            set_ids = set_ids[allowed_misses >= 0]
            allowed_misses = allowed_misses[allowed_misses >= 0]
            if not len(set_ids) or not len(list_ids):
                return set_ids
            batch_size = _PROBES_PER_STEP // len(set_ids)
            probe_keys = list_ids[:batch_size, None] * self._count + set_ids
            list_ids = list_ids[batch_size:]
            allowed_misses = allowed_misses - (
                self._entries[np.searchsorted(self._entries, probe_keys)] != probe_keys
            ).sum(axis=0)
