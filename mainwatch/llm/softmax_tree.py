"""Hierarchical softmax, which replaces a full-vocabulary softmax with a few small ones.

Tokens are the leaves of a tree. Each internal node has a weight vector per branch, and a softmax over their dot
products with the hidden state gives the branch probabilities. A token's probability is the product of the branch
probabilities along its path from the root.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

from mainwatch.functions.batches import lengths_to_offsets, concat_ranges
from mainwatch.llm.arrays import run_offsets

# Clipping logits to this magnitude keeps the softmax finite without an extra pass to find the maximum.
_MAX_LOGIT = 30.0


class SoftmaxTree(NamedTuple):
    """The tree structure of a hierarchical softmax.

    ``paths[level, token]`` is the branch taken at that level, or -1 past the leaf. Node n's branches are numbered from
    n * fanout. ``shares[node, choice]`` is the fraction of the node's token occurrences that take that branch, or 0
    for an unused branch.
    """

    paths: np.ndarray
    shares: np.ndarray

    @classmethod
    def over(cls, counts: np.ndarray, classes: np.ndarray, fanout: int) -> SoftmaxTree:
        """Build a tree whose root splits into at most ``fanout`` classes, each with a Huffman tree of its tokens."""
        n_tokens, nodes = len(counts), [[]]
        for members in (
            np.flatnonzero(classes == class_id) for class_id in np.unique(classes)
        ):
            heap = sorted(zip(counts[members].tolist(), members.tolist(), strict=True))
            # Only the first node, which holds the rarest tokens, can have unused branches.
            n_children = (len(heap) - 2) % (fanout - 1) + 2
            while len(heap) > 1:
                nodes.append([heapq.heappop(heap) for _ in range(n_children)])
                heapq.heappush(
                    heap,
                    (sum(count for count, _ in nodes[-1]), n_tokens + len(nodes) - 1),
                )
                n_children = fanout
            nodes[0].append(heap[0])

        path_by_id = {n_tokens: ()}
        weights = np.zeros((len(nodes), fanout))
        for node in (0, *range(len(nodes) - 1, 0, -1)):
            for choice, (count, child) in enumerate(nodes[node]):
                path_by_id[child], weights[node, choice] = (
                    *path_by_id[n_tokens + node],
                    node * fanout + choice,
                ), count
        paths = np.full((max(map(len, path_by_id.values())), n_tokens), -1, np.int32)
        for token in range(n_tokens):
            paths[: len(path_by_id[token]), token] = path_by_id[token]
        return cls(paths, weights / weights.sum(axis=1, keepdims=True))


class LevelSoftmax:
    """Softmaxes for one tree level, over the ``positions`` in ``hidden`` whose entry in ``branches`` is non-negative.

    Positions are sorted by node and packed into equal-sized tiles, each belonging to one node, so that a single batched
    matrix multiplication covers all nodes. ``vectors`` holds one weight matrix per node.
    """

    def __init__(
        self, vectors: np.ndarray, hidden: np.ndarray, branches: np.ndarray
    ) -> None:
        active = np.flatnonzero(branches >= 0)
        nodes, targets = np.divmod(branches.take(active), vectors.shape[1])
        order = np.argsort(
            nodes.astype(np.min_scalar_type(len(vectors))), kind="stable"
        )
        offsets = run_offsets(nodes.take(order))
        self.positions = active.take(order)
        self.nodes = nodes.take(order.take(offsets[:-1]))
        lengths = np.diff(offsets)

        tile_size = math.ceil(len(order) / (3 * len(lengths) - 2))
        tiles_per_node = -(-lengths // tile_size)
        self._first_tiles = lengths_to_offsets(tiles_per_node)[:-1]
        self._seats = concat_ranges(self._first_tiles * tile_size, lengths)
        padded_positions = np.zeros(tiles_per_node.sum() * tile_size, np.intp)
        padded_positions[self._seats] = self.positions
        self._states = hidden.take(padded_positions.reshape(-1, tile_size), axis=0)
        self._vectors = vectors.take(np.repeat(self.nodes, tiles_per_node), axis=0)
        self._odds = clipped_exp(self._states @ self._vectors.mT)
        self._totals = row_sums(self._odds)
        self._taken = self._seats * vectors.shape[1] + targets.take(order)

    def log_probabilities(self) -> np.ndarray:
        return np.log(self._odds.take(self._taken) / self._totals.take(self._seats))

    def slopes(self, weight: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of ``weight`` times the cross-entropy with respect to node vectors and hidden states."""
        weights = np.zeros_like(self._totals)
        weights.ravel()[self._seats] = weight
        d_logits = self._odds * (weights / self._totals)
        d_logits.ravel()[self._taken] -= weight
        d_vectors = np.add.reduceat(d_logits.mT @ self._states, self._first_tiles)
        return d_vectors, rows(d_logits @ self._vectors).take(self._seats, axis=0)


def rows(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def row_sums(batch: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix product, which is much faster than ``sum`` for short rows."""
    return (rows(batch) @ np.ones(batch.shape[-1], batch.dtype)).reshape(
        *batch.shape[:-1], 1
    )


def clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
