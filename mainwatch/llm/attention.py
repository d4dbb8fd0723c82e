"""Single-layer causal self-attention over batches of token windows, with backpropagation and a sparse Adam optimizer.

The input at each position is the sum of its token and position embeddings. Each position attends to itself and earlier
positions, adds the result through a residual connection, and predicts the next token with a ``SoftmaxTree``. There is
only one head, so the key projection is folded into the query projection without loss of generality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mainwatch.llm.arrays import run_offsets
from mainwatch.llm.softmax_tree import (
    LevelSoftmax,
    SoftmaxTree,
    clipped_exp,
    row_sums,
    rows,
)

_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class ModelConfig:
    """Model hyperparameters: softmax tree branching factor, embedding dimension and context length in tokens."""

    fanout: int = 16
    width: int = 16
    context: int = 32

    def row_counts(self, tree: SoftmaxTree) -> list[int]:
        return [
            tree.paths.shape[1],
            self.context,
            self.width,
            self.width,
            tree.shares.size,
        ]


class SparseGradient(NamedTuple):
    """Gradient values (``slopes``) for selected parameter ``rows``. Omits embeddings and nodes absent from the batch."""

    rows: np.ndarray
    slopes: np.ndarray


class _Activations(NamedTuple):
    vectors: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


class AttentionNetwork:
    """An attention layer whose weight matrices are views of contiguous row ranges of ``parameters``.

    The last element of each hidden state is fixed at 1, so the last element of each output vector acts as its bias.
    """

    def __init__(
        self, config: ModelConfig, tree: SoftmaxTree, parameters: np.ndarray
    ) -> None:
        self.architecture = config
        self.tree = tree
        self.parameters = parameters
        self._ends = np.cumsum(config.row_counts(tree))
        self.embedding, self.place, self.query, self.value, output = np.split(
            parameters, self._ends[:-1]
        )
        self.output = output.reshape(*tree.shares.shape, -1)
        self._causal_mask = np.tri(config.context, dtype=parameters.dtype)

    @classmethod
    def untrained(
        cls, config: ModelConfig, tree: SoftmaxTree, seed: int
    ) -> AttentionNetwork:
        """Initialise a network with small random weights and output biases that match the token frequencies."""
        shape = sum(config.row_counts(tree)), config.width
        network = cls(
            config,
            tree,
            np.random.default_rng(seed).normal(0, 0.1, shape).astype(np.float32),
        )
        network.output[:, :, -1] = np.log(np.maximum(tree.shares, np.finfo(float).tiny))
        return network

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probabilities of ``targets``, the next tokens at each input window's last positions."""
        hidden = self._forward(inputs, inputs.shape[1] - targets.shape[1]).hidden
        log_probs = np.zeros(targets.size, hidden.dtype)
        for level in self._levels(
            hidden, self.tree.paths.take(targets.ravel(), axis=1)
        ):
            log_probs[level.positions] += level.log_probabilities()
        return log_probs.reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> SparseGradient:
        """Compute the gradient of the mean cross-entropy over the non-padding positions, where ``mask`` is true."""
        embeddings, keys, queries, attention, attended, hidden = self._forward(
            inputs, 0
        )
        d_hidden = np.zeros_like(hidden)
        grads = []
        fanout = self.architecture.fanout
        for level in self._levels(
            hidden,
            np.where(mask.ravel(), self.tree.paths.take(targets.ravel(), axis=1), -1),
        ):
            d_output, d_states = level.slopes(1 / np.count_nonzero(mask))
            d_hidden[level.positions] = d_states + d_hidden.take(
                level.positions, axis=0
            )
            branches = level.nodes[:, None] * fanout + np.arange(fanout)
            grads.append(
                SparseGradient(self._ends[-2] + branches.ravel(), rows(d_output))
            )
        d_hidden[:, -1] = 0
        d_value = rows(attended).T @ d_hidden

        d_attended = (d_hidden @ self.value.T.copy()).reshape(embeddings.shape)
        d_scores = d_attended @ keys
        d_scores -= row_sums(d_attended * attended)
        d_scores *= attention
        d_queries = rows(d_scores @ embeddings)
        d_query = rows(embeddings).T @ d_queries

        d_embeddings = d_hidden
        d_embeddings += d_queries @ self.query.T.copy()
        d_embeddings += rows(attention.mT @ d_attended)
        d_embeddings += rows(d_scores.mT @ queries)
        d_position = d_embeddings.reshape(embeddings.shape).sum(axis=0)
        grads.append(
            SparseGradient(
                np.arange(self._ends[0], self._ends[-2]),
                np.concatenate([d_position, d_query, d_value]),
            )
        )

        order = np.argsort(inputs, axis=None, kind="stable")
        run_starts = run_offsets(inputs.take(order))[:-1]
        grads.append(
            SparseGradient(
                inputs.take(order[run_starts]),
                np.add.reduceat(d_embeddings.take(order, axis=0), run_starts),
            )
        )
        return SparseGradient(*map(np.concatenate, zip(*grads, strict=True)))

    def _forward(self, inputs: np.ndarray, start: int) -> _Activations:
        """Run the forward pass. ``hidden`` has one row for each position from ``start`` onwards."""
        embeddings = self.embedding.take(inputs, axis=0)
        embeddings += self.place
        query_inputs = np.ascontiguousarray(embeddings[:, start:])
        queries = (rows(query_inputs) @ self.query).reshape(query_inputs.shape)
        keys = embeddings.mT.copy()
        attention = clipped_exp(queries @ keys)
        attention *= self._causal_mask[start:]
        attention /= row_sums(attention)
        attended = attention @ embeddings
        hidden = rows(attended) @ self.value
        hidden += rows(query_inputs)
        hidden[:, -1] = 1
        return _Activations(embeddings, keys, queries, attention, attended, hidden)

    def _levels(self, hidden: np.ndarray, paths: np.ndarray) -> Iterator[LevelSoftmax]:
        return (
            LevelSoftmax(self.output, hidden, branches)
            for branches in paths
            if branches.max() >= 0
        )


class SparseAdam:
    """Adam optimizer that updates a parameter matrix in place, only in the rows present in each gradient."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: SparseGradient) -> None:
        (indices, grad), (beta1, beta2) = gradient, _ADAM_BETAS
        self._steps += 1
        mean, mean_sq, parameters = (
            matrix.take(indices, axis=0)
            for matrix in (self._mean, self._square, self._parameters)
        )
        # The epsilon terms keep the moving averages from decaying into subnormal floats, which are slow.
        self._mean[indices] = mean = beta1 * mean + (1 - beta1) * (grad + 1e-20)
        self._square[indices] = mean_sq = beta2 * mean_sq + (1 - beta2) * (
            grad * grad + 1e-16
        )
        step_size = (
            self._learning_rate
            * math.sqrt(1 - beta2**self._steps)
            / (1 - beta1**self._steps)
        )
        self._parameters[indices] = parameters - step_size * mean / np.sqrt(mean_sq)
