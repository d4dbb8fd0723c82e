"""Score documents with a causal self-attention model trained on the corpus itself.

The model predicts the next subword id. Every subword in the training data has its own embedding and output vector.
The output layer is a hierarchical softmax whose first level selects among clusters of subwords with similar
predecessors. Corpus counts only determine the tree structure; branch probabilities are learned from the hidden state.

Training runs for one epoch, split into rounds: each partition takes Adam steps on its share of the round's data, and
the resulting weights are averaged. A word-unigram score is also reported as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.functions.batches import concat_ranges
from mainwatch.llm.arrays import factorize, from_binary, segment_sums, to_binary
from mainwatch.llm.attention import SparseAdam, ModelConfig, AttentionNetwork
from mainwatch.llm.blocks import (
    BLOCK_BYTES,
    DistributedLookup,
    map_blocks,
    sum_over_partitions,
)
from mainwatch.llm.frames import doc_id, stored, text_or_empty
from mainwatch.llm.softmax_tree import SoftmaxTree
from mainwatch.llm.subwords import Vocabulary, id_type, append_eos
from mainwatch.llm.words import WordSpans, split_batches

# (number of hash buckets of training documents, learning rate) for each round. Early rounds are short so that the
# partitions converge on a shared representation before training independently for longer.
TRAINING_SCHEDULE = ((1, 0.06), (2, 0.04), (4, 0.02), (9, 0.008))

NUM_CLUSTERED_IDS = 1_024

_WINDOWS_PER_STEP = 256
_MIN_STEPS_PER_BATCH = 64
_CLUSTERING_STEPS = 20
_TOKENIZED_SCHEMA = "doc_id long, held_out boolean, n_words long, known_words long, log_counts double, new_words long, ids binary"


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    config: ModelConfig = ModelConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on all documents for which ``held_out`` is not true, and score every document.

    Each text is lowercased (A-Z only), split into words and terminated with an EOS token. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens`` (words plus EOS), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a word-unigram model with add-0.5 smoothing), ``score``
    (log10 probability under the attention model), ``n_subwords`` and ``perplexity`` (per subword).

    A null or empty text consists of just the EOS token. Texts are never truncated. Duplicate rows are each counted and
    scored, and null ids are preserved. With no training documents, the model keeps its initial weights. Other columns
    are ignored, and empty input produces empty output. Training depends on partitioning, so ``score`` is reproducible
    only with the same core count and settings.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    input_df = docs.select(doc_id(), text_or_empty(), is_held_out.alias("held_out"))
    count_lookup = DistributedLookup(
        _count_block_words, [np.uint64, np.uint32], _sum_word_counts, np.int64
    )
    tokenized = stored(
        map_blocks(
            input_df,
            [count_lookup],
            partial(_tokenize, vocabulary),
            _TOKENIZED_SCHEMA,
            block_bytes,
        )
    )

    in_training = ~F.col("held_out")
    model = train_language_model(tokenized.filter(in_training), vocabulary.size, config)
    totals = tokenized.agg(
        F.count_if(in_training),
        F.sum(F.when(in_training, F.col("n_words"))),
        F.sum("new_words"),
    )
    eos_count, word_count, distinct_words = (total or 0 for total in totals.first())
    train_tokens = word_count + eos_count
    distinct_tokens = distinct_words + (eos_count > 0)
    log_total = math.log10(train_tokens + 0.5 * (distinct_tokens + 1))

    n_tokens = F.col("n_words") + 1
    scored = tokenized.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + int(eos_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts") + math.log10(eos_count + 0.5) - n_tokens * log_total
        ).alias("base_score"),
        model.score(F.col("ids")).alias("score"),
        (F.octet_length("ids") / model.id_type.itemsize)
        .cast("long")
        .alias("n_subwords"),
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_subwords"))
    )


def _count_block_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = WordSpans(pc.ascii_lower(block["text"]))
    unique_indices, codes = factorize(words.hashes)
    in_training = np.repeat(~block["held_out"].to_numpy(), words.counts)
    hashes = words.hashes[unique_indices]
    return hashes, hashes, np.bincount(codes[in_training], minlength=len(hashes))


def _sum_word_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return each word's training count, negated for one block so that only that block counts it as a distinct word."""
    unique_indices, codes = factorize(hashes)
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    totals[unique_indices] *= -1
    return totals


def _tokenize(
    vocabulary: Vocabulary, block: pa.Table, signed_counts: np.ndarray
) -> pa.Table:
    # Sort to make training deterministic. Only the sum of new_words is used, so store the block total in the first row.
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = WordSpans(pc.ascii_lower(block["text"]))
    codes = factorize(words.hashes)[1]
    counts = np.abs(signed_counts)
    new_words = np.zeros(len(block), np.int64)
    new_words[0] = np.count_nonzero(signed_counts < 0)
    ids, offsets = append_eos(
        *vocabulary.encoder().encode_words(words), vocabulary.size
    )
    columns = {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_words": words.counts,
        "known_words": segment_sums((counts > 0)[codes], words.offsets),
        "log_counts": segment_sums(np.log10(counts + 0.5)[codes], words.offsets),
        "new_words": new_words,
        "ids": to_binary(ids.astype(id_type(vocabulary.size)), offsets),
    }
    return pa.table(columns)


@dataclass(frozen=True)
class LanguageModel:
    """Network weights and the mapping from token ids to the network's indices.

    ``number_of`` maps each id to its index, and ``log_share`` holds the id's log share of that index's probability.
    Only ids unseen in training share an index. The last id is the EOS token, which also serves as the BOS token.
    """

    architecture: ModelConfig
    tree: SoftmaxTree
    parameters: np.ndarray
    number_of: np.ndarray
    log_share: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        return id_type(len(self.number_of) - 1)

    def score(self, ids: Column) -> Column:
        """Return the log10 probability of each sequence in a column of packed token ids."""

        @F.arrow_udf("double")
        def log10_probability(packed_ids: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"ids": packed_ids})], "ids")
            scores = [
                self.log10_probabilities(*from_binary(batch["ids"], self.id_type))
                for batch in batches
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return log10_probability(ids)

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's log10 probability, using sliding windows that overlap by half.

        Each token is scored once: a text's first window is scored in full, and later windows only on their new half.
        """
        network = AttentionNetwork(self.architecture, self.tree, self.parameters)
        context = self.architecture.context
        windows = _ContextWindows(self, ids, offsets)
        overlap = context // 2
        totals = segment_sums(self.log_share[ids], offsets)
        text_indices, starts = windows.placed(context - overlap)
        is_first = starts == offsets[text_indices]
        for window_indices, skip in (
            (np.flatnonzero(is_first), 0),
            (np.flatnonzero(~is_first), overlap),
        ):
            for minibatch in _steps(window_indices, 2 * _WINDOWS_PER_STEP):
                inputs, targets, mask = windows.take(
                    text_indices[minibatch], starts[minibatch]
                )
                log_probs = network.log_probabilities(inputs, targets[:, skip:])
                np.add.at(
                    totals,
                    text_indices[minibatch],
                    (log_probs * mask[:, skip:]).sum(axis=1, dtype=np.float64),
                )
        return totals / math.log(10)


class _ContextWindows:
    """Context windows over a batch of texts. A window may run into the next text, which the causal mask hides."""

    def __init__(
        self, model: LanguageModel, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._offsets = offsets
        self._context = model.architecture.context
        token_indices = model.number_of[np.pad(ids, (1, self._context))]
        inputs = token_indices.copy()
        inputs[offsets[:-1]] = model.number_of[-1]
        self._inputs = np.lib.stride_tricks.sliding_window_view(inputs, self._context)
        self._targets = np.lib.stride_tricks.sliding_window_view(
            token_indices[1:], self._context
        )

    def placed(self, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and start offsets of the fewest windows, ``stride`` apart, that cover every text."""
        counts = (
            1
            + np.maximum(np.diff(self._offsets) - self._context + stride - 1, 0)
            // stride
        )
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return text_indices, self._offsets[text_indices] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )

    def take(
        self, text_indices: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows' inputs, targets and a mask of the positions that belong to each window's own text."""
        mask = (
            np.arange(self._context)
            < (self._offsets[text_indices + 1] - starts)[:, None]
        )
        return self._inputs[starts], self._targets[starts], mask


def _steps(windows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    )


def train_language_model(
    texts: DataFrame,
    end_id: int,
    config: ModelConfig = ModelConfig(),
    seed: int = 42,
    num_clustered_ids: int = NUM_CLUSTERED_IDS,
) -> LanguageModel:
    """Train a model on the ``ids`` column: packed token ids below ``end_id``, with each text terminated by ``end_id``.

    The ``num_clustered_ids`` most frequent ids are clustered by their predecessors, and all rarer ids are assigned to
    a single cluster. ``texts`` is scanned several times.
    """
    texts = texts.select("ids")
    counts = sum_over_partitions(texts, partial(_count_ids, end_id), end_id + 1) + 0.5
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    num_seen = np.count_nonzero(counts > 1)
    id_to_index = np.minimum(ranks, num_seen).astype(
        np.min_scalar_type(max(end_id, num_clustered_ids))
    )
    id_to_row = np.minimum(id_to_index, num_clustered_ids - 1)
    totals = np.bincount(id_to_index, counts)
    bigram_counts = sum_over_partitions(
        texts,
        partial(_count_bigrams, id_to_row, num_clustered_ids),
        num_clustered_ids**2,
    ).reshape(num_clustered_ids, -1)
    clusters = _cluster_tokens(bigram_counts, config.fanout).take(
        np.arange(len(totals)), mode="clip"
    )
    tree = SoftmaxTree.over(totals, clusters, config.fanout)
    parameters = AttentionNetwork.untrained(config, tree, seed).parameters
    model = LanguageModel(
        config, tree, parameters, id_to_index, np.log(counts / totals[id_to_index])
    )

    bucket = F.pmod(
        F.xxhash64("ids"),
        F.lit(sum(num_buckets for num_buckets, _ in TRAINING_SCHEDULE)),
    )
    first_bucket = 0
    for num_buckets, learning_rate in TRAINING_SCHEDULE:
        round_df = texts.filter(
            bucket.between(first_bucket, first_bucket + num_buckets - 1)
        )
        weighted_sum = sum_over_partitions(
            round_df,
            partial(_train_partition, model, learning_rate, seed),
            parameters.size + 1,
        )
        if num_tokens := weighted_sum[-1]:
            model = replace(
                model,
                parameters=(weighted_sum[:-1] / num_tokens)
                .astype(np.float32)
                .reshape(parameters.shape),
            )
        first_bucket += num_buckets
    return model


def _unpack_token_ids(
    batches: Iterable[pa.RecordBatch], end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        from_binary(batch["ids"], id_type(end_id))
        for batch in split_batches(batches, "ids")
    )


def _count_ids(end_id: int, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(end_id + 1, np.int64)
    for ids, _ in _unpack_token_ids(batches, end_id):
        counts += np.bincount(ids, minlength=len(counts))
    return counts


def _count_bigrams(
    row_of: np.ndarray, rows: int, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Return a flattened matrix of bigram counts, indexed by the ``row_of`` values of the current and previous ids."""
    counts = np.zeros(rows**2, np.int64)
    for ids, _ in _unpack_token_ids(batches, len(row_of) - 1):
        current = row_of[ids].astype(np.int64)
        counts += np.bincount(
            current * rows + np.roll(current, 1), minlength=len(counts)
        )
    return counts


def _cluster_tokens(bigram_counts: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster the rows using k-means with KL divergence, initialized from the first (most frequent) rows."""
    membership = np.eye(num_clusters, len(bigram_counts))
    prior = (bigram_counts.sum(axis=0) + 1) / (bigram_counts.sum() + len(bigram_counts))
    for _ in range(_CLUSTERING_STEPS):
        centroids = membership @ bigram_counts + prior
        assignments = np.argmax(
            bigram_counts @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T,
            axis=1,
        )
        membership = np.eye(num_clusters)[assignments].T
    return assignments


def _train_partition(
    model: LanguageModel,
    learning_rate: float,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Train a copy of the model on one partition. Return its weights scaled by the token count, then that count."""
    network = AttentionNetwork(model.architecture, model.tree, model.parameters.copy())
    optimizer = SparseAdam(network.parameters, learning_rate)
    rng = np.random.default_rng(seed)
    num_tokens = 0
    for ids, offsets in _unpack_token_ids(batches, len(model.number_of) - 1):
        windows = _ContextWindows(model, ids, offsets)
        text_indices, starts = windows.placed(model.architecture.context)
        batch_size = min(
            _WINDOWS_PER_STEP, math.ceil(len(text_indices) / _MIN_STEPS_PER_BATCH)
        )
        for minibatch in _steps(rng.permutation(len(text_indices)), batch_size):
            optimizer.step(
                network.gradient(
                    *windows.take(text_indices[minibatch], starts[minibatch])
                )
            )
        num_tokens += len(ids)
    return num_tokens * np.append(network.parameters.astype(np.float64), 1)
