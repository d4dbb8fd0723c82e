"""Build a prefix trie over conversations and compute how much text a prefix cache would save.

Conversations are encoded as sequences of turn digests and sorted, so the members of each node form a contiguous range.
The sorted list is partitioned into blocks of bounded size, splitting groups of identical conversations if necessary,
and each block builds its nodes with union-find (see ``trie_forest``). Only nodes that touch a block boundary move on
to the next round, where they are merged with those of adjacent blocks in the same way until one block remains.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mainwatch.llm.frames import broadcast_if_small, stored, text_or_empty
from mainwatch.llm.trie_forest import (
    DIGEST_BYTES,
    FOREST_SCHEMA,
    build_forest,
    merge_forests,
)
from mainwatch.llm.workers import prepare_workers
from mainwatch.operators.frames import union_all
from mainwatch.operators.ordering import with_running_sums

TURNS_PER_BLOCK = 50_000
BLOCKS_PER_MERGE = 256

NODE_KEY = ("conv_id", "depth")


class PrefixTrie(NamedTuple):
    """A compressed trie. Each node is keyed by its prefix length in turns (``depth``) and its smallest ``conv_id``.

    ``branches`` holds the root and the nodes where conversations diverge or end, each with its nearest such ancestor.
    ``endings`` lists the ``conv_ids`` that end at each node, in ascending order. Long lists are split across rows,
    ordered by ``piece``; ``is_whole`` is true only when the list is known to be in a single row.
    """

    branches: DataFrame
    endings: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix, with its parent and its conversation, child and leaf counts.

        ``saved_bytes`` is the UTF-8 size of the duplicated text in the node's subtree, including its own last turn.
        """
        sizes = F.col("prefix_bytes")
        is_branch = F.col("step").isNull() | (F.col("own_depth") == F.col("depth"))
        totals = self.branches.withColumn("total", F.element_at(sizes, -1))
        steps = totals.select(
            "*",
            F.posexplode_outer(F.slice(sizes, 1, F.size(sizes) - 1)).alias(
                "step", "before"
            ),
        )
        edge_bytes = F.coalesce(F.col("total") - F.col("before"), F.lit(0))
        return steps.withColumn(
            "own_depth", F.coalesce(F.col("parent_depth") + F.col("step") + 1, F.lit(0))
        ).select(
            "conv_id",
            F.col("own_depth").alias("depth"),
            F.when(F.col("step") > 0, F.col("conv_id"))
            .otherwise(F.col("parent_conv_id"))
            .alias("parent_conv_id"),
            "n_convs",
            F.when(is_branch, F.col("n_children")).otherwise(1).alias("n_children"),
            "n_leaves",
            (F.col("saved_below") + (F.col("n_convs") - 1) * edge_bytes).alias(
                "saved_bytes"
            ),
        )

    def ending_digests(self) -> DataFrame:
        """Return ``ends_sha256`` for each terminal node: the hash of the comma-separated ids that end there.

        Partial SHA-256 hashes cannot be combined, so the chunks of a long list are streamed in order into one hasher.
        """
        id_lists = self.endings.withColumn(
            "conv_ids", F.array_join(F.col("conv_ids").cast("array<string>"), ",")
        )
        digests = id_lists.where("is_whole").select(
            *NODE_KEY, F.sha2("conv_ids", 256).alias("ends_sha256")
        )
        chunks = (
            id_lists.where(~F.col("is_whole"))
            .repartition(*NODE_KEY)
            .sortWithinPartitions(*NODE_KEY, "piece")
        )
        return digests.union(chunks.mapInArrow(_hash_pieces, digests.schema))


def build_trie(
    turns: DataFrame,
    all_conv_ids: DataFrame | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
    blocks_per_merge: int = BLOCKS_PER_MERGE,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``turns_per_block`` and ``blocks_per_merge`` do not affect the result. Each ``conv_id`` in ``all_conv_ids`` counts
    as a conversation even if it has no turns. Turns are equal when their role and text match, with nulls treated as
    empty; texts of any length are compared in full using 128-bit digests. A null ``turn`` sorts first, and ties are
    broken by role, then digest. Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored regardless of name. With no conversations, the trie has no nodes, not even a root.
    All digests for a conversation are stored in a single row, at 20 bytes per turn.
    """
    if turns_per_block < 1 or blocks_per_merge < 2:
        raise ValueError(
            "A block needs at least one turn, and a merge at least two blocks"
        )
    prepare_workers(turns.sparkSession)
    blocks, n_blocks = _partition_paths(
        stored(_build_paths(turns, all_conv_ids)), turns_per_block
    )
    schema = from_arrow_schema(FOREST_SCHEMA)
    forests = [
        stored(
            blocks.groupBy("block").applyInArrow(
                lambda table: build_forest(table, n_blocks == 1), schema
            )
        )
    ]
    while n_blocks > 1:
        n_blocks = -(-n_blocks // blocks_per_merge)
        open_nodes = forests[-1].where(F.col("open_rank").isNotNull()).drop("ends")
        grouped = open_nodes.withColumn(
            "merged_block", F.expr(f"block div {blocks_per_merge}")
        ).groupBy("merged_block")
        forests.append(
            stored(
                grouped.applyInArrow(
                    lambda table: merge_forests(table, n_blocks == 1), schema
                )
            )
        )
    return _assemble_trie(forests)


def _build_paths(turns: DataFrame, all_conv_ids: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` (a digest and text size per turn) and its number of ``turns``."""
    conv_id = F.col("conv_id").cast("long")
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    digest = F.sha2(
        F.concat_ws(":", F.octet_length(role).cast("string"), role, text_or_empty()),
        256,
    )
    record = F.concat(
        F.substring(digest, 1, 2 * DIGEST_BYTES),
        F.lpad(F.hex(F.octet_length(text_or_empty())), 8, "0"),
    )
    rows = turns.select(
        conv_id,
        F.struct("turn", role.alias("role"), record.alias("record")).alias("step"),
    )
    if all_conv_ids is not None:
        rows = rows.unionByName(all_conv_ids.select(conv_id), allowMissingColumns=True)
    steps = F.sort_array(F.collect_list("step"))
    by_conversation = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
    return by_conversation.agg(
        F.unhex(F.array_join(steps["record"], "")).alias("path"),
        F.count("step").alias("turns"),
    )


def _partition_paths(paths: DataFrame, turns_per_block: int) -> tuple[DataFrame, int]:
    """Range-partition the sorted paths by ``block`` and return them with the block count.

    The last path of each block is duplicated into the next block to mark the boundary.
    """
    # Cap each conversation's weight at the block size so that no block is empty.
    weighted = paths.withColumn(
        "weight", F.least(F.col("turns") + 1, F.lit(turns_per_block))
    )
    ranked = with_running_sums(
        weighted, ["weight"], ["path", "conv_id"]
    ).withColumnRenamed("running_weight", "rank")
    block = F.expr(f"(rank - weight) div {turns_per_block}")
    next_block = F.expr(f"rank div {turns_per_block}")
    block_ids = F.sequence(
        block,
        F.when(F.col("rank") < F.col("total_weight"), next_block).otherwise(block),
    )
    partitioned = ranked.select(
        "conv_id", "path", "rank", F.posexplode(block_ids).alias("is_border", "block")
    )
    return partitioned, -(
        -(weighted.agg(F.sum("weight")).first()[0] or 1) // turns_per_block
    )


def _assemble_trie(forests: list[DataFrame]) -> PrefixTrie:
    """Assemble the trie, resolving the ids of parents and terminal nodes that were still open in their own block.

    The join key includes a block boundary that the node spans, so even the root's children are joined per block.
    """
    is_closed = F.col("open_rank").isNull()
    closed = (
        union_all(forests)
        .where(is_closed)
        .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
    )
    spans = closed.select(
        F.explode(F.sequence("first_border", "last_border")).alias("border"),
        "depth",
        "conv_id",
    )
    border_lookup = broadcast_if_small(stored(spans))

    def resolve_ids(
        df: DataFrame, border_col: str, depth_col: str, id_col: str
    ) -> DataFrame:
        resolved = df.drop(id_col).join(
            border_lookup.toDF(border_col, depth_col, id_col), [border_col, depth_col]
        )
        return df.where(F.col(border_col).isNull()).unionByName(resolved)

    branches = resolve_ids(
        closed, "parent_border", "parent_depth", "parent_conv_id"
    ).select(
        *NODE_KEY,
        "parent_conv_id",
        "parent_depth",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_below",
        "prefix_bytes",
    )
    terminals = (
        forests[0]
        .where(F.size("ends") > 0)
        .withColumn("border", F.when(~is_closed, F.col("first_border")))
    )
    endings = resolve_ids(terminals, "border", "depth", "conv_id").select(
        *NODE_KEY, "block", is_closed, "ends"
    )
    return PrefixTrie(
        branches, endings.toDF(*NODE_KEY, "piece", "is_whole", "conv_ids")
    )


def _hash_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for (conv_id, depth), node_chunks in groupby(chunks, itemgetter(*NODE_KEY)):
        hasher = hashlib.sha256(next(node_chunks)["conv_ids"].encode())
        for chunk in node_chunks:
            hasher.update(f",{chunk['conv_ids']}".encode())
        yield pa.record_batch(
            {
                "conv_id": [conv_id],
                "depth": [depth],
                "ends_sha256": [hasher.hexdigest()],
            }
        )
