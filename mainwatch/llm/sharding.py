"""Assign indivisible groups of documents to shards balanced by bytes, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty subset. The two partial partitions with the largest spread
are merged, pairing the heaviest subset of one with the lightest of the other, until one remains. Like the sequential
algorithm, this job handles large spreads first: the few heavy groups are partitioned together, and the rest in blocks
of bounded size. Each block is seeded with a proportional share of the heavy groups' shard loads, so it corrects the
same share of the imbalance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainwatch.llm.frames import (
    salt_and_count_keys,
    pack_rows,
    stored,
    unpack_rows,
    text_or_empty,
)
from mainwatch.operators.ordering import with_running_sums
from mainwatch.session import ship_package

GROUPS_PER_BLOCK = 20_000

# Maximum salt buckets per group for counting, joining and numbering rows, so no task gets all of a large group.
_PIECES_PER_GROUP = 4_096


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same ``group`` (by default, the same text) go to the same shard. ``size`` defaults to the text's UTF-8
    byte length plus one. Slots within a shard are consecutive from 0, in an order that scatters duplicate texts.

    Null text is treated as empty, and null is a valid group key. A text or group larger than the average shard gets
    its own shard, and the other shards stay balanced. Ties are broken by hash, so results are deterministic. Duplicate
    rows and rows with null ids each get their own slot. With fewer groups than shards, some shards stay empty. Empty
    input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    ship_package(docs.sparkSession)
    # Hash collisions are harmless: the colliding groups just share a shard.
    key = F.xxhash64(text_or_empty() if group is None else group).alias("group")
    salted_key = F.struct(
        key,
        F.pmod(F.xxhash64("doc_id"), F.lit(_PIECES_PER_GROUP)).alias("salt"),
        F.lit(0).alias("share"),
    )
    row_size = (
        F.octet_length(text_or_empty()).cast("long") + 1
        if size is None
        else size.cast("long")
    )
    rows = pack_rows(docs, piece=salted_key, size=F.greatest(row_size, F.lit(0)))

    rows, buckets = salt_and_count_keys(rows, "piece", F.sum("size").alias("load"))
    groups = stored(buckets.groupBy("piece.group").agg(F.sum("load").alias("load")))
    assigned = buckets.withColumn("group", F.col("piece.group")).join(
        _balance_shards(groups, shards, groups_per_block), "group"
    )
    with_sort_key = stored(
        assigned.select("piece", "rows", "shard", F.xxhash64("piece").alias("draw"))
    )
    running_counts = with_running_sums(
        with_sort_key, ["rows"], ["draw", "piece"], ["shard"]
    )
    offsets = running_counts.select(
        "piece", "shard", (F.col("running_rows") - F.col("rows")).alias("first_slot")
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("piece").orderBy("row.doc_id"))
        - 1
    )
    return unpack_rows(
        rows.join(offsets.hint("merge"), "piece").withColumn("slot", slot),
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def assign_by_differencing(
    loads: Sequence[int], initial_loads: Sequence[float]
) -> np.ndarray:
    """Return the shard assigned to each load, given the shards' ``initial_loads``."""
    n_items, shards = len(loads), len(initial_loads)
    # A partial partition lists its non-empty subsets, heaviest first, as (load, representative member) pairs. The
    # shards themselves are also members, indexed after the items.
    initial_subsets = sorted(
        ((load, n_items + shard) for shard, load in enumerate(initial_loads)),
        reverse=True,
    )
    heap = [(-load, item, [(load, item)]) for item, load in enumerate(loads)]
    heap.append(
        (initial_subsets[-1][0] - initial_subsets[0][0], n_items, initial_subsets)
    )
    heapq.heapify(heap)
    parent = np.arange(n_items + shards)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = first + second[: shards - len(first)]
        for i in range(shards - len(second), len(first)):
            (load, member), (other_load, other_member) = (
                first[i],
                second[shards - 1 - i],
            )
            subsets[i], parent[other_member] = (load + other_load, member), member
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == shards else 0
        heapq.heappush(heap, (min_load - subsets[0][0], tiebreaker, subsets))

    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    shard_by_root = np.empty(n_items + shards, np.int32)
    shard_by_root[parent[n_items:]] = np.arange(shards)
    return shard_by_root[parent[:n_items]]


def _balance_shards(groups: DataFrame, shards: int, groups_per_block: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    n_groups, total_load = groups.agg(
        F.count("*"), F.coalesce(F.sum("load"), F.lit(0))
    ).first()
    # Fewer than groups_per_block groups can exceed this threshold, so the heavy groups fit in one block.
    is_heavy = F.col("load") > total_load / groups_per_block
    heavy = stored(
        _assign_blocks_by_differencing(groups.filter(is_heavy), 1, np.zeros(shards))
    )
    heavy_loads = np.zeros(shards)
    for shard, load in heavy.groupBy("shard").sum("load").collect():
        heavy_loads[shard] = load
    initial_load_ratios = heavy_loads / max(total_load - heavy_loads.sum(), 1)
    light = _assign_blocks_by_differencing(
        groups.filter(~is_heavy),
        max(math.ceil(n_groups / groups_per_block), 1),
        initial_load_ratios,
    )
    return heavy.union(light).select("group", "shard")


def _assign_blocks_by_differencing(
    groups: DataFrame, n_blocks: int, initial_load_ratios: np.ndarray
) -> DataFrame:
    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["group", "load"]).sort_by("group")
        loads = block["load"].to_pylist()
        return block.append_column(
            "shard",
            pa.array(
                assign_by_differencing(
                    loads, (initial_load_ratios * sum(loads)).tolist()
                )
            ),
        )

    partitioned = groups.withColumn("block", F.pmod("group", F.lit(n_blocks)))
    return partitioned.groupBy("block").applyInArrow(
        assign_block, "group long, load long, shard int"
    )
