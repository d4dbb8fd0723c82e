"""Per-task prefix trie construction: merge adjacent items of a sorted block, longest common prefix (LCP) first.

A block's first and last items are shared with the adjacent blocks, so they and their ancestors are *open*: they may
have more descendants in other blocks. All other nodes are closed, and their statistics are final. An open node counts
only its closed children, which contracts the block's forest to the two paths leading to its first and last items.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa

from mainwatch.functions.batches import lengths_to_offsets, concat_ranges
from mainwatch.llm.arrays import from_binary

DIGEST_BYTES = 16
TURN_DTYPE = np.dtype([("digest", f"V{DIGEST_BYTES}"), ("size", ">u4")])

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_below")
_NODE_COLUMNS = ("conv_id", "depth", *_COUNT_COLUMNS, "first_border", "last_border")
FOREST_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "block",
            "open_rank",
            *_NODE_COLUMNS,
            "parent_conv_id",
            "parent_depth",
            "parent_border",
        ),
        pa.int64(),
    )
    | dict.fromkeys(("prefix_bytes", "ends"), pa.list_(pa.int64()))
)


@dataclass(slots=True, eq=False)
class TrieNode:
    """A prefix at which conversations branch or end, or one block's partial view of such a prefix.

    ``prefix_bytes`` holds the cumulative text size at each depth from the parent's to this node's. Border n is the
    conversation shared by blocks n - 1 and n, and each node records the first and last border in its subtree.
    """

    depth: int
    prefix_bytes: np.ndarray
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_below: int = 0
    first_border: int | None = None
    last_border: int | None = None
    ends: list[int] = field(default_factory=list)
    is_open: bool = False
    parent: TrieNode | None = None
    fused_into: TrieNode | None = None

    def ancestor(self, depth: int) -> TrieNode:
        """Create and return a branch node at ``depth`` as this node's parent."""
        branch = TrieNode(depth, self.prefix_bytes[: depth - self.depth], self.conv_id)
        branch.adopt(self)
        return branch

    def adopt(self, child: TrieNode) -> None:
        child.parent, child.prefix_bytes = (
            self,
            child.prefix_bytes[self.depth - child.depth - 1 :],
        )
        self._cover(child)
        if not child.is_open:
            edge_bytes = int(child.prefix_bytes[-1] - child.prefix_bytes[0])
            self.n_convs += child.n_convs
            self.n_children += 1
            self.n_leaves += child.n_leaves or 1
            self.saved_below += child.saved_below + (child.n_convs - 1) * edge_bytes

    def fuse(self, other: TrieNode) -> None:
        """Merge a later partial node for the same prefix into this one."""
        other.fused_into = self
        self._cover(other)
        self.ends += other.ends
        for name in _COUNT_COLUMNS:
            setattr(self, name, getattr(self, name) + getattr(other, name))

    def _cover(self, other: TrieNode) -> None:
        self.conv_id, self.is_open = (
            min(self.conv_id, other.conv_id),
            self.is_open or other.is_open,
        )
        if other.first_border is not None:
            borders = {
                self.first_border,
                self.last_border,
                other.first_border,
                other.last_border,
            } - {None}
            self.first_border, self.last_border = min(borders), max(borders)


def build_forest(conversations: pa.Table, is_last_step: bool) -> pa.Table:
    """Build the trie nodes for a block of conversations (each a ``path`` of turns). ``is_border`` rows count elsewhere."""
    rows = conversations.sort_by("rank")
    block, (turns, offsets) = rows["block"][0].as_py(), from_binary(
        rows["path"], TURN_DTYPE
    )
    byte_offsets = lengths_to_offsets(turns["size"])
    conv_ids = rows["conv_id"].to_pylist()
    items = [
        TrieNode(
            end - start,
            byte_offsets[start : end + 1] - byte_offsets[start],
            conv_id,
            n_convs=1,
            ends=[conv_id],
        )
        for conv_id, (start, end) in zip(
            conv_ids, pairwise(offsets.tolist()), strict=True
        )
    ]
    lcp = _common_prefix_lengths(turns["digest"], offsets)
    if rows["is_border"][0].as_py():
        items[0].n_convs, items[0].ends = 0, []
    else:
        items = [TrieNode(0, np.zeros(1, np.int64), conv_ids[0]), *items]
        lcp = np.append(0, lcp)
    items[0].first_border = items[0].last_border = block
    items[-1].first_border = items[-1].last_border = block + 1
    return _build_forest_table(block, items, lcp, is_last_step)


def merge_forests(open_nodes: pa.Table, is_last_step: bool) -> pa.Table:
    """Merge the open nodes of adjacent blocks. In each pair of consecutive nodes, one is a prefix of the other."""
    rows = open_nodes.sort_by([("block", "ascending"), ("open_rank", "ascending")])
    prefix_sizes = map(np.array, rows["prefix_bytes"].to_pylist())
    items = [
        TrieNode(prefix_bytes=next(prefix_sizes), **record)
        for record in rows.select(_NODE_COLUMNS).to_pylist()
    ]
    depths = rows["depth"].to_numpy()
    return _build_forest_table(
        rows["merged_block"][0].as_py(),
        items,
        np.minimum(depths[:-1], depths[1:]),
        is_last_step,
    )


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length, in turns, of the longest common prefix of each path and the next."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    positions = concat_ranges(offsets[:-2], lcp)
    pair_ids = np.repeat(np.arange(len(lcp)), lcp)
    mismatches = np.flatnonzero(
        digests[positions] != digests[positions + lengths[pair_ids]]
    )
    np.minimum.at(
        lcp, pair_ids[mismatches], positions[mismatches] - offsets[pair_ids[mismatches]]
    )
    return lcp


def _union_adjacent(items: Sequence[TrieNode], lcp: np.ndarray) -> list[TrieNode]:
    """Run union-find over adjacent items and return all nodes. Each set is a range represented by its first item."""
    parents = list(range(len(items)))
    subtree_roots = list(items)
    nodes = list(items)

    def find(index: int) -> int:
        while parents[index] != index:
            parents[index] = index = parents[parents[index]]
        return index

    order = np.argsort(-lcp, kind="stable")
    for edge, depth in zip(order.tolist(), lcp[order].tolist(), strict=True):
        left, right = find(edge), find(edge + 1)
        if subtree_roots[left].depth > depth:
            subtree_roots[left] = subtree_roots[left].ancestor(depth)
            nodes.append(subtree_roots[left])
        if subtree_roots[right].depth > depth:
            subtree_roots[left].adopt(subtree_roots[right])
        else:
            subtree_roots[left].fuse(subtree_roots[right])
        parents[right] = left
    return [node for node in nodes if not node.fused_into]


def _get_ancestors(item: TrieNode) -> list[TrieNode]:
    nodes = [item.fused_into or item]
    while nodes[-1].parent:
        nodes.append(nodes[-1].parent)
    return nodes


def _build_forest_table(
    block: int, items: Sequence[TrieNode], lcp: np.ndarray, is_last_step: bool
) -> pa.Table:
    """Build the node table. ``open_rank`` orders the open nodes: up from the first item, then down to the last."""
    items[0].is_open = items[-1].is_open = not is_last_step
    nodes = _union_adjacent(items, lcp)
    boundary_path = dict.fromkeys(
        [*_get_ancestors(items[0]), *reversed(_get_ancestors(items[-1]))]
    )
    open_ranks = {node: rank for rank, node in enumerate(boundary_path) if node.is_open}
    parents = [node.parent for node in nodes]
    columns = {
        name: [getattr(node, name) for node in nodes]
        for name in (*_NODE_COLUMNS, "prefix_bytes", "ends")
    } | {
        "block": [block] * len(nodes),
        "open_rank": list(map(open_ranks.get, nodes)),
        "parent_conv_id": [
            parent.conv_id if parent and not parent.is_open else None
            for parent in parents
        ],
        "parent_depth": [parent and parent.depth for parent in parents],
        "parent_border": [
            parent.first_border if parent and parent.is_open else None
            for parent in parents
        ],
    }
    return pa.table(columns, FOREST_SCHEMA)
