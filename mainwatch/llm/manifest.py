"""Build a Merkle manifest of a dataset: a root hash that commits to every row, and an inclusion proof for each row.

Each group of rows, such as a language, has its own tree, and the groups' subroots form the leaves of a top-level tree.
A tree's leaves are split into aligned partitions, each a complete subtree. Higher levels use a butterfly exchange: at
each step, partitions whose indices differ in one base-``fanout`` digit exchange their current roots, and each computes
the parent hash independently. Every partition therefore accumulates its upper proof bottom-up, no top-down pass is
needed, and no task processes more than one partition's leaves or ``fanout`` roots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainwatch.llm.frames import broadcast_if_small, stored
from mainwatch.operators.joins import null_safe_join
from mainwatch.operators.ordering import with_row_number
from mainwatch.session import ship_package

_STEPS_PER_CHECKPOINT = 6
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_LEAF_COLUMNS = ("group", "key", "leaf", "extra")
_PARTITION_KEY = ("group", "part")


@dataclass(frozen=True)
class MerkleTreeConfig:
    """Manifest columns and tree layout. ``partition_leaves`` limits the work per task and does not affect digests."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "lang"
    fanout: int = 2
    partition_leaves: int = 4_096

    def __post_init__(self) -> None:
        if not 2 <= self.fanout <= self.partition_leaves:
            raise ValueError(
                f"The fanout must be from 2 to {self.partition_leaves}, not {self.fanout}"
            )

    def height(self, num_leaves: int) -> int:
        """Return the number of hashing levels needed to reduce ``num_leaves`` nodes to a single root."""
        return next(levels for levels in range(65) if self.fanout**levels >= num_leaves)

    @property
    def partition_height(self) -> int:
        return self.height(self.partition_leaves + 1) - 1


def leaf_hash(fields: Iterable[Column | str]) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<UTF-8 byte count>:<text>`` or ``-`` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")
        )
        for v in values
    ]
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    config: MerkleTreeConfig = MerkleTreeConfig(),
    **extra_columns: Column,
) -> DataFrame:
    """Build a manifest with one entry per input row.

    Each entry has the row's key, group, ``position`` within the group, ``leaf``, ``subroot``, ``root``, ``proof`` and
    any ``extra_columns``. Digests are lowercase hex, and a parent is the hash of its children's concatenated digests.
    The last node of a level may have fewer children, or just one. The proof has one step per level, containing the
    ``left`` and ``right`` siblings.

    Null and empty fields hash differently, and texts are never truncated. Null keys and groups sort first. Ties on the
    key are broken by leaf hash, and duplicate rows each get their own position. Columns not listed in ``config`` are
    ignored, regardless of their names. Empty input produces an empty manifest.
    """
    ship_package(docs.sparkSession)
    # The unique id lets range partitioning split a large run of duplicate rows.
    extra = F.struct(
        F.monotonically_increasing_id(),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    hashed = docs.select(
        config.group, config.key, leaf_hash(config.fields), extra
    ).toDF(*_LEAF_COLUMNS)
    leaves = _partition_leaves(stored(hashed), config)
    partition_roots = _build_upper_tree(leaves, config)

    subroots = (
        partition_roots.filter(F.col("part") == 0)
        .select(F.lit(""), "group", "root", F.lit(0))
        .toDF(*_LEAF_COLUMNS)
    )
    top_leaves = _partition_leaves(subroots, config)
    top_tree = _attach_proofs(top_leaves, _build_upper_tree(top_leaves, config), config)
    group_proofs = stored(top_tree.select(F.col("key").alias("group"), "root", "proof"))
    upper_proofs = null_safe_join(
        partition_roots.withColumnRenamed("root", "subroot"),
        broadcast_if_small(group_proofs),
        ["group"],
    )
    upper_proofs = upper_proofs.select(
        *_PARTITION_KEY, "subroot", "root", F.concat("upper", "proof").alias("upper")
    )
    return _attach_proofs(leaves, upper_proofs, config).select(
        F.col("key").alias(config.key),
        F.col("group").alias(config.group),
        *("position", "leaf", "subroot", "root", "proof"),
        *(F.col("extra")[name].alias(name) for name in extra_columns),
    )


def verify_proofs(manifest: DataFrame, leaf: Column) -> DataFrame:
    """Add ``folded_root``, recomputed from ``leaf`` and each proof, and ``verified``, true if it matches ``root``."""
    computed_root = F.aggregate(
        "proof",
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def find_differences(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Return each key and ``leaf`` whose count in the dataset (``rows``) differs from its verified count (``proves``).

    Manifest entries are verified against the trusted ``root``. A modified row appears twice, once with its old hash
    and once with its new hash. Counts are partially aggregated before the shuffle.
    """
    verified = verify_proofs(manifest, F.col("leaf")).filter(
        F.col("folded_root") == root
    )
    actual = docs.select(
        config.key, leaf_hash(config.fields).alias("leaf"), F.lit(True).alias("held")
    )
    grouped = actual.union(verified.select(config.key, "leaf", F.lit(False))).groupBy(
        config.key, "leaf"
    )
    counts = grouped.agg(
        F.count_if("held").alias("rows"), F.count_if(~F.col("held")).alias("proves")
    )
    return counts.filter(F.col("rows") != F.col("proves"))


def _partition_leaves(leaves: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Add each leaf's ``position`` and partition index (``part``) within its group, and the group's ``size``."""
    numbered = with_row_number(
        leaves, "position", ["key", "leaf", "extra"], by=["group"], group_size="size"
    )
    zero_indexed = numbered.withColumn("position", F.col("position") - 1)
    return zero_indexed.withColumn(
        "part", F.expr(f"position div {config.fanout**config.partition_height}")
    )


def _build_upper_tree(leaves: DataFrame, config: MerkleTreeConfig) -> DataFrame:
    """Return each partition's group ``root`` and the ``upper`` proof from the partition's subtree to that root."""

    def compute_subtree_root(partition: pa.Table) -> pa.Table:
        root = _levels(partition.sort_by("position"), config)[-1]
        return (
            partition.select([*_PARTITION_KEY, "size"])
            .slice(0, 1)
            .append_column("root", pa.array(root, pa.string()))
        )

    schema = leaves.select(*_PARTITION_KEY, "size", F.col("leaf").alias("root")).schema
    roots = (
        leaves.select(*_PARTITION_KEY, "size", "position", "leaf")
        .groupBy(*_PARTITION_KEY)
        .applyInArrow(compute_subtree_root, schema)
    )
    num_partitions = F.expr(
        f"(size - 1) div {config.fanout**config.partition_height} + 1"
    )
    partition_roots = roots.select(
        *_PARTITION_KEY,
        num_partitions.alias("parts"),
        "root",
        F.array().cast(_PROOF_SCHEMA).alias("upper"),
    )
    for step in range(config.height(leaves.agg(F.max(num_partitions)).first()[0] or 0)):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            partition_roots = stored(partition_roots)
        partition_roots = _exchange_roots(
            partition_roots, config.fanout**step, config.fanout
        )
    return stored(partition_roots.filter(F.col("part") < F.col("parts")).drop("parts"))


def _exchange_roots(partition_roots: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one butterfly exchange step among partitions that are ``stride`` apart. Completed trees are left unchanged.

    Peers beyond the last partition are created as virtual partitions with no leaves. They pad the tree's incomplete
    right edge and relay its roots, so that the few real partitions there do not have to send to all the others.
    """
    part = F.col("part")
    sender = F.col("sender")
    is_active = F.col("parts") > stride
    first_peer = part - F.expr(f"part div {stride}") % fanout * stride
    peers = F.when(
        is_active, F.array(*(first_peer + i * stride for i in range(fanout)))
    ).otherwise(F.array(part))
    sent = partition_roots.select(
        "group",
        "parts",
        "root",
        "upper",
        part.alias("sender"),
        F.explode(peers).alias("part"),
    )
    received = sent.groupBy(*_PARTITION_KEY, "parts").agg(
        F.sort_array(F.collect_list(F.struct(sender, "root"))).alias("roots"),
        F.flatten(F.collect_list(F.when(sender == part, F.col("upper")))).alias(
            "upper"
        ),
    )
    left = F.array_join(
        F.filter("roots", lambda x: x["sender"] < part)["root"], ""
    ).alias("left")
    right = F.array_join(
        F.filter("roots", lambda x: x["sender"] > part)["root"], ""
    ).alias("right")
    children = F.array_join("roots.root", "")
    return received.select(
        *_PARTITION_KEY,
        "parts",
        F.when(is_active, F.sha2(children, 256)).otherwise(children).alias("root"),
        F.when(is_active, F.array_append("upper", F.struct(left, right)))
        .otherwise(F.col("upper"))
        .alias("upper"),
    )


def _attach_proofs(
    leaves: DataFrame, partition_roots: DataFrame, config: MerkleTreeConfig
) -> DataFrame:
    """Add to each leaf its partition's root columns and a ``proof``: the in-partition steps, then the upper steps."""
    root_schema = partition_roots.drop(*_PARTITION_KEY, "upper").schema

    def add_proofs(partition: pa.Table, root_row: pa.Table) -> pa.Table:
        partition = partition.sort_by("position")
        for name in root_schema.names:
            partition = partition.append_column(
                name, pa.repeat(root_row[name][0], len(partition))
            )
        return partition.append_column(
            "proof",
            _build_proofs(
                _levels(partition, config), root_row["upper"][0].as_py(), config
            ),
        )

    schema = StructType(
        [*leaves.schema, *root_schema, *StructType.fromDDL(f"proof {_PROOF_SCHEMA}")]
    )
    return (
        leaves.groupBy(*_PARTITION_KEY)
        .cogroup(partition_roots.groupBy(*_PARTITION_KEY))
        .applyInArrow(add_proofs, schema)
    )


def _levels(partition: pa.Table, config: MerkleTreeConfig) -> list[list[str]]:
    """Return the digests at each level of a sorted partition's subtree, from the leaves to the root."""
    levels = [partition["leaf"].to_pylist()]
    for _ in range(
        min(config.partition_height, config.height(partition["size"][0].as_py()))
    ):
        levels.append(
            [
                hashlib.sha256("".join(children).encode()).hexdigest()
                for children in batched(levels[-1], config.fanout)
            ]
        )
    return levels


def _build_proofs(
    levels: list[list[str]], upper_proof: list[dict], config: MerkleTreeConfig
) -> pa.Array:
    """Build every leaf's proof by computing each node's step once and gathering the steps along the leaf's path."""
    leaf_indices = np.arange(len(levels[0]))
    steps = []
    step_indices = np.empty(
        (len(leaf_indices), len(levels) - 1 + len(upper_proof)), np.int64
    )
    for height, level in enumerate(levels[:-1]):
        step_indices[:, height] = len(steps) + leaf_indices // config.fanout**height
        for siblings in batched(level, config.fanout):
            steps += [
                {"left": "".join(siblings[:i]), "right": "".join(siblings[i + 1 :])}
                for i in range(len(siblings))
            ]
    step_indices[:, len(levels) - 1 :] = len(steps) + np.arange(len(upper_proof))
    all_steps = pa.array(
        steps + upper_proof, pa.struct({"left": pa.string(), "right": pa.string()})
    )
    offsets = np.arange(len(leaf_indices) + 1, dtype=np.int32) * step_indices.shape[1]
    return pa.ListArray.from_arrays(offsets, all_steps.take(step_indices.ravel()))
