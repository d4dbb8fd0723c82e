"""Tests for the Merkle manifest against a reference tree built level by level, using synthetic documents."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from mainwatch.llm.manifest import (
    MerkleTreeConfig,
    build_manifest,
    find_differences,
    verify_proofs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df

FIELDS = ("doc_id", "text", "lang", "source")
ROWS = [
    *((doc_id, f"text {doc_id}", "en", "web") for doc_id in range(-3, 254)),
    *(
        (doc_id, text, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "y" * 7_000_000])
    ),
    *[(7, "copy", "é", "web")] * 9,
    (7, "tie", "é", "web"),
    (None, "no id", "é", ""),
    (1, "alone", "z", "-"),
    *((1, "few", f"Z{i}", "web") for i in range(6)),
]


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and the inclusion proof for each leaf."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions, strict=True):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            sha256_hex(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, fanout):
    def hash_leaf(row):
        return sha256_hex(
            *(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            )
        )

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            hash_leaf(row),
        ),
    )
    groups = [list(members) for _, members in groupby(sorted_rows, lambda row: row[2])]
    subtrees = [
        reference_merkle_tree(list(map(hash_leaf, group)), fanout) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (
            row[0],
            row[2],
            position,
            hash_leaf(row),
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for position, row in enumerate(group)
    ]


@pytest.mark.parametrize(("fanout", "partition_leaves"), [(2, 2), (3, 10), (2, 4_096)])
def test_roots_and_proofs_match_reference_tree(
    spark, many_partitions, fanout, partition_leaves
):
    docs_df = make_corpus_df(spark, ROWS).withColumns(
        dict.fromkeys(["leaf", "root", "group", "part", "proof"], F.lit("other"))
    )
    manifest_df = build_manifest(
        docs_df,
        MerkleTreeConfig(FIELDS, fanout=fanout, partition_leaves=partition_leaves),
    )
    actual = (
        verify_proofs(manifest_df, F.col("leaf")).orderBy("lang", "position").collect()
    )
    assert [row[:7] for row in actual] == reference_manifest(ROWS, fanout) and all(
        row.verified for row in actual
    )


def test_detects_modified_added_and_deleted_rows_and_tampered_proofs(spark):
    rows = [(doc_id, f"text {doc_id}", "en", "web") for doc_id in range(6)]
    config = MerkleTreeConfig(FIELDS)
    manifest_df = build_manifest(make_corpus_df(spark, rows), config)
    tampered_df = manifest_df.withColumn(
        "proof",
        F.when(F.col("doc_id") == 3, F.reverse("proof")).otherwise(F.col("proof")),
    )
    modified_df = make_corpus_df(spark, [(0, "other", "en", "web"), *rows[2:], rows[5]])
    differences = (
        find_differences(modified_df, tampered_df, manifest_df.first().root, config)
        .drop("leaf")
        .collect()
    )
    assert sorted(differences) == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 1),
        (3, 1, 0),
        (5, 2, 1),
    ]


def test_single_leaf_empty_table_and_invalid_fanout(spark):
    (entry,) = build_manifest(
        make_corpus_df(spark, [(1, "text")]),
        MerkleTreeConfig(FIELDS),
        note=F.upper("text"),
    ).collect()
    assert entry.leaf == entry.subroot == entry.root and (entry.proof, entry.note) == (
        [],
        "TEXT",
    )
    assert (
        build_manifest(make_corpus_df(spark, []), MerkleTreeConfig(FIELDS)).collect()
        == []
    )
    with pytest.raises(ValueError, match="fanout"):
        MerkleTreeConfig(fanout=1)
