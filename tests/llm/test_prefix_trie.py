"""Tests for the prefix trie against a reference dictionary of all prefixes, using synthetic conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mainwatch.llm.prefix_trie import build_trie
from mainwatch.operators.frames import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS

SCHEMA = "conv_id long, turn long, role string, text string"


def generate_conversations():
    """Generate branching conversations: a third are duplicates, some are empty or prefixes of others, one is long."""
    rng = random.Random(1)
    messages = [(role, text) for role in ("user", "us") for text in ("", "er", "héllo")]
    paths = [
        tuple(rng.choices(messages, [9, 5, 3, 1, 1, 1], k=rng.randrange(7)))
        for _ in range(200)
    ]
    paths += [tuple(messages[:3])] * 100 + [
        (messages[2],) * length for length in (1, 9, 30, 150)
    ]
    return dict(zip(rng.sample(range(-50, 1_000), len(paths)), paths, strict=True))


def reference_trie(paths):
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            conv_ids[path[:depth]].append(conv_id)
            children[path[:depth]].update([path[: depth + 1]] * (depth < len(path)))

    def get_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    def compute_stats(node):
        bytes_saved = sum(
            (len(conv_ids[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in get_subtree(node)
            if prefix
        )
        return (
            len(conv_ids[node]),
            len(children[node]),
            sum(not children[prefix] for prefix in get_subtree(node)),
            bytes_saved,
        )

    return sorted(
        (
            ids[0],
            len(prefix),
            conv_ids[prefix[:-1]][0] if prefix else None,
            *compute_stats(prefix),
        )
        for prefix, ids in conv_ids.items()
    )


@pytest.mark.parametrize(
    ("turns_per_block", "blocks_per_merge"), [(1, 20), (23, 4), (400, 2), (50_000, 256)]
)
def test_nodes_and_endings_are_independent_of_block_size(
    spark, many_partitions, turns_per_block, blocks_per_merge
):
    paths = generate_conversations()
    rows = [
        (conv_id, turn, *message)
        for conv_id, path in paths.items()
        for turn, message in enumerate(path)
    ]
    conv_ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in paths], "conv_id long"
    )
    trie = build_trie(
        create_local_df(spark, rows, SCHEMA),
        conv_ids_df,
        turns_per_block,
        blocks_per_merge,
    )
    assert sorted(trie.nodes().collect()) == reference_trie(paths)

    def compute_ending_digest(path):
        min_conv_id = min(
            conv_id
            for conv_id, other_path in paths.items()
            if other_path[: len(path)] == path
        )
        ids = ",".join(
            str(conv_id) for conv_id in sorted(paths) if paths[conv_id] == path
        )
        return min_conv_id, len(path), hashlib.sha256(ids.encode()).hexdigest()

    assert sorted(trie.ending_digests().collect()) == sorted(
        map(compute_ending_digest, set(paths.values()))
    )
    assert trie.endings.agg(F.max(F.size("conv_ids"))).first()[0] <= turns_per_block


def test_handles_edge_case_rows(spark):
    long_text = "x" * 7_000_000
    first_conv = [
        (1, None, None, None),
        (1, 4, "b", long_text),
        (1, 4, "a", "tie"),
        (1, 4, "a", "tie"),
    ]
    second_conv = [
        (2, 0, "", ""),
        (2, 1, "a", "tie"),
        (2, 2, "a", "tie"),
        (2, 3, "b", long_text + "!"),
    ]
    edge_case_conv = [(3, turn, "a", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    turns_df = create_local_df(
        spark,
        [*first_conv, *second_conv, *edge_case_conv, (None, 0, "a", "nobody's")],
        SCHEMA,
    )
    conflicting_columns_df = turns_df.withColumns(
        dict.fromkeys(["path", "depth", "block", "step", "rank"], F.lit("other"))
    )
    paths = {
        conv_id: tuple((row[2], row[3] or "") for row in rows)
        for conv_id, rows in {2: second_conv, 3: edge_case_conv}.items()
    }
    assert sorted(
        build_trie(conflicting_columns_df).nodes().collect()
    ) == reference_trie(paths | {1: (*paths[2][:3], ("b", long_text))})


def test_empty_table_has_no_root(spark):
    trie = build_trie(create_local_df(spark, [], SCHEMA))
    assert trie.nodes().collect() == trie.ending_digests().collect() == []
