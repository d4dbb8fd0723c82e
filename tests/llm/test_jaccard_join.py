"""Tests for DivideSkip and the end-to-end Jaccard join against brute-force pairwise comparison."""

from fractions import Fraction

import numpy as np
import pytest

from mainwatch.llm import jaccard_join
from mainwatch.llm.divide_skip import InvertedIndex
from mainwatch.llm.jaccard_join import JaccardJoinConfig, find_jaccard_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    replace_random_words,
    tokenize_lowercase,
    generate_text,
)
from tests.support import assert_rows_equal


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_divide_skip_matches_brute_force(threshold):
    rng = np.random.default_rng(1)
    sets = [
        np.flatnonzero(rng.random(24) < np.linspace(1.5, -0.3, 24)).astype(np.uint64)
        for _ in range(300)
    ]
    index = InvertedIndex(sets, list(map(len, sets)))
    for query_id in range(0, 300, 7):
        query, id_limit = sets[query_id], 300 - query_id // 2
        expected = [
            set_id
            for set_id in range(id_limit)
            if meets_jaccard_threshold(set(query), set(sets[set_id]), threshold)
        ]
        assert index.search(query, len(query), threshold, id_limit).tolist() == expected


def brute_force_similarity_groups(rows, config):
    def build_shingles(words):
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }

    width = config.shingle_words
    threshold = config.threshold
    sets = [build_shingles(tokenize_lowercase(text)) for _, text in rows]
    adjacency = [
        {
            j
            for j, right in enumerate(sets)
            if meets_jaccard_threshold(left, right, threshold)
        }
        - {i}
        for i, left in enumerate(sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            frontier := set().union(*(adjacency[node] for node in component))
            - component
        ):
            component |= frontier
        component_id = min({rows[node][0] for node in component} - {None}, default=None)
        yield doc_id, len(sets[i]), component_id, *[
            len(adjacency[i])
        ] * config.count_links


@pytest.mark.parametrize(
    "rules",
    [
        JaccardJoinConfig(
            3, 0.9, block_bytes=20_000, sets_per_cell=8, count_links=True
        ),
        JaccardJoinConfig(shingles_per_cell=2_000, count_links=True),
        JaccardJoinConfig(3, 0.85, sets_per_cell=8),
    ],
)
def test_matches_brute_force_on_clusters_chains_ties_and_edge_cases(spark, rules):
    base_text = generate_text("base", 150)
    chain_words = generate_text("line", 400).split()
    long_text = generate_text("long", 6_000)
    texts = [replace_random_words(base_text, i, i % 5) for i in range(90)] + [
        base_text.upper(),
        long_text,
        replace_random_words(long_text, 1, 20),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    tie_words = generate_text("tie", 14).split()
    texts += [" ".join(tie_words[:length]) for length in (10, 11, 12, 14)] + [
        "One two",
        "one  TWO",
        "one",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [generate_text(seed, 25, vocabulary=2) for seed in range(40)]
    rows = [
        *enumerate(reversed(texts)),
        (5, base_text),
        (None, base_text),
        *[(None, "no id at all")] * 2,
    ]
    result_df = find_jaccard_components(make_corpus_df(spark, rows), rules).drop(
        "is_first", "row_key"
    )
    assert_rows_equal(result_df.collect(), brute_force_similarity_groups(rows, rules))


def test_near_duplicate_cluster_is_linked_without_pairwise_search(spark, monkeypatch):
    search_cells = jaccard_join._search_cells
    search_results = []
    monkeypatch.setattr(
        jaccard_join,
        "_search_cells",
        lambda *args: search_results.append(search_cells(*args)) or search_results[0],
    )
    base_text = generate_text("base", 200)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, min(doc_id, 1)))
        for doc_id in range(3_000)
    ]
    components_df = find_jaccard_components(
        make_corpus_df(spark, rows), JaccardJoinConfig(count_links=True)
    )
    counts_df = components_df.groupBy("component_id", "n_links").count()
    assert counts_df.collect() == [(0, 2_999, 3_000)] and search_results[0].count() == 0


def test_probes_of_loose_cluster_are_split_into_bounded_cells(spark, monkeypatch):
    split_cells = jaccard_join._in_shifts
    route_dfs = []
    monkeypatch.setattr(
        jaccard_join,
        "_in_shifts",
        lambda *args: route_dfs.extend([args[0], split_cells(*args)]) or route_dfs[1],
    )
    base_text = generate_text("base", 100)
    config = JaccardJoinConfig(3, 0.8, sets_per_cell=8, count_links=True)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, doc_id % 4))
        for doc_id in range(240)
    ]
    result_df = find_jaccard_components(make_corpus_df(spark, rows), config).drop(
        "is_first", "row_key"
    )
    assert_rows_equal(result_df.collect(), brute_force_similarity_groups(rows, config))
    max_size_before, max_size_after = (
        max(size for _, size in df.groupBy("cell").count().collect())
        for df in route_dfs
    )
    assert max_size_before > 100 and max_size_after < 50


def test_shuffle_volume_scales_linearly_with_cluster_size(spark, monkeypatch):
    search_cells = jaccard_join._search_cells
    shuffle_counts = []
    base_text = generate_text("base", 300)

    def search_cells_spy(sets_df, routes_df, config):
        shuffle_counts[-1] += routes_df.count()
        return search_cells(sets_df, routes_df, config)

    monkeypatch.setattr(jaccard_join, "_search_cells", search_cells_spy)
    for cluster_size in (1_000, 2_000):
        shuffle_counts.append(0)
        cluster_df = make_corpus_df(
            spark,
            [
                (doc_id, replace_random_words(base_text, doc_id, 2))
                for doc_id in range(cluster_size)
            ],
        )
        assert find_jaccard_components(cluster_df, JaccardJoinConfig(3, 0.9)).groupBy(
            "component_id"
        ).count().collect() == [(0, cluster_size)]
    assert (
        shuffle_counts[0] < 4_000 and shuffle_counts[1] < 2.2 * shuffle_counts[0]
    ), shuffle_counts


def test_empty_table(spark):
    assert find_jaccard_components(make_corpus_df(spark, [])).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="similarity"):
        JaccardJoinConfig(similarity=0)
