"""Tests for anchor-based substring deduplication against a brute-force count of every sliding window."""

from collections import Counter
from itertools import groupby

import pytest

from mainwatch.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_text, words_of
from tests.support import assert_rows_equal


def reference_substring_dedup(rows, width):
    def get_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(
        window for _, text in rows for window in get_windows(words_of(text))
    )
    for doc_id, text in rows:
        words = words_of(text)
        removed_indices = {
            start + offset
            for start, window in enumerate(get_windows(words))
            if counts[window] > 1
            for offset in range(width)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), [
            (span[0], span[-1] + 1) for span in spans
        ], deduplicated_text


@pytest.mark.parametrize("width", [35, 6, 1])
def test_matches_reference_at_every_offset_and_length_boundary(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * width,
        "lo " * (width + 1),
        generate_text("long", 30_000, vocabulary=9),
    ]
    for offset in range(width):
        for length in (width - 1, width, 2 * width):
            passage = generate_text(f"{offset} {length}", length)
            texts += [
                f"{generate_text(len(texts), offset)}\n{passage}",
                f"{generate_text(-len(texts) - 0.5, 3)} {passage}\t end{offset}",
            ]
    shared_passage = generate_text("shared", width + 5)
    texts += [f"{generate_text(f'hot {i}', i)} {shared_passage}" for i in range(60)] + [
        shared_passage.upper()
    ]
    rows = [
        *enumerate(texts),
        *[(7, generate_text("twice", 40))] * 2,
        (None, generate_text("no id", 40)),
    ]
    actual = remove_repeated_substrings(
        make_corpus_df(spark, rows), width, block_bytes=15_000
    ).collect()
    assert_rows_equal(actual, reference_substring_dedup(rows, width))


def test_repeats_do_not_cross_document_boundaries(spark):
    rows = [(doc_id, "a b") for doc_id in range(40)]
    assert {
        row.n_removed
        for row in remove_repeated_substrings(make_corpus_df(spark, rows), 3).collect()
    } == {0}


def test_empty_table(spark):
    assert remove_repeated_substrings(make_corpus_df(spark, [])).collect() == []
