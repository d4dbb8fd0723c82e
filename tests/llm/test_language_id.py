"""Tests for rank-order profiles against a Python reference and held-out documents. Sample sentences are synthetic."""

import random
import string
import zlib
from collections import Counter

import pytest

from mainwatch.llm import language_id, queries
from tests.llm.corpora import COLUMNS, EDGE_CASE_TEXTS, make_corpus_df

PROFILE_SIZE = 60
SAMPLES = {
    "en": "the water runs through the old pipe and the street is wet with it",
    "de": "das Wasser läuft durch die alte Leitung und die Straße ist nass davon",
    "ru": "вода течёт по старой трубе и улица от неё мокрая",
}


def build_ngram_profile(text):
    words = [
        f" {word} "
        for word in "".join(
            char.lower() if char.isalpha() else " " for char in text or ""
        ).split()
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:PROFILE_SIZE]


def nearest(text):
    def compute_distance(lang_profile):
        return sum(
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else PROFILE_SIZE
            )
            for rank, ngram in enumerate(doc_profile)
        )

    if not (doc_profile := build_ngram_profile(text)):
        return "und", 0
    min_distance, language = min(
        (compute_distance(build_ngram_profile(sample)), language)
        for language, sample in SAMPLES.items()
    )
    return language, pytest.approx(1 - min_distance / (PROFILE_SIZE * len(doc_profile)))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, text, language) for language, text in SAMPLES.items()] + [
        (2, "unlabelled", None),
        (3, None, "fr"),
    ]
    return language_id.learn_profiles(make_corpus_df(spark, rows), PROFILE_SIZE)


def test_predictions_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 !?",
        "漢字",
        "THE PIPE",
        "die Straße",
        "старой",
        "the pipe " + "die Leitung " * 9_000,
    ] * 2
    result_df = language_id.identify_languages(
        make_corpus_df(spark, [(None, text) for text in texts]), profiles
    )
    assert result_df.columns.count("score") == 1 and "a.b" in result_df.columns
    assert [
        tuple(row) for row in result_df.select("lang_pred", "score").collect()
    ] == list(map(nearest, texts))


def test_filter_drops_documents_outside_target_languages(spark, profiles):
    docs_df = make_corpus_df(
        spark,
        enumerate([SAMPLES["en"], SAMPLES["de"], "漢字", "xqzjk vvbq", "12", None]),
    )
    filtered_df = language_id.filter_by_language(docs_df, profiles)
    assert tuple(filtered_df.columns) == COLUMNS and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 1]
    assert [
        row.doc_id
        for row in language_id.filter_by_language(
            docs_df, profiles, languages=["de"]
        ).collect()
    ] == [1]


def test_per_language_thresholds_keep_large_alphabets_and_drop_noise(spark):
    rng = random.Random(1)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(3_000)]
    zipf_weights = [1 / rank for rank in range(1, 3_001)]
    words = SAMPLES["en"].split()

    def sample_text(language, length):
        if language == "zh":
            return "".join(rng.choices(cjk_chars, zipf_weights, k=length))
        return " ".join(rng.choices(words, k=length // 4))

    cases = [
        (language, length) for language in ("zh", "en") for length in (60, 500, 5_000)
    ]
    rows = [
        (1, sample_text(*case), label)
        for case in cases
        for label in [case[0]] * 40 + [None] * 10
    ]
    rows += [(1, sample_text("zh", length)) for length in (30, 200, 20_000)]
    noise = [
        "".join(rng.choices(alphabet, k=500))
        for alphabet in (string.ascii_lowercase + "    ", cjk_chars, "αβγδ ")
    ]
    docs_df = make_corpus_df(
        spark,
        rows
        + [
            (2, text, label)
            for text in [*noise, None, ""]
            for label in ("en", "zh", None)
        ],
    )
    filtered_df = language_id.filter_by_language(
        docs_df,
        language_id.learn_profiles(docs_df.filter("doc_id = 1")),
        min_score=None,
    )
    assert tuple(filtered_df.columns) == COLUMNS and filtered_df.groupBy(
        "doc_id"
    ).count().collect() == [(1, len(rows))]


def test_learns_many_languages_and_breaks_ties_by_language_order(spark):
    rows = [(1, chr(0x4E00 + i // 2) * 3, f"l{i:04}") for i in range(3_000)]
    profiles = language_id.learn_profiles(make_corpus_df(spark, rows))
    assert len(profiles.languages) == 3_000 and len(profiles.ranks) == 7 * 3_000
    assert [profiles.classify(text) for _, text, _ in rows[-4:]] == [
        ("l2996", 1)
    ] * 2 + [("l2998", 1)] * 2


def test_held_out_accuracy(spark, corpus_dir, documents):
    predictions = queries.predicted_languages(spark, corpus_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in documents
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [
        (row.lang_pred, documents[row.doc_id]) for row in predictions if row.held_out
    ]
    is_correct = [
        language == row["lang"]
        for language, row in held_out
        if row["lang"] and row["text"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.96


def test_empty_table(spark):
    empty_profiles = language_id.learn_profiles(make_corpus_df(spark, []))
    docs_df = make_corpus_df(spark, [(1, "text"), (2, "1")])
    assert (
        language_id.identify_languages(
            make_corpus_df(spark, []), empty_profiles
        ).collect()
        == []
    )
    assert (
        language_id.identify_languages(docs_df, empty_profiles).first().lang_pred
        == "und"
    )
    assert [
        row.doc_id
        for row in language_id.filter_by_language(docs_df, empty_profiles).collect()
    ] == [1]
