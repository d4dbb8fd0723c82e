"""Tests for benchmark contamination detection, using synthetic questions and the benchmark table."""

import random
import re
from itertools import pairwise

import pyarrow.parquet as pq

from mainwatch.llm import decontamination, frames, queries
from mainwatch.llm.decontamination import drop_contaminated, flag_contamination
from mainwatch.operators.frames import create_local_df
from tests.llm.corpora import COLUMNS, EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.support import get_executed_plan

QUESTION_TEMPLATE = "If {} walks {} {} to see {}, and {} then walks {} {} to see {}, how far did {} and {} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "miles", "Bob", "Bob", 5, "miles", "Ann", "Ann", "Bob"
)
SHORT_QUESTION = "name the largest moon of mars"
NUMERIC_QUESTION = "continue 2 3 5 7 11 13 17 19 23 29 31 37 41"
BENCHMARK_ITEMS = [
    (4, ORIGINAL_QUESTION),
    (2, ORIGINAL_QUESTION),
    (2, ORIGINAL_QUESTION),
    (None, SHORT_QUESTION),
    (5, NUMERIC_QUESTION),
    (6, "why not"),
    (7, None),
    (8, ""),
]
SHOPPING_TEMPLATE = "{0} has {1} apples and buys {2} more at the market. How many apples does {0} have in the end?"
CONVERSION_TEMPLATE = "Convert {} miles {} yards {} feet to meters"
CHINESE_TEMPLATE = "小明有{}个苹果，他又买了五个，现在一共有多少个？"
BENCHMARK_ITEMS += enumerate(
    [
        SHOPPING_TEMPLATE.format("Tom", 3, 3),
        CONVERSION_TEMPLATE.format(5, 300, 2),
        CHINESE_TEMPLATE.format(3),
    ],
    10,
)
BENCHMARK_ITEMS += [(13, "Who wrote Pale Fire?")]

CONTAMINATED_DOCS = {
    1: ORIGINAL_QUESTION,
    2: f"{generate_text(1, 20_000)} {ORIGINAL_QUESTION.upper()}",
    3: ORIGINAL_QUESTION.lower().replace(" ", " \n* "),
    4: ORIGINAL_QUESTION.title(),
    5: QUESTION_TEMPLATE.format(
        "Zoë", "12.5", "km", "Li", "Li", "1,000", "km", "Zoë", "Zoë", "Li"
    ),
    6: f"Please name the largest moon of mars. {generate_text(2, 30)}",
    7: SHORT_QUESTION,
    8: NUMERIC_QUESTION,
    30: SHOPPING_TEMPLATE.format("Mary Jane", 3, 3),
    31: SHOPPING_TEMPLATE.format("Tom", 4, 7),
    32: CONVERSION_TEMPLATE.format(7, 20, 1),
    33: f"请看这道题{CHINESE_TEMPLATE.format(3)}答案如下",
    34: CHINESE_TEMPLATE.format(12),
    35: f"{generate_text(3, 9)} who wrote pale fire {generate_text(4, 9)}",
    36: "They may come. Why not? It is late.",
}
CLEAN_DOCS = {
    10: QUESTION_TEMPLATE.format(
        "Zoe", 1, "km", "Li", "Max", 2, "hours", "Eva", "Tom", "Uma"
    ),
    11: "They did walk in all directions, and why not, to see how far the moon of mars is.",
    12: "continue " + " ".join(map(str, range(100, 400))),
    **dict(enumerate(EDGE_CASE_TEXTS, 13)),
}


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


def test_flags_only_copies_and_consistent_variants(spark):
    rows = [
        *CONTAMINATED_DOCS.items(),
        *CLEAN_DOCS.items(),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    flags = flag_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark)
    ).collect()
    flags_by_id = {row.doc_id: row for row in flags}
    assert len(flags) == len(rows) and {
        doc_id for doc_id, row in flags_by_id.items() if row.contaminated
    } == {*CONTAMINATED_DOCS, None}
    assert flags_by_id[1][2:] == (2, 0, 26, 0, 1.0, "verbatim") and flags_by_id[5][
        2:
    ] == (2, 0, 25, 10, 1.0, "variant")
    assert flags_by_id[2].position == 40_000 and flags_by_id[10][2:] == (None,) * 6
    assert flags_by_id[35].kind == flags_by_id[36].kind == "short"


def reference_token_views(text):
    """Return the lowercased and name-collapsed views of space-separated text, as ``(token, type)`` pairs."""

    def tag_token(word):
        return word, (
            "number"
            if word.isdigit()
            else "unit" if word in decontamination.UNITS else word
        )

    words = text.split()
    collapsed_words = [
        word
        for word, next_word in pairwise([*words, ""])
        if not (word.istitle() and next_word.istitle())
    ]
    return [tag_token(word.lower()) for word in words], [
        (word, "name") if word.istitle() else tag_token(word)
        for word in collapsed_words
    ]


def plain_leak(item, text):
    """Return the highest matched token count among alignments that count as contamination, trying every offset."""
    ngram_size = min(len(item), 8)
    min_tokens = min(13, 0.6 * len(item))
    max_matched = 0
    for offset in range(-len(item), len(text)):
        matched, verbatim = set(), set()
        for start in range(
            max(0, -offset), min(len(item), len(text) - offset) - ngram_size + 1
        ):
            item_ngram, doc_ngram = (
                item[start : start + ngram_size],
                text[start + offset : start + offset + ngram_size],
            )
            types = [token_type for _, token_type in item_ngram]
            is_generic = (
                3 * (types.count("number") + types.count("name")) > 2 * ngram_size
            )
            is_generic |= set(types) <= {"number", "name", "unit"}
            if item_ngram == doc_ngram or (
                not is_generic and types == [token_type for _, token_type in doc_ngram]
            ):
                matched |= set(range(start, start + ngram_size))
                verbatim |= set(
                    range(start, start + ngram_size * (item_ngram == doc_ngram))
                )
        pairs = [
            (item[index][0], text[index + offset][0])
            for index in matched
            if item[index][1] in ("name", "unit")
        ]
        conflicts = len(set(pairs)) - min(
            (len(set(side)) for side in zip(*pairs, strict=True)), default=0
        )
        if len(verbatim) >= min_tokens or (
            len(matched) >= min_tokens and 1 - conflicts / max(len(pairs), 1) >= 0.9
        ):
            max_matched = max(max_matched, len(matched))
    return max_matched


def test_random_variants_match_brute_force_reference(spark):
    rng = random.Random(1)
    token_pools = [
        ["Ann", "Bob", "Mary Jane", "Li Na Wu"],
        ["1", "25", "300"],
        ["km", "kg"],
        *[list("abcdef")] * 4,
    ]
    items = [
        [rng.choice(rng.choice(token_pools)) for _ in range(rng.randrange(8, 30))]
        for _ in range(15)
    ]

    def make_variant(item):
        substitutions = {
            old: new
            for pool in token_pools[:3]
            for old, new in zip(pool, rng.sample(pool, len(pool)), strict=True)
        }
        words = (
            [substitutions.get(word, word) for word in item]
            if rng.random() < 0.7
            else item
        )
        noisy_words = [
            rng.choice(rng.choice(token_pools)) if rng.random() < 0.08 else word
            for word in words
        ]
        return " ".join(
            ["z"] * rng.randrange(3)
            + noisy_words[rng.randrange(3) : len(noisy_words) - rng.randrange(3)]
        )

    texts, items = [make_variant(rng.choice(items)) for _ in range(200)], list(
        map(" ".join, items)
    )
    expected = [
        max(
            max(
                map(
                    plain_leak, reference_token_views(item), reference_token_views(text)
                )
            )
            for item in items
        )
        for text in texts
    ]
    flags_df = flag_contamination(
        make_corpus_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    ).orderBy("doc_id")
    assert [
        row.matched_tokens or 0 for row in flags_df.collect()
    ] == expected and 40 < expected.count(0) < 160


def test_shared_prefix_does_not_produce_cartesian_candidate_pairs(spark, monkeypatch):
    def make_prefixed_row(seed):
        rng = random.Random(seed)
        suffix_words = ("".join(rng.choices("abcdefgh", k=7)) for _ in range(30))
        return seed, " ".join(
            ["read the following question and answer it with care", *suffix_words]
        )

    original_candidates = decontamination._candidates
    candidate_dfs = []
    monkeypatch.setattr(
        decontamination,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[0],
    )
    flags_df = flag_contamination(
        make_corpus_df(spark, map(make_prefixed_row, range(300))),
        make_benchmark_df(spark, map(make_prefixed_row, range(299, 600))),
    )
    assert [row.doc_id for row in flags_df.filter("contaminated").collect()] == [
        299
    ] and candidate_dfs[0].count() == 2


def test_sort_merge_fallback_drops_only_contaminated_rows_with_duplicate_ids(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: plans.append(get_executed_plan(df)) or frames.stored(df),
    )
    docs_df = make_corpus_df(
        spark, [*CONTAMINATED_DOCS.items(), *CLEAN_DOCS.items(), (1, "another text")]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark))
    plan = "".join([*plans, get_executed_plan(clean_df)])
    assert "SortMergeJoin" in plan and not re.search("Python|Arrow|Broadcast", plan)
    assert tuple(clean_df.columns) == COLUMNS
    assert dict(clean_df.select("doc_id", "text").collect()) == CLEAN_DOCS | {
        1: "another text"
    }


def test_flags_documents_containing_benchmark_items(spark, corpus_dir, documents):
    def normalize_text(text):
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", (text or "").casefold())))

    items = [
        normalize_text(text)
        for text in pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
        if text
    ]
    contaminated_ids = {
        doc_id
        for doc_id, row in documents.items()
        if any(map(normalize_text(row["text"]).__contains__, items))
    }
    flags = dict(
        queries.benchmark_contamination(spark, corpus_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert contaminated_ids and flags == {
        doc_id: doc_id in contaminated_ids for doc_id in documents
    }


def test_empty_tables(spark):
    assert (
        flag_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        not flag_contamination(
            make_corpus_df(spark, [(1, ORIGINAL_QUESTION)]),
            make_benchmark_df(spark, []),
        )
        .first()
        .contaminated
    )
