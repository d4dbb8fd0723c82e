"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from mainwatch.operators.frames import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = tuple(
    "row block size score key words position shard copies row_key lane draw piece slot view a.b".split()
)
COLUMNS = ("doc_id", "text", "lang", "source", *CONFLICTING_COLUMNS)
EDGE_CASE_TEXTS = (None, "", " \t\r\n", "\x00", "Ünï code 漢字 🙂", "x" * 5_000)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding columns with conflicting names."""
    schema = ", ".join(["doc_id long", *(f"`{name}` string" for name in COLUMNS[1:])])
    return create_local_df(
        spark,
        [(*(*row, None, None)[:4], *CONFLICTING_COLUMNS[:-1], None) for row in rows],
        schema,
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text):
    return words_of((text or "").translate(_TO_LOWER))


def generate_text(seed, num_words, vocabulary=100_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)
