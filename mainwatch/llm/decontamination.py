"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Texts are normalised into templates that replace those tokens with typed placeholders, or *slots*. Each text is
tokenized in two *views*: one is case-insensitive and detects no names, and the other treats each run of capitalised
words as one name. Joining on hashed template windows (n-grams) gives candidate alignments of an item with a document.
An alignment is a leak if its matching windows cover enough tokens and its slot substitutions are consistent: if the
item names the same person twice, so must the document. Only built-in Spark functions are used.

Prefix filtering excludes each item's most frequent windows from the join, as long as they cannot reach the coverage
threshold on their own. Every leak still has a window in the join, but a prefix shared by many items no longer pairs
all of them with every document that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.llm.frames import (
    broadcast_if_small,
    pack_rows,
    row_key,
    stored,
    unpack_rows,
    text_or_empty,
)
from mainwatch.operators.frames import with_expensive_columns

# Units of length, mass, volume, time, money and other measures, excluding those that are also common words.
UNITS = tuple("""
    mm cm km millimeter millimeters centimeter centimeters meter meters kilometer kilometers
    millimetre millimetres centimetre centimetres metre metres kilometre kilometres
    inch inches foot feet yard yards mile miles
    mg kg milligram milligrams gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml milliliter milliliters liter liters litre litres pint pints quart quarts gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees celsius fahrenheit kelvin mph kph watt watts kw kwh volt volts joule joules
    """.split())
MAX_BROADCAST_WINDOWS = 1_000_000

_NUMBER, _NAME, _UNIT = 1, 2, 3
_NAME_MARKER = "\x01"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}(?<![\p{Lu}\p{Ll}\p{M}].)[\p{Ll}\p{M}]++(?!\p{Lu})"
_NON_FINAL_NAME_PATTERN = r"\x01\p{Lu}[\p{Ll}\p{M}]++[ -]++(?=\x01)"
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Chinese characters.
_UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_TOKEN_PATTERN = rf"\x01?[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]++|[0-9]+(?:[.,][0-9]+){{0,8}}|[{_UNSPACED_SCRIPT_RANGES}]"
_SENTENCE_END_PATTERN = r"[.!?:](?![0-9])|[\n。！？：]"
_MATCH_COLUMNS = (
    "item_id",
    "position",
    "matched_tokens",
    "changed_slots",
    "slot_consistency",
    "kind",
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for leak detection. A token is a word, a number, or one character of a script without spaces.

    An alignment must cover ``min_tokens`` tokens or ``min_share`` of the item with windows of ``window`` tokens. Items
    shorter than a window must match in full. At least ``min_consistency`` of the names and units must be substituted
    consistently, unless verbatim matches alone give enough coverage. Numbers are exempt from this check because they
    are too often equal by chance.

    Items with fewer than ``min_item_tokens`` tokens are too *short* for template matching and must match exactly. Items
    with fewer than ``min_phrase_tokens`` are common in any prose, so they must also match a whole sentence or line.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.6
    min_item_tokens: int = 5
    min_phrase_tokens: int = 3
    min_consistency: float = 0.9
    units: tuple[str, ...] = UNITS


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Find every leak of a ``benchmark`` item (``item_id``, ``text``) into a document, with one row per matching view.

    Returns ``row_key``, ``item_id``, ``position`` (of the first token in the view), ``matched_tokens``,
    ``changed_slots``, ``slot_consistency`` and ``kind``: ``verbatim``, ``variant`` or ``short``. Copies that differ
    only in case, punctuation or whitespace count as verbatim.
    """
    texts = docs.select(row_key().alias("row_key"), text_or_empty())
    items = _prepare_benchmark_items(benchmark, rules)
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    is_phrase = F.col("width") >= rules.min_phrase_tokens
    phrase_widths = [width for width in widths if width >= rules.min_phrase_tokens]
    candidates = stored(
        _candidates(
            texts,
            _build_seed_windows(items.filter(is_phrase), rules),
            phrase_widths or [rules.window],
            rules,
        )
    )

    candidate_docs = texts.join(
        broadcast_if_small(stored(candidates.select("row_key").distinct())),
        "row_key",
        "left_semi",
    )
    with_tokens = candidates.join(
        _build_token_views(candidate_docs.dropDuplicates(["row_key"])).hint("merge"),
        ["row_key", "view"],
    )
    left_padding = F.greatest(-F.col("distance"), F.lit(0))
    passage = F.slice(
        "words", F.col("distance") + left_padding + 1, F.col("tokens") - left_padding
    )
    aligned = with_expensive_columns(
        with_tokens, found=F.concat(F.array_repeat(F.lit("~"), left_padding), passage)
    ).drop("words", "tokens")
    leaks = _verify_alignments(
        aligned.join(broadcast_if_small(items.drop("view")), "item"), rules
    )
    return (
        leaks
        if phrase_widths == widths
        else leaks.unionByName(
            _match_whole_sentences(texts, items.filter(~is_phrase), rules)
        )
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``contaminated`` and the columns of its longest leak (null if none).

    Documents and items whose text is null or has no tokens never match. Long texts are searched in full. Ties between
    equally long leaks are broken by lowest item id, then position. Duplicate rows and items give identical results,
    null ids are preserved, and other columns are ignored. An empty benchmark flags nothing, and an empty corpus returns
    an empty DataFrame.
    """
    longest_leak = F.min(F.struct(-F.col("matched_tokens"), *_MATCH_COLUMNS)).alias(
        "leak"
    )
    leaks = stored(
        find_contamination(docs, benchmark, rules).groupBy("row_key").agg(longest_leak)
    )
    flagged = docs.select(row_key().alias("row_key")).join(
        broadcast_if_small(leaks), "row_key", "left"
    )
    contaminated = F.col("leak").isNotNull().alias("contaminated")
    return flagged.select(
        "row_key.doc_id", contaminated, *(f"leak.{name}" for name in _MATCH_COLUMNS)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_contamination`` does not flag, unchanged."""
    contaminated_keys = stored(
        find_contamination(docs, benchmark, rules).select("row_key").distinct()
    )
    return unpack_rows(
        pack_rows(docs, row_key=row_key()).join(
            broadcast_if_small(contaminated_keys), "row_key", "left_anti"
        )
    )


def _tokenize(text: Column) -> Column:
    # Upper-casing turns ß into SS, so normalise both to ss.
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("ß"), F.lit("ss")), F.lit(_TOKEN_PATTERN), 0
    )


def _strip_name_markers() -> Column:
    return F.replace("text", F.lit(_NAME_MARKER), F.lit(" "))


def _build_token_views(texts: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``words`` once per ``view``. View 1 collapses a run of names to the last, prefixed by a marker.

    A name is any word of two or more letters with only the first in upper case. This also matches sentence-initial
    words, which is harmless.
    """
    marked_text = F.regexp_replace(
        _strip_name_markers(), _CAPITALISED_WORD_PATTERN, f"{_NAME_MARKER}$0"
    )
    views = F.array(
        _tokenize(_strip_name_markers()),
        _tokenize(F.regexp_replace(marked_text, _NON_FINAL_NAME_PATTERN, "")),
    )
    return texts.select(
        *texts.drop("text").columns, F.posexplode(views).alias("view", "words")
    )


def _encode_template(words: Column | str, rules: ContaminationConfig) -> Column:
    """Encode each token as its slot type or hash. Relies on the name marker sorting before digits, and digits before letters."""

    def encode_token(word: Column) -> Column:
        slot_type = (
            F.when(word < "0", _NAME)
            .when(word < "A", _NUMBER)
            .when(word.isin(*rules.units), _UNIT)
        )
        return slot_type.otherwise(F.xxhash64(word))

    return F.transform(words, encode_token)


def _requires_exact_match(
    open_slots: Column, slots: Column, width: Column, rules: ContaminationConfig
) -> Column:
    """Return whether a window must match exactly. A template of mostly numbers and names, or only slots, matches any table."""
    return (
        (width < rules.min_item_tokens)
        | (open_slots * 3 > width * 2)
        | (slots == width)
    )


def _is_open_slot(code: Column) -> Column:
    return code.isin(_NUMBER, _NAME)


def _is_slot(code: Column) -> Column:
    return code.isin(_NUMBER, _NAME, _UNIT)


def _slice_window(name: str, start: Column) -> Column:
    return F.slice(name, start + 1, F.col("width"))


def _covered_positions(starts: Column) -> Column:
    """Return the distinct token positions covered by the item's windows at the given start offsets."""
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + F.col("width") - 1)
            )
        )
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Return one row per item view, with an id (``item``), coverage threshold (``enough``) and exact-match flags (``literal``)."""

    def is_literal(start: Column) -> Column:
        slot_counts = (
            F.size(F.filter(_slice_window("template", start), predicate))
            for predicate in (_is_open_slot, _is_slot)
        )
        return _requires_exact_match(*slot_counts, F.col("width"), rules)

    num_tokens = F.size("words")
    views = _build_token_views(benchmark.select("item_id", text_or_empty()).distinct())
    items = with_expensive_columns(
        views.filter(
            num_tokens >= F.when(F.col("view") == 0, 1).otherwise(rules.min_item_tokens)
        ),
        template=_encode_template("words", rules),
        tokens=num_tokens,
        width=F.least(num_tokens, F.lit(rules.window)),
        enough=F.least(num_tokens * rules.min_share, F.lit(rules.min_tokens)),
    )
    literal_flags = F.transform(
        F.sequence(F.lit(0), num_tokens - F.col("width")), is_literal
    )
    return stored(
        items.withColumns(
            {"literal": literal_flags, "item": F.monotonically_increasing_id()}
        )
    )


def _build_seed_windows(items: DataFrame, rules: ContaminationConfig) -> DataFrame:
    """Return the join ``key`` and ``start`` of each seed window. An array hashes the same as its elements passed separately."""
    start = F.col("start")
    key = F.when(F.col("flag"), F.xxhash64(_slice_window("words", start))).otherwise(
        F.xxhash64(_slice_window("template", start))
    )
    item_columns = ("item", "view", "tokens", "width", "enough")
    windows = items.select("*", F.posexplode("literal").alias("start", "flag")).select(
        *item_columns, start, key.alias("key")
    )
    key_rarity = windows.groupBy("view", "key").agg((-F.count("*")).alias("rarity"))
    most_frequent_first = F.sort_array(
        F.collect_list(F.struct("rarity", start, "key"))
    ).alias("windows")
    ranked = (
        windows.join(key_rarity.hint("merge"), ["view", "key"])
        .groupBy(*item_columns)
        .agg(most_frequent_first)
    )

    def is_below_min_coverage(num_windows: Column) -> Column:
        return F.size(
            _covered_positions(F.slice("windows", 1, num_windows)["start"])
        ) < F.col("enough")

    num_skipped = F.size(
        F.filter(F.sequence(F.lit(1), F.lit(rules.min_tokens)), is_below_min_coverage)
    )
    return stored(
        ranked.select(
            *item_columns[:3],
            F.inline(F.slice("windows", num_skipped + 1, F.col("tokens"))),
        )
    )


def _candidates(
    texts: DataFrame,
    seeds: DataFrame,
    widths: Sequence[int],
    rules: ContaminationConfig,
) -> DataFrame:
    """Return the alignments that match a seed: a document view, an item and the token offset (``distance``) between them."""
    position = F.col("position")
    num_tokens = F.size("words")

    def hash_window(width: int) -> Column:
        words, codes = (
            [F.get(name, position + offset) for offset in range(width)]
            for name in ("words", "template")
        )
        slot_counts = (
            sum(predicate(code).cast("int") for code in codes)
            for predicate in (_is_open_slot, _is_slot)
        )
        bounds_check = F.when(position + width > num_tokens, 0)
        return bounds_check.when(
            _requires_exact_match(*slot_counts, F.lit(width), rules), F.xxhash64(*words)
        ).otherwise(F.xxhash64(*codes))

    positions = F.explode(
        F.when(num_tokens >= widths[0], F.sequence(F.lit(0), num_tokens - widths[0]))
    )
    windows = (
        _build_token_views(texts)
        .withColumn("template", _encode_template("words", rules))
        .withColumn("position", positions)
    )
    keys = (
        F.explode(F.array(*map(hash_window, widths)))
        if len(widths) > 1
        else hash_window(widths[0])
    )
    probes = windows.select("row_key", "view", position, keys.alias("key"))
    # A hash join is fastest on a single long key, so compare the views after the join.
    matches = probes.join(
        broadcast_if_small(
            seeds.withColumnRenamed("view", "seed_view"), MAX_BROADCAST_WINDOWS
        ),
        "key",
    )
    same_view = matches.filter(F.col("view") - F.col("seed_view") == 0).withColumn(
        "distance", position - F.col("start")
    )
    return same_view.select("row_key", "view", "item", "tokens", "distance").distinct()


def _verify_alignments(aligned: DataFrame, rules: ContaminationConfig) -> DataFrame:
    """Compare item tokens (``words``) with the aligned document tokens (``found``) and return the confirmed leaks."""
    item_words = F.col("words")
    doc_words = F.col("found")

    def is_verbatim(start: Column) -> Column:
        return _slice_window("words", start) == _slice_window("found", start)

    def is_match(start: Column) -> Column:
        template_matches = _slice_window("template", start) == _slice_window(
            "found_template", start
        )
        return F.when(F.col("literal")[start], is_verbatim(start)).otherwise(
            template_matches
        )

    def count_distinct_slot_values(*token_arrays: Column) -> Column:
        slot_values = F.transform(
            "bound",
            lambda pos: F.concat_ws(" ", *(tokens[pos] for tokens in token_arrays)),
        )
        return F.size(F.array_distinct(slot_values))

    starts = F.sequence(F.lit(0), F.col("tokens") - F.col("width"))
    covered = with_expensive_columns(
        with_expensive_columns(
            aligned, found_template=_encode_template(doc_words, rules)
        ),
        places=_covered_positions(F.filter(starts, is_match)),
        verbatim_tokens=F.size(_covered_positions(F.filter(starts, is_verbatim))),
    ).filter(F.size("places") >= F.col("enough"))
    # A one-to-one substitution has as many distinct pairs as distinct words on either side.
    conflicts = count_distinct_slot_values(item_words, doc_words) - F.least(
        count_distinct_slot_values(item_words), count_distinct_slot_values(doc_words)
    )
    scored = with_expensive_columns(
        with_expensive_columns(
            covered,
            bound=F.filter(
                "places", lambda pos: F.col("template")[pos].isin(_NAME, _UNIT)
            ),
        ),
        position=F.array_min("places") + F.col("distance"),
        matched_tokens=F.size("places"),
        changed_slots=F.size(
            F.filter("places", lambda pos: item_words[pos] != doc_words[pos])
        ),
        slot_consistency=1 - conflicts / F.greatest(F.size("bound"), F.lit(1)),
    )
    is_leak = (F.col("slot_consistency") >= rules.min_consistency) | (
        F.col("verbatim_tokens") >= F.col("enough")
    )
    kind = F.when(F.col("tokens") < rules.min_item_tokens, "short").when(
        F.col("changed_slots") > 0, "variant"
    )
    return (
        scored.filter(is_leak)
        .withColumn("kind", kind.otherwise("verbatim"))
        .select("row_key", *_MATCH_COLUMNS)
    )


def _match_whole_sentences(
    texts: DataFrame, items: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    """Find leaks of items that must match a whole sentence. Their ``position`` is null."""
    sentences = texts.select(
        "row_key",
        F.explode(F.split(_strip_name_markers(), _SENTENCE_END_PATTERN)).alias(
            "sentence"
        ),
    )
    short_sentences = with_expensive_columns(
        sentences, words=_tokenize(F.col("sentence"))
    ).filter(F.size("words") < rules.min_phrase_tokens)
    matches = short_sentences.join(
        broadcast_if_small(items.select("words", "item_id", "tokens")), "words"
    )
    match_values = (
        "item_id",
        F.lit(None).cast("int"),
        "tokens",
        F.lit(0),
        F.lit(1.0),
        F.lit("short"),
    )
    return matches.select("row_key", *match_values).toDF("row_key", *_MATCH_COLUMNS)
