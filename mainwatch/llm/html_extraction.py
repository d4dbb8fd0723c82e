"""Extract the main text of web pages using per-host wrapper induction.

A wrapper is a union-free regular expression that matches a host's pages (see ``wrappers``). It separates static template
text from variable slots and records the typical amount of plain and link text in each slot. Training uses every page:
tasks pre-aggregate pages by host and DOM shape, then the shapes are aligned in buckets that are merged hierarchically.
This spreads a skewed host (e.g. a third of all pages) over many tasks and avoids shuffling HTML during training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.llm import wrappers
from mainwatch.llm.frames import has_few_rows, pack_rows, stored, unpack_rows
from mainwatch.llm.html_tokens import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    LANDMARK_TAGS,
    PROSE_TAGS,
    parse_page,
    tag_of,
)
from mainwatch.llm.words import to_bytes_list
from mainwatch.llm.workers import prepare_workers
from mainwatch.llm.wrappers import TEXT, Term
from mainwatch.operators.joins import salted_join

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_MERGE_BUCKET_COUNTS = (1_024, 32, 1)
_TERMS_PER_TASK = 200_000
_ROWS_PER_BATCH = 64
_PARTIAL_WRAPPER_SCHEMA = "host string, shape long, pages long, wrapper string"


@dataclass(frozen=True)
class ExtractionConfig:
    """Thresholds for separating article content from boilerplate.

    Text is treated as template text if it is identical on at least ``template_pages`` pages, and as navigation if its
    link density exceeds ``max_link_share``. Wrappers are pruned to their ``max_terms`` most frequent terms; terms
    missing from the wrapper are scored using only the current page.
    """

    template_pages: int = 3
    max_link_share: float = 0.6
    max_terms: int = 1_000


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or an empty string if it has none."""
    return F.coalesce(
        F.lower(F.regexp_extract(url.cast("string"), _HOST_PATTERN, 1)), F.lit("")
    )


def learn_wrappers(
    pages: DataFrame, rules: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return a materialized DataFrame with the ``wrapper`` and training page count (``pages``) per ``host`` in ``url``.

    Pages without a host are ignored, and duplicate rows are counted separately. The result does not depend on row order
    or partitioning.
    """
    prepare_workers(pages.sparkSession)
    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), _html_or_empty()
    ).filter(F.col("host") != "")
    wrappers_df = pages_with_host.mapInArrow(
        _aggregate_by_shape, _PARTIAL_WRAPPER_SCHEMA
    )
    for num_buckets in _MERGE_BUCKET_COUNTS:
        bucketed = wrappers_df.withColumn(
            "lane", F.col("shape") % num_buckets
        ).repartition("host", "lane")
        wrappers_df = bucketed.sortWithinPartitions("host", "lane", "shape").mapInArrow(
            partial(_align_buckets, rules), _PARTIAL_WRAPPER_SCHEMA
        )
    return stored(wrappers_df.drop("shape"))


def extract_main_text(
    pages: DataFrame,
    wrappers_df: DataFrame | None = None,
    rules: ExtractionConfig = ExtractionConfig(),
) -> DataFrame:
    """Add the article ``text`` (one line per block) and its length ``n_chars`` to each row of ``url`` and ``html``.

    ``wrappers_df`` is the output of ``learn_wrappers``; by default, wrappers are learned from ``pages``. A page with a
    null or unknown host is used as its own wrapper. Null, empty or text-free HTML yields an empty string, and HTML is
    never truncated by length or depth. Ties between article candidates go to the first one. Duplicate rows get the same
    text. Other columns are preserved unless they share a name with an output column. Empty input yields empty output.
    """
    prepare_workers(pages.sparkSession)
    wrappers_df = (
        learn_wrappers(pages, rules) if wrappers_df is None else wrappers_df
    ).select("host", "wrapper")

    @F.arrow_udf("string")
    def extract_text_udf(markups: pa.Array, serialized_wrappers: pa.Array) -> pa.Array:
        pairs = zip(
            to_bytes_list(markups), serialized_wrappers.to_pylist(), strict=True
        )
        texts = [
            extract_page_text(
                markup.decode(errors="replace"), _parse_wrapper(wrapper), rules
            )
            for markup, wrapper in pairs
        ]
        return pa.array(texts, pa.string())

    packed = pack_rows(pages, host=extract_host(F.col("url")))
    if has_few_rows(wrappers_df):
        joined = packed.join(F.broadcast(wrappers_df), "host", "left")
    else:
        joined = salted_join(packed, wrappers_df, ["host"], "left")
    extracted = joined.withColumn(
        "text", extract_text_udf(_html_or_empty("row.html"), "wrapper")
    )
    return unpack_rows(
        extracted.withColumn("n_chars", F.length("text").cast("long")),
        "text",
        "n_chars",
    )


def extract_page_text(
    markup: str, wrapper: Term | None, rules: ExtractionConfig = ExtractionConfig()
) -> str:
    """Align a page with a wrapper and return the article's text blocks joined by newlines."""
    page, blocks = parse_page(markup)
    aligned = wrappers.generalise(wrapper, page) if wrapper else page
    content = _remove_boilerplate(aligned, _content_length(aligned), rules)
    landmark = _find_landmark(content)
    article = _remove_template_text(landmark or content, rules)
    if not landmark or tag_of(landmark) == "main":
        article = _narrow_to_article(article)
    return "\n".join(
        filter(
            None, (blocks[block_id] for block_id in sorted(_collect_block_ids(article)))
        )
    )


def _html_or_empty(column: str = "html") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("html")


@lru_cache(maxsize=256)
def _parse_wrapper(wrapper: str | None) -> Term | None:
    return wrappers.loads(wrapper) if wrapper else None


def _aggregate_by_shape(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pages by host and DOM shape. Same-shape pages align one to one, so merge order does not matter."""
    wrappers_by_shape: dict[tuple[str, int], Term] = {}
    buffered_terms = 0
    for batch in batches:
        for host, markup in zip(
            to_bytes_list(batch["host"]), to_bytes_list(batch["html"]), strict=True
        ):
            page = parse_page(markup.decode(errors="replace"))[0]
            shape_tokens = [f"{term.name}/{len(term.children)}" for term in page.walk()]
            key = (
                host.decode(errors="replace"),
                xxhash.xxh3_64_intdigest("<".join(shape_tokens).encode()) >> 1,
            )
            buffered_terms += len(shape_tokens) * (key not in wrappers_by_shape)
            wrappers_by_shape[key] = (
                wrappers.generalise(wrappers_by_shape[key], _clear_blocks(page))
                if key in wrappers_by_shape
                else _clear_blocks(page)
            )
        if buffered_terms > _TERMS_PER_TASK:
            yield from _to_record_batches(wrappers_by_shape.items())
            wrappers_by_shape, buffered_terms = {}, 0
    yield from _to_record_batches(wrappers_by_shape.items())


def _clear_blocks(term: Term) -> Term:
    return term._replace(children=tuple(map(_clear_blocks, term.children)), blocks=())


def _align_buckets(
    rules: ExtractionConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's sorted shapes into one wrapper. The bucket id (``lane``) becomes the output's ``shape``."""

    def merge_bucket(bucket_rows: Iterable[dict]) -> Term:
        wrapper = None
        for _, shape_rows in groupby(bucket_rows, itemgetter("shape")):
            shape_wrapper = reduce(
                wrappers.generalise,
                (wrappers.loads(row["wrapper"]) for row in shape_rows),
            )
            wrapper = wrappers.prune_wrapper(
                (
                    wrappers.generalise(wrapper, shape_wrapper)
                    if wrapper
                    else shape_wrapper
                ),
                rules.max_terms,
            )
        return wrapper

    rows = (row for batch in batches for row in batch.to_pylist())
    return _to_record_batches(
        (key, merge_bucket(bucket_rows))
        for key, bucket_rows in groupby(rows, itemgetter("host", "lane"))
    )


def _to_record_batches(
    keyed_wrappers: Iterable[tuple[tuple[str, int], Term]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(keyed_wrappers, _ROWS_PER_BATCH):
        columns = zip(
            *((*key, term.pages, wrappers.dumps(term)) for key, term in chunk),
            strict=True,
        )
        yield pa.record_batch(
            list(map(list, columns)), ["host", "shape", "pages", "wrapper"]
        )


def _collect_block_ids(term: Term) -> list[int]:
    return [block_id for node in term.walk() for block_id in node.blocks]


def _content_length(term: Term) -> float:
    """Return the host's average number of non-link characters, summed over the slots that this page fills.

    Repeated containers are weighted by 1/4 because they are usually lists of teasers or comments.
    """
    if term.name == TEXT:
        return term.plain / term.pages if term.blocks else 0.0
    is_listing = term.repeated and not term.is_group and tag_of(term) not in PROSE_TAGS
    return sum(map(_content_length, term.children)) / (4 if is_listing else 1)


def _remove_boilerplate(
    term: Term, page_content_length: float, rules: ExtractionConfig
) -> Term:
    """Remove link-heavy text and elements marked as boilerplate, keeping any such element that wraps the article."""

    def should_keep(child: Term) -> bool:
        if child.name == TEXT:
            is_heading_or_paragraph = (
                tag_of(term) in HEADING_TAGS or tag_of(term) == "p"
            )
            return is_heading_or_paragraph or child.linked <= rules.max_link_share * (
                child.plain + child.linked
            )
        if not child.name.endswith(BOILERPLATE_MARKER) or child.is_group:
            return True
        tags = set(map(tag_of, child.walk()))
        return "main" in tags or (
            {"h1", "p"} <= tags and _content_length(child) > page_content_length / 2
        )

    return term._replace(
        children=tuple(
            _remove_boilerplate(child, page_content_length, rules)
            for child in term.children
            if should_keep(child)
        )
    )


def _find_landmark(content: Term) -> Term | None:
    """Return the best non-repeated ``article`` landmark, falling back to ``main``, or None if neither qualifies.

    Teasers and comments can also be marked up as articles, so candidates with no title and only a small share of the
    page's content are rejected.
    """

    def is_plausible(term: Term) -> bool:
        return not 0 < _content_length(term) < _content_length(content) / 5 or any(
            tag_of(node) == "h1" for node in term.walk()
        )

    non_repeated, stack = [], [content]
    while stack:
        non_repeated.append(term := stack.pop())
        stack += [child for child in reversed(term.children) if not child.repeated]
    for tag in LANDMARK_TAGS:
        if candidates := [
            term
            for term in non_repeated
            if tag_of(term) == tag and _collect_block_ids(term) and is_plausible(term)
        ]:
            return max(candidates, key=_content_length)
    return None


def _remove_template_text(article: Term, rules: ExtractionConfig) -> Term:
    """Remove static template text, except for the article title.

    If almost all of the text is static, the pages are duplicates of each other and nothing is removed.
    """

    def is_static(term: Term) -> bool:
        # Use a strict comparison because the page count includes the current page.
        return term.literal is not None and term.pages > rules.template_pages

    def drop_static(term: Term) -> Term:
        children = tuple(
            drop_static(child) for child in term.children if not is_static(child)
        )
        return (
            term
            if tag_of(term) == "h1" and tag_of(article) == "article"
            else term._replace(children=children)
        )

    lengths = [0.0, 0.0]
    for term in article.walk():
        lengths[is_static(term)] += term.plain / term.pages
    variable_length, static_length = lengths
    return (
        drop_static(article)
        if static_length and variable_length > static_length / 5
        else article
    )


def _narrow_to_article(term: Term) -> Term:
    """Descend into the container holding most of the content, unless it has substantial sibling paragraphs.

    If a title precedes the container, the article spans from that title to the last paragraph at the same level.
    """
    lengths = list(map(_content_length, term.children))
    if not any(lengths):
        return term
    longest_index = lengths.index(max(lengths))
    longest = term.children[longest_index]
    if (
        longest.name == TEXT
        or longest.repeated
        or tag_of(longest) in PROSE_TAGS
        or max(lengths) <= sum(lengths) / 2
    ):
        return term
    prose_indices = [
        i
        for i, child in enumerate(term.children)
        if lengths[i] and tag_of(child) in PROSE_TAGS
    ]
    if sum(lengths[i] for i in prose_indices) > sum(lengths) / 6:
        return term
    title_indices = [
        i for i, child in enumerate(term.children[:longest_index]) if _is_title(child)
    ]
    if not title_indices:
        return _narrow_to_article(longest)
    body = longest if tag_of(longest) == "table" else _narrow_to_article(longest)
    trailing = term.children[longest_index + 1 : max(prose_indices, default=0) + 1]
    return term._replace(
        children=(*term.children[title_indices[0] : longest_index], body, *trailing)
    )


def _is_title(term: Term) -> bool:
    headings = (
        [term]
        if tag_of(term) in HEADING_TAGS
        else (node for node in term.walk() if tag_of(node) == "h1")
    )
    return any(map(_content_length, headings))
