"""Parse HTML into a balanced tree of block elements and text, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache

import xxhash

from mainwatch.llm.wrappers import (
    TEXT,
    Term,
    is_repeat_candidate,
    collapse_tandem_repeats,
    merge_repeated_terms,
)

# Tags grouped by their role in HTML. All other tags are treated as inline and merged into the surrounding text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol dl li dt dd figure figcaption caption address summary".split()
)
LANDMARK_TAGS = ("article", "main")
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_LAYOUT_TAGS = frozenset(
    "div section center details fieldset hgroup table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS | frozenset(LANDMARK_TAGS)
_BREAK_TAGS = frozenset(["br", "hr"])
_NON_TEXT_TAGS_PATTERN = "script|style|title|noscript|template|textarea|select|button|iframe|svg|canvas|video|audio|object"

# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open <p>.
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"tr", "td", "th"},
}

# Keywords in a class, id or role attribute that identify ads and other boilerplate.
_AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search
    masthead banner footer contentinfo copyright sidebar aside complementary related recommended share sharing social
    notice cookie cookies consent gdpr alert dialog modal popup newsletter subscribe signup login
    comment comments reply replies respond discussion
    """.split())

BOILERPLATE_MARKER = " chrome"

_MAX_DEPTH = 64
_LONG_RUN_LENGTH = 6
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|({_NON_TEXT_TAGS_PATTERN})(?=[\s>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAME_PART_PATTERN = re.compile(r"(?<![^\s_-])([A-Za-z]++)\d*+(?![^\s_-])")


def parse_page(markup: str) -> tuple[Term, list[str]]:
    """Parse a page into its wrapper expression and its text blocks, with entities decoded and whitespace normalized."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(markup)
    for start in range(0, len(parts) - 1, 5):
        text, _, closing_slash, tag, attributes = parts[start : start + 5]
        if text:
            parser.add_text(text)
        if tag:
            parser.add_tag(tag.lower(), bool(closing_slash), attributes)
    parser.add_text(parts[-1])
    return parser.finish(), parser.blocks


def tag_of(term: Term) -> str:
    return term.name.partition(" ")[0]


@lru_cache(maxsize=4_096)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's term name and whether the element is hidden or an ad.

    The name consists of the tag, the first class (or else the id) with digits removed, and ``BOILERPLATE_MARKER`` if the
    markup identifies the element as boilerplate. A header inside an article is treated as article content.
    """
    attr_values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for part in _NAME_PART_PATTERN.findall(labels)
        for word in _WORD_PATTERN.findall(part)
    }
    is_hidden = (
        "hidden" in attr_values
        or "display:none" in attr_values.get("style", "").replace(" ", "").lower()
    )
    is_header = tag == "header" or "header" in words
    is_boilerplate = (
        is_hidden
        or words & _BOILERPLATE_KEYWORDS
        or (not in_article if is_header else tag in _BOILERPLATE_TAGS)
    )
    effective_tag = (
        attr_values["role"] if attr_values.get("role") in LANDMARK_TAGS else tag
    )
    label = "-".join(_WORD_PATTERN.findall(next(iter(labels.split()), "")))
    return effective_tag + f" .{label}" * bool(label) + BOILERPLATE_MARKER * bool(
        is_boilerplate
    ), is_hidden or bool(words & _AD_KEYWORDS)


def _collapse_repeats(terms: list[Term]) -> tuple[Term, ...]:
    """Collapse repeated sibling terms within a page.

    Short runs of unlabelled layout containers stay separate until alignment with other pages shows that they vary.
    """
    if len(terms) < 2:
        return tuple(terms)
    runs = [[terms[0]]]
    for term in terms[1:]:
        if term.name == runs[-1][-1].name and (
            tag_of(term) in PROSE_TAGS or is_repeat_candidate(runs[-1][-1], term)
        ):
            runs[-1].append(term)
        else:
            runs.append([term])
    collapsed_runs = (
        (
            run
            if run[0].name in _LAYOUT_TAGS and len(run) < _LONG_RUN_LENGTH
            else [merge_repeated_terms(run)]
        )
        for run in runs
    )
    return collapse_tandem_repeats([term for run in collapsed_runs for term in run])


class _PageParser:
    """Stack-based parser that balances tags.

    As in browsers, elements beyond the maximum nesting depth are flattened and their text is preserved.
    """

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._tags = ["body"]
        self._names = ["body"]
        self._children = [[]]
        self._flattened: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._muted: list[str] = []
        self._in_link, self._linked = False, 0

    def add_text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(_unescape_html(text))
            if self._in_link:
                self._linked += len(self._pieces[-1].strip())

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._muted.clear()
            self._close(tag) if is_end_tag else self._open(tag, attributes)
        elif self._muted:
            if tag == self._muted[-1]:
                self._muted.pop() if is_end_tag else self._muted.append(tag)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif (
            tag in ("a", "span", "ins")
            and not is_end_tag
            and _classify_element(tag, attributes, False)[1]
        ):
            self._muted.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def finish(self) -> Term:
        self._end_block()
        while len(self._tags) > 1:
            self._pop()
        return Term("body", _collapse_repeats(self._children[0]))

    def _open(self, tag: str, attributes: str) -> None:
        while self._tags[-1] == "p" or self._tags[-1] in _IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ):
            self._pop()
        if len(self._tags) > _MAX_DEPTH:
            self._flattened[tag] += 1
            return
        self._names.append(
            _classify_element(tag, attributes, "article" in self._tags)[0]
        )
        self._tags.append(tag)
        self._children.append([])

    def _close(self, tag: str) -> None:
        self._in_link = False
        if self._flattened.get(tag):
            self._flattened[tag] -= 1
        elif tag in self._tags:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        """Close the innermost element and return its tag.

        Empty elements are dropped, except for an empty ``article``, which signals that the page has no content.
        """
        if self._tags[-1] == "article" and not self._children[-1]:
            self._add_block("")
        name = self._names.pop()
        children = self._children.pop()
        if children:
            self._children[-1].append(Term(name, _collapse_repeats(children)))
        return self._tags.pop()

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._add_block(text)
        self._pieces, self._linked = [], 0

    def _add_block(self, text: str) -> None:
        text_hash = xxhash.xxh3_64_intdigest(text.encode())
        link_chars = min(self._linked, len(text))
        self._children[-1].append(
            Term(
                TEXT,
                (),
                text_hash,
                len(text) - link_chars,
                link_chars,
                (len(self.blocks),),
            )
        )
        self.blocks.append(text)


def _unescape_html(text: str) -> str:
    # Truncate decimal character references: int() rejects thousands of digits, and 8 digits already exceed Unicode's range.
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )
