"""Wrapper induction: union-free regular expressions over HTML tokens, generalised pairwise by alignment.

Tags come in pairs, so an expression is represented as a tree of terms and aligned level by level. A page is an
expression that matches only itself. On a text mismatch, the literal becomes a slot. Tokens present in only one
expression become a repeated group if they are similar to the adjacent tokens, and an optional group otherwise.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

TEXT = "#text"

_GROUP_TAG = "("
_MAX_TANDEM_REPEAT_LENGTH = 4
_ALIGNMENT_WINDOW_SIZE = 64


class Term(NamedTuple):
    """An HTML element, a text node, or a group of sibling terms that repeat together.

    ``pages`` is the number of pages containing the term. For text, ``literal`` is the hash common to all those pages,
    or None for a slot, and ``linked`` and ``plain`` count the characters inside and outside links. ``blocks`` holds the
    indices of the current page's text blocks that the term covers.
    """

    name: str
    children: tuple[Term, ...] = ()
    literal: int | None = None
    plain: int = 0
    linked: int = 0
    blocks: tuple[int, ...] = ()
    pages: int = 1
    optional: bool = False
    repeated: bool = False

    @property
    def is_group(self) -> bool:
        return self.name.startswith(_GROUP_TAG)

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def expression(self) -> str:
        """Render the term in regular expression notation, such as ``<ul>(<li>#text</li>)+</ul>``."""
        inner = "".join(child.expression() for child in self.children)
        if self.name == TEXT:
            inner = TEXT if self.literal is None else "#literal"
        elif not self.is_group:
            inner = f"<{self.name}>{inner}</{self.name.partition(' ')[0]}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def dumps(term: Term) -> str:
    return json.dumps(term, separators=(",", ":"))


def loads(text: str) -> Term:
    def build_term(
        name: str,
        children: list,
        literal: int | None,
        plain: int,
        linked: int,
        _: list,
        *rest,
    ) -> Term:
        return Term(
            name,
            tuple(build_term(*child) for child in children),
            literal,
            plain,
            linked,
            (),
            *rest,
        )

    return build_term(*json.loads(text))


def generalise(one: Term, other: Term, same_page: bool = False) -> Term:
    """Merge two same-named terms into one that matches both. With ``same_page``, their literal hashes are summed."""
    if one.literal is None or other.literal is None:
        literal = None
    elif same_page:
        literal = (one.literal + other.literal) % 2**64
    else:
        literal = one.literal if one.literal == other.literal else None
    return Term(
        one.name,
        (
            _align_terms(one.children, other.children, same_page)
            if one.children or other.children
            else ()
        ),
        literal,
        one.plain + other.plain,
        one.linked + other.linked,
        one.blocks + other.blocks,
        max(one.pages, other.pages) if same_page else one.pages + other.pages,
        one.optional or other.optional,
        one.repeated or other.repeated,
    )


def merge_repeated_terms(terms: Sequence[Term]) -> Term:
    """Merge consecutive terms with the same name into a single term."""

    def tree_reduce(chunk: Sequence[Term]) -> Term:
        mid = len(chunk) // 2
        return (
            generalise(
                tree_reduce(chunk[:mid]), tree_reduce(chunk[mid:]), same_page=True
            )
            if mid
            else chunk[0]
        )

    return tree_reduce(terms)._replace(repeated=True) if len(terms) > 1 else terms[0]


def term_similarity(one: Term, other: Term) -> float:
    """Return the Jaccard similarity of the two terms' descendant names."""
    left, right = (
        {node.name for child in term.children for node in child.walk()}
        for term in (one, other)
    )
    return len(left & right) / len(left | right) if left or right else 1.0


def is_repeat_candidate(one: Term, other: Term) -> bool:
    """Return whether two adjacent terms could be occurrences of the same repeated group."""
    return one.name == other.name and term_similarity(one, other) > 0.7


def collapse_tandem_repeats(terms: Sequence[Term]) -> tuple[Term, ...]:
    """Collapse each short sequence of terms that repeats consecutively into a repeated group."""
    if len(terms) < 4:
        return tuple(terms)
    names = _names(terms)
    patterns = {
        names[start : start + width]
        for width in range(2, _MAX_TANDEM_REPEAT_LENGTH + 1)
        for start in range(len(names) - 2 * width + 1)
        if names[start : start + width] == names[start + width : start + 2 * width]
    }
    return _group_repeats(
        terms, {pattern for pattern in patterns if len(set(pattern)) == len(pattern)}
    )


def prune_wrapper(wrapper: Term, max_terms: int) -> Term:
    """Drop the wrapper's least frequent terms so that at most ``max_terms`` remain."""
    support = sorted((term.pages for term in wrapper.walk()), reverse=True)

    def prune(term: Term) -> Term:
        return term._replace(
            children=tuple(
                prune(child)
                for child in term.children
                if child.pages > support[max_terms]
            )
        )

    return wrapper if len(support) <= max_terms else prune(wrapper)


def _names(terms: Sequence[Term]) -> tuple[str, ...]:
    return tuple([term.name for term in terms])


def _group_repeats(
    terms: Sequence[Term], patterns: set[tuple[str, ...]]
) -> tuple[Term, ...]:
    """Replace each run of consecutive occurrences of a name pattern with a single group term."""
    names, result, start = _names(terms), [], 0
    while patterns and start < len(terms):
        candidates = (
            names[start : start + width]
            for width in range(_MAX_TANDEM_REPEAT_LENGTH, 1, -1)
        )
        pattern = next(filter(patterns.__contains__, candidates), None)
        occurrences = []
        while pattern and names[start : start + len(pattern)] == pattern:
            members = tuple(terms[start : start + len(pattern)])
            occurrences.append(
                Term(
                    _GROUP_TAG + ",".join(pattern),
                    members,
                    pages=max(member.pages for member in members),
                )
            )
            start += len(pattern)
        result.append(
            merge_repeated_terms(occurrences) if occurrences else terms[start]
        )
        start += not occurrences
    return tuple(result or terms)


def _align_terms(
    left: tuple[Term, ...], right: tuple[Term, ...], same_page: bool
) -> tuple[Term, ...]:
    if _names(left) == _names(right):
        return tuple(
            [
                generalise(one, other, same_page)
                for one, other in zip(left, right, strict=True)
            ]
        )
    patterns = {_names(term.children) for term in left + right if term.is_group}
    aligned: list[Term] = []
    was_matched = False
    for one, other in _iter_aligned_pairs(
        _group_repeats(left, patterns), _group_repeats(right, patterns)
    ):
        is_matched = bool(one and other)
        term = (
            generalise(one, other, same_page)
            if is_matched
            else (one or other)._replace(optional=True)
        )
        if (
            aligned
            and not (was_matched and is_matched)
            and is_repeat_candidate(aligned[-1], term)
        ):
            aligned[-1] = merge_repeated_terms([aligned[-1], term])._replace(
                optional=aligned[-1].optional and term.optional
            )
            was_matched |= is_matched
        else:
            aligned.append(term)
            was_matched = is_matched
    return tuple(aligned)


def _iter_aligned_pairs(
    left: Sequence[Term], right: Sequence[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Yield aligned pairs in order, with None for a gap. Aligning one window at a time keeps the running time linear."""
    row = column = 0
    while row < len(left) or column < len(right):
        left_window = left[row : row + _ALIGNMENT_WINDOW_SIZE]
        right_window = right[column : column + _ALIGNMENT_WINDOW_SIZE]
        pairs = _weighted_lcs_alignment(left_window, right_window)
        match_positions = [
            position for position, pair in enumerate(pairs, 1) if all(pair)
        ]
        for one, other in pairs[: max(match_positions, default=len(pairs))]:
            yield one, other
            row = row + bool(one)
            column = column + bool(other)


def _weighted_lcs_alignment(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align terms by the longest common subsequence of their names, weighting each match by term similarity."""
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for row, one in reversed(list(enumerate(left))):
        for column, other in reversed(list(enumerate(right))):
            match_score = (
                scores[row + 1][column + 1] + 0.5 + term_similarity(one, other)
                if one.name == other.name
                else 0
            )
            scores[row][column] = max(
                match_score, scores[row + 1][column], scores[row][column + 1]
            )
    pairs, row, column = [], 0, 0
    while row < len(left) or column < len(right):
        skip_left = row < len(left) and scores[row][column] == scores[row + 1][column]
        skip_right = not skip_left and scores[row][column] == scores[row][column + 1]
        pairs.append(
            (None if skip_right else left[row], None if skip_left else right[column])
        )
        row = row + (not skip_right)
        column = column + (not skip_left)
    return pairs
