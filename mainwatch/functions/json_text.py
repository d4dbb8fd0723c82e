"""Extract raw values from JSON records, preserving the number formatting that Spark's parsers would normalize."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import accumulate, pairwise

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s\[\]{},:]+')
_DEPTH_DELTAS = {"[": 1, "{": 1, "]": -1, "}": -1}


def extract_raw_value(document: str, path: Sequence[str]) -> str:
    """Return the value at a key path: strings are decoded, other values are compact JSON with numbers kept verbatim.

    Nesting depth is unlimited. For duplicate keys, the last occurrence is used.
    """
    tokens = _TOKEN_PATTERN.findall(document)
    for key in path:
        tokens = _split_object_members(tokens)[key]
    if tokens[0].startswith('"'):
        return json.loads(tokens[0])
    return "".join(
        (
            json.dumps(json.loads(token), ensure_ascii=False)
            if token.startswith('"')
            else token
        )
        for token in tokens
    )


def _split_object_members(tokens: list[str]) -> dict[str, list[str]]:
    """Map each key of a non-empty JSON object to the tokens of its value."""
    depths = accumulate(_DEPTH_DELTAS.get(token, 0) for token in tokens)
    comma_indices = [
        index
        for index, depth in enumerate(depths)
        if depth == 1 and tokens[index] == ","
    ]
    return {
        json.loads(tokens[start + 1]): tokens[start + 3 : end]
        for start, end in pairwise([0, *comma_indices, -1])
    }
