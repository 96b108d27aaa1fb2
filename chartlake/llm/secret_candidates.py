"""Regex extraction of rule-based secrets and of candidate spans for the model to classify."""

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa

from chartlake.llm.char_network import Example
from chartlake.llm.texts import find_matching_texts

CONTEXT_CHARACTERS = 24

# The first three kinds are rule matches and always count as secrets; the model classifies the last.
KINDS = ("assign", "access", "hex", "model")


class _SecretPattern(NamedTuple):
    """A regex that captures the span in group 1. It must be valid in both Python and RE2."""

    kind: str
    expression: str
    least_length: int


_RULE_PATTERNS = (
    _SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    _SecretPattern("access", r"(AKIA[A-Z0-9]{16,})", 20),
    _SecretPattern("hex", r"([0-9a-f]{24,})", 24),
)

# Long unbroken tokens, values of other credential-like keys, bearer tokens and passwords in URLs.
_MODEL_CANDIDATE_PATTERNS = (
    _SecretPattern("model", r"([A-Za-z0-9+/_-]{16,}={0,2})", 16),
    _SecretPattern(
        "model",
        r"""(?i:pwd|pass|passphrase|key|auth|credentials?)["']? *[:=] *["']?([^\s"',;]+)""",
        8,
    ),
    _SecretPattern("model", r"(?:Bearer|Basic) ([A-Za-z0-9+/_.=-]+)", 8),
    _SecretPattern("model", r"://[^\s:/@]+:([^\s/@]+)@", 6),
)


class Candidate(NamedTuple):
    """A candidate span in the text at index ``row``. Offsets are in code points, end-exclusive.

    ``match_start`` is the offset of the variable name for assignments, and ``start`` otherwise.
    """

    row: int
    kind: str
    start: int
    end: int
    match_start: int
    example: Example


def find_candidates(texts: pa.Array) -> Iterator[Candidate]:
    """Scan each full text and yield its candidates, ordered by row, start offset and kind.

    Model candidates contained in a rule-based span are skipped.
    """
    rule_matches = _matches(texts, _RULE_PATTERNS)
    model_matches = _matches(texts, _MODEL_CANDIDATE_PATTERNS)
    for row in sorted(rule_matches.keys() | model_matches.keys()):
        text, rule_spans = texts[row].as_py(), sorted(rule_matches.get(row, ()))
        starts = [start for start, _, _, _ in rule_spans]
        max_ends = list(
            accumulate((end for _, _, end, _ in rule_spans), max, initial=0)
        )
        model_spans = [
            s
            for s in model_matches.get(row, ())
            if s[2] > max_ends[bisect_right(starts, s[0])]
        ]
        for start, kind_index, end, match_start in sorted(rule_spans + model_spans):
            before = text[max(0, start - CONTEXT_CHARACTERS) : start]
            example = before, text[start:end], text[end : end + CONTEXT_CHARACTERS]
            yield Candidate(row, KINDS[kind_index], start, end, match_start, example)


def _matches(
    texts: pa.Array, patterns: tuple[_SecretPattern, ...]
) -> dict[int, set[tuple]]:
    """Return each pattern's leftmost non-overlapping matches, keyed by row index.

    Each match is a ``(start, kind_index, end, match_start)`` tuple.
    """
    matches_by_row: dict[int, set[tuple]] = {}
    for kind, expression, min_length in patterns:
        pattern, kind_index = re.compile(expression, re.ASCII), KINDS.index(kind)
        # Ignore the prefix for model candidates to deduplicate values matched by several patterns.
        group = 1 if kind == "model" else 0
        for row, text in find_matching_texts(texts, expression):
            matches_by_row.setdefault(row, set()).update(
                (match.start(1), kind_index, match.end(1), match.start(group))
                for match in pattern.finditer(text)
                if len(match[1]) >= min_length
            )
    return matches_by_row
