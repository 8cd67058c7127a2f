"""Rule-based secret detection, and extraction of candidate spans for a model to classify."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from lendscope.llm.convnet import AFTER, BEFORE, Example

# Each rule is (kind, pattern, minimum secret length). The pattern's group captures the secret.
_RULES = (
    (
        "assign",
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)

RULE_KINDS = tuple(kind for kind, _, _ in _RULES)

CANDIDATE_KINDS = ("value", "opaque")

# Kind for a known secret that is not covered by the candidates, so no model can detect it.
MISSED = "missed"

# A `value` follows a colon or equals sign, excluding a URL's "://". The first pattern matches up to
# the closing quote, or else the next whitespace; the second finds values nested in such a match.
_VALUE_PATTERNS = (
    re.compile(
        r"""(?!://)[:=]+[^\S\n]*(?:"([^\n"]*)"(?!\w)|'([^\n']*)'(?!\w)|["']?(\S+))"""
    ),
    re.compile(r"""(?!://)[:=]\s*["']?([^\s:="']+(?:={1,2}(?![\w"']))?)"""),
)

# Punctuation that ends the sentence or the expression around a value.
_TRAILING_PUNCTUATION = ".,;\"')]}"

# An `opaque` string is a long run of API-key characters outside an assignment. To exclude ordinary
# words, it must contain a letter near a digit, or an uppercase letter after a lowercase one.
_OPAQUE_PATTERN_TEMPLATE = r"(?<![\w+/.-])[\w+/.-]{%d,}={0,2}"
_MIXED_CHARS_PATTERN = re.compile(r"[A-Za-z].?[0-9]|[0-9].?[A-Za-z]|[a-z][A-Z]")


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int

    def in_context(self, text: str) -> Example:
        """Return the preceding context, the span's text and the following context."""
        before = text[max(0, self.start - BEFORE) : self.start]
        return before, text[self.start : self.end], text[self.end : self.end + AFTER]


def find_rule_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the spans matched by the rules, grouped by kind. Different kinds may overlap.

    An ``assign`` span covers the assigned value; with ``whole_matches`` it starts at the keyword.
    """
    return [
        Span(kind, *match.span(0 if whole_matches else 1))
        for kind, pattern, min_length in _RULES
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]


class CandidateExtractor(NamedTuple):
    """Extracts candidate secrets: values and opaque strings that meet the minimum lengths."""

    min_value_chars: int = 6
    min_opaque_chars: int = 16

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the candidate spans in the text, without duplicates."""
        values_by_start = {}
        for pattern in _VALUE_PATTERNS:
            for match in pattern.finditer(text):
                start = match.start(match.lastindex)
                value = match[match.lastindex]
                if start not in values_by_start and len(value) >= self.min_value_chars:
                    values_by_start[start] = value
                    yield Span(
                        "value",
                        start,
                        start + len(value.rstrip(_TRAILING_PUNCTUATION) or value),
                    )
        for match in re.finditer(
            _OPAQUE_PATTERN_TEMPLATE % self.min_opaque_chars, text, re.ASCII
        ):
            is_new = " " in values_by_start.get(match.start(), " ")
            if is_new and _MIXED_CHARS_PATTERN.search(match[0]):
                yield Span(
                    "opaque", match.start(), match.start() + len(match[0].rstrip("."))
                )


DEFAULT_CANDIDATE_EXTRACTOR = CandidateExtractor()


def build_coverage_mask(text: str, spans: list[Span]) -> bytearray:
    """Return a mask with one byte per code point: 1 inside any span, otherwise 0."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask
