"""Bootstrap labelled findings for a corpus that has not been manually reviewed.

Candidates confirmed by a rule are labelled as secrets. Other corpus candidates stay unlabelled
because they include the rules' false negatives. On its own, this data would only reproduce the
rules and would have no negative examples, so synthetic credentials, code, markup and hard negatives
are also injected into corpus excerpts.
"""

import math
import re
from collections.abc import Iterator
from random import Random

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lendscope.llm.convnet import AFTER, BEFORE
from lendscope.llm.secret_formats import (
    NON_SECRET_FORMATS,
    SECRET_FORMATS,
    render_template,
)
from lendscope.llm.secret_spans import (
    DEFAULT_CANDIDATE_EXTRACTOR,
    MISSED,
    CandidateExtractor,
    Span,
    build_coverage_mask,
    find_rule_spans,
)
from lendscope.llm.tasks import Columns, map_slices
from lendscope.llm.texts import readable

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_Finding = tuple[str, str, str, str, bool]

# Vocabulary for synthetic strings. Tokens are short and digit-free to exclude credentials.
_WORD = re.compile(r"[a-z]{2,10}")
_TOKEN = re.compile(r"(?<!\S)[^\s\d]{1,15}(?!\S)")
_WORD_SOURCE_CHARS = 200


def bootstrap_findings(
    docs: DataFrame,
    min_made_up: int = 36_000,
    secret_share: float = 0.4,
    extractor: CandidateExtractor = DEFAULT_CANDIDATE_EXTRACTOR,
) -> DataFrame:
    """Generate distinct labelled findings from every ``text``, following ``FINDINGS_SCHEMA``.

    Each text supplies the vocabulary for one synthetic string, or more if the corpus is too small
    to reach ``min_made_up``. Regardless of corpus size, ``secret_share`` of these are secrets. The
    random generator is seeded from the text, so reruns are deterministic. A synthetic secret that
    is not fully covered by candidates produces a finding of kind ``MISSED``.
    """
    samples_per_text = math.ceil(min_made_up / max(1, docs.count()))

    def generate_findings(text: str) -> Iterator[_Finding]:
        yield from _iter_confirmed_findings(text, extractor)
        rng = Random(xxhash.xxh3_64_intdigest(text.encode()))
        for _ in range(samples_per_text):
            templates = (
                SECRET_FORMATS if rng.random() < secret_share else NON_SECRET_FORMATS
            )
            yield from _labelled(
                *_inject_synthetic_string(text, rng.choice(templates), rng), extractor
            )

    def label_batch(texts: pa.Array) -> Columns:
        rows = [
            row for text in set(texts.to_pylist()) for row in generate_findings(text)
        ]
        return list(zip(*rows)) or [[]] * 5

    return map_slices(docs.select(readable()), label_batch, FINDINGS_SCHEMA).distinct()


def _iter_confirmed_findings(
    text: str, extractor: CandidateExtractor
) -> Iterator[_Finding]:
    if rule_spans := find_rule_spans(text):
        rule_mask = build_coverage_mask(text, rule_spans)
        for span in extractor.spans(text):
            if 0 not in rule_mask[span.start : span.end]:
                yield span.kind, *span.in_context(text), True


def _inject_synthetic_string(
    text: str, template: str, rng: Random
) -> tuple[str, range, range]:
    """Return an excerpt with a synthetic string, plus the ranges of that string and its secret."""
    insert_pos = text.find(" ", rng.randint(0, len(text))) + 1
    vocab_bounds = (
        max(0, insert_pos - _WORD_SOURCE_CHARS),
        insert_pos + _WORD_SOURCE_CHARS,
    )
    words, tokens = (
        pattern.findall(text, *vocab_bounds) or ["data"] for pattern in (_WORD, _TOKEN)
    )
    prefix, secret, suffix = render_template(template, words, tokens, rng)
    before = text[max(0, insert_pos - BEFORE) : insert_pos]
    start = len(before + prefix)
    end = len(before + prefix + secret)
    excerpt = f"{before}{prefix}{secret}{suffix} {text[insert_pos : insert_pos + AFTER]}".rstrip()
    return excerpt, range(len(before), end + len(suffix)), range(start, end)


def _labelled(
    text: str,
    synthetic_range: range,
    secret_range: range,
    extractor: CandidateExtractor = DEFAULT_CANDIDATE_EXTRACTOR,
) -> Iterator[_Finding]:
    """Label the candidates that start in the synthetic string; the others have no ground truth."""
    synthetic_spans = [
        span for span in extractor.spans(text) if span.start in synthetic_range
    ]
    for span in synthetic_spans:
        overlaps_secret = max(span.start, secret_range.start) < min(
            span.end, secret_range.stop
        )
        yield span.kind, *span.in_context(text), overlaps_secret
    if (
        0
        in build_coverage_mask(text, synthetic_spans)[
            secret_range.start : secret_range.stop
        ]
    ):
        yield MISSED, *Span(MISSED, secret_range.start, secret_range.stop).in_context(
            text
        ), True
