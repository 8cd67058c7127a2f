"""Detect and redact secrets using fixed rules, plus a character-level CNN for other candidates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.calibration import Calibration
from lendscope.llm.convnet import CharConvNet
from lendscope.llm.secret_spans import (
    CANDIDATE_KINDS,
    DEFAULT_CANDIDATE_EXTRACTOR,
    MISSED,
    CandidateExtractor,
    build_coverage_mask,
    find_rule_spans,
)
from lendscope.llm.tasks import Columns, map_slices, with_computed_columns
from lendscope.llm.texts import readable
from lendscope.storage.workspace import materialize, release

MAX_EXAMPLES = 20_000
EXAMPLE_CHARS = 512

# Findings are split into this many folds, one of which is held out from training.
_NUM_FOLDS = 4

# Bin width and maximum magnitude for the histogram of held-out logits.
_LOGIT_STEP = 1 / 32
_LOGIT_RANGE = 64

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class SecretModel:
    """A fitted network, its calibration and a probability threshold for each candidate kind."""

    network: CharConvNet
    calibration: Calibration
    thresholds: dict[str, float]
    # Recall on all held-out secrets, including those not extracted as candidates.
    recall: float
    candidates: CandidateExtractor

    def scan(
        self, texts: list[str], whole_matches: bool = False
    ) -> list[list[tuple[str, int, int, float]]]:
        """Return each text's secrets as (kind, start, end, probability), sorted by start."""
        spans, examples = [], []
        for text_index, text in enumerate(texts):
            rule_spans = find_rule_spans(text)
            rule_mask, candidates = build_coverage_mask(
                text, rule_spans
            ), self.candidates.spans(text)
            uncovered_spans = [
                span for span in candidates if 0 in rule_mask[span.start : span.end]
            ]
            reported_spans = (
                find_rule_spans(text, whole_matches)
                if rule_spans and whole_matches
                else rule_spans
            )
            spans += [
                (text_index, span) for span in (*reported_spans, *uncovered_spans)
            ]
            examples += [
                span.in_context(text) for span in (*rule_spans, *uncovered_spans)
            ]

        secrets_by_text = [[] for _ in texts]
        for (text_index, span), probability in zip(
            spans, self.calibration(self.network.logits(examples))
        ):
            if (
                span.kind not in CANDIDATE_KINDS
                or probability >= self.thresholds[span.kind]
            ):
                secrets_by_text[text_index].append((*span, probability))
        return [
            sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_text
        ]


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 4,
    seed: int = 0,
    example_chars: int = EXAMPLE_CHARS,
    secret_share: float | None = None,
    candidates: CandidateExtractor = DEFAULT_CANDIDATE_EXTRACTOR,
) -> SecretModel:
    """Fit a model on findings with ``kind``, ``before``, ``value``, ``after`` and ``is_secret``.

    The network is trained on at most ``max_examples`` examples, half per label, sampled by hash.
    Values longer than ``example_chars`` are split into several examples. A quarter of the values is
    held out and used in full for calibration. ``secret_share`` is the expected fraction of secrets
    among the candidates to be scanned, and defaults to the fraction in the findings. ``candidates``
    extracts the strings that the model will score.

    Each kind's threshold is 0.5, lowered as needed to reach ``min_recall`` on its held-out secrets.
    Secrets of kind ``MISSED`` count as false negatives, so the recall target for candidates is
    raised to compensate where possible; the model's ``recall`` is the value achieved. If there are
    no held-out secrets, the network reports nothing. Unlabelled findings are skipped, and null
    strings are treated as empty.
    """
    text_cols = ("before", "value", "after")
    is_missed = (F.col("kind") == MISSED) & F.col("is_secret")
    is_candidate = F.col("kind").isin(*CANDIDATE_KINDS)
    labelled = findings.filter(
        F.col("is_secret").isNotNull() & (is_candidate | is_missed)
    )
    labelled = materialize(
        labelled.select("kind", *map(readable, text_cols), "is_secret")
    )
    is_held_out = F.pmod(F.xxhash64(F.lit(seed), "value"), _NUM_FOLDS) == 0
    chunks = F.regexp_extract_all("value", F.lit(f"(?s).{{1,{example_chars}}}"), 0)
    examples = labelled.filter(is_candidate & ~is_held_out).withColumn(
        "value", F.explode(chunks)
    )
    sample = [
        row
        for label in (True, False)
        for row in examples.filter(F.col("is_secret") == label)
        .orderBy(F.xxhash64(*text_cols))
        .limit(max_examples // 2)
        .collect()
    ]
    network = CharConvNet(seed)
    network.fit([row[1:4] for row in sample], [row.is_secret for row in sample], epochs)

    kinds, logits, positives, negatives = _compute_logit_histogram(
        labelled.filter(is_held_out), network
    )
    release(labelled)
    candidate_positives = positives * np.isin(kinds, CANDIDATE_KINDS)
    if secret_share is not None:
        negatives = (
            negatives
            * (1 / secret_share - 1)
            * candidate_positives.sum()
            / max(1, negatives.sum())
        )
    calibration = Calibration.fit(logits, candidate_positives, negatives)
    probabilities = calibration(logits)
    target_recall = min(
        1, min_recall * (positives.sum() / max(1, candidate_positives.sum()))
    )
    thresholds = {
        kind: _select_threshold(
            probabilities, positives * (kinds == kind), target_recall
        )
        for kind in CANDIDATE_KINDS
    } | {MISSED: np.inf}
    n_true_positives = positives[
        probabilities >= [thresholds[kind] for kind in kinds]
    ].sum()
    recall = float(n_true_positives / max(1, positives.sum()))
    return SecretModel(network, calibration, thresholds, recall, candidates)


def scan_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """Replace each full ``text`` with its secret ``spans``, as end-exclusive code point ranges.

    Rule matches (``assign``, ``access``, ``hex``) are always reported. The network adds ``value``
    and ``opaque`` spans not covered by the rules and assigns every span a probability. Spans are
    sorted by start, then by kind in the order above. Null or empty text has no spans. Rows are
    processed independently, so duplicates are retained. Other columns pass through; an existing
    ``spans`` column is replaced.

    An ``assign`` span covers the assigned value, which is the part that gets redacted. With
    ``whole_matches`` it covers the full rule match, starting at the keyword.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return [model.scan(texts.to_pylist(), whole_matches)]

    return with_computed_columns(
        docs.withColumn("text", readable()), "text", scan_batch, _SPANS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``; overlapping secrets share one marker.

    Invalid UTF-8 is repaired. Everything else, including null text, is left unchanged.
    """

    def redact_batch(texts: pa.Array) -> Columns:
        values = texts.to_pylist()
        spans_by_text = model.scan([text or "" for text in values])
        return [
            [
                text and _redact_spans(text, spans, marker)
                for text, spans in zip(values, spans_by_text)
            ]
        ]

    utf8_docs = docs.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
    return with_computed_columns(utf8_docs, "text", redact_batch, "text string").select(
        *map(_quoted_col, docs.columns)
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _redact_spans(
    text: str, spans: list[tuple[str, int, int, float]], marker: str
) -> str:
    unredacted_parts, position = [], 0
    for _, start, end, _ in spans:
        if start >= position:
            unredacted_parts.append(text[position:start])
        position = max(position, end)
    return marker.join([*unredacted_parts, text[position:]])


def _compute_logit_histogram(
    findings: DataFrame, network: CharConvNet
) -> list[np.ndarray]:
    """Bin all findings and return arrays of kind, logit, secret count and non-secret count."""

    def score_batch(kinds: pa.Array, *columns: pa.Array) -> Columns:
        *text_cols, labels = columns
        logits = network.logits(
            list(zip(*(column.to_pylist() for column in text_cols)))
        )
        bins = np.floor(np.clip(logits, -_LOGIT_RANGE, _LOGIT_RANGE) / _LOGIT_STEP)
        return kinds, bins * _LOGIT_STEP, labels

    scored = map_slices(
        findings, score_batch, "kind string, logit double, is_secret boolean"
    )
    counts = F.count_if("is_secret"), F.count_if(~F.col("is_secret"))
    rows = sorted(scored.groupBy("kind", "logit").agg(*counts).collect())
    return [np.array([row[col_index] for row in rows]) for col_index in range(4)]


def _select_threshold(
    probabilities: np.ndarray, positives: np.ndarray, min_recall: float
) -> float:
    if not positives.sum():
        return 0.5
    order = np.argsort(-probabilities, kind="stable")
    meets_recall = np.cumsum(positives[order]) >= min_recall * positives.sum()
    return min(0.5, float(probabilities[order][meets_recall][0]))
