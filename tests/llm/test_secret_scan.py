"""Tests for secret scanning. All credentials are fake, and most are randomly generated."""

import hashlib
import importlib
import inspect
import re
import string
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lendscope.llm import queries, secret_scan
from lendscope.llm.convnet import CharConvNet, encode_windows
from lendscope.llm.secret_examples import FINDINGS_SCHEMA, _labelled, bootstrap_findings
from lendscope.llm.secret_spans import CandidateExtractor
from lendscope.llm.tables import DOCUMENTS
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, random_text, with_clashing_columns

_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_RULES = (
    ("assign", _ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)

# Window offsets of the left context, the candidate string and the right context.
_ZONES = (0, 32), (32, 96), (96, 104)


def _reference_secret_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in _RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _random_key(seed, length):
    return "".join(Random(seed).choices(string.ascii_letters + string.digits, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return queries.secret_model(
        documents(spark, [(i, random_text(i)) for i in range(200)] + [(0, None)])
    )


def test_rule_matches_are_always_reported(spark, model):
    texts = [
        *[
            None,
            "",
            "token=short token = 'ab12" + "f" * 20 + "'",
            '😀é API_KEY":"x.y-z_1"',
        ],
        *["AKIA" + "A" * 15 + " AKIA" + "B" * 16, "secret=AKIA" + "0" * 24, "a" * 23],
        *["password=token=abcdefg"] * 2,
        random_text(1, 200_000) + " Passwd: at-the-end",
        "0f" * 100_000,
    ]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    for text, row in zip(
        texts, secret_scan.scan_secrets(docs, model).collect(), strict=True
    ):
        assert [span[:3] for span in row.spans] == _reference_secret_spans(text)
        assert all(0 <= span.probability <= 1 for span in row.spans)


def test_network_detects_unseen_credential_formats(model):
    templates = (
        "deploy with hf_{} today",
        "X-Auth: {}",
        "export DB_PW='{}'",
        "ftp://joe:{}@files.test",
    )
    keys = [_random_key(seed, 20 + seed % 20) for seed in range(400)]
    texts = [
        f"{random_text(i, 9)} {templates[i % 4].format(key)} {random_text(i, 3)}"
        for i, key in enumerate(keys)
    ]
    is_detected = [
        any(key in text[start:end] for _, start, end, _ in spans)
        for key, text, spans in zip(keys, texts, model.scan(texts))
    ]
    assert np.mean(is_detected) > 0.9


def test_benign_strings_are_not_reported(model):
    texts = [
        "see /usr/lib/python3/site_packages/index.html for more",
        "request 123e4567-e89b-12d3-a456-426614174000 was served at time: 2031-04-05T10:20",
        "write to firstname.lastname42@mail3.example.com or call 4000123412341234",
        random_text(5, 2000) + " Donaudampfschifffahrtsgesellschaft",
    ]
    assert model.scan(texts) == [[]] * 4


def test_recall_and_false_positive_rate_on_held_out_findings(spark, model):
    docs = documents(spark, [(i, random_text(i)) for i in range(1000, 1100)])
    rows = bootstrap_findings(docs, min_made_up=3000).collect()
    probabilities = model.calibration(model.network.logits([row[1:4] for row in rows]))
    is_reported = probabilities >= [model.thresholds[row.kind] for row in rows]
    is_secret = np.array([row.is_secret for row in rows])
    assert (
        is_reported[is_secret].mean() > 0.97 and is_reported[~is_secret].mean() < 0.02
    )


def test_thresholds_are_lowered_to_meet_target_recall(spark):
    # A fifth of the keys after "ref" are also secrets, indistinguishable from the rest.
    rows = [("opaque", "key ", _random_key(i, 20), None, True) for i in range(600)]
    rows += [
        ("opaque", "ref ", _random_key(i, 20), None, i % 5 == 0)
        for i in range(600, 2000)
    ]
    findings = spark.createDataFrame(
        [*rows, ("opaque", None, None, None, None)], FINDINGS_SCHEMA
    )
    low_recall, high_recall = (
        secret_scan.fit_secret_model(findings, recall) for recall in (0.5, 0.99)
    )
    assert (
        high_recall.thresholds["opaque"] < 0.3 < low_recall.thresholds["opaque"] == 0.5
    )


def test_gradients_match_finite_differences():
    network = CharConvNet()
    targets = np.array([1.0, 0.0])
    rng = np.random.default_rng(8)
    network.weights = {
        n: w + rng.normal(0, 0.01, w.shape) for n, w in network.weights.items()
    }
    examples = [
        (random_text(seed), _random_key(seed, 64), random_text(seed + 2))
        for seed in (1, 2)
    ]

    def compute_loss():
        logits = network.logits(examples)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for name, gradient in network.gradients(
        encode_windows(examples)[0], targets
    ).items():
        step = rng.normal(0, 1e-8, gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_redaction_replaces_only_secrets(spark, model):
    rows = [
        (1, "é token = '" + "ab" * 20 + "' and AKIA" + "Z" * 16),
        (2, None),
        (3, ""),
        (4, random_text(4)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    redacted = secret_scan.redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    expected = [(1, "é token = '[SECRET]' and [SECRET]"), *rows[1:]]
    assert sorted_rows(redacted, "doc_id", "text") == expected


def test_model_trained_on_empty_corpus_applies_only_rules(spark):
    model = queries.secret_model(documents(spark, []))
    assert model.scan([f"token=abcdef {_random_key(1, 30)}"]) == [
        [("assign", 6, 12, 0.0)]
    ]


def test_sample_findings_contain_only_rule_matches(spark, small_data):
    expected = []
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        spans = _reference_secret_spans(row["text"], whole_matches=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in _RULES)
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted_rows(queries.secret_findings(spark, small_data)) == sorted(expected)


def test_assignment_findings_start_at_keyword(spark, tmp_path):
    # Fake credentials.
    texts = [
        "😀 Token = '" + "ab" * 12 + "'",
        "secret=AKIA" + "Z" * 16,
        "token=short",
        None,
    ]
    expected_spans = ["assign:2:35,hex:11:35", "assign:0:27,access:7:27", "", ""]
    DOCUMENTS.pad(documents(spark, enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    findings = queries.secret_findings(spark, str(tmp_path))
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans]
    assert sorted_rows(findings, "doc_id", "base_sha256") == list(enumerate(digests))


@pytest.mark.parametrize(
    ("form", "secret"),
    # Fake credentials.
    [
        ("passphrase: {}", "correct-horse-battery-staple"),
        ("secret_key = {}", "83920174659201837465"),
        ("pwd={}", "hunter2"),
        ("passphrase = '{}'", "correct horse battery staple"),
        ('password: "{}"', "P@ssw0rd!2024"),
        ('{{"user":"joe","pwd":"{}"}}', "a&b?c@d9"),
    ],
)
def test_values_with_arbitrary_characters_are_detected_in_full(model, form, secret):
    texts = [
        form.format(secret),
        f"{random_text(1, 9)} {form.format(secret)} {random_text(2, 3)}",
    ]
    for text, spans in zip(texts, model.scan(texts)):
        assert [text[start:end] for _, start, end, _ in spans] == [secret]


def test_secrets_missed_by_candidate_extraction_lower_recall(spark, model):
    # Fake keys, plus fake PINs that appear outside any assignment.
    rows = [("opaque", "key ", _random_key(i, 20), "", True) for i in range(600)]
    for pin in range(1000, 1600):
        rows += _labelled(f"my PIN is {pin}", range(14), range(10, 14))
    fitted = secret_scan.fit_secret_model(spark.createDataFrame(rows, FINDINGS_SCHEMA))
    assert fitted.recall == pytest.approx(0.5, abs=0.1)
    assert model.recall >= 0.98


@pytest.mark.parametrize("one_in", [1000, 50, 5])
def test_detects_keys_injected_into_scanned_corpus(spark, tmp_path, one_in):
    templates = "hf_{}", "npm_{}", "X-Auth: {}", "export DB_PW='{}'"
    keys = {i: _random_key(i, 34) for i in range(0, 20_000, one_in)}
    injected = {i: templates[i // one_in % 4].format(key) for i, key in keys.items()}
    texts = [
        f"{random_text(i, 12)} {injected.get(i, '')} {random_text(-i, 5)}"
        for i in range(20_000)
    ]
    docs = DOCUMENTS.pad(documents(spark, enumerate(texts)))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    findings = (
        queries.secret_findings(spark, str(tmp_path)).filter("spans <> ''").collect()
    )
    detected_ids = [
        row.doc_id
        for row in findings
        for span in row.spans.split(",")
        if keys[row.doc_id] in texts[row.doc_id][slice(*map(int, span.split(":")[1:]))]
    ]
    assert len(set(detected_ids)) >= 0.9 * len(keys)
    if one_in == 50:
        redacted = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path)).collect()
        assert sum(
            keys.get(row.doc_id, "-") in row.text for row in redacted
        ) <= 0.1 * len(keys)


def test_false_positive_rate_is_low_on_stdlib_source(model):
    modules = "argparse ast calendar configparser difflib inspect pickle smtplib tarfile typing"
    texts = [
        inspect.getsource(importlib.import_module(name)) for name in modules.split()
    ]
    n_candidates = sum(len(list(model.candidates.spans(text))) for text in texts)
    kinds = [kind for spans in model.scan(texts) for kind, *_ in spans]
    assert kinds.count("value") + kinds.count("opaque") < 0.01 * n_candidates
    assert n_candidates > 3000


def test_minimum_candidate_lengths_are_configurable():
    text = "pin: 4711, or x9Kq2mZ"
    assert not list(CandidateExtractor().spans(text))
    assert list(CandidateExtractor(4, 7).spans(text)) == [
        ("value", 5, 9),
        ("opaque", 14, 21),
    ]


def test_forward_pass_matches_reference_implementation(model):
    weights, (before, value, after) = model.network.weights, (
        "é key: ",
        _random_key(1, 70),
        " ok",
    )

    def apply_layer(name, inputs):
        return [
            bias + sum(x * weight for x, weight in zip(inputs, column, strict=True))
            for column, bias in zip(weights[name].T, weights[f"{name}_bias"])
        ]

    def compute_logit(candidate):
        text = (
            "\0\0" + before.rjust(32, "\0") + candidate + after.ljust(8, "\0") + "\0\0"
        )
        embedded = [weights["embedding"][min(ord(char), 127)] for char in text]
        feature_maps = [
            apply_layer("filters", np.concatenate(embedded[i : i + 5]))
            for i in range(104)
        ]
        zones = [
            [[max(0, x) for x in f] for f in zip(*feature_maps[a:b])] for a, b in _ZONES
        ]
        pooled = [max(f) for zone in zones for f in zone] + [
            sum(f) / 64 for f in zones[1]
        ]
        return apply_layer(
            "output", [max(0, x) for x in apply_layer("hidden", pooled)]
        )[0]

    expected = (compute_logit(value[:64]) + compute_logit(value[-64:])) / 2
    assert model.network.logits([(before, value, after)])[0] == pytest.approx(
        expected, abs=1e-3
    )
