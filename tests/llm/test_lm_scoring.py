"""Test cross-entropy difference scores against pure-Python n-gram models."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lendscope.llm import queries
from lendscope.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpus import documents, plan_of, random_text, with_clashing_columns

ROWS = [
    *((doc_id, random_text(doc_id, 60) + " Yes, “quoted”!") for doc_id in range(60)),
    *[(60, None), (61, ""), (None, "ba de unheard"), (63, random_text(63, 20_000))],
    *[(64, random_text(2)), (64, random_text(2)), (65, random_text(2))],
]


def _reference_losses(rows, is_target, weights):
    rows = list(dict.fromkeys(rows))
    words = {i: re.findall(r"\w+|[^\w\s]+", (text or "").lower()) for i, text in rows}
    word_counts = Counter(word for i in words if is_target(i) for word in words[i])
    tokens = {
        i: [w if word_counts[w] >= 2 else "UNK" for w in words[i]] + ["END"]
        for i in words
    }
    unigram_counts = Counter(token for i in tokens for token in tokens[i])

    def iter_ngrams(doc_id):
        padded = ["START"] * len(weights) + tokens[doc_id]
        for position, token in enumerate(tokens[doc_id], len(weights)):
            yield token, [
                tuple(padded[position - n : position]) for n in range(len(weights))
            ]

    doc_counts = {
        i: Counter(
            key
            for w, contexts in iter_ngrams(i)
            for c in contexts
            for key in ((c, w), (c, None))
        )
        for i in tokens
    }

    def compute_loss(doc_id, counts):
        total = 0
        for token, contexts in iter_ngrams(doc_id):
            prob = unigram_counts[token] / n_tokens
            for weight, context in zip(weights, contexts):
                if context_count := counts[context, None]:
                    prob = (
                        weight * counts[context, token] / context_count
                        + (1 - weight) * prob
                    )
            total -= math.log2(prob)
        return total / len(tokens[doc_id])

    n_tokens = unigram_counts.total()
    target = sum((doc_counts[i] for i in doc_counts if is_target(i)), Counter())
    background = sum(doc_counts.values(), Counter())
    return {
        i: (
            compute_loss(i, target - doc_counts[i] if is_target(i) else target),
            compute_loss(i, background - doc_counts[i]),
        )
        for i in tokens
    }


@pytest.mark.parametrize(
    ("weights", "n_target", "block_bytes"),
    [((0.9, 0.2), 25, 2**22), ((0.8, 0.4, 0.3), 25, 9000), ((0.9,), 0, 50_000)],
)
def test_losses_match_reference(spark, weights, n_target, block_bytes):
    docs = with_clashing_columns(documents(spark, ROWS))
    expected = _reference_losses(
        ROWS, lambda i: i is not None and i < n_target, weights
    )
    scores = cross_entropy_difference(
        docs, F.col("doc_id") < n_target, weights, 2, block_bytes
    )
    rows = scores.collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.target_loss, row.background_loss) == pytest.approx(
            expected[row.doc_id]
        )
        assert row.score == pytest.approx(
            row.target_loss - row.background_loss, abs=1e-9
        )
    assert plan_of(scores).partition("== Initial Plan ==")[0].count("Scan ") == 1


def test_losses_match_reference_over_multiple_hops(spark):
    expected = _reference_losses(ROWS, lambda i: i is not None and i < 25, (0.9, 0.2))
    docs = documents(spark, ROWS)
    in_target = F.col("doc_id") < 25
    rows = cross_entropy_difference(
        docs, in_target, block_bytes=6000, fan_out=3
    ).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.target_loss, row.background_loss) == pytest.approx(
            expected[row.doc_id]
        )


def test_empty_input_returns_no_rows(spark):
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).count() == 0


def test_held_out_in_domain_documents_score_lowest(spark):
    rows = [
        (i, random_text(i) if i % 2 else random_text(i).replace("a", "y"))
        for i in range(200)
    ]
    in_target = (F.col("doc_id") < 100) & (F.col("doc_id") % 2 == 1)
    scores = cross_entropy_difference(documents(spark, rows), in_target).where(
        "doc_id >= 100"
    )
    assert [row.doc_id % 2 for row in scores.orderBy("score").collect()] == [1] * 50 + [
        0
    ] * 50


def test_high_quality_sample_documents_score_below_low_quality(spark, small_data):
    labels = spark.read.parquet(f"{small_data}/labels.parquet")
    scores = (
        queries.quality_likeness(spark, small_data).join(labels, "doc_id").toPandas()
    )
    good, bad = (
        scores.score[scores.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (good[:, None] < bad).mean() > 0.75
