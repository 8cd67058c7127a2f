"""Tests for toxicity scoring: index vs. brute force, calibration and held-out accuracy."""

import math
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendscope.llm import queries, toxicity
from lendscope.llm.block_max import (
    BLOCK_SIZE,
    BlockMaxIndex,
    SparseVectors,
    build_shard,
)
from lendscope.llm.calibration import Calibration, sigmoid
from lendscope.llm.stems import select_stems, compute_association_strengths
from lendscope.llm.texts import split_words
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, random_text, with_clashing_columns

# Synthetic insults.
_INSULTS = ["grumph", "grumphs", "grumphing", "snarl", "wretch"]
_LABEL_SCHEMA = "doc_id bigint, toxic int"


def _toxic_text(seed, n_words=80):
    return f"{random_text(seed, n_words)} “{'”, '.join(Random(seed).choices(_INSULTS, k=3)).title()}"


def _to_sparse(dense):
    return SparseVectors(len(dense), *np.nonzero(dense), dense[dense > 0])


def _build_index(vectors, n_terms, common_terms, shard_size=50 * BLOCK_SIZE):
    starts = range(0, vectors.count, shard_size)
    shards = [
        build_shard(vectors.part(start, start + shard_size), common_terms)
        for start in starts
    ]
    return BlockMaxIndex(shards, vectors.count, n_terms, common_terms)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, _toxic_text(i) if i % 6 == 0 else random_text(i)) for i in range(360)]
    near_duplicates = [
        (i, f"{_toxic_text(0)} harmless harmless {random_text(i, 1)}")
        for i in range(402, 1002, 6)
    ]
    labels = [(i, int(i % 6 == 0)) for i, _ in rows + near_duplicates]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (9999, 1), (360, 0)]
    docs = with_clashing_columns(
        documents(spark, [*rows, *near_duplicates, rows[1], (360, None)])
    )
    return toxicity.fit_toxicity(
        docs, with_clashing_columns(spark.createDataFrame(labels, _LABEL_SCHEMA))
    )


def test_index_finds_exact_neighbours_and_skips_blocks():
    rng = np.random.default_rng(7)
    dense = rng.integers(1, 5, (4700, 150)) * (rng.random((4700, 150)) < 0.015) / 4
    indexed = dense[:4000][np.argsort(dense[:4000].argmax(axis=1))]
    query_vectors = dense[4000:]
    index = _build_index(_to_sparse(indexed), 150, range(150))
    scores, neighbour_ids = index.nearest(_to_sparse(query_vectors), 5)
    n_scored_blocks = np.array(
        [
            len(set(ids // BLOCK_SIZE))
            for ids, _ in index.completed(_to_sparse(query_vectors), 5)
        ]
    )
    dot_products = query_vectors @ indexed.T
    expected_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]
    assert (
        scores.tolist()
        == np.take_along_axis(dot_products, expected_ids, axis=1).tolist()
    )
    assert neighbour_ids.tolist() == np.where(scores > 0, expected_ids, -1).tolist()
    assert n_scored_blocks.mean() < index.n_blocks / 2


def test_calibration_recovers_known_sigmoid():
    raw_scores = np.linspace(-3, 3, 50)
    probabilities = sigmoid(2 * raw_scores - 1)
    fitted = Calibration.fit(raw_scores, 1e5 * probabilities, 1e5 * (1 - probabilities))
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=1e-3)


def test_toxic_near_duplicates_do_not_add_benign_stems(model):
    assert sorted(model.stems) == ["grumph", "snarl", "wretch"]


def test_edge_case_texts_are_scored_with_stems_and_neighbours(spark, model):
    clean = [None, "", random_text(2001), random_text(2001), random_text(2002, 200_000)]
    toxic = [
        _toxic_text(2003),
        _toxic_text(2004, 10),
        random_text(2005, 200_000) + " snarl, wretch, grumphed!" * 9,
    ]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(clean + toxic), (None, toxic[0])])
    )
    rows = toxicity.score_toxicity(docs, model).collect()
    assert [row.score >= 0.5 for row in rows] == [False] * 5 + [True] * 4
    assert rows[0].score == rows[2].score > 0 and rows[5].score == rows[8].score < 1
    for row in rows[5:]:
        cosines = [neighbour.cosine for neighbour in row.neighbours]
        assert row.stems and cosines == sorted(cosines, reverse=True)
        assert row.neighbours[0].doc_id % 6 == 0
    filtered = toxicity.drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert sorted_rows(filtered, "doc_id", "text") == list(enumerate(clean))


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "no toxic label"])
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs = documents(spark, [(1, "snarl"), (2, None)])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, _LABEL_SCHEMA))
    assert sorted_rows(toxicity.score_toxicity(docs, model), "score") == [
        (0.0,),
        (0.0,),
    ]
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_sample_documents_are_classified_accurately(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    scores = (
        queries.toxicity_scores(spark, medium_data).join(labels, "doc_id").toPandas()
    )
    held_out = scores[scores.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
    assert not scores.nearest_example.isin(held_out.doc_id).any()


def test_corpus_too_small_for_stems_uses_word_features(spark, tiny_data):
    labels = spark.read.parquet(f"{tiny_data}/labels.parquet")
    scores = queries.toxicity_scores(spark, tiny_data).join(labels, "doc_id").toPandas()
    assert scores.predicted[scores.toxic == 1].mean() > 0.9
    assert scores.predicted[scores.toxic == 0].mean() < 0.02


def test_detects_rare_insults_among_common_ones(spark):
    def make_rare_toxic_text(seed):
        # Synthetic insults.
        return " ".join(
            [
                random_text(seed),
                *Random(seed).sample(["flurg", "flurgs", "flurging"], 2),
            ]
        )

    rows = [
        (
            i,
            (
                random_text(i)
                if i % 2
                else make_rare_toxic_text(i) if i < 12 else _toxic_text(i)
            ),
        )
        for i in range(8000)
    ]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i, _ in rows], _LABEL_SCHEMA)
    model = toxicity.fit_toxicity(documents(spark, rows), labels)
    assert not any(stem.startswith("flu") for stem in model.stems)
    toxic = [
        make_rare_toxic_text(seed) for seed in (*range(0, 12, 2), *range(9000, 9050))
    ]
    assert (model.score(pa.array(toxic))[0] >= 0.5).sum() == len(toxic)
    assert (
        model.score(pa.array([random_text(seed) for seed in range(9000, 9500)]))[
            0
        ].max()
        < 0.5
    )


@pytest.mark.parametrize(
    ("common", "shard_size"), [(range(256), 1504), (range(3, 20), BLOCK_SIZE)]
)
def test_index_is_exact_for_common_and_rare_terms(common, shard_size):
    rng = np.random.default_rng(9)
    term_mask = rng.random((1800, 2000)) < 2 / np.arange(2, 2002)
    indexed, query_vectors = np.split(
        rng.integers(1, 5, term_mask.shape) * term_mask / 4, [1500]
    )
    scores, neighbour_ids = _build_index(
        _to_sparse(indexed), 2000, common, shard_size
    ).nearest(_to_sparse(query_vectors), 15)
    dot_products = query_vectors @ indexed.T
    expected_ids = np.argsort(-dot_products, axis=1, kind="stable")[:, :15]
    assert (
        scores.tolist()
        == np.take_along_axis(dot_products, expected_ids, axis=1).tolist()
    )
    assert neighbour_ids.tolist() == expected_ids.tolist()


def test_selects_all_stems_from_large_toxic_vocabulary(spark):
    # Synthetic insults, each with a unique prefix.
    insults = [
        "".join(prefix) + "grumph" for prefix in product("cfghjqwxy12345", repeat=3)
    ]
    rows = [(" ".join(insults), True)] * 6 + [
        (random_text(i, 300), False) for i in range(600)
    ]
    stems = select_stems(
        spark.createDataFrame(rows, "text string, toxic boolean"), min_lift=8.0
    )
    assert sorted(stem.strip() for stem in stems) == sorted(insults)


def test_index_skips_most_postings_for_sample_documents(spark, medium_data):
    examples = queries.toxicity_model(spark, medium_data).examples.value
    docs = pq.read_table(f"{medium_data}/documents.parquet", columns=["doc_id", "text"])
    is_example = np.isin(docs["doc_id"], examples.doc_ids)
    indexed = (
        docs.filter(is_example)
        .sort_by("doc_id")
        .take(examples.doc_ids.argsort().argsort())
    )
    splits = indexed, docs.filter(~is_example)
    indexed, query_vectors = (
        examples.tf_idf(split["text"].combine_chunks()) for split in splits
    )
    posting_counts = np.bincount(indexed.terms, minlength=len(examples.tf_idf.scales))
    indexed_common, _ = indexed.split(examples.vectors.common, indexed.count)
    query_common, query_rare = query_vectors.split(
        examples.vectors.common, query_vectors.count
    )
    scored = zip(examples.vectors.completed(query_vectors, 15), query_common)
    n_common = sum(
        np.count_nonzero(indexed_common[ids] * weights) for (ids, _), weights in scored
    )
    assert (
        n_common + posting_counts[query_rare.terms].sum()
        < posting_counts[query_vectors.terms].sum() / 2
    )


def test_scores_match_brute_force_knn_on_raw_texts(spark):
    texts = {
        i: _toxic_text(i, 40) if i % 4 == 0 else random_text(i, 20 + i % 50)
        for i in range(400)
    }
    labels = {i: int(i % 4 == 0) for i in range(300)}
    docs = documents(spark, texts.items())
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame(labels.items(), _LABEL_SCHEMA), k=7
    )

    def count_terms(text):
        words = re.findall(r"\w+", text.lower())
        stems = [
            next((s for s in model.stems if f"{w} ".startswith(s)), None) for w in words
        ]
        counts = Counter(
            ("stem", stem) if stem else word for stem, word in zip(stems, words)
        )
        return counts + Counter({("length",): stems.count(None) * any(stems)})

    term_freqs = {i: count_terms(text) for i, text in texts.items()}
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    clean, toxic = (
        [term_freqs[i] for i in labels if labels[i] == label] for label in (0, 1)
    )
    class_doc_freqs = [
        Counter(t for doc in group for t in doc if isinstance(t, str))
        for group in (toxic, clean)
    ]

    def compute_weighted_idf(term):
        weight = 1
        class_counts = [np.array([counts[term]]) for counts in class_doc_freqs]
        if isinstance(term, str):
            totals = [counts.total() for counts in class_doc_freqs], [
                len(toxic),
                len(clean),
            ]
            weight = max(
                0.02,
                min(
                    compute_association_strengths(*class_counts, *total, 8.0)[0]
                    for total in totals
                ),
            )
        in_vocabulary = not isinstance(term, str) or any(class_counts)
        return weight * (
            1
            + math.log(
                (1 + len(texts)) / (1 + (doc_freqs[term] if in_vocabulary else 1))
            )
        )

    weighted_idf = {term: compute_weighted_idf(term) for term in doc_freqs}
    vectors = {}
    for i, counts in term_freqs.items():
        tf_idf = {
            term: (1 + math.log(n)) * weighted_idf[term] for term, n in counts.items()
        }
        vectors[i] = {
            term: x / math.hypot(*tf_idf.values()) for term, x in tf_idf.items()
        }
    for row in toxicity.score_toxicity(docs, model).collect():
        query_weights = vectors[row.doc_id].items()
        cosines = {
            i: sum(x * vectors[i].get(term, 0) for term, x in query_weights)
            for i in labels
        }
        nearest = dict(Counter(cosines).most_common(7))
        assert {n.doc_id: n.cosine for n in row.neighbours} == pytest.approx(
            nearest, abs=1e-5
        )
        weights = {i: 1 / (1.05 - cosine) for i, cosine in nearest.items()}
        vote = sum(weight * labels[i] for i, weight in weights.items()) / sum(
            weights.values()
        )
        assert row.score == pytest.approx(model.calibration(vote), abs=1e-4)


@pytest.mark.parametrize(("max_bytes", "is_used"), [(2**23, True), (2**20, False)])
def test_long_example_is_indexed_in_full_or_excluded(spark, max_bytes, is_used):
    rows = [(i, _toxic_text(i) if i % 2 else random_text(i)) for i in range(40)]
    rows.append((40, f"{random_text(40, 200_000)} finale"))
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], _LABEL_SCHEMA)
    model = toxicity.fit_toxicity(
        documents(spark, rows), labels, max_example_bytes=max_bytes
    )
    examples = model.examples.value
    assert sorted(examples.doc_ids) == list(range(40 + is_used))
    (last_word_hash,) = split_words(pa.array(["finale"])).hashes().view(np.int64)
    assert (last_word_hash in examples.tf_idf.vocabulary.hashes) == is_used
    model.release()


def test_oversized_index_is_rejected_before_broadcast(spark):
    docs = documents(spark, [(1, _toxic_text(1))])
    labels = spark.createDataFrame([(1, 1)], _LABEL_SCHEMA)
    with pytest.raises(ValueError, match="smaller sample"):
        toxicity.fit_toxicity(docs, labels, max_index_bytes=100)
