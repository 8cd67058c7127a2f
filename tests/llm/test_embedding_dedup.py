"""Test embedding clusters against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm import queries
from lendscope.llm.embedding_dedup import Hyperplanes, cluster_embeddings
from lendscope.llm.tables import EMBEDDINGS
from tests.comparison import sorted_rows
from tests.llm.corpus import connected_component_ids, with_clashing_columns


@pytest.mark.parametrize(
    "options", [{}, {"tile_vectors": 40}, {"use_sketch": False}], ids=str
)
def test_links_and_clusters_match_brute_force(spark, options):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 16))
    cluster = base[0] + rng.normal(0, 0.12, (300, 16))
    angles = np.arange(20) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    vectors = np.vstack(
        [base, cluster, chain, cluster[:30], base[5:15] * 7, base[[20] * 25]]
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    cluster_ids = connected_component_ids(len(vectors), np.argwhere(adjacency))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))

    actual = cluster_embeddings(spark.createDataFrame(rows, EMBEDDINGS.ddl), **options)

    assert sorted_rows(actual) == [
        (i, adjacency[i].sum() - 1, c, c == i) for i, c in enumerate(cluster_ids)
    ]


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    singletons = [(vector, 1) for vector in invalid * 2] + [([1.0, 2.0], None)] * 2
    rows = [
        (vec_id, *row) for vec_id, row in enumerate([*singletons, ([1.0, 2.0, 0.0], 1)])
    ]
    duplicates = [(20, [1.0, 2.0], 1), (20, [1.0, 2.0], 1), (None, [2.0, 4.0], 1)]
    vectors = with_clashing_columns(
        spark.createDataFrame(rows + duplicates, EMBEDDINGS.ddl)
    )
    assert sorted_rows(cluster_embeddings(vectors)) == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id, _, _ in rows),
        *[(20, 2, 20, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(EMBEDDINGS.empty(spark)).count() == 0


@pytest.mark.parametrize("n_vectors", [10**3, 10**10])
def test_pairs_at_threshold_share_a_bucket_at_any_table_size(n_vectors):
    bases = np.linalg.qr(np.random.default_rng(4).normal(size=(1500, 64, 2)))[0]
    planes = Hyperplanes.sized_for(n_vectors, 0.98, 1e-4, seed=0)
    left, right = (
        planes.signatures(pa.array((bases @ coefficients).tolist()))
        for coefficients in ([1, 0], [0.98, math.sqrt(1 - 0.98**2)])
    )
    assert (left == right).any(axis=1).mean() > 0.998


def test_sketch_keeps_pairs_at_threshold_and_rejects_unrelated_pairs():
    bases = np.linalg.qr(np.random.default_rng(5).normal(size=(5000, 64, 2)))[0]
    sketch = Hyperplanes(n_tables=1, n_bits=63, seed=1)
    query, similar, unrelated = (
        sketch.signatures(pa.array((bases @ coefficients).tolist()))
        for coefficients in ([1, 0], [0.98, math.sqrt(1 - 0.98**2)], [0, 1])
    )
    max_distance = sketch.max_distance(0.98, 1e-6)
    assert np.bitwise_count(query ^ similar).max() <= max_distance
    assert (np.bitwise_count(query ^ unrelated) > max_distance).mean() > 0.99


def test_finds_all_near_duplicates_injected_into_sample_vectors(
    spark, small_data, tmp_path
):
    sample = spark.read.parquet(f"{small_data}/embeddings.parquet").toPandas()
    originals = np.array(sample.embedding.tolist(), float)
    # The noise puts about half of the injected pairs just above the threshold and half just below.
    noise = np.random.default_rng(6).normal(0, originals.std() / 5, originals.shape)
    vectors = np.vstack([originals, originals + noise])
    labels = np.tile(sample.label, 2)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    spark.createDataFrame(rows, EMBEDDINGS.ddl).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = ((normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)).sum(
        axis=1
    ) - 1
    actual = queries.duplicate_vectors(spark, str(tmp_path))
    assert sorted_rows(actual, "vec_id", "n_links") == list(enumerate(n_links))
    assert 0.2 < (n_links > 0).mean() < 0.9
