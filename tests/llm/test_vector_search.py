"""Test top-k vector search against brute force."""

import math

import numpy as np
import pytest

from lendscope.llm import queries, vector_search
from lendscope.llm.statements import NEAREST_VECTORS_SQL
from lendscope.llm.tables import EMBEDDINGS
from lendscope.storage.workspace import materialize
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import with_clashing_columns


def _edge_case_embeddings():
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(0, 0.4, (900, 8))
    dense_cluster = base_vectors[0] + rng.normal(0, 0.001, (450, 8))
    vectors = [
        *base_vectors.tolist(),
        *dense_cluster.tolist(),
        *[base_vectors[100].tolist()] * 50,
    ]
    edge_cases = {
        1400: None,
        1500: [math.nan] * 8,
        1501: [math.inf] * 8,
        1600: [0.5] * 7 + [None],
        1700: [0.0] * 8,
        1800: [1.0, 2.0],
        1801: [-3.0, 1.0],
        -100: [3000.0] * 8,
        None: [9.0] * 8,
    }
    rows = [*enumerate(vectors), *edge_cases.items(), (200, vectors[200])]
    return [(vec_id, vector, None) for vec_id, vector in rows]


@pytest.mark.parametrize(
    "rows", [_edge_case_embeddings(), _edge_case_embeddings()[:1], []], ids=len
)
def test_multi_block_search_matches_reference_sql(spark, tmp_path, rows):
    embeddings = spark.createDataFrame(rows, EMBEDDINGS.ddl)
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = vector_search.quantize_embeddings(with_clashing_columns(embeddings))
    va_file = materialize(vector_search.build_va_file(vectors))
    query_vectors = with_clashing_columns(vectors.filter("vec_id % 100 = 0"))
    actual = vector_search.top_k(query_vectors, va_file, query_block_values=40)
    assert_same_rows(actual, run_sql(NEAREST_VECTORS_SQL, tmp_path))


def test_sample_search_matches_reference_sql(spark, medium_data):
    expected = run_sql(NEAREST_VECTORS_SQL, medium_data)
    assert_same_rows(queries.nearest_vectors(spark, medium_data), expected)


def test_search_prunes_most_exact_vector_reads():
    vectors = np.random.default_rng(5).integers(-600, 600, (5000, 64))
    block = vector_search.VaBlock.build(np.arange(5000), vectors)
    scores, _, n_read = block.search(np.full(50, -1), vectors[:50], k=10)
    assert scores.tolist() == (-np.sort(-vectors[:50] @ vectors.T)[:, :10]).tolist()
    assert n_read < 0.01 * 50 * 5000


@pytest.mark.parametrize(
    ("query_block_values", "shard_blocks"), [(9, 1), (9, 1000), (10**6, 4)]
)
def test_results_are_independent_of_query_block_and_shard_sizes(
    spark, tmp_path, query_block_values, shard_blocks
):
    embeddings = spark.createDataFrame(_edge_case_embeddings()[1300:], EMBEDDINGS.ddl)
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = vector_search.quantize_embeddings(embeddings)
    blocks_smaller_than_k = materialize(
        vector_search.build_va_file(vectors.repartition(16))
    )
    query_vectors = vectors.filter("vec_id % 100 = 0")
    actual = vector_search.top_k(
        query_vectors, blocks_smaller_than_k, 10, query_block_values, shard_blocks
    )
    assert_same_rows(actual, run_sql(NEAREST_VECTORS_SQL, tmp_path))


def test_running_top_k_reduces_reads_and_preserves_ties():
    distinct = np.random.default_rng(8).integers(-600, 600, (10_000, 16))
    vectors = np.vstack([distinct, distinct])
    query_vectors = distinct[:40]
    top_k, read_counts = None, []
    for ids in reversed(np.split(np.arange(len(vectors)), 20)):
        block = vector_search.VaBlock.build(ids, vectors[ids])
        *top_k, n_read = block.search(np.full(40, -1), query_vectors, 9, top_k)
        read_counts.append(n_read)
    assert (
        top_k[1].tolist()
        == np.argsort(-query_vectors @ vectors.T, kind="stable")[:, :9].tolist()
    )
    assert read_counts[-1] < read_counts[0] / 5


def test_search_raises_on_int64_score_overflow():
    vectors = np.full((2, 4), 2**40)
    with pytest.raises(OverflowError):
        vector_search.VaBlock.build(np.arange(2), vectors).search(
            np.arange(2), vectors, k=1
        )
