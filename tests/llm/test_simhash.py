"""Test SimHash fingerprints against a bitwise reference and clusters against all-pairs search."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from lendscope.llm import queries, simhash
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    connected_component_ids,
    random_text,
    count_text_shuffles,
    with_clashing_columns,
)


def _fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _reference_clusters(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return connected_component_ids(len(fingerprints), np.argwhere(np.triu(adjacency)))


def test_sample_documents_match_brute_force(spark, small_data):
    texts = (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    fingerprints = list(map(_fingerprint, texts))
    expected = [
        (i, f"{fingerprints[i]:016x}", cluster_id)
        for i, cluster_id in enumerate(_reference_clusters(fingerprints))
    ]
    assert sorted_rows(queries.duplicate_texts(spark, small_data)) == expected


def test_edge_case_texts_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "a b",
        "A\x0bB",
        "É x y z",
        "é x y z",
        "a\xa0b c d e",
    ]
    texts += [
        random_text(1, 150_000),
        random_text(1, 150_000) + " end",
        "same " * 70_000,
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "ONE"), (None, "only without an id")]
    fingerprints = list(map(_fingerprint, texts))
    actual = sorted_rows(
        simhash.simhash_groups(with_clashing_columns(documents(spark, rows)))
    )
    expected = sorted(
        [
            *zip(range(len(texts)), fingerprints, _reference_clusters(fingerprints)),
            (4, fingerprints[4], 3),
        ]
    )
    assert [
        (i, fingerprint % 2**64, cluster_id)
        for i, fingerprint, cluster_id in actual[2:]
    ] == expected
    assert {cluster_id for _, _, cluster_id in actual[:2]} == {3, None}


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(3, 2048), (3, 60), (0, 60), (5, 200)]
)
def test_oversized_buckets_preserve_clusters(spark, max_distance, bucket_size):
    rng = np.random.default_rng(6)
    uniform = rng.integers(0, 2**64, 400, np.uint64)
    bit_flips = np.uint64(1) << rng.integers(0, 64, (900, 4), np.uint64)
    dense_cluster = uniform[0] ^ np.bitwise_or.reduce(bit_flips, axis=1)
    chain = uniform[1] ^ np.bitwise_xor.accumulate(
        np.bitwise_or.reduce(bit_flips[:100, :3], axis=1)
    )
    fingerprints = np.unique(np.concatenate([uniform, dense_cluster, chain]))
    df = spark.createDataFrame(
        enumerate(fingerprints.view(np.int64).tolist()), "id long, fingerprint long"
    )
    groups = simhash.group_fingerprints(df, F.col("id"), max_distance, bucket_size)
    assert sorted_rows(groups, "member", "least") == list(
        enumerate(_reference_clusters(fingerprints, max_distance))
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text(1, 3000)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (2, random_text(2)),
    ]
    rows += [(None, random_text(3)), (None, random_text(3)), (8, None), (9, "")]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and count_text_shuffles(deduplicated) == 1
    )
    expected = [
        (None, random_text(3)),
        *sorted([(2, random_text(2)), (2, text + " more")]),
        (8, None),
    ]
    assert sorted_rows(deduplicated, "doc_id", "text") == expected


def test_empty_input_returns_no_groups(spark):
    assert simhash.simhash_groups(documents(spark, [])).count() == 0
