"""Test that skew handling spreads hot keys across partitions without changing results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import embedding_dedup, simhash, skew, warc
from lendscope.llm.components import label_components
from lendscope.llm.tables import EMBEDDINGS, PAGES
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, random_text


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _collect_and_assert_balanced(df):
    """Return sorted rows, asserting that none of the eight partitions holds over 25% of them."""
    rows = sorted_rows(df.select("*", F.spark_partition_id()))
    assert np.bincount([row[-1] for row in rows]).max() <= len(rows) / 4
    return [row[:-1] for row in rows]


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_matches_regular_join_on_hot_and_null_keys(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark.range(1800).selectExpr(key_expr, "'a' AS kind", "id")
    groups = (
        df.filter("id % 7 > 0").groupBy("key", "kind").agg(F.max("id").alias("last"))
    )
    joined = skew.join_skewed_groups(df, groups, ["key", "kind"], how)
    assert _collect_and_assert_balanced(joined) == sorted_rows(
        df.join(groups, ["key", "kind"], how)
    )


def test_duplicate_texts_are_balanced_across_partitions(spark):
    docs = documents(
        spark, [(i, random_text(i if i % 2 else 0, 30)) for i in range(600)]
    )
    groups = simhash.simhash_groups(docs).select("doc_id", "component_id")
    assert _collect_and_assert_balanced(groups) == [
        (i, i if i % 2 else 0) for i in range(600)
    ]


def test_labels_giant_connected_component(spark):
    nodes = spark.range(600).selectExpr("id AS node", "id AS member")
    edges = spark.range(0, 600, 2).selectExpr("id AS node", "598L AS neighbour")
    labelled = label_components(nodes, edges).select("node", "least")
    assert sorted_rows(labelled) == [(i, i if i % 2 else 0) for i in range(600)]


def test_duplicate_pages_are_balanced_across_partitions(spark, tmp_path):
    pages = [
        (i, f"https://example.org/{i}", random_text(i if i % 2 else 0, 300))
        for i in range(600)
    ]
    warc.archive_pages(spark.createDataFrame(pages, PAGES.ddl), str(tmp_path))
    records = warc.read_archive(spark, str(tmp_path)).select(
        warc.extract_header_field("record", "WARC-Page-ID").cast("int"),
        warc.extract_header_field("record", "WARC-Refers-To-Page-ID").cast("int"),
        F.col("payload").cast("string"),
    )
    expected = [(i, None if i % 2 or i == 598 else 598, html) for i, _, html in pages]
    assert _collect_and_assert_balanced(records) == expected


def test_duplicate_near_duplicate_and_unlabelled_vectors_are_balanced(spark):
    dense_cluster = np.ones(8) + np.random.default_rng(2).normal(0, 0.001, (100, 8))
    rows = [(i, vector, 1) for i, vector in enumerate(dense_cluster.tolist())]
    rows += [(i, [-1.0] * 8, 1 if i < 400 else None) for i in range(100, 700)]
    groups = embedding_dedup.cluster_embeddings(
        spark.createDataFrame(rows, EMBEDDINGS.ddl)
    )
    assert _collect_and_assert_balanced(groups.drop("kept")) == [
        *((i, 99, 0) for i in range(100)),
        *((i, 299, 100) for i in range(100, 400)),
        *((i, 0, i) for i in range(400, 700)),
    ]
