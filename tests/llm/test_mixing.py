"""Test source mixing against sequential Sainte-Lague apportionment and iterative redistribution."""

import math
from collections import Counter
from random import Random

import pytest

from lendscope.llm import mixing, queries
from lendscope.llm.tables import DOCUMENTS
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    plan_of,
    random_text,
    count_text_shuffles,
    expected_copy_counts,
    with_clashing_columns,
)

_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
_SOURCES = ["B"] * 30 + ["a"] * 12 + ["c"] * 8 + ["é"] * 4 + [None] * 6
ROWS = [
    *(
        (i, random_text(i, Random(i).randint(1, 90)), _SOURCES[i % 60])
        for i in range(600)
    ),
    *[(600, None, "a"), (601, "", "empty"), (602, " \t\n", "c"), (None, "no id", None)],
    *[(603, "one\x0btwo\xa0still", "tiny")] * 2,
    (604, random_text(604, 30_000), "B"),
]
_WEIGHTS = {"B": 1, "a": 2, "c": 3, "empty": 1, "tiny": 2, "é": 3, None: 1}


def _size(text):
    return len((text or "").encode().split())


def _sum_by_source(pairs):
    sums = Counter()
    for source, value in pairs:
        sums[source] += value
    return sums


_SOURCE_SIZES = _sum_by_source((source, _size(text)) for _, text, source in ROWS)


def _redistributed_targets():
    capped = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in _WEIGHTS.items()
            if source not in capped
        }
        scale = (_SOURCE_SIZES.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * _SOURCE_SIZES[s]
            for s in uncapped
            if scale * uncapped[s] > 3 * _SOURCE_SIZES[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    return with_clashing_columns(spark.createDataFrame(ROWS, _DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.plan_mix(docs, queries.rotating_weights(docs), shard_blocks=37)


def test_source_totals_are_within_one_block_of_capped_targets(mix):
    rows = mix.documents.collect()
    targets = _redistributed_targets()
    assert Counter((r.key.doc_id, r.size) for r in rows) == Counter(
        (i, _size(t)) for i, t, _ in ROWS
    )
    for row in rows:
        assert (
            0 <= row.taken <= 3 * row.size
            and row.source_size == _SOURCE_SIZES[row.source]
        )
        assert row.target == pytest.approx(targets[row.source])
    sampled_words = _sum_by_source((row.source, row.taken) for row in rows)
    assert all(
        abs(sampled_words[source] - target) <= mix.block_words
        for source, target in targets.items()
    )
    assert sampled_words["tiny"] == 12
    assert (
        max(Counter(row.source for row in rows if row.taken % (row.size or 1)).values())
        == 1
    )


def test_quotas_match_sequential_apportionment(mix):
    target_blocks = {}
    for source in _WEIGHTS:
        target = _redistributed_targets()[source]
        blocks = target / mix.block_words
        target_blocks[source] = (
            math.ceil(blocks) if target == 3 * _SOURCE_SIZES[source] else blocks
        )
    sorted_sources = sorted(target_blocks, key=lambda source: source or "")
    allocated, quotas = Counter(), Counter()
    for block_index in range(round(sum(target_blocks.values()))):
        next_source = max(
            sorted_sources,
            key=lambda source: target_blocks[source] / (2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        quotas[block_index // 37, next_source] += 1
    assert {
        (row.shard, row.source): row.quota for row in mix.quotas.collect()
    } == quotas


def test_spans_fill_each_quota_with_fixed_size_blocks(mix):
    blocks = mix.spans.groupBy("shard", "source", "seat").sum("n_words").collect()
    quotas = {(row.shard, row.source): row.quota for row in mix.quotas.collect()}
    assert Counter((row.shard, row.source) for row in blocks) == quotas
    partial_blocks = Counter(row.source for row in blocks if row[-1] != mix.block_words)
    assert set(partial_blocks.values()) == {1} and "B" not in partial_blocks


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    def get_sampled_words(df, seed):
        mix_plan = mixing.plan_mix(df, queries.rotating_weights(df), seed=seed)
        return sorted_rows(mix_plan.documents, "key.doc_id", "taken")

    expected = sorted_rows(mix.documents, "key.doc_id", "taken")
    assert (
        get_sampled_words(docs.repartition(5), 0)
        == expected
        != get_sampled_words(docs, 1)
    )


def test_apply_mix_rounds_to_whole_documents_without_python_udfs(docs, mix):
    mixed = mixing.apply_mix(docs, mix)
    rows = mixed.collect()
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    assert mixed.columns == docs.columns and count_text_shuffles(mixed) == 1
    assert all(texts[row.doc_id] == row.text for row in rows)
    assert Counter(row.doc_id for row in rows) == expected_copy_counts(
        mix.documents.collect()
    )
    for plan in map(plan_of, (mixed, mix.spans)):
        assert not any(
            op in plan for op in ("Python", "Arrow", "Cartesian", "NestedLoop")
        )


def test_sources_with_zero_or_missing_weight_are_excluded(spark, docs):
    weights = spark.createDataFrame(
        [("a", 1.0), ("c", 0.0)], "source string, weight double"
    )
    sampled_docs = mixing.plan_mix(docs, weights, share=0.1).documents.filter(
        "taken > 0"
    )
    assert sorted_rows(sampled_docs.select("source").distinct()) == [("a",)]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "a")]], ids=["no rows", "no words"]
)
def test_empty_corpus_samples_no_words(spark, rows):
    docs = spark.createDataFrame(rows, _DOCUMENT_SCHEMA)
    mix = mixing.plan_mix(docs, queries.rotating_weights(docs))
    assert sorted_rows(mix.documents, "target", "taken") == [(0.0, 0)] * len(rows)


@pytest.mark.parametrize(
    ("share", "copies"), [(0.4, 0), (0.5, 1), (0.6, 1), (1.4, 1), (2.6, 3)]
)
def test_partial_document_rounds_to_nearest_whole_copy(spark, share, copies):
    docs = spark.createDataFrame([(1, random_text(1, 100), "a")], _DOCUMENT_SCHEMA)
    mix = mixing.plan_mix(docs, queries.rotating_weights(docs), share=share)
    assert (
        sorted_rows(mixing.apply_mix(docs, mix), "text")
        == [(random_text(1, 100),)] * copies
    )


def test_explicit_block_size_is_respected_for_small_corpus(docs, mix):
    coarse_mix = mixing.plan_mix(docs, queries.rotating_weights(docs), block_words=1000)
    assert mix.block_words < coarse_mix.block_words == 1000
    sampled_words = _sum_by_source(
        (row.source, row.taken) for row in coarse_mix.documents.collect()
    )
    assert (
        sampled_words["B"] % 1000 == 0
        and abs(sampled_words["B"] - _redistributed_targets()["B"]) <= 1000
    )


def test_source_mix_query_meets_targets(spark, docs, tmp_path):
    DOCUMENTS.pad(docs).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    targets = _redistributed_targets()
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_words = _sum_by_source((row.source, row.taken) for row in rows)
    assert dict(sampled_words) == pytest.approx(targets, abs=40) and len(rows) == len(
        ROWS
    )
