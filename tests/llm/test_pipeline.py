"""Test each corpus pipeline stage. The added rows and the credential in them are synthetic."""

from collections import Counter

import pytest
import tokenizers

import corpus_pipeline
from lendscope.llm import mixing, queries
from lendscope.llm.tables import DOCUMENTS, WORD_TOKENIZER, tokenizer_path
from lendscope.storage.workspace import materialize
from tests.llm.corpus import random_text, expected_copy_counts, with_clashing_columns

_LONG_TEXT = random_text(1, 60_000)
ADDED_DOCUMENTS = [
    (5001, random_text(2) + " stupid idiot, worthless clown", "en", "src1", 1),
    *[(5002, _LONG_TEXT, "en", "long", 1)] * 2,
    (5003, _LONG_TEXT + " nearly", "en", "long", 1),
    (5004, "my password = hunter2 ok", None, None, None),
    (5005, None, None, "src1", None),
    (5006, "", "en", "src1", 0),
    (None, random_text(3), "en", None, 7),
]


@pytest.fixture(scope="module")
def outputs(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    docs = docs.union(spark.createDataFrame(ADDED_DOCUMENTS, DOCUMENTS.ddl))
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == list(DOCUMENTS.columns.items())
        docs = materialize(stage(spark, with_clashing_columns(docs), small_data))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def _added_ids(rows):
    return sorted(
        row.doc_id or 0 for row in rows if row.doc_id is None or row.doc_id > 5000
    )


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(
    spark, small_data, outputs
):
    filtered = outputs["toxicity"]
    assert _added_ids(filtered) == [0, 5002, 5002, 5003, 5004, 5005, 5006]
    assert set(filtered) <= set(outputs["input"])
    labels = spark.read.parquet(f"{small_data}/labels.parquet").toPandas()
    pass_rate = (
        labels.doc_id.isin([row.doc_id for row in filtered])
        .groupby(labels.toxic)
        .mean()
    )
    assert pass_rate[0] > 0.99 and pass_rate[1] < 0.15


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    deduped = outputs["simhash_near_dedup"]
    assert _added_ids(deduped) == [0, 5002, 5004, 5005]
    assert set(deduped) <= set(outputs["toxicity"]) and len(
        {row.text for row in deduped}
    ) == len(deduped)


def test_only_secrets_are_redacted(outputs):
    before = set(outputs["simhash_near_dedup"])
    after = set(outputs["secret_scan"])
    assert len(before) == len(after)
    assert (5004, "my password = [SECRET] ok", None, None, 25) in after
    assert all(
        "[SECRET]" in row.text and row.n_chars == len(row.text)
        for row in after - before
    )
    assert not any('token = "' in (row.text or "") for row in after & before)


def test_mixing_applies_source_weights_and_preserves_total_size(spark, outputs):
    docs = spark.createDataFrame(outputs["secret_scan"], DOCUMENTS.ddl)
    planned = mixing.plan_mix(docs, queries.rotating_weights(docs)).documents.collect()

    def count_words(*sources):
        return sum(row.taken for row in planned if not sources or row.source in sources)

    total = sum(len((row.text or "").split()) for row in outputs["secret_scan"])
    assert count_words() == pytest.approx(total, rel=0.001)
    ratios = [
        count_words(source) / count_words("long")
        for source in ("src0", "src1", "src10")
    ]
    assert ratios == pytest.approx([2, 3, 1], rel=0.02)
    assert Counter(
        row.doc_id for row in outputs["source_mixing"]
    ) == expected_copy_counts(planned)


def test_mixing_outputs_only_whole_documents(outputs):
    assert set(outputs["source_mixing"]) <= set(outputs["secret_scan"])


def test_every_mixed_row_is_encoded(outputs):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = tokenizer.encode_batch([row.text for row in outputs["source_mixing"]])
    expected = [
        (e.ids, tokenizer.decode(e.ids, skip_special_tokens=False)) for e in expected
    ]
    assert sorted((row.ids, row.decoded) for row in outputs["bpe_encoding"]) == sorted(
        expected
    )


def test_empty_tables_pass_through_every_stage(spark, tiny_data, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{tiny_data}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and "ids" in result.columns
