"""Test BPE against the ``tokenizers`` library, and token pair validation against exact merging."""

import hashlib
import json
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm import bpe, queries
from lendscope.llm.merges import MergeRules
from lendscope.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, plan_of, random_text, with_clashing_columns

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\0",
    *"a A Σ İ ß e\u0301 \u0301 's 'LL 12 ! 漢字 😀 aaaa </w> <|endoftext|> <|ENDOFTEXT|> <| À".split(),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "twice",
    "twice",
    random_text(1, 200_000),
    "ab" * 30_000,
    "".join(_EDGE_CASE_FRAGMENTS),
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def pair(request):
    path = tokenizer_path(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_encode_matches_reference_tokenizer(pair, texts):
    tokenizer, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 51_000)), max_size=4))
def test_decode_matches_reference_tokenizer(pair, ids):
    tokenizer, reference = pair
    expected = reference.decode_batch(ids, skip_special_tokens=False)
    assert tokenizer.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == expected


def test_falls_back_to_exact_merge_only_for_incorrect_proposals(monkeypatch):
    rules = [
        rule.split()
        for rule in ("a a", "b c", "a b", "aa a", "ab c", "c a", "aa aa", "b aa")
    ]
    vocab = ["a", "b", "c", *map("".join, rules)]
    merges = MergeRules(
        {token: token_id for token_id, token in enumerate(vocab)}, rules
    )
    words = [
        list(word)
        for length in range(1, 8)
        for word in product(range(3), repeat=length)
    ]
    symbols = np.concatenate(words)
    lengths = np.array(list(map(len, words)))
    expected = list(map(merges.merge, words))
    original_merge = merges.merge
    fallback_words = []
    proposed, word_indices = merges.propose(symbols, lengths)
    mismatched_words = [
        word
        for i, word in enumerate(words)
        if proposed[word_indices == i].tolist() != expected[i]
    ]
    monkeypatch.setattr(
        merges,
        "merge",
        lambda word: fallback_words.append(word) or original_merge(word),
    )

    tokens, _ = merges.encode(symbols, lengths)

    assert tokens.tolist() == np.concatenate(expected).tolist()
    assert fallback_words == mismatched_words and 0 < len(mismatched_words) < len(words)


def test_encodes_and_decodes_edge_cases_without_shuffle(spark, pair):
    tokenizer, reference = pair
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    docs = with_clashing_columns(documents(spark, rows))
    result_df = bpe.decode_ids(bpe.encode_texts(docs, tokenizer), tokenizer)
    actual = {
        row.doc_id: (row.ids, row.text, row["odd.name"]) for row in result_df.collect()
    }
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert actual[doc_id] == (
            ids,
            reference.decode(ids, skip_special_tokens=False),
            "extra",
        )
    assert "Exchange" not in plan_of(result_df)
    assert bpe.encode_texts(docs.limit(0), tokenizer).count() == 0


def test_decode_skips_null_and_unknown_ids(pair):
    tokenizer, reference = pair
    ids = pa.array([None, [None, -5, 70, 10**6]], pa.list_(pa.int32()))
    assert tokenizer.decode(ids).to_pylist() == ["", reference.decode([70])]


def test_rejects_unsupported_config(tmp_path):
    config = json.loads(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.Tokenizer(str(tmp_path / "dropout.json"))


def test_sample_document_digests_match_reference_tokenizer(spark, small_data):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted_rows(queries.token_round_trip(spark, small_data)) == sorted(expected)
