"""Test the collocation index, phrase counts and ranking against brute-force references."""

import re
import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm import collocations, queries
from lendscope.llm.fm_index import LEFT, RIGHT, BidirectionalIndex
from lendscope.llm.phrase_counts import count_phrases
from lendscope.llm.statements import TOP_COLLOCATIONS_SQL
from tests.comparison import assert_same_rows, sorted_rows, run_sql
from tests.llm.corpus import random_text, with_clashing_columns

_TEXT_SCHEMA = "lang string, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _edge_case_rows():
    rng = Random(2)
    words = [*"a b c É é New York City x\xa0y \0 \x1c".split(" "), *".,;:!?\n\v\f\r\t"]
    rows = [
        (rng.choice(["en", "fr", "", "und", None]), " ".join(rng.choices(words, k=60)))
        for _ in range(150)
    ]
    rows += [("en", "ad HOC rule"), ("de", "ad"), ("de", "hoc"), ("de", "la " * 12)] * 6
    return [
        *rows,
        ("en", None),
        ("it", ""),
        ("es", "..."),
        ("pt", random_text(1, 30_000)),
    ]


def _reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split("[.,;:!?\n-\r]", (text or "").translate(_LOWER)):
            words = re.findall("[^ \t]+", clause)
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update((lang, " ".join(words[start:stop])) for stop in stops)
    return counts


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3)), st.lists(st.sampled_from([LEFT, RIGHT]), max_size=6)
)
def test_bidirectional_extension_enumerates_all_ngrams(ids, sides):
    # Large ids force the sort to renumber its intermediate keys.
    ids = np.array([*ids, 0]) * 10**6
    index = BidirectionalIndex(BidirectionalIndex.transforms(ids, len(sides)))
    ngrams, decoded = index.root(), [()]
    for length, side in enumerate(sides, 1):
        ngrams = index.extend(ngrams, side)
        pairs = zip(ngrams.parents, ngrams.words)
        decoded = [
            (w, *decoded[p]) if side == LEFT else (*decoded[p], w) for p, w in pairs
        ]
        expected = Counter(
            g for i in range(len(ids)) if 0 not in (g := tuple(ids[i : i + length]))
        )
        assert sorted(zip(decoded, ngrams.counts)) == sorted(expected.items())


@pytest.mark.parametrize(
    "work", [{}, {"shard_bytes": 500, "fan_out": 4}], ids=["few", "many"]
)
def test_phrase_counts_are_exact_for_any_shard_count(spark, work):
    docs = with_clashing_columns(spark.createDataFrame(_edge_case_rows(), _TEXT_SCHEMA))
    counts = _reference_ngram_counts(_edge_case_rows(), 5).items()
    assert sorted_rows(count_phrases(docs, 5, 5, **work)) == sorted(
        (lang, phrase, n) for (lang, phrase), n in counts if n >= 5 or not phrase
    )


@pytest.mark.parametrize("percent", [100, 60])
def test_ranking_matches_brute_force(spark, percent):
    counts = _reference_ngram_counts(_edge_case_rows(), 4)
    expected = []
    frequent = {key: n for key, n in counts.items() if n >= 6 and " " in key[1]}
    for (lang, phrase), n in frequent.items():
        longer = {
            p: m
            for (l, p), m in frequent.items()
            if l == lang and f" {phrase} " in f" {p} "
        }
        if all(100 * m < percent * n for other, m in longer.items() if other != phrase):
            splits = [
                (phrase[:i], phrase[i + 1 :])
                for i, char in enumerate(phrase)
                if char == " "
            ]
            split_counts = [
                (counts[lang, first], counts[lang, rest]) for first, rest in splits
            ]
            scores = [
                1000 * n * counts[lang, ""] // (first * rest)
                for first, rest in split_counts
            ]
            n_left = sum(other.partition(" ")[2] == phrase for other in longer)
            weakest_split = split_counts[scores.index(min(scores))]
            expected.append(
                (lang, -min(scores), -n, phrase.encode(), *weakest_split, n_left)
            )

    docs = spark.createDataFrame(_edge_case_rows(), _TEXT_SCHEMA)
    top_phrases = collocations.get_top_phrases_per_language(
        collocations.mine_collocations(docs, 6, 4, percent), 25
    )
    columns = "score", "count", "phrase", "first_count", "rest_count", "left_extensions"
    ranks = Counter()
    assert sorted_rows(top_phrases, "lang", "rank", *columns) == [
        (lang, ranks[lang], -score, -n, phrase.decode(), *rest)
        for lang, score, n, phrase, *rest in sorted(expected)
        if ranks.update([lang]) or ranks[lang] <= 25
    ]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n = 10**16 + 1
    n_first = 3 * 10**15 + 7
    n_rest = 10**15 + 3
    n_phrase = 3 * 10**14 + 1
    rows = [
        ("en", "", n),
        ("en", "a", n_first),
        ("en", "b", n_rest),
        ("en", "a b", n_phrase),
    ]
    counts = spark.createDataFrame(rows, "lang string, phrase string, count bigint")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    scores = sorted_rows(collocations.mine_collocations(counts), "score")
    assert scores == [(1000 * n_phrase * n // (n_first * n_rest),)] == [(999,)]


def test_empty_input_returns_no_rows(spark):
    assert collocations.mine_collocations(
        spark.createDataFrame([], _TEXT_SCHEMA)
    ).isEmpty()


def test_sample_documents_match_reference_sql(spark, medium_data):
    expected = run_sql(TOP_COLLOCATIONS_SQL, medium_data)
    assert_same_rows(queries.top_collocations(spark, medium_data), expected)
    assert expected.num_rows > 1000
