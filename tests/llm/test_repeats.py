"""Test BWT construction, segmentation and repeated-passage removal against brute force."""

import os
from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendscope.llm import queries, repeats
from lendscope.llm.arrays import inserted, text_bytes
from lendscope.llm.collection_bwt import CollectionBwt
from lendscope.llm.segments import split_into_segments
from lendscope.llm.statements import REPEATED_PASSAGES_SQL
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import documents, random_text, with_clashing_columns


def _windows(text, size):
    return [text[start : start + size] for start in range(len(text) - size + 1)]


def _assert_matches_reference(actual, texts, size):
    """Assert that each row's spans and retained bytes match brute-force sliding-window counting."""
    rows = actual.select("text", "spans", "kept").collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    counts = Counter(
        window for text in texts for window in _windows((text or "").encode(), size)
    )
    for row in rows:
        text = (row.text or "").encode()
        mask = bytearray(len(text))
        for start, window in enumerate(_windows(text, size)):
            if counts[window] > 1:
                mask[start : start + size] = b"\1" * size
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), mask.__getitem__)
            if removed
        ]
        assert row.spans == [(run[0], run[-1] + 1) for run in runs]
        assert row.kept == bytes(
            byte for byte, removed in zip(text, mask) if not removed
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5)),
    st.integers(0, 5),
    st.sampled_from(["u1", "u2", "u4", "u8"]),
)
def test_inserted_matches_numpy_insert(positions, size, dtype):
    old = np.arange(size, dtype=dtype)
    new = ~np.arange(len(positions)).astype(dtype)
    positions = np.minimum(np.sort(positions), size).astype(np.int64)
    assert (
        inserted(old, positions, new).tolist()
        == np.insert(old, positions, new).tolist()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=9), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_bwt_and_lcp_match_sorted_suffixes_after_each_column_insert(strings, depth):
    strings.sort(key=len, reverse=True)
    collection = CollectionBwt.start(*text_bytes(pa.array(strings)), depth)
    for column in reversed(range(len(strings[0]))):
        collection = CollectionBwt.from_bytes(collection.to_bytes())
        collection.insert_columns(1)
        tails = [string[column:] for string in strings]
        suffixes = sorted(
            (t[i:], n, i) for n, t in enumerate(tails) for i in range(len(t) + 1)
        )
        prefixes = (
            os.path.commonprefix([a[0], b[0]]) for a, b in zip(suffixes, suffixes[1:])
        )
        assert collection.lcp.tolist() == [
            0,
            *(min(depth, len(prefix)) for prefix in prefixes),
        ]
        assert collection.bwt.tolist() == [
            i and ord(tails[n][i - 1]) + 1 for _, n, i in suffixes
        ]


@pytest.mark.parametrize(("window", "slack"), [(1, 0), (6, 0), (6, 4), (20, 13)])
def test_segments_partition_windows_and_identical_windows_share_an_anchor(
    window, slack
):
    rng = Random(window)
    texts = [
        "".join(rng.choices("ab", k=size))
        for size in (0, 5, 6, 40_000, 19, 0, 30_000, 3)
    ]
    texts.insert(3, "ab" * 100)
    anchors = defaultdict(set)
    starts = defaultdict(list)
    segments = split_into_segments(*text_bytes(pa.array(texts)), window, slack)
    for text_index, start, length, anchor, is_periodic in zip(*segments):
        windows = _windows(texts[text_index][start : start + length], window)
        assert 0 < len(windows) <= slack + 1 and (
            is_periodic or len(set(windows)) == len(windows)
        )
        starts[text_index] += range(start, start + len(windows))
        for text in windows:
            anchors[text].add(anchor)
    assert all(
        starts[n] == list(range(len(text) - window + 1)) for n, text in enumerate(texts)
    )
    assert np.all([len(window_anchors) == 1 for window_anchors in anchors.values()])


def test_removes_exactly_the_repeated_bytes_from_edge_case_documents(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 60_000)
    digits = "".join(Random(3).choices("0123456789", k=600))
    texts = [
        *[None, "", "short", "short", random_text(4), random_text(4)],
        *[
            f"{random_text(5)} {passage} {random_text(6)}",
            f"{long_text} {passage}",
            long_text[5000:5400],
            passage * 2,
        ],
        # Shared substrings of 199 and 200 bytes, and one that repeats only across a text boundary.
        *[
            f"a{digits[:199]}a",
            f"b{digits[:199]}b",
            f"c{digits[200:400]}c",
            digits[200:400],
        ],
        *[digits[400:], digits[400:500], digits[500:]],
        # Self-overlapping repeats, and a match that ends inside a multi-byte character.
        *[
            "x" * 200,
            "y" * 201,
            "zq" * 5000,
            f"{random_text(7)}é{random_text(8)}",
            f"{random_text(7)}è{random_text(9)}",
        ],
    ]
    rows = [(index // 2 or None, text) for index, text in enumerate(texts)]
    docs = with_clashing_columns(documents(spark, rows))
    actual = repeats.remove_repeats(docs)
    assert sorted(actual.columns) == sorted(docs.columns)
    _assert_matches_reference(actual, texts, 200)


def test_skewed_anchors_are_split_without_losing_matches(spark, monkeypatch):
    rng = Random(8)
    slacks = []
    original_spans = repeats._RepeatFinder.spans
    affixes = ("".join(rng.choices("abcdé", k=rng.randint(0, 25))) for _ in range(800))
    texts = [f"{prefix}a shared passage{next(affixes)}" for prefix in affixes]
    monkeypatch.setattr(
        repeats._RepeatFinder,
        "spans",
        lambda self, df: slacks.append(self.slack) or original_spans(self, df),
    )
    docs = documents(spark, enumerate(texts))
    actual = repeats.remove_repeats(docs, 20, columns_per_pass=12, collection_bytes=200)
    _assert_matches_reference(actual, texts, 20)
    assert slacks[:2] == [13, 3]


def test_supports_windows_longer_than_255_bytes(spark):
    texts = [f"{random_text(n)} {random_text(9, 40 + 10 * n)}" for n in range(5)]
    _assert_matches_reference(
        repeats.remove_repeats(documents(spark, enumerate(texts)), 300), texts, 300
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark, tiny_data):
    expected = run_sql(REPEATED_PASSAGES_SQL, tiny_data)
    assert_same_rows(queries.repeated_passages(spark, tiny_data), expected)
    assert max(expected["n_spans"].to_pylist()) > 1
