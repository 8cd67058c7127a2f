"""Test precursor matching against a brute-force pairwise comparison."""

import random
from datetime import timedelta

import pytest

from lendscope.operators.precursors import match_last_precursors
from tests.builders import make_df, utc
from tests.comparison import sorted_rows


@pytest.mark.parametrize("times_follow_order", [True, False])
def test_matches_last_precursor_within_time_limit(spark, times_follow_order):
    rng = random.Random(6)
    # Whole minutes with one microsecond of jitter put many gaps at or near the time limit.
    timestamps = [
        utc(2025, 1, 1)
        + timedelta(minutes=rng.randrange(300), microseconds=rng.randint(-1, 1))
        for _ in range(900)
    ]
    rows = [
        (number, rng.choice("ab"), rng.random() < 0.15, time)
        for number, time in enumerate(
            sorted(timestamps) if times_follow_order else timestamps
        )
    ]
    expected = {
        number: prior_number
        for number, key, is_precursor, time in rows
        for prior_number, prior_key, prior_is_precursor, prior_time in rows[:number]
        if prior_is_precursor and not is_precursor and prior_key == key
        if timedelta(0) <= time - prior_time <= timedelta(minutes=3)
    }
    events = make_df(
        spark, rows, number="int", key="string", leads="boolean", time="timestamp"
    )
    matches = match_last_precursors(
        events, "key", ["number"], "time", events.leads, limit_seconds=180
    )
    assert sorted_rows(matches, "event.number", "precursor.number") == sorted(
        expected.items()
    )
