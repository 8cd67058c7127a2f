"""Tests for e-mode validity intervals and point-in-time lookups by account and day."""

from datetime import date

from lendscope.plans import emodes
from tests.builders import make_df, make_market
from tests.comparison import sorted_rows


def january(day: int) -> date:
    return date(2025, 1, day)


LOG = [
    (january(2), "stale", 20, 0),
    (january(3), "stale", 10, 1),
    (january(2), "tied", 10, 2),
    (january(2), "tied", 10, None),
    (january(2), "tied", 10, 1),
    (january(4), "tied", 10, 0),
    (january(1), "blank", 10, 1),
    (january(2), "blank", 11, 1),
    (january(3), "blank", 12, None),
    (january(1), None, 99, 1),
]
EXPECTED_MODES = {
    "stale": [None, 0, 0, 0],
    "tied": [None, 2, 2, 0],
    "blank": [1, 1, None, None],
    "STALE": [None] * 4,
}


def test_new_interval_starts_only_when_effective_mode_changes(spark):
    assert sorted_rows(
        emodes.build_mode_intervals(make_market(spark, emodes=LOG).emodes())
    ) == [
        ("blank", january(1), january(3), 1),
        ("blank", january(3), None, None),
        ("stale", january(2), None, 0),
        ("tied", january(2), january(4), 2),
        ("tied", january(4), None, 0),
    ]


def test_full_history_and_single_day_joins_return_same_modes(spark):
    market = make_market(spark, emodes=LOG)
    expected = [
        (january(day), user, EXPECTED_MODES[user][day - 1])
        for day in range(1, 5)
        for user in sorted(EXPECTED_MODES)
    ]
    keys_df = make_df(
        spark, [row[:2] for row in expected], day="date", user_address="string"
    )
    columns = ("day", "user_address", "emode")
    assert sorted_rows(market.with_mode(keys_df), *columns) == expected
    day_3_df = market.on(january(3)).with_mode(
        keys_df.filter(keys_df.day == january(3))
    )
    assert sorted_rows(day_3_df, *columns) == [
        row for row in expected if row[0] == january(3)
    ]
