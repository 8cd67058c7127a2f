"""Test account health after each event against hand-calculated values."""

from datetime import date

import pytest

from lendscope.jobs import risk
from lendscope.plans import intraday, money_flows
from tests.builders import action, balance_row, make_market, reserve, utc, write_market
from tests.comparison import sorted_rows

DAYS = {number: date(2024, 1, number) for number in range(1, 5)}
MEASURE_COLUMNS = ("deposit_usd", "debt_usd", "weighted_usd", "health_factor")


def event(
    day: int, block: int, event_type: str, amount, account="u1", **kwargs
) -> tuple:
    row = action(utc(2024, 1, day, 23), event_type, account, block, **kwargs)
    return *row[:5], str(amount), *row[6:]


def test_replays_events_on_previous_day_snapshot(spark, tmp_path):
    data_dir = write_market(
        tmp_path,
        # Day 2 has no snapshot, and u2 has an e-mode record but no balance.
        balances=[
            balance_row(DAYS[1], "u1", "A", 1000, 200),
            balance_row(DAYS[3], "u1", "A", 100),
        ],
        reserves=[
            reserve(day, "A", float(n), threshold=5000) for n, day in DAYS.items()
        ],
        emodes=[(DAYS[1], "u1", 1, 0), (DAYS[2], "u1", 2, 1), (DAYS[1], "u2", 1, 0)],
        actions=[
            event(1, 1, "supply", 7),
            *[event(2, 2, "borrow", 800, sender="u2")] * 2,
            event(2, 3, "supply", "1.5"),
            event(2, 4, "supply", 9, asset="unlisted"),
            event(2, 5, "supply", 3000),
            event(2, 6, "repay", 900),
            event(2, 7, "withdraw", 10, "u2"),
            event(3, 8, "borrow", 7),
            event(4, 9, "supply", 100),
        ],
    )
    expected = [
        (2, 1000, 1000, 500, 0.5),
        (3, 1000, 1000, 500, 0.5),
        (4, 1000, 1000, 500, 0.5),
        (5, 4000, 1000, 2000, 2),
        (6, 4000, 100, 2000, None),
        (7, -10, 0, -5, None),
        (9, 600, 0, 570, None),
    ]
    actual = sorted_rows(
        risk.intraday_health(spark, data_dir), "block_number", *MEASURE_COLUMNS
    )
    assert actual == [pytest.approx(row) for row in expected]
    date_range_df = risk.intraday_health(spark, data_dir, DAYS[2], DAYS[3])
    assert sorted_rows(date_range_df, "block_number", "day") == [
        (block, DAYS[2]) for block in range(2, 8)
    ]


def test_high_volume_account_keeps_opening_balance_and_emode_across_buckets(spark):
    market = make_market(
        spark,
        balances=[balance_row(DAYS[1], "u1", "A", 1000, 200)],
        reserves=[reserve(DAYS[1], "A", threshold=5000)],
        emodes=[(DAYS[1], "u1", 1, 0)],
        actions=[event(2, block, "supply", 2) for block in range(1, 500)],
    )
    prices_df = money_flows.build_token_prices(market.balances(), market.reserves())
    deltas_df = intraday.moves(market.events(), prices_df, [DAYS[1]])
    opening_df = market.with_mode(
        intraday.get_opening_balances(deltas_df, market.accounts())
    )
    assert sorted_rows(
        intraday.replay_events(opening_df, deltas_df, stretches=9),
        "block_number",
        *MEASURE_COLUMNS,
    ) == [
        pytest.approx((block, 1000 + 2 * block, 200, 500 + block, (500 + block) / 200))
        for block in range(1, 500)
    ]
