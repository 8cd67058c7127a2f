"""Test invariants that must hold across the outputs of different jobs."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lendscope import Market
from lendscope.jobs import audits, positions, reports
from lendscope.plans import deciles, history, sizes
from tests.builders import balance_row, make_market, reserve
from tests.comparison import assert_same_rows, sorted_rows


def test_position_history_reconstructs_snapshots(spark, odd_data):
    intervals_df = positions.position_history(spark, odd_data)
    market = Market.from_folder(spark, odd_data)
    for day in (date(2025, 1, 29), date(2025, 2, 25), date(2025, 3, 2)):
        expected_df = market.on(day).balances().distinct()
        assert_same_rows(history.restore_snapshot(intervals_df, day), expected_df)


def test_attribution_matrix_sums_to_attributed_debt(spark, odd_data):
    def sum_by_day(df, column):
        return df.groupBy("day").agg(F.sum(column).alias("usd")).filter("usd > 0")

    matrix_df = reports.debt_attribution(spark, odd_data, stop=date(2025, 3, 2))
    coverage_df = audits.reconcile_attributed_debt(spark, odd_data)
    assert_same_rows(
        sum_by_day(matrix_df, "debt"), sum_by_day(coverage_df, "attributed")
    )


def test_equal_holdings_get_same_decile_regardless_of_row_order(spark):
    day = date(2025, 1, 1)
    prices = {"A": 100.1, "B": 200.2, "C": 300.3, "D": 0.7}
    market = make_market(
        spark,
        balances=[
            balance_row(day, "".join(order), asset, 1)
            for order in permutations(prices)
            for asset in order
        ],
        reserves=[reserve(day, asset, price) for asset, price in prices.items()],
    )
    ranked = sorted_rows(
        deciles.rank_depositors(market.accounts(), []), "deposit_usd", "decile"
    )
    assert len({usd for usd, _ in ranked}) > 1
    assert {decile for _, decile in ranked} == {10}


def test_equal_deposits_have_zero_gini_and_half_holders_is_strict_majority(spark):
    days = [date(2025, 1, count) for count in range(1, 29)]
    market = make_market(
        spark,
        balances=[
            balance_row(day, f"u{n}", "A", 1000) for day in days for n in range(day.day)
        ],
        reserves=[reserve(day, "A", 0.7 + day.day / 97) for day in days],
    )
    for row in sizes.deposit_concentration(market.accounts()).collect():
        assert (row.gini, row.half_holders) == (0, row.accounts // 2 + 1)
        assert row.top_percent_share == pytest.approx(1 / row.accounts)
