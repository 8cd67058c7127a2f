"""Test the liquidation cascade against hand-calculated values and a reference implementation."""

from itertools import count

import pytest
from pytest import approx

from lendscope.jobs import risk
from tests.builders import arrow_table, balance_row, reserve, write_market
from tests.comparison import assert_same_rows, query, sorted_rows
from tests.worked_example import DAY_1


def _run_cascade(spark, directory, holdings, impacts):
    data_dir = write_market(
        directory,
        balances=[balance_row(DAY_1, *row) for row in holdings],
        reserves=[reserve(DAY_1, asset) for asset in {row[1] for row in holdings}],
    )
    return risk.liquidation_cascade(spark, data_dir, DAY_1, impacts)


def test_liquidation_propagates_and_is_irreversible(spark, tmp_path):
    holdings = [
        # Liquidated in round 1, but would be healthy again after B drops 50% and A drops 25%.
        ("first", "A", 1000),
        ("first", "B", 0, 1000),
        # Holds another quarter of A, and all of B.
        ("second", "A", 1000),
        ("second", "B", 150),
        ("second", "C", 0, 1000),
        ("saver", "A", 2000),
        # Below the minimum deposit, so excluded from both liquidations and A's total deposits.
        ("dust", "A", 99),
        ("dust", "C", 0, 500),
    ]
    assert sorted_rows(_run_cascade(spark, tmp_path, holdings, [10, 50])) == [
        (10, "first", 1, approx(0.95), approx(1000), approx(1000)),
        (50, "first", 1, approx(0.95), approx(1000), approx(1000)),
        (
            50,
            "second",
            2,
            approx(0.95 * (875 + 150) / 1000),
            approx(1150),
            approx(1000),
        ),
    ]


def test_long_cascade_runs_to_convergence(spark, tmp_path):
    # Each account shares an asset with the next and becomes unhealthy when its price drops.
    holdings = [
        row
        for n in range(40)
        for row in (
            (f"u{n:02}", f"A{n}", 500),
            (f"u{n:02}", f"A{n + 1}", 500),
            (f"u{n:02}", "debt", 0, 940 if n else 1000),
        )
    ]
    liquidated_df = _run_cascade(spark, tmp_path, holdings, [30])
    assert sorted_rows(liquidated_df, "user_address", "round_no") == [
        (f"u{n:02}", n + 1) for n in range(40)
    ]


@pytest.mark.parametrize("source", ["small_data", "odd_data"])
def test_cascade_matches_reference_implementation(spark, request, source):
    data_dir = request.getfixturevalue(source)
    impacts = (0, 10, 30, 50, 90)
    expected = []
    holdings = query("FROM weighted_holdings WHERE day = '2025-03-01'", data_dir)
    holdings = holdings[
        holdings.groupby("user_address").deposit_usd.transform("sum") > 100
    ]
    totals = holdings.groupby("user_address")[["deposit_usd", "debt_usd"]].sum()
    for impact in impacts:
        liquidated = set()
        for round_no in count(1):
            sold = holdings.assign(
                sold=holdings.deposit_usd * holdings.user_address.isin(liquidated)
            )
            sold = sold.groupby("underlying_asset")[["sold", "deposit_usd"]].transform(
                "sum"
            )
            price_factor = 1 - (sold.sold / sold.deposit_usd).fillna(0) * impact / 100
            repriced = holdings[["weighted_usd", "debt_usd"]].mul(price_factor, axis=0)
            repriced = (
                repriced.groupby(holdings.user_address).sum().drop(list(liquidated))
            )
            health_factors = (repriced.weighted_usd / repriced.debt_usd).loc[
                lambda x: x < 1
            ]
            if health_factors.empty:
                break
            liquidated.update(health_factors.index)
            expected += [
                (impact, account, round_no, health_factor, *totals.loc[account])
                for account, health_factor in health_factors.items()
            ]

    key_types = {"impact_pct": "int", "user_address": "string", "round_no": "int"}
    measure_types = dict.fromkeys(
        ("health_factor", "deposit_usd", "debt_usd"), "double"
    )
    actual_df = risk.liquidation_cascade(spark, data_dir, impacts_pct=impacts)
    assert_same_rows(actual_df, arrow_table(expected, **key_types, **measure_types))


def test_rejects_price_impact_above_100_percent(spark, no_data):
    with pytest.raises(ValueError, match="between 0 and 100"):
        risk.liquidation_cascade(spark, no_data, impacts_pct=[120])
