"""Test jobs against hand-calculated values, mostly using the ``worked_example`` market."""

from datetime import date, timedelta

import pytest
from pytest import approx

from lendscope.jobs import audits, deposits, engagement, learning, positions, risk
from tests.builders import action, balance_row, reserve, utc, write_market
from tests.comparison import assert_same_rows, sorted_rows
from tests.worked_example import DAY_1, DAY_2, worked_example_tables

DAY_3, DAY_4 = date(2024, 1, 3), date(2024, 1, 4)


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("worked"), **worked_example_tables())


@pytest.fixture(scope="module")
def one_night(tmp_path_factory):
    """Two snapshots: deposits accrue 10%, debts 20%, price goes from 2 to 3. u1 deposits, u2 exits."""
    return write_market(
        tmp_path_factory.mktemp("night"),
        balances=[
            *[balance_row(DAY_1, "u1", "A", 100, 50)] * 2,
            balance_row(DAY_1, "u2", "A", 10),
            balance_row(DAY_2, "u1", "A", 130, 50),
        ],
        reserves=[
            reserve(DAY_1, "A", 2.0),
            reserve(DAY_2, "A", 3.0, earning=11 * 10**26, owing=12 * 10**26),
        ],
        actions=[
            action(utc(2024, 1, 2, 9), "supply", account, 1) for account in ("u1", "u3")
        ],
    )


def test_accrued_interest(spark, one_night):
    assert sorted_rows(positions.accrued_interest(spark, one_night)) == [
        ("u1", DAY_1, approx(100 * 0.1 * 3), approx(50 * 0.2 * 3), 2),
        ("u2", DAY_1, approx(10 * 0.1 * 3), 0, 1),
    ]


def test_interest_margin(spark, one_night):
    margins_df = deposits.interest_margin_by_asset(spark, one_night)
    assert sorted_rows(margins_df) == [(DAY_1, "A", approx(33), approx(30), approx(-3))]


def test_deposit_change_components_sum_to_total(spark, one_night):
    ((day, _, *components),) = sorted_rows(
        deposits.deposit_change_breakdown(spark, one_night)
    )
    assert (day, components) == (DAY_2, approx([99, 33, 33, 110]))
    assert 99 - 33 + 33 + 110 == approx(130 * 1.1 * 3 - 110 * 2)


def test_reconciles_balance_changes_with_events(spark, one_night):
    assert sorted_rows(audits.reconcile_balances_with_events(spark, one_night)) == [
        (DAY_2, "A", 1, 1, 1)
    ]


def test_emode_switches_ignore_stale_records(spark, worked):
    assert sorted_rows(risk.emode_switches(spark, worked)) == [(DAY_2, 0, 1, 1)]


def test_liquidation_prices(spark, worked):
    prices_df = risk.liquidation_prices(spark, worked, DAY_1).filter(
        "user_address = 'u1'"
    )
    assert sorted_rows(prices_df, "underlying_asset", "liquidation_price") == [
        ("A", approx(2600 / 0.8 / 3)),
        ("B", approx(4800 / 2600)),
    ]


def test_price_shocks(spark, worked):
    """Halving A's price leaves weighted collateral / debt at 2400 / 2600 (u1) and 2530 / 2500 (u2)."""
    exposure_df = risk.price_shock_exposure(spark, worked, DAY_1)
    assert exposure_df.count() == 3 * 6
    assert sorted_rows(exposure_df.filter("accounts > 0")) == [
        ("A", -50, 1, approx(2600))
    ]


def test_historical_stress_replays_price_changes_older_than_a_year(spark, tmp_path):
    """A drops 30% on day 2 and B rises 30% on day 3; "both" is unhealthy only if they coincide."""
    days = [DAY_1 + timedelta(step) for step in range(500)]
    prices = [("A", day, 1.0 if day == DAY_1 else 0.7) for day in days]
    prices += [("B", day, 1.0 if day <= DAY_2 else 1.3) for day in days]
    debts = {"either": 350, "fall": 320, "both": 250, "safe": 100}
    data_dir = write_market(
        tmp_path,
        balances=[balance_row(days[-1], account, "A", 1000) for account in debts]
        + [
            balance_row(days[-1], account, "B", debt=debt)
            for account, debt in debts.items()
        ],
        reserves=[reserve(day, asset, price) for asset, day, price in prices],
        emodes=[(DAY_1, account, 1, 0) for account in debts],
    )
    scenarios = sorted_rows(risk.historical_stress(spark, data_dir, days[-1]))
    assert scenarios[:2] == [
        (DAY_2, 2, approx(670 * 1.3)),
        (DAY_3, 1, approx(350 * 1.3)),
    ]
    assert scenarios[2:] == [(day, 0, 0) for day in days[3:]]


def test_distinguishes_liquidations_from_data_quality_issues(spark, tmp_path):
    """Each account loses 105 of collateral and 100 of debt. The third day's feeds end at noon."""
    loss_day_and_debt = {
        "seized": (DAY_2, 960),
        "repaid": (DAY_2, 960),
        "unreadable": (DAY_2, 960),
        "unpriced": (DAY_2, 960),
        "healthy in the gap": (DAY_3, 500),
        "weak in the gap": (DAY_3, 960),
    }
    days = (DAY_1, DAY_2, DAY_3)
    balances = [
        balance_row(
            day, account, "A", *((1000, debt) if day < loss_day else (895, debt - 100))
        )
        for account, (loss_day, debt) in loss_day_and_debt.items()
        for day in days
        if account != "unreadable" or day == DAY_1
    ]
    balances += [
        balance_row(day, "unreadable", "A", "NaN", "1.5e+21") for day in days[1:]
    ]
    balances += [balance_row(day, "unpriced", "B", 10**6) for day in days]
    timestamps = [
        utc(2024, 1, 2) + timedelta(minutes=20 * step) for step in range(3 * 36)
    ]
    events = [*((ts, "bot") for ts in timestamps), (timestamps[0], "repaid")]
    data_dir = write_market(
        tmp_path,
        balances=balances,
        reserves=[
            reserve(day, *quote) for day in days for quote in (("A", 1.0), ("B", None))
        ],
        actions=[
            action(ts, kind, account, 1)
            for ts, account in events
            for kind in ("repay", "withdraw")
        ],
    )
    expected = [
        (DAY_2, "seized", approx(100), approx(105), approx(950 / 960), True),
        (DAY_3, "weak in the gap", approx(100), approx(105), approx(950 / 960), False),
    ]
    assert sorted_rows(risk.suspected_liquidations(spark, data_dir)) == expected
    assert (
        sorted_rows(risk.suspected_liquidations(spark, data_dir, start=DAY_3))
        == expected[1:]
    )


def test_unhealthy_period_spans_missing_snapshot_and_ends_on_recovery(spark, tmp_path):
    debts = {
        date(2024, 1, day): debt
        for day, debt in ((1, 1000), (3, 1900), (4, 950), (5, 951))
    }
    data_dir = write_market(
        tmp_path,
        balances=[
            balance_row(day, "u1", "A", 1000, debt) for day, debt in debts.items()
        ],
        reserves=[reserve(day, "A") for day in debts],
    )
    assert sorted_rows(risk.unhealthy_spells(spark, data_dir)) == [
        ("u1", DAY_1, DAY_3, 2, approx(0.5), approx(1900)),
        ("u1", date(2024, 1, 5), date(2024, 1, 5), 1, approx(950 / 951), approx(951)),
    ]


def test_shortfall_is_allocated_in_proportion_to_debt(spark, tmp_path):
    holdings = [("short", "A", 200, 100), ("short", "B", 0, 300), ("even", "A", 50, 50)]
    data_dir = write_market(
        tmp_path,
        balances=[balance_row(DAY_1, *row) for row in holdings],
        reserves=[reserve(DAY_1, asset) for asset in "AB"],
    )
    assert sorted_rows(risk.bad_debt_by_asset(spark, data_dir)) == [
        (DAY_1, "A", 1, approx(100), approx(50)),
        (DAY_1, "B", 1, approx(300), approx(150)),
    ]


def test_decile_migration_tracks_two_accounts_swapping_deciles(spark, worked):
    assert sorted_rows(deposits.decile_migration(spark, worked, day=DAY_2)) == [
        approx(row)
        for row in [(1, 1, 1, 1100, 1100), (4, 7, 1, 4400, 3300), (7, 4, 1, 6000, 3000)]
    ] + [approx((10, 10, 1, 40000, 20000))]


def test_cohort_retention_includes_inactive_months(spark, tmp_path):
    activity = [("u1", 1), ("u1", 1), ("u2", 1), ("u1", 3), ("u3", 3)]
    actions = [
        action(utc(2024, month, 9), "repay", account, 1) for account, month in activity
    ]
    assert sorted_rows(
        engagement.cohort_retention(spark, write_market(tmp_path, actions=actions))
    ) == [
        (DAY_1, 0, 2, 2, 1),
        (DAY_1, 1, 2, 0, 0),
        (DAY_1, 2, 2, 1, 0.5),
        (date(2024, 3, 1), 0, 1, 1, 1),
    ]


def test_association_rule_confidence_and_lift(spark, tmp_path):
    baskets = list(enumerate(["AB", "AB", "AC", "BC"]))
    data_dir = write_market(
        tmp_path,
        balances=[
            balance_row(DAY_1, f"u{index}", basket[0], 900) for index, basket in baskets
        ]
        + [
            balance_row(DAY_1, f"u{index}", basket[1], debt=200)
            for index, basket in baskets
        ],
        reserves=[reserve(DAY_1, asset) for asset in "ABC"],
    )
    rules_df = learning.asset_basket_rules(spark, data_dir, DAY_1)
    assert sorted_rows(rules_df) == [("A", "B", 2, approx(2 / 3), approx(2 / 3 / 0.5))]


@pytest.mark.parametrize(
    "job", [risk.health_band_transitions, risk.emode_impact, deposits.asset_utilization]
)
def test_single_day_run_matches_same_day_of_full_run(spark, worked, job):
    expected_df = job(spark, worked).filter(f"day = '{DAY_2}'")
    assert_same_rows(job(spark, worked, start=DAY_2, stop=DAY_2), expected_df)


def test_incremental_write_preserves_other_day_partitions(spark, worked, tmp_path):
    positions.account_health(spark, worked, str(tmp_path), stop=DAY_1)
    assert (
        positions.account_health(spark, worked, str(tmp_path), start=DAY_2).count() == 5
    )
    assert spark.read.parquet(f"{tmp_path}/account_health").count() == 10
