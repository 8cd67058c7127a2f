"""Liquidation risk jobs: at-risk accounts, stress tests and potential losses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendscope.market import Market
from lendscope.plans import (
    attribution,
    cascade,
    deciles,
    emodes,
    health,
    history,
    intraday,
    money_flows,
    stress,
    valuation,
)
from lendscope.rules import AT_RISK_FACTOR, SNAPSHOT_DAY


def daily_health_by_decile(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Count depositors by deposit decile and health band for each snapshot day."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    ranked = deciles.rank_depositors(market.accounts_with_health(), ["health_factor"])
    return health.daily_health_by_decile(ranked)


def health_band_transitions(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Count depositors per day by current and previous-day health band."""
    market = Market.from_folder(spark, data_dir).between(start, stop, lead_days=1)
    return health.band_transitions(market.accounts_with_health())


def liquidation_watchlist(
    spark: SparkSession,
    data_dir: str,
    size: int = 100,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Rank each day's largest borrowers among at-risk or liquidatable depositors."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    candidates = health.filter_possibly_below_factor(
        market.portfolios(), AT_RISK_FACTOR
    )
    return health.build_watchlist(market.with_health(candidates), size)


def unhealthy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each streak of snapshots where a depositor was liquidatable, with its worst metrics."""
    market = Market.from_folder(spark, data_dir)
    candidates = health.filter_possibly_below_factor(market.accounts(), factor=1)
    return health.unhealthy_spells(market.with_health(candidates), market.calendar())


def intraday_health(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Compute each account's deposits, debt and health factor after each of its events.

    Each UTC day starts from the previous day's snapshot, with prices, thresholds and e-modes held
    constant; days without that snapshot are skipped. Events that cannot be valued leave balances
    unchanged. Running totals may go negative, and the factor is null unless debt exceeds 100 USD.
    """
    full_market = Market.from_folder(spark, data_dir)
    market = full_market.between(start, stop, lead_days=1)
    opening_snapshot_days = [
        day for day in market.calendar().days if not stop or day < stop
    ]
    prices = money_flows.build_token_prices(full_market.balances(), market.reserves())
    deltas = intraday.moves(market.events(), prices, opening_snapshot_days)
    return intraday.replay_events(
        market.with_mode(intraday.get_opening_balances(deltas, market.accounts())),
        deltas,
    )


def emode_impact(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Report daily e-mode usage and how many accounts would be liquidatable without it."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return health.emode_impact(market.accounts_with_health())


def emode_switches(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Count accounts per day that switched from one known e-mode to another."""
    emode_log = Market.from_folder(spark, data_dir).between(start, stop).emodes()
    switches = emodes.count_mode_switches(emodes.build_mode_intervals(emode_log))
    return switches.filter(switches.day >= start) if start else switches


def suspected_liquidations(
    spark: SparkSession,
    data_dir: str,
    max_factor: float = AT_RISK_FACTOR,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Infer liquidations, which have no event, from simultaneous drops in debt and collateral.

    The account's health factor must have been below ``max_factor`` on the previous day. Rows where
    ``feeds_complete`` is false come from days with missing events and are inconclusive.
    """
    market = Market.from_folder(spark, data_dir).between(start, stop, lead_days=1)
    losses = history.find_unexplained_losses(
        market.balances(), market.reserves(), market.events(), market.calendar()
    )
    candidates = health.filter_possibly_below_factor(
        valuation.accounts_with_valuation_flag(market.positions()), max_factor
    )
    return history.find_suspected_liquidations(
        losses, market.with_health(candidates), market.events(), max_factor
    )


def price_shock_exposure(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DAY,
    shocks_pct: Sequence[int] = (-50, -30, -10, 10, 30, 50),
) -> DataFrame:
    """Compute the accounts and debt made liquidatable by each single-asset price shock."""
    market = Market.from_folder(spark, data_dir).on(day)
    return stress.shock_exposure(
        market.with_mode(market.holdings()), market.reserves(), shocks_pct
    )


def historical_stress(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DAY,
    start: date | None = None,
) -> DataFrame:
    """Compute the accounts and debt made liquidatable by replaying each past daily price move.

    Unlike single-asset shocks, this preserves the observed co-movement of prices. Scenarios cover
    all recorded day-over-day moves up to ``day``, or only those after ``start`` if it is given.
    """
    market = Market.from_folder(spark, data_dir).on(day)
    reserve_history = market.between(start, day).reserves()
    return stress.replay_price_moves(
        market.with_mode(market.holdings()), reserve_history
    )


def liquidation_cascade(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DAY,
    impacts_pct: Sequence[int] = (10, 30, 50),
) -> DataFrame:
    """List the accounts liquidated in each round as collateral sales push prices down.

    Each price impact is a scenario: the percentage by which an asset's price would fall if all its
    deposits were sold. Debt in that asset also loses value, but liquidations are never reversed.
    """
    market = Market.from_folder(spark, data_dir).on(day)
    return cascade.simulate_liquidation_cascade(
        market.with_mode(market.holdings()), impacts_pct
    )


def liquidation_prices(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Compute the liquidation price of each asset held by a healthy borrower."""
    market = Market.from_folder(spark, data_dir).on(day)
    return stress.liquidation_prices(
        market.with_mode(market.holdings()), market.reserves()
    )


def bad_debt_by_asset(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Sum insolvent accounts' debt and collateral shortfall by day and borrowed asset."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return attribution.bad_debt(market.portfolios())


def debt_at_risk_by_pair(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Compute the daily debt at risk of liquidation for each collateral and debt asset pair."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return attribution.debt_at_risk(market.with_health(market.portfolios()))


def collateral_rank(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Score each day's assets by how much debt they back, directly or through other assets."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return attribution.collateral_rank(market.portfolios(), market.reserves())
