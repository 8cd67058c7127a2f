"""Jobs that report market size and the distribution of deposits across assets and accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.market import Market
from lendscope.plans import deciles, history, sizes, sketches, totals
from lendscope.plans.valuation import ACCOUNT_KEY
from lendscope.rules import SNAPSHOT_DAY


def market_totals(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Compute daily accounts, new accounts, deposits, debt and a 7-day moving average of deposits.

    For snapshots before the first 7-day window, only addresses are read, to identify new accounts.
    """
    market = Market.from_folder(spark, data_dir)
    accounts = market.between(
        start, stop, lead_days=totals.DAYS_PER_WEEK - 1
    ).accounts()
    daily_totals = totals.market_totals(accounts, market.between(None, stop).balances())
    return daily_totals.filter(daily_totals.day >= start) if start else daily_totals


def asset_utilization(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Compute daily deposits, utilization and the largest holder's share for each listed asset."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return totals.asset_utilization(
        market.holdings(), market.reserves(), market.symbols()
    )


def deposit_change_breakdown(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Break down each asset's daily change in deposits into inflow, outflow, interest and price."""
    market = Market.from_folder(spark, data_dir).between(start, stop, lead_days=1)
    return history.deposit_change_breakdown(
        market.balances(), market.reserves(), market.calendar()
    )


def interest_margin_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly borrower interest, depositor interest and net margin for each asset."""
    market = Market.from_folder(spark, data_dir)
    return history.interest_margin(
        history.nightly_interest(market.balances(), market.reserves())
    )


def deposit_concentration(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Measure daily deposit concentration: Gini coefficient, top shares, accounts holding half."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return sizes.deposit_concentration(market.accounts())


def deposit_deciles(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Compute each depositor's exact daily decile, both among accounts and among balance rows."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    ranked = deciles.with_account_and_row_deciles(market.accounts(), ["user_address"])
    return ranked.select(
        *ACCOUNT_KEY, "deposit_usd", "position_rows", "decile", "row_decile"
    )


def daily_deposit_quantiles(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Compute the exact decile boundaries of deposit size for each day's depositors."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return deciles.decile_bounds(market.accounts())


def decile_migration(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Count deposit decile transitions from ``start`` (default: the first snapshot) to ``day``."""
    market = Market.from_folder(spark, data_dir)
    start = start or market.balances().agg(F.min("snapshot_day")).first()[0] or day
    return deciles.decile_migration(market.accounts(), start, day)


def approx_deposit_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 20, 30, 40, 50, 60, 70, 80, 90, 99),
) -> DataFrame:
    """Estimate quantiles of deposit size per day and per month, in a single pass."""
    return sketches.deposit_quantiles(
        Market.from_folder(spark, data_dir).accounts(), percents
    )


def approx_deposit_deciles(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Estimate each depositor's daily decile, with a rank error of at most 0.05% of accounts."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return sketches.deposit_deciles(market.accounts())
