"""Jobs that build account-level drill-down tables and position history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendscope.market import Market
from lendscope.plans import activity, attribution, emodes, history
from lendscope.plans.valuation import ACCOUNT_KEY, HOLDING_KEY, with_symbol
from lendscope.storage.sinks import write_parquet
from lendscope.storage.workspace import output_folder


def position_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Write each balance row's deposit and debt in USD (null if unknown), partitioned by day."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    positions = with_symbol(market.positions(), market.symbols())
    values_df = positions.select(*HOLDING_KEY, "symbol", "deposit_usd", "debt_usd")
    folder = output_folder(spark, output_dir)
    return write_parquet(values_df, folder, "position_values", "day", market.period)


def account_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Write each account's daily totals, e-mode and health factor, partitioned by day."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    health_df = market.accounts_with_health().select(
        *ACCOUNT_KEY,
        "emode",
        "deposit_usd",
        "debt_usd",
        "weighted_usd",
        "health_factor"
    )
    rebalanced_df = health_df.hint("rebalance", "day")
    folder = output_folder(spark, output_dir)
    return write_parquet(rebalanced_df, folder, "account_health", "day", market.period)


def emode_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the date intervals during which each account's known e-mode was unchanged."""
    intervals = emodes.build_mode_intervals(
        Market.from_folder(spark, data_dir).emodes()
    )
    return write_parquet(intervals, output_folder(spark, output_dir), "emode_intervals")


def borrower_debt_attribution(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Allocate each debt across collateral assets, per borrower and day."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    allocations = attribution.allocate_debt_to_collateral(market.portfolios())
    return allocations.select(
        *ACCOUNT_KEY, "collateral_asset", "debt_asset", "collateral_share", "debt_usd"
    )


def account_statement(
    spark: SparkSession, data_dir: str, account: str | None = None
) -> DataFrame:
    """Return one account's daily holdings and events, defaulting to the most active account."""
    market = Market.from_folder(spark, data_dir)
    events = market.events()
    if account is None:
        account = activity.find_most_active_account(market.balances(), events)
    return activity.account_statement(market.positions(), events, account)


def position_changes(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Convert full daily snapshots into a change feed of inserted, updated and deleted positions.

    The first day is compared with the last snapshot before ``start``, regardless of its age.
    """
    market = Market.from_folder(spark, data_dir)
    snapshot_ages = (
        [(start - day).days for day in market.calendar().days if day < start]
        if start
        else []
    )
    market = market.between(start, stop, lead_days=min(snapshot_ages, default=0))
    return history.position_changes(market.balances(), market.calendar())


def position_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the snapshots compactly, as intervals during which each position was unchanged."""
    market = Market.from_folder(spark, data_dir)
    intervals = history.position_history(market.balances(), market.calendar())
    return write_parquet(
        intervals, output_folder(spark, output_dir), "position_history"
    )


def accrued_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interest in USD accrued on deposits and debt, per account and month."""
    market = Market.from_folder(spark, data_dir)
    return history.monthly_interest(
        history.nightly_interest(market.balances(), market.reserves())
    )
