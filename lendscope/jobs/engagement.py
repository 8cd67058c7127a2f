"""Jobs that report account activity and delegation between accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions.dates import utc_day
from lendscope.market import Market
from lendscope.period import Period
from lendscope.plans import activity, deciles, delegation, loans, money_flows, sketches
from lendscope.rules import LOOKBACK_DAYS, SNAPSHOT_DAY
from lendscope.storage.sinks import write_parquet
from lendscope.storage.workspace import output_folder


def rolling_activity_distribution(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Count each day's depositors by transaction frequency in the preceding lookback window."""
    market = Market.from_folder(spark, data_dir)
    events = market.events(market.between(start, stop, lead_days=LOOKBACK_DAYS).period)
    return activity.rolling_activity(market.between(start, stop).accounts(), events)


def event_mix_by_decile(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Count events by deposit decile and event type over the lookback window before ``day``."""
    market = Market.from_folder(spark, data_dir).on(day)
    ranked = deciles.rank_depositors(market.accounts(), ["user_address"])
    return activity.event_mix(ranked, market.events(Period.lookback(day)))


def daily_money_flows(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Sum the USD supplied, withdrawn, borrowed and repaid per day and deposit decile.

    Each event is counted once, on the UTC date of its block. Deciles come from the latest snapshot
    before that date, so same-day flows cannot affect them. Unranked accounts get decile 0.
    """
    market = Market.from_folder(spark, data_dir)
    period = Period.within(start, stop)
    events = market.events().withColumn("day", utc_day("block_time"))
    if start or stop:
        events = events.filter(period.covers("day"))
    snapshots = market.calendar().days
    prior_snapshot_day = max(
        (day for day in snapshots if day < period.start), default=None
    )
    accounts = market.between(prior_snapshot_day, stop).accounts()
    ranked = deciles.rank_depositors(accounts, ["user_address"])
    prices = money_flows.build_token_prices(market.balances(), market.reserves())
    return money_flows.flows_by_decile(
        money_flows.value_events(events, prices), ranked, snapshots
    )


def loan_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match repayments to borrows (FIFO) and return each loan's close time and outstanding balance.

    Amounts are exact up to 78 digits. No interest accrues, and overpayments beyond the loans open
    at the time are not carried forward to later loans.
    """
    return loans.compute_loan_lifetimes(Market.from_folder(spark, data_dir).events())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for account cohorts defined by their first active month."""
    return activity.cohort_retention(Market.from_folder(spark, data_dir).events())


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_days: Sequence[int] = (1, 30, LOOKBACK_DAYS + 1),
) -> DataFrame:
    """Estimate active account counts over trailing windows from daily sketches.

    The sketches are written to ``daily_activity`` for use by ``sketches.estimate_period_activity``.
    """
    events = Market.from_folder(spark, data_dir).events()
    path = output_folder(spark, output_dir)
    daily_sketches = write_parquet(
        sketches.daily_activity_sketches(events), path, "daily_activity"
    )
    return sketches.estimate_trailing_activity(daily_sketches, window_days)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with 1% or more of a month's events, without counting every account."""
    return sketches.find_heavy_hitters(Market.from_folder(spark, data_dir).events())


def top_delegates(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Rank each month's senders by how many other accounts they supply or borrow for."""
    return delegation.top_delegates(Market.from_folder(spark, data_dir).actions(), size)


def delegation_clusters(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Find the connected components of the delegation graph and their totals on ``day``."""
    market = Market.from_folder(spark, data_dir).on(day)
    return delegation.find_delegation_clusters(market.actions(), market.accounts())


def delegation_distance(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Count the delegation hops between each address and a borrower with no deposits on ``day``."""
    market = Market.from_folder(spark, data_dir).on(day)
    return delegation.distance_to_defaulters(market.actions(), market.accounts())
