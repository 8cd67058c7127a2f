"""Data quality checks and reconciliations for the input tables and reports."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.jobs.findings import FindingsReporter
from lendscope.market import Market
from lendscope.period import Period
from lendscope.plans import attribution, deciles, history, quality, totals
from lendscope.rules import HISTORY_START, POSITION_EVENTS, SNAPSHOT_DAY
from lendscope.storage.sinks import write_parquet
from lendscope.storage.workspace import output_folder


def quarantine_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split balances into clean and quarantine tables, and return the quarantined rows.

    A row is quarantined if it cannot be valued or is duplicated. The tables are written to
    ``checked_balances/verdict=clean`` and ``checked_balances/verdict=quarantine``.
    """
    market = Market.from_folder(spark, data_dir)
    quality.require_unique_reserves(market.reserves())
    validated = quality.validate_balances(
        market.balances(), market.reserves()
    ).withColumn(
        "verdict", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    # One partitioned write produces both tables. Sorting by day lets readers skip row groups.
    validated = validated.sortWithinPartitions("verdict", "snapshot_day")
    written = write_parquet(
        validated, output_folder(spark, output_dir), "checked_balances", "verdict"
    )
    return written.filter(F.col("verdict") == "quarantine").select(
        "snapshot_day", "user_address", "underlying_asset", "reason", "copies"
    )


def check_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Check that every position has a liquidation threshold on each snapshot day.

    If ``strict`` is set, raise an error for the first failing day and asset.
    """
    market = Market.from_folder(spark, data_dir).between(start, stop)
    missing = FindingsReporter(
        spark, market, output_folder(spark, output_dir), strict
    ).check_thresholds()
    return quality.check_threshold_completeness(market.balances(), missing)


def feed_calendar_gaps(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    stop: date = SNAPSHOT_DAY,
) -> DataFrame:
    """List the date ranges missing from each feed that reports over the period require."""
    market = Market.from_folder(spark, data_dir)
    daily_feeds = {
        "balances": market.balances().select("snapshot_day"),
        "reserves": market.reserves().select("snapshot_day"),
        "emodes": market.emodes().select("file_day"),
    }
    feed_day_dfs = [df.select(F.lit(feed), "*") for feed, df in daily_feeds.items()]
    events = market.actions().filter(F.col("event_type").isin(*POSITION_EVENTS))
    feed_day_dfs.append(events.select("event_type", "feed_day"))
    required_periods = {
        **dict.fromkeys(daily_feeds, Period(start, stop)),
        **dict.fromkeys(POSITION_EVENTS, Period.lookback(stop)),
    }
    return quality.find_calendar_gaps(
        reduce(DataFrame.union, feed_day_dfs).toDF("feed", "day"), required_periods
    )


def reconcile_balances_with_events(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Reconcile day-over-day balance changes with events, counting matches per day and asset."""
    market = Market.from_folder(spark, data_dir).between(start, stop, lead_days=1)
    return history.reconcile_with_events(
        market.balances(), market.events(), market.calendar()
    )


def reconcile_attributed_debt(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Break down each asset's daily debt into attributed, unbacked and below the borrower floor."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return attribution.attribution_coverage(market.portfolios())


def exact_asset_totals(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    stop: date | None = None,
) -> DataFrame:
    """Sum each asset's daily scaled amounts without rounding, for comparison with the ledger."""
    market = Market.from_folder(spark, data_dir).between(start, stop)
    return totals.exact_asset_totals(market.balances())


def decile_audit_sample(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY, per_decile: int = 25
) -> DataFrame:
    """Draw a reproducible weighted sample from each deposit decile using SHA-256."""
    return deciles.audit_sample(
        Market.from_folder(spark, data_dir).on(day).accounts(), per_decile
    )
