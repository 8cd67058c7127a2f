"""Data quality checks for input that would break or distort the reports."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.errors import DataQualityError
from lendscope.functions.dates import format_feed_date
from lendscope.functions.numbers import is_digits
from lendscope.operators.joins import broadcast_if_small
from lendscope.period import Period
from lendscope.plans.valuation import HOLDING_KEY, parse_reserve_terms

_RESERVE_KEY = ["snapshot_day", "underlying_asset"]


def require_unique_reserves(reserves: DataFrame) -> None:
    """Raise if an asset has duplicate reserves on a day, which would double-count its positions."""
    duplicates = reserves.groupBy(*_RESERVE_KEY).count().filter(F.col("count") > 1)
    first_duplicate = duplicates.orderBy(*_RESERVE_KEY).first()
    if first_duplicate:
        day, asset, row_count = first_duplicate
        raise DataQualityError(f"asset {asset} has {row_count} reserves on {day}")


def validate_balances(balances: DataFrame, reserves: DataFrame) -> DataFrame:
    """Deduplicate balance rows, adding a ``copies`` count and the rejection ``reason``, if any."""
    deduplicated = balances.groupBy(*balances.columns).agg(F.count("*").alias("copies"))
    validated = _with_rejection_reason(
        deduplicated.withColumn("readable", _has_readable_amounts()), reserves
    )
    reason = F.coalesce("reason", F.when(F.col("copies") > 1, "repeated"))
    return validated.select(*deduplicated.columns, reason.alias("reason"))


def count_balances_by_reason(balances: DataFrame, reserves: DataFrame) -> DataFrame:
    """Count balance ``rows`` by day, asset and the ``reason`` they cannot be valued, if any."""
    counts = balances.groupBy(
        *_RESERVE_KEY, _has_readable_amounts().alias("readable")
    ).count()
    return (
        _with_rejection_reason(counts, reserves)
        .select("snapshot_day", "underlying_asset", "reason", "count")
        .toDF("day", "underlying_asset", "reason", "rows")
    )


def count_unlisted_holdings(balances: DataFrame, reserves: DataFrame) -> DataFrame:
    """Count the balance ``rows`` with no matching reserve, by day, account and asset."""
    unlisted_balances = balances.join(
        broadcast_if_small(reserves), _RESERVE_KEY, "left_anti"
    )
    holdings = unlisted_balances.withColumnRenamed("snapshot_day", "day")
    return holdings.groupBy(*HOLDING_KEY).agg(F.count("*").alias("rows"))


def null_thresholds(unlisted_holdings: DataFrame) -> DataFrame:
    """Count the rows missing a liquidation threshold, by day and asset.

    Expects ``count_unlisted_holdings`` with ``emode`` added. Only mode 0 uses the reserve threshold.
    """
    return (
        unlisted_holdings.filter(F.col("emode") == 0)
        .groupBy("day", "underlying_asset")
        .agg(F.sum("rows").alias("rows"))
    )


def check_threshold_completeness(
    balances: DataFrame, missing_thresholds: DataFrame
) -> DataFrame:
    """Return a pass/fail result per snapshot day, given the output of ``null_thresholds``."""
    position_counts = balances.groupBy(F.col("snapshot_day").alias("day")).count()
    failures = missing_thresholds.groupBy("day").agg(
        F.sum("rows").alias("missing"), F.min("underlying_asset").alias("first_asset")
    )
    return position_counts.join(failures, "day", "left").select(
        "day",
        F.col("count").alias("positions"),
        F.zeroifnull("missing").alias("missing"),
        "first_asset",
        F.col("missing").isNull().alias("passed"),
    )


def find_calendar_gaps(
    deliveries: DataFrame, required_periods: Mapping[str, Period]
) -> DataFrame:
    """Find the date ranges in each feed's required period that have no (feed, day) row."""
    one_day = timedelta(1)
    # Sentinel rows just outside each period let leading and trailing gaps be found like any other.
    sentinels = [
        F.struct(F.lit(feed).alias("feed"), F.lit(day).alias("day"))
        for feed, period in required_periods.items()
        for day in (period.start - one_day, period.stop + one_day)
    ]
    is_required = F.lit(False)
    for feed, period in required_periods.items():
        is_required |= (F.col("feed") == feed) & period.covers("day")
    delivered_days = deliveries.filter(is_required).distinct()
    with_sentinels = delivered_days.unionByName(
        deliveries.sparkSession.tvf.inline(F.array(*sentinels))
    )
    next_day = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    return (
        with_sentinels.select(
            "feed",
            F.date_add("day", 1).alias("first_day"),
            F.date_sub(next_day, 1).alias("last_day"),
            (F.datediff(next_day, "day") - 1).alias("missing_days"),
        )
        .filter(F.col("missing_days") > 0)
        .withColumn("first_date_param", format_feed_date("first_day"))
    )


def _has_readable_amounts() -> Column:
    return is_digits("scaled_atoken_balance") & is_digits("scaled_variable_debt")


def _with_rejection_reason(df: DataFrame, reserves: DataFrame) -> DataFrame:
    """Add the first ``reason`` each row cannot be valued. Requires the ``readable`` column."""
    reserve_terms = parse_reserve_terms(reserves).withColumnRenamed(
        "day", "snapshot_day"
    )
    reason = (
        F.when(~F.col("readable"), "bad_amount")
        .when(F.col("listed").isNull(), "no_reserve")
        .when(
            F.col("deposit_index").isNull() | F.col("debt_index").isNull(), "bad_index"
        )
        .when(F.col("price_usd").isNull(), "no_price")
    )
    reserve_lookup = broadcast_if_small(reserve_terms.withColumn("listed", F.lit(True)))
    return df.join(reserve_lookup, _RESERVE_KEY, "left").withColumn("reason", reason)
