"""Low-cost approximate aggregates with known error bounds, using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import month_start
from lendscope.functions.lending import is_depositor
from lendscope.operators.joins import broadcast_if_small
from lendscope.period import Period
from lendscope.plans.deciles import DECILES, deposit_size, with_decile
from lendscope.storage.workspace import materialize

# A quantile's rank error is at most 1/2000 of the observations.
_QUANTILE_ACCURACY = 2_000

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Tracking this many accounts keeps each count's error within 0.05% of all events.
_MAX_TRACKED_ACCOUNTS = 10_000

# A heavy hitter has at least 1% of a month's events. The reporting threshold is slightly lower to
# allow for sketch error, so no heavy hitter is missed.
_MIN_REPORTED_SHARE = 0.0075


def deposit_quantiles(accounts: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate deposit quantiles across depositors, per day and pooled per month."""
    periods = F.stack(
        F.lit(2), F.lit("day"), F.col("day"), F.lit("month"), month_start("day")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("deposit_usd", fractions, _QUANTILE_ACCURACY)
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        accounts.filter(is_depositor())
        .select("deposit_usd", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(F.count("*").alias("observations"), estimates.alias("estimates"))
        .select("*", F.explode(estimates_by_percentile).alias("pct", "estimate_usd"))
        .select("grain", "period_start", "pct", "observations", "estimate_usd")
    )


def deposit_deciles(accounts: DataFrame) -> DataFrame:
    """Assign each day's depositors to deciles using approximate cut points. Ties share a decile."""
    depositors = materialize(
        accounts.filter(is_depositor()).select("day", "user_address", "deposit_usd")
    )
    fractions = [decile / DECILES for decile in range(1, DECILES)]
    cut_points = F.percentile_approx(
        deposit_size(), fractions, _QUANTILE_ACCURACY
    ).alias("cuts")
    return with_decile(
        depositors, materialize(depositors.groupBy("day").agg(cut_points))
    )


def daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Compute each feed day's exact count of credited events and an HLL sketch of their accounts."""
    return events.groupBy(F.col("feed_day").alias("day")).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(F.xxhash64("user_address"), _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_period_activity(sketches: DataFrame, period: Period) -> DataFrame:
    """Count a period's events and estimate its active accounts from ``daily_activity_sketches``."""
    return _merge_sketches(sketches.filter(period.covers("day")), []).fillna(0)


def estimate_trailing_activity(
    sketches: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Count events and estimate active accounts over trailing windows of each given length.

    Only windows that end on a day present in ``sketches`` are returned.
    """
    window_ends = F.sequence("day", F.date_add("day", F.col("window_days") - 1))
    window_sketches = (
        sketches.withColumn("window_days", F.explode(F.lit(list(window_days))))
        .withColumn("day", F.explode(window_ends))
        .join(broadcast_if_small(sketches.select("day")), "day", "left_semi")
    )
    return _merge_sketches(window_sketches, ["day", "window_days"])


def find_heavy_hitters(events: DataFrame) -> DataFrame:
    """Find accounts with about 1% or more of each month's events, using a frequent-items sketch."""
    # At most this many accounts can reach the reporting threshold, so the top-k limit drops none.
    top_k = int(1 / _MIN_REPORTED_SHARE) * 2
    frequent_accounts = F.expr(
        f"approx_top_k(user_address, {top_k}, {_MAX_TRACKED_ACCOUNTS})"
    )
    return (
        events.groupBy(month_start("feed_day").alias("month_start"))
        .agg(F.count("*").alias("month_events"), frequent_accounts.alias("frequent"))
        .select("*", F.inline("frequent").alias("user_address", "estimated_events"))
        .filter(
            F.col("estimated_events") >= _MIN_REPORTED_SHARE * F.col("month_events")
        )
        .select("month_start", "user_address", "month_events", "estimated_events")
    )


def _merge_sketches(sketches: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*group_columns).agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_accounts"),
    )
