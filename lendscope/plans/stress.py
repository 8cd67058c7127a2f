"""Price stress tests for one day's accounts.

A price move scales only the account's deposit and debt in that asset. Its effect can therefore be
computed from one holding and the account totals, with no work for assets the account does not hold.
All functions expect holdings that include the ``emode`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.lending import health_factor, is_depositor, weighted_collateral
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.snapshots import with_previous_day
from lendscope.plans.valuation import ACCOUNT_KEY, parse_reserve_terms

# Price multipliers outside this range are not worth reporting.
_PLAUSIBLE_MULTIPLIERS = (0.01, 100)

# An account whose headroom is below this fraction of its collateral is not assumed to be safe.
_ROUNDING_TOLERANCE = 1e-9


def shock_exposure(
    holdings: DataFrame, reserves: DataFrame, shocks_pct: Sequence[int]
) -> DataFrame:
    """Summarize the healthy depositors that become liquidatable per listed asset and shock."""
    shock_pct = F.explode(F.lit(list(shocks_pct))).alias("shock_pct")
    price_change = F.col("shock_pct") / 100
    shocked_factor = health_factor(
        F.col("weighted_usd") + price_change * F.col("asset_weighted_usd"),
        F.col("debt_usd") + price_change * F.col("asset_debt_usd"),
    )
    liquidatable = (
        _holdings_with_account_totals(holdings)
        .filter(F.col("health_factor") >= 1)
        .select("*", shock_pct)
        .filter(shocked_factor < 1)
    )
    return _losses(reserves.select("underlying_asset", shock_pct), liquidatable)


def replay_price_moves(holdings: DataFrame, reserve_history: DataFrame) -> DataFrame:
    """Summarize the healthy depositors that each past day's combined price moves would liquidate.

    An asset with no price on that day or the previous one is treated as unchanged. Scenarios are
    evaluated only for accounts that would be liquidatable if each of their assets made its worst
    move at the same time.
    """
    prices = parse_reserve_terms(reserve_history)
    lagged_prices = with_previous_day(
        prices, "underlying_asset", "day", {"opening": "price_usd"}
    )
    price_change = (F.try_divide("price_usd", "opening") - 1).alias("change")
    moves = lagged_prices.select(
        F.col("day").alias("scenario_day"), "underlying_asset", price_change
    ).dropna()
    shocked_factor = health_factor(
        F.col("weighted_usd") + F.sum(F.col("change") * F.col("asset_weighted_usd")),
        F.col("debt_usd") + F.sum(F.col("change") * F.col("asset_debt_usd")),
    )
    moves_by_asset = moves.groupBy("underlying_asset").agg(
        F.collect_list(F.struct("scenario_day", "change")).alias("moves"),
        F.min("change").alias("worst_fall"),
        F.max("change").alias("worst_rise"),
    )
    net_exposure = F.col("asset_weighted_usd") - F.col("asset_debt_usd")
    worst_case_impact = F.least(
        net_exposure * F.col("worst_fall"), net_exposure * F.col("worst_rise"), F.lit(0)
    )
    liquidatable = (
        _holdings_with_account_totals(holdings)
        .filter(F.col("health_factor") >= 1)
        .join(broadcast_if_small(moves_by_asset), "underlying_asset")
        .withColumn(
            "worst_usd", F.sum(worst_case_impact).over(Window.partitionBy(*ACCOUNT_KEY))
        )
        .filter(
            F.col("weighted_usd") * (1 - _ROUNDING_TOLERANCE) + F.col("worst_usd")
            < F.col("debt_usd")
        )
        .select("*", F.inline("moves"))
        .groupBy(*ACCOUNT_KEY, "scenario_day", "weighted_usd", "debt_usd")
        .agg(shocked_factor.alias("shocked_factor"))
        .filter(F.col("shocked_factor") < 1)
    )
    return _losses(moves.select("scenario_day").distinct(), liquidatable)


def liquidation_prices(holdings: DataFrame, reserves: DataFrame) -> DataFrame:
    """Compute the price at which the health factor is 1, per healthy borrower and held asset."""
    headroom = F.col("weighted_usd") - F.col("debt_usd")
    net_exposure = F.col("asset_weighted_usd") - F.col("asset_debt_usd")
    return (
        _holdings_with_account_totals(holdings)
        .filter(F.col("health_factor") > 1)
        .withColumn("multiplier", 1 - F.try_divide(headroom, net_exposure))
        .filter(F.col("multiplier").between(*_PLAUSIBLE_MULTIPLIERS))
        .join(broadcast_if_small(reserves), "underlying_asset")
        .select(
            "user_address",
            "underlying_asset",
            "multiplier",
            (F.col("multiplier") * F.col("price_usd")).alias("liquidation_price"),
        )
    )


def _losses(scenarios: DataFrame, liquidatable: DataFrame) -> DataFrame:
    """Count liquidatable accounts and sum their pre-shock debt per scenario, defaulting to 0."""
    totals = liquidatable.groupBy(*scenarios.columns).agg(
        F.count("*").alias("accounts"), F.sum("debt_usd").alias("debt_usd")
    )
    return scenarios.join(totals, scenarios.columns, "left").fillna(0)


def _holdings_with_account_totals(holdings: DataFrame) -> DataFrame:
    """Return the holdings of depositors with debt, adding account totals to each row."""
    by_account = Window.partitionBy(*ACCOUNT_KEY)
    return (
        holdings.select(
            *ACCOUNT_KEY,
            "underlying_asset",
            weighted_collateral().alias("asset_weighted_usd"),
            F.col("debt_usd").alias("asset_debt_usd"),
            F.sum(weighted_collateral()).over(by_account).alias("weighted_usd"),
            F.sum("deposit_usd").over(by_account).alias("deposit_usd"),
            F.sum("debt_usd").over(by_account).alias("debt_usd"),
        )
        .filter(is_depositor() & (F.col("debt_usd") > 0))
        .withColumn(
            "health_factor", health_factor(F.col("weighted_usd"), F.col("debt_usd"))
        )
    )
