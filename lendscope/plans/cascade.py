"""Liquidation cascades: selling liquidated collateral lowers prices and triggers more liquidations.

The only state passed between rounds is a price level per asset. An account's outcome depends only
on its holdings and the price path, so accounts are materialized up front and never reshuffled or
rewritten. Each round is a single scan that collects one sum per scenario and listed asset.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.lending import health_factor, is_depositor, weighted_collateral
from lendscope.storage.workspace import materialize, release

# Asset prices per round, as fractions of the initial prices. Missing assets default to 1.
PricePath = list[dict[str, float]]

# Accounts whose safety margin is below this fraction of their collateral are treated as exposed.
_ROUNDING_TOLERANCE = 1e-9


def simulate_liquidation_cascade(
    holdings: DataFrame, impacts_pct: Sequence[int]
) -> DataFrame:
    """Return liquidated depositors per price impact, with the round and health factor at liquidation.

    ``holdings`` must cover a single day and include ``emode``. A price impact is the percentage by
    which an asset's price would fall if all its deposits were sold. A scenario ends at the first
    round with no new liquidations.
    """
    if not all(0 <= impact <= 100 for impact in impacts_pct):
        raise ValueError(
            f"price impacts must lie between 0 and 100, not {list(impacts_pct)}"
        )
    depositors = materialize(_aggregate_depositors(holdings))
    total_deposits = dict(_deposits_by_asset(depositors).collect())
    lowest_price = (1 - max(impacts_pct, default=0) / 100) * (1 - _ROUNDING_TOLERANCE)
    is_exposed = F.col("weighted_usd") * lowest_price < F.col("debt_usd")
    exposed = materialize(depositors.filter(is_exposed))
    release(depositors)

    paths: dict[int, PricePath] = {impact: [{}] for impact in impacts_pct}
    sold_shares = {impact: Counter() for impact in paths}
    active_paths = paths
    while active_paths:
        sales = _deposits_by_asset(
            _find_newly_liquidated(exposed, active_paths), "impact_pct"
        ).collect()
        for impact, asset, sold_usd in sales:
            sold_shares[impact][asset] += sold_usd / total_deposits[asset]
        active_paths = {sale.impact_pct: paths[sale.impact_pct] for sale in sales}
        for impact, path in active_paths.items():
            shares = sold_shares[impact].items()
            path.append(
                {asset: 1 - min(share, 1) * impact / 100 for asset, share in shares}
            )
    return _find_all_liquidated(exposed, paths)


def _aggregate_depositors(holdings: DataFrame) -> DataFrame:
    """Return each depositor's totals and a ``legs`` array with at most one entry per listed asset."""
    amount_columns = ("deposit_usd", "debt_usd", "weighted_usd")
    legs = F.sort_array(F.collect_list(F.struct("underlying_asset", *amount_columns)))
    return (
        holdings.dropna(subset="underlying_asset")
        .withColumn("weighted_usd", weighted_collateral())
        .groupBy("user_address")
        .agg(*(F.sum(name).alias(name) for name in amount_columns), legs.alias("legs"))
        .filter(is_depositor())
    )


def _deposits_by_asset(accounts: DataFrame, *group_by: str) -> DataFrame:
    deposits = accounts.select(*group_by, F.inline("legs")).filter(
        F.col("deposit_usd") > 0
    )
    return deposits.groupBy(*group_by, "underlying_asset").agg(F.sum("deposit_usd"))


def _find_newly_liquidated(
    accounts: DataFrame, paths: Mapping[int, PricePath]
) -> DataFrame:
    """Return accounts whose health factor first drops below 1 in a price path's latest round."""
    path = _scenario_price_path(paths)
    is_liquidatable = _health_factor_at_prices(F.element_at(path, -1)) < 1
    was_liquidated = F.exists(
        F.slice(path, 1, F.size(path) - 1),
        lambda prices: _health_factor_at_prices(prices) < 1,
    )
    return _explode_scenarios(accounts, paths).filter(is_liquidatable & ~was_liquidated)


def _find_all_liquidated(
    accounts: DataFrame, paths: Mapping[int, PricePath]
) -> DataFrame:
    liquidation_round = F.array_position(
        F.transform("factors", lambda factor: factor < 1), True
    )
    return (
        _explode_scenarios(accounts, paths)
        .withColumn(
            "factors",
            F.transform(_scenario_price_path(paths), _health_factor_at_prices),
        )
        .withColumn("round_no", liquidation_round.cast("int"))
        .filter(F.col("round_no") > 0)
        .select(
            "impact_pct",
            "user_address",
            "round_no",
            F.get("factors", F.col("round_no") - 1).alias("health_factor"),
            "deposit_usd",
            "debt_usd",
        )
    )


def _explode_scenarios(
    accounts: DataFrame, paths: Mapping[int, PricePath]
) -> DataFrame:
    return accounts.withColumn(
        "impact_pct", F.explode(F.lit(sorted(paths)).cast("array<int>"))
    )


def _scenario_price_path(paths: Mapping[int, PricePath]) -> Column:
    """Look up a row's scenario price path. JSON encoding keeps all paths in one plan literal."""
    paths_by_impact = F.from_json(
        F.lit(json.dumps(paths)), "map<string, array<map<string, double>>>"
    )
    return paths_by_impact[F.col("impact_pct").cast("string")]


def _health_factor_at_prices(prices: Column) -> Column:
    """Compute an account's health factor at one round's prices."""

    def sum_repriced(amount_field: str) -> Column:
        def add_leg(acc: Column, leg: Column) -> Column:
            price = F.coalesce(
                F.try_element_at(prices, leg["underlying_asset"]), F.lit(1.0)
            )
            return acc + leg[amount_field] * price

        return F.aggregate("legs", F.lit(0.0), add_leg)

    return health_factor(sum_repriced("weighted_usd"), sum_repriced("debt_usd"))
