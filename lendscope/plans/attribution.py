"""Attribution of debt to the collateral that backs it.

Each borrower's debts are allocated across their deposits pro rata by value. Debt without deposits
stays unattributed. Asset pairs are generated only within one portfolio or one day's reserves, so
the fan-out is bounded by the number of listed assets rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.aggregates import sum_if
from lendscope.functions.lending import is_borrower
from lendscope.operators.pagerank import pagerank_by_group
from lendscope.operators.shares import share_of_group, split_pro_rata
from lendscope.plans.deciles import DECILES
from lendscope.plans.valuation import listed_assets, with_symbol
from lendscope.rules import AT_RISK_FACTOR

_ASSET_PAIR_KEY = ("collateral_asset", "debt_asset")


def allocate_debt_to_collateral(portfolios: DataFrame) -> DataFrame:
    """Return the allocated ``debt_usd`` per borrower, collateral asset and borrowed asset."""
    allocations = split_pro_rata(
        portfolios.filter(is_borrower()), "debts", "collateral", "deposit_usd"
    )
    return allocations.drop("debt_usd").withColumnsRenamed(
        {
            "weight_key": "collateral_asset",
            "amount_key": "debt_asset",
            "share": "collateral_share",
            "piece": "debt_usd",
        }
    )


def aggregate_by_asset_pair(
    portfolios: DataFrame, group_by: Sequence[str] = ("day",)
) -> DataFrame:
    """Return the total debt and borrower count for each asset pair that has borrowers."""
    return (
        allocate_debt_to_collateral(portfolios)
        .groupBy(*group_by, *_ASSET_PAIR_KEY)
        .agg(F.sum("debt_usd").alias("debt_usd"), F.count("*").alias("borrowers"))
    )


def build_daily_matrix(
    portfolios: DataFrame, reserves: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Build the daily debt matrix over all ordered pairs of listed assets, including zeros."""
    return _fill_matrix(
        _build_empty_matrix(reserves, symbols),
        aggregate_by_asset_pair(portfolios),
        "day",
    )


def build_decile_matrix(
    ranked: DataFrame, reserves: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Build a debt matrix for each of the ten deciles from one day's portfolios and reserves."""
    all_deciles = F.explode(F.sequence(F.lit(1), F.lit(DECILES)))
    cells = _build_empty_matrix(reserves, symbols).withColumn("decile", all_deciles)
    return _fill_matrix(cells, aggregate_by_asset_pair(ranked, ["decile"]), "decile")


def debt_at_risk(portfolios: DataFrame) -> DataFrame:
    """Return daily debt per asset pair and the portion at risk based on ``health_factor``."""
    is_at_risk = F.col("health_factor") < AT_RISK_FACTOR
    return (
        allocate_debt_to_collateral(portfolios)
        .groupBy("day", *_ASSET_PAIR_KEY)
        .agg(
            F.sum("debt_usd").alias("debt_usd"),
            sum_if(is_at_risk, "debt_usd").alias("at_risk_usd"),
            F.count_if(is_at_risk).alias("at_risk_accounts"),
        )
    )


def attribution_coverage(portfolios: DataFrame) -> DataFrame:
    """Break down each asset's daily debt into the attributed amount and exclusions by reason."""
    has_collateral = F.col("deposit_usd") > 0
    return (
        _explode_debts(portfolios)
        .groupBy("day", "underlying_asset")
        .agg(
            F.sum("owed_usd").alias("total_debt"),
            sum_if(is_borrower() & has_collateral, "owed_usd").alias("attributed"),
            sum_if(is_borrower() & ~has_collateral, "owed_usd").alias("unbacked"),
            sum_if(~is_borrower(), "owed_usd").alias("below_floor"),
            F.count_if(is_borrower() & has_collateral).alias("borrowers"),
        )
    )


def bad_debt(portfolios: DataFrame) -> DataFrame:
    """Return debt in excess of deposits per day and asset, prorated across each account's debts."""
    shortfall = F.col("debt_usd") - F.col("deposit_usd")
    return (
        _explode_debts(portfolios.filter(shortfall > 0))
        .withColumn(
            "uncovered_usd", F.col("owed_usd") * F.try_divide(shortfall, "debt_usd")
        )
        .groupBy("day", "underlying_asset")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("owed_usd").alias("debt_usd"),
            F.sum("uncovered_usd").alias("shortfall_usd"),
        )
    )


def collateral_rank(portfolios: DataFrame, reserves: DataFrame) -> DataFrame:
    """Compute daily PageRank of listed assets, with weighted edges from debt to its collateral."""
    debt_edges = aggregate_by_asset_pair(portfolios).select(
        "day", "debt_asset", "collateral_asset", "debt_usd"
    )
    self_loops = listed_assets(reserves).select("*", "underlying_asset", F.lit(0.0))
    edges = debt_edges.union(self_loops).toDF("day", "source", "target", "weight")
    return pagerank_by_group(edges, "day").withColumnRenamed("node", "underlying_asset")


def _explode_debts(portfolios: DataFrame) -> DataFrame:
    return portfolios.select(
        "*", F.inline("debts").alias("underlying_asset", "owed_usd")
    )


def _build_empty_matrix(reserves: DataFrame, symbols: DataFrame) -> DataFrame:
    assets_with_symbols = with_symbol(listed_assets(reserves), symbols)
    assets = assets_with_symbols.select("day", "underlying_asset", "symbol")
    collateral = assets.toDF("day", "collateral_asset", "symbolFrom")
    return collateral.join(assets.toDF("day", "debt_asset", "symbolTo"), "day")


def _fill_matrix(cells: DataFrame, totals: DataFrame, group_by: str) -> DataFrame:
    filled = cells.join(totals, [group_by, *_ASSET_PAIR_KEY], "left").withColumn(
        "debt", F.zeroifnull("debt_usd")
    )
    return filled.select(
        F.col("collateral_asset").alias("underlyingAssetFrom"),
        F.col("debt_asset").alias("underlyingAssetTo"),
        "symbolFrom",
        "symbolTo",
        "debt",
        group_by,
        share_of_group("debt", [group_by]).alias("debt_ratio"),
        F.concat("symbolFrom", F.lit("=>"), "symbolTo").alias("category"),
    )
