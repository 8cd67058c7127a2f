"""Association rules, clustering and similarity search over one day's portfolios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.aggregates import max_if
from lendscope.functions.lending import is_borrower, is_depositor
from lendscope.operators.kmeans import kmeans
from lendscope.operators.neighbours import find_nearest_neighbours

# Minimum support for a rule, both as a borrower count and as a fraction (1/N) of all borrowers.
_MIN_RULE_ACCOUNTS = 2
_MIN_SUPPORT_DENOMINATOR = 1_000


def mine_association_rules(portfolios: DataFrame) -> DataFrame:
    """Mine borrowers' association rules from one or two collateral assets to a borrowed asset.

    Identical baskets are pre-aggregated, so candidate rules are generated once per distinct basket.
    A null antecedent or consequent is a wildcard, so the same aggregation also yields the totals
    needed for confidence and lift. The number of listed assets bounds the number of rules.
    """
    baskets = (
        portfolios.filter(is_borrower())
        .groupBy(
            F.sort_array("collateral.asset").alias("held"),
            F.sort_array("debts.asset").alias("owed"),
        )
        .count()
    )

    def build_asset_pairs(asset: Column, index: Column) -> Column:
        remaining_assets = F.slice("held", index + 2, F.size("held"))
        return F.transform(
            remaining_assets, lambda other: F.concat(asset, F.lit("+"), other)
        )

    wildcard = F.array(F.lit(None).cast("string"))
    antecedents = F.concat(
        wildcard, "held", F.flatten(F.transform("held", build_asset_pairs))
    )
    support_counts = (
        baskets.withColumn("collateral", F.explode(antecedents))
        .withColumn("debt_asset", F.explode(F.concat(wildcard, "owed")))
        .groupBy("collateral", "debt_asset")
        .agg(F.sum("count").alias("accounts"))
    )
    any_collateral = F.col("collateral").isNull()
    any_debt = F.col("debt_asset").isNull()
    by_collateral = Window.partitionBy("collateral")
    by_debt = Window.partitionBy("debt_asset")
    accounts = F.col("accounts")
    return (
        support_counts.withColumn(
            "holders", max_if(any_debt, "accounts").over(by_collateral)
        )
        .withColumn("confidence", accounts / F.col("holders"))
        .withColumn("borrowers", max_if(any_collateral, "holders").over(by_debt))
        .withColumn("base_rate", max_if(any_collateral, "confidence").over(by_debt))
        .filter(~any_collateral & ~any_debt)
        .filter(
            (accounts >= _MIN_RULE_ACCOUNTS)
            & (accounts * _MIN_SUPPORT_DENOMINATOR >= F.col("borrowers"))
        )
        .select(
            "collateral",
            "debt_asset",
            "accounts",
            "confidence",
            (F.col("confidence") / F.col("base_rate")).alias("lift"),
        )
    )


def find_similar_portfolios(portfolios: DataFrame, count: int) -> DataFrame:
    """Find nearest neighbours by cosine similarity among accounts that both deposit and borrow."""
    vectors = portfolios.filter(is_depositor() & is_borrower()).select(
        F.col("user_address").alias("id"), _portfolio_weights().alias("vector")
    )
    neighbours = find_nearest_neighbours(vectors, count).select(
        "id", "place", "neighbour", "similarity"
    )
    return neighbours.toDF("user_address", "place", "neighbour_address", "similarity")


def segments(portfolios: DataFrame, count: int) -> DataFrame:
    """Return each depositor's weight ``vector``, k-means ``segment`` and centroid ``distance``."""
    vectors = portfolios.filter(is_depositor()).select(
        "user_address", "deposit_usd", _portfolio_weights().alias("vector")
    )
    return kmeans(vectors, count).withColumnRenamed("cluster", "segment")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Compute each segment's account count and mean portfolio weight per side and asset."""
    key_parts = F.split("key", ":", 2)
    weight_totals = (
        segmented.select("segment", F.posexplode("vector"))
        .groupBy("segment", "key")
        .agg(
            F.sum("value").alias("total"),
            F.count_if(F.col("pos") == 0).alias("members"),
        )
    )
    segment_size = F.sum("members").over(Window.partitionBy("segment"))
    return weight_totals.select(
        "segment",
        segment_size.alias("accounts"),
        key_parts[0].alias("side"),
        key_parts[1].alias("underlying_asset"),
        (F.col("total") / segment_size).alias("mean_share"),
    )


def _portfolio_weights() -> Column:
    """Map each ``deposit:<asset>`` and ``debt:<asset>`` to its share of deposits plus debts."""
    total_usd = F.col("deposit_usd") + F.col("debt_usd")

    def build_weight_entries(legs_column: str, side: str) -> Column:
        return F.transform(
            legs_column,
            lambda leg: F.struct(
                F.concat(F.lit(f"{side}:"), leg["asset"]), leg["usd"] / total_usd
            ),
        )

    return F.map_from_entries(
        F.concat(
            build_weight_entries("collateral", "deposit"),
            build_weight_entries("debts", "debt"),
        )
    )
