"""Deposit and debt size distributions. All metrics cover accounts above the deposit floor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.lending import is_depositor
from lendscope.operators.ranking import compute_running_totals
from lendscope.rules import SIZE_BANDS
from lendscope.storage.workspace import materialize

# Exactly half is not a majority; the epsilon guards against floating-point rounding error.
_MAJORITY_THRESHOLD = 0.5 + 1e-14


def size_distribution(accounts: DataFrame, side: str) -> DataFrame:
    """Count each day's depositors by size band for one ``side``, ``deposit`` or ``debt``."""
    category_column = f"{side}_category"
    return (
        accounts.filter(is_depositor())
        .groupBy("day", SIZE_BANDS.label(f"{side}_usd").alias(category_column))
        .count()
        .select(category_column, "count", "day")
    )


def size_distributions(accounts: DataFrame) -> DataFrame:
    """Compute the deposit and debt distributions in a single pass, labeled by ``side``."""
    side_structs = [
        F.struct(
            F.lit(side).alias("side"), SIZE_BANDS.label(f"{side}_usd").alias("category")
        )
        for side in ("deposit", "debt")
    ]
    depositor_bands = accounts.filter(is_depositor()).select(
        "day", F.inline(F.array(*side_structs))
    )
    return depositor_bands.groupBy("day", "side", "category").count()


def deposit_concentration(accounts: DataFrame) -> DataFrame:
    """Compute the daily Gini coefficient, top shares, and fewest accounts holding a majority."""
    deposits = materialize(accounts.filter(is_depositor()).select("day", "deposit_usd"))
    value = F.col("value")
    tie_count = F.col("weight")
    count_below = F.col("weight_below")
    count = F.col("group_weight")
    total = F.col("group_sum")

    def clamp_to_tie_count(num_needed: Column) -> Column:
        """Clamp the number of accounts still needed between 0 and the number tied at this value."""
        return F.greatest(F.lit(0), F.least(tie_count, num_needed))

    def compute_top_share(num_quantiles: int) -> Column:
        count_above = count - count_below - tie_count
        return (
            F.sum(
                value * clamp_to_tie_count(F.ceil(count / num_quantiles) - count_above)
            )
            / total
        )

    # Over all pairs, a value is added once per smaller value and subtracted once per larger one.
    gini = F.sum(value * tie_count * (2 * count_below + tie_count - count)) / (
        count * total
    )
    sum_above = total - F.col("sum_below") - value * tie_count
    majority_holders = F.sum(
        clamp_to_tie_count(
            F.floor((total * _MAJORITY_THRESHOLD - sum_above) / value) + 1
        )
    )
    return (
        compute_running_totals(deposits, ["day"], F.col("deposit_usd"))
        .groupBy("day", "group_weight", "group_sum")
        .agg(
            gini.alias("gini"),
            compute_top_share(100).alias("top_percent_share"),
            compute_top_share(10).alias("top_tenth_share"),
            majority_holders.alias("half_holders"),
        )
        .withColumnRenamed("group_weight", "accounts")
        .drop("group_sum")
    )
