"""Daily market-wide and per-asset totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.aggregates import max_if
from lendscope.functions.big_integers import exact_sum
from lendscope.functions.lending import is_borrower, is_depositor
from lendscope.functions.numbers import is_digits
from lendscope.plans.valuation import listed_assets, with_symbol

DAYS_PER_WEEK = 7


def market_totals(accounts: DataFrame, balances: DataFrame) -> DataFrame:
    """Compute daily total and new accounts, deposits, debt and 7-day rolling mean deposits."""
    daily = accounts.groupBy("day").agg(
        F.struct(
            F.count("*").alias("accounts"),
            F.count_if(is_depositor()).alias("depositors"),
            F.count_if(is_borrower()).alias("borrowers"),
        ).alias("counts"),
        F.struct(
            *(F.sum(name).alias(name) for name in ("deposit_usd", "debt_usd"))
        ).alias("sums"),
    )
    # Explode each day into the seven trailing windows that contain it; missing days are excluded.
    window_end_days = F.posexplode(
        F.sequence("day", F.date_add("day", DAYS_PER_WEEK - 1))
    )
    is_window_end = F.col("age") == 0
    rolling = (
        daily.select("counts", "sums", window_end_days.alias("age", "day"))
        .groupBy("day")
        .agg(
            max_if(is_window_end, "counts").alias("counts"),
            max_if(is_window_end, "sums").alias("sums"),
            F.avg("sums.deposit_usd").alias("deposit_mean_7d"),
        )
        .filter(F.col("counts").isNotNull())
    )
    first_seen = balances.groupBy("user_address").agg(
        F.min("snapshot_day").alias("day")
    )
    return rolling.join(first_seen.groupBy("day").count(), "day", "left").select(
        "day",
        "counts.*",
        F.zeroifnull("count").alias("new_accounts"),
        "sums.*",
        "deposit_mean_7d",
    )


def asset_utilization(
    holdings: DataFrame, reserves: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Compute daily totals, holder counts, utilization and top depositor share per listed asset."""
    asset_totals = holdings.groupBy("day", "underlying_asset").agg(
        F.sum("deposit_usd").alias("deposit_usd"),
        F.sum("debt_usd").alias("debt_usd"),
        F.count_if(F.col("deposit_usd") > 0).alias("depositors"),
        F.count_if(F.col("debt_usd") > 0).alias("borrowers"),
        F.max("deposit_usd").alias("largest_usd"),
    )
    return (
        with_symbol(listed_assets(reserves), symbols)
        .join(asset_totals, ["day", "underlying_asset"], "left")
        .fillna(0)
        .withColumn("utilization", F.try_divide("debt_usd", "deposit_usd"))
        .withColumn("top_depositor_share", F.try_divide("largest_usd", "deposit_usd"))
        .drop("largest_usd")
    )


def exact_asset_totals(balances: DataFrame) -> DataFrame:
    """Deduplicate balances and sum their scaled amounts per day and asset at full precision."""
    deposit = "scaled_atoken_balance"
    debt = "scaled_variable_debt"
    return (
        balances.drop("decimals")
        .distinct()
        .withColumns(
            {name: F.when(is_digits(name), F.col(name)) for name in (deposit, debt)}
        )
        .groupBy(F.col("snapshot_day").alias("day"), "underlying_asset")
        .agg(
            F.count("*").alias("positions"),
            exact_sum(deposit).alias("scaled_deposits"),
            exact_sum(debt).alias("scaled_debts"),
            (2 * F.count("*") - F.count(deposit) - F.count(debt)).alias("bad_amounts"),
        )
    )
