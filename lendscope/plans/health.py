"""Health factors and liquidation risk. Reports cover accounts above the deposit floor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.lending import health_factor, is_depositor, weighted_collateral
from lendscope.functions.numbers import round_for_ranking
from lendscope.operators.ranking import top_rows
from lendscope.operators.shares import share_of_group
from lendscope.operators.snapshots import SnapshotCalendar, with_previous_day
from lendscope.rules import AT_RISK_FACTOR, HEALTH_BANDS


def with_health_factor(accounts: DataFrame) -> DataFrame:
    """Add ``weighted_usd`` and ``health_factor`` to accounts. Requires the ``emode`` column."""
    return accounts.withColumn("weighted_usd", weighted_collateral()).withColumn(
        "health_factor", health_factor(F.col("weighted_usd"), F.col("debt_usd"))
    )


def filter_possibly_below_factor(accounts: DataFrame, factor: float) -> DataFrame:
    """Keep accounts below ``factor`` in at least one mode. Only these need an e-mode lookup."""
    worst_case_factor = health_factor(
        F.least("weighted_off_usd", "weighted_on_usd"), F.col("debt_usd")
    )
    return accounts.filter(worst_case_factor < factor)


def health_distribution(accounts: DataFrame) -> DataFrame:
    """Compute the daily count and percentage of depositors in each non-empty health band."""
    counts = _count_bands(accounts.filter(is_depositor()), ["day"])
    percentage = share_of_group("count", ["day"], scale=100)
    return counts.select(
        "category",
        F.col("count").alias("quantity"),
        "day",
        percentage.alias("hf_ratio"),
    )


def daily_health_by_decile(ranked_accounts: DataFrame) -> DataFrame:
    """Compute the count and share of accounts in each non-empty health band, per day and decile."""
    group_columns = ["day", "decile"]
    counts = _count_bands(ranked_accounts, group_columns).withColumn(
        "share", share_of_group("count", group_columns)
    )
    return counts.withColumnRenamed("count", "accounts")


def health_by_decile(ranked_accounts: DataFrame) -> DataFrame:
    """Return ``daily_health_by_decile`` for one day's accounts, in the chart report's schema."""
    report = daily_health_by_decile(ranked_accounts).drop("day")
    return report.withColumnsRenamed({"accounts": "hf", "share": "hf_ratio"})


def band_transitions(accounts: DataFrame) -> DataFrame:
    """Count transitions between numbered health bands across consecutive calendar days."""
    depositor_bands = accounts.filter(is_depositor()).select(
        "day", "user_address", HEALTH_BANDS.number("health_factor").alias("to_band")
    )
    return (
        with_previous_day(
            depositor_bands, "user_address", "day", {"from_band": "to_band"}
        )
        .groupBy("day", "from_band", "to_band")
        .agg(F.count("*").alias("accounts"))
        .withColumn("share", share_of_group("accounts", ["day", "from_band"]))
    )


def liquidation_alerts(accounts: DataFrame) -> DataFrame:
    """Find depositors that are liquidatable but were healthy on the previous calendar day."""
    depositors = accounts.filter(is_depositor())
    return (
        with_previous_day(
            depositors, "user_address", "day", {"previous_factor": "health_factor"}
        )
        .filter((F.col("previous_factor") >= 1) & (F.col("health_factor") < 1))
        .select("day", "user_address", "previous_factor", "health_factor", "debt_usd")
    )


def unhealthy_spells(accounts: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Find each depositor's streaks of consecutive liquidatable snapshots (gaps and islands).

    A day without any snapshot does not break a streak.
    """
    account_window = Window.partitionBy("user_address").orderBy("day")
    return (
        accounts.filter(is_depositor() & (F.col("health_factor") < 1))
        .withColumn("previous_day", F.lag("day").over(account_window))
        .withColumn("resumes", calendar.next_day(F.col("previous_day")) != F.col("day"))
        .withColumn("spell", F.count_if("resumes").over(account_window))
        .groupBy("user_address", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("snapshots"),
            F.min("health_factor").alias("lowest_factor"),
            F.max("debt_usd").alias("peak_debt_usd"),
        )
        .drop("spell")
    )


def build_watchlist(portfolios: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` at-risk depositors by debt, with their largest collateral asset."""
    collateral_sort_keys = F.transform(
        "collateral",
        lambda holding: F.struct(-holding["usd"], holding["asset"].alias("asset")),
    )
    at_risk = portfolios.filter(
        is_depositor() & (F.col("health_factor") < AT_RISK_FACTOR)
    )
    order_by = [round_for_ranking("debt_usd").desc(), F.asc("user_address")]
    return top_rows(at_risk, ["day"], order_by, top_n).select(
        "day",
        "place",
        "user_address",
        "deposit_usd",
        "debt_usd",
        "health_factor",
        F.array_min(collateral_sort_keys)["asset"].alias("main_collateral"),
    )


def emode_impact(accounts: DataFrame) -> DataFrame:
    """Aggregate depositors by day and e-mode status.

    Includes how many are liquidatable and how many would be with e-mode off (mode 0).
    """
    mode = F.col("emode")
    status = F.when(mode == 0, "off").when(mode.isNotNull(), "on").otherwise("unknown")
    factor_if_off = health_factor(F.col("weighted_off_usd"), F.col("debt_usd"))
    return (
        accounts.filter(is_depositor())
        .groupBy("day", status.alias("status"))
        .agg(
            F.count("*").alias("accounts"),
            F.sum("debt_usd").alias("debt_usd"),
            F.count_if(F.col("health_factor") < 1).alias("unhealthy"),
            F.count_if(factor_if_off < 1).alias("unhealthy_if_off"),
        )
    )


def _count_bands(accounts: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return accounts.groupBy(
        *group_columns, HEALTH_BANDS.label("health_factor").alias("category")
    ).count()
