"""Account activity metrics.

Events are attributed to the account whose position they change, not to the sender. A single
automated account can heavily skew the data, so events are aggregated before any join or window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.dates import month_start
from lendscope.functions.lending import credited_account, is_depositor
from lendscope.operators.shares import share_of_group
from lendscope.period import Period
from lendscope.plans.valuation import holdings
from lendscope.rules import ACTIVITY_BANDS, LOOKBACK_DAYS, POSITION_EVENTS

_COUNT_NAMES = {
    "supply": "supplies",
    "borrow": "borrows",
    "withdraw": "withdrawals",
    "repay": "repayments",
}


def get_credited_events(actions: DataFrame, period: Period | None = None) -> DataFrame:
    """Return events that change a known account's position, with that account as ``user_address``."""
    period_actions = actions.filter(period.covers("feed_day")) if period else actions
    return (
        period_actions.filter(F.col("event_type").isin(*POSITION_EVENTS))
        .withColumn("user_address", credited_account())
        .filter(F.col("user_address").isNotNull())
        .drop("on_behalf_of")
    )


def interaction_counts(events: DataFrame) -> DataFrame:
    """Count credited events per account, including duplicate rows."""
    return events.groupBy("user_address").count()


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count credited ``events`` per account and feed ``day``, omitting days without events."""
    return events.groupBy("user_address", F.col("feed_day").alias("day")).agg(
        F.count("*").alias("events")
    )


def activity_by_decile(ranked: DataFrame, counts: DataFrame) -> DataFrame:
    """Count one day's ranked accounts by decile and activity band, using ``interaction_counts``."""
    return (
        ranked.join(counts, "user_address", "left")
        .fillna(0, "count")
        .groupBy("decile", ACTIVITY_BANDS.label("count").alias("category"))
        .count()
        .withColumn("count_ratio", share_of_group("count", ["decile"]))
    )


def event_mix(ranked: DataFrame, events: DataFrame) -> DataFrame:
    """Return event counts by type and median events per account for each of one day's deciles."""
    count_columns = list(_COUNT_NAMES.values())
    counts = events.groupBy("user_address").agg(
        F.count("*").alias("events"),
        *(count_of_type(event_type) for event_type in _COUNT_NAMES),
    )
    # The median buffers one counter per distinct count, which is at most sqrt(2n) for n events.
    return (
        ranked.join(counts, "user_address", "left")
        .fillna(0, ["events", *count_columns])
        .groupBy("decile")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("events") == 0).alias("idle_accounts"),
            *(F.sum(name).alias(name) for name in count_columns),
            F.median("events").alias("median_events"),
        )
    )


def count_of_type(event_type: str) -> Column:
    """Count a group's events of the given type, aliased to the type's plural name."""
    return F.count_if(F.col("event_type") == event_type).alias(_COUNT_NAMES[event_type])


def rolling_activity(
    accounts: DataFrame, events: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each day's depositors by activity band over a lookback window ending on that day.

    Each day's event count is added to the account's running total on that day and subtracted when
    it leaves the window. This needs one ordered pass per account instead of a range join.
    """
    day, count = F.col("day"), F.col("events")
    count_deltas = F.stack(
        F.lit(2), day, count, F.date_add(day, lookback_days + 1), -count
    )
    changes = count_daily_events(events).select(
        "user_address", count_deltas.alias("day", "change")
    )
    snapshots = accounts.filter(is_depositor()).select("user_address", "day")
    running_window = Window.partitionBy("user_address").orderBy("day")
    return (
        snapshots.unionByName(changes, allowMissingColumns=True)
        .withColumn("events", F.zeroifnull(F.sum("change").over(running_window)))
        .filter(F.col("change").isNull())
        .groupBy("day", ACTIVITY_BANDS.label("events").alias("category"))
        .agg(F.count("*").alias("accounts"))
        .withColumn("share", share_of_group("accounts", ["day"]))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention, with accounts grouped into cohorts by first active month."""
    active_months = events.select(
        "user_address", month_start("feed_day").alias("month")
    )
    cohorts = (
        active_months.groupBy("user_address")
        .agg(F.collect_set("month").alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "active"
            )
        )
        .withColumn("last_month", active_months.agg(F.max("month")).scalar())
    )
    cohort_age = F.months_between("last_month", "cohort_month").cast("int")
    cohort_size = F.col("active")[F.col("cohort_month")]
    active_count = F.zeroifnull(
        F.col("active")[F.add_months("cohort_month", "months_since")]
    )
    return cohorts.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), cohort_age))
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_count.alias("active_accounts"),
        (active_count / cohort_size).alias("retention"),
    )


def find_most_active_account(balances: DataFrame, events: DataFrame) -> str | None:
    """Return the account in ``balances`` with the most events, breaking ties by lowest address."""
    holders = balances.select("user_address").distinct()
    event_counts = holders.join(interaction_counts(events), "user_address", "left")
    most_active = event_counts.orderBy(
        F.desc_nulls_last("count"), "user_address"
    ).first()
    return most_active.user_address if most_active else None


def account_statement(
    positions: DataFrame, events: DataFrame, account: str | None
) -> DataFrame:
    """Return one account's holdings by day and asset, with collateral shares and event counts."""
    matches_account = F.col("user_address") == F.lit(account)
    counts = (
        events.filter(matches_account)
        .groupBy(F.col("feed_day").alias("day"), "underlying_asset")
        .count()
    )
    return (
        holdings(positions.filter(matches_account))
        .join(counts, ["day", "underlying_asset"], "left")
        .select(
            "user_address",
            "day",
            "underlying_asset",
            "deposit_usd",
            "debt_usd",
            share_of_group("deposit_usd", ["day"]).alias("collateral_share"),
            F.zeroifnull("count").alias("event_count"),
        )
    )
