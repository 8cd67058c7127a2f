"""USD valuation of events, and money flows by account decile."""

from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.aggregates import sum_if
from lendscope.functions.lending import scaled_tokens
from lendscope.operators.joins import broadcast_if_small
from lendscope.plans.event_patterns import EVENT_KEY
from lendscope.plans.valuation import ACCOUNT_KEY, parse_reserve_terms
from lendscope.storage.workspace import materialize

_FLOW_NAMES = {
    "supply": "supplied_usd",
    "withdraw": "withdrawn_usd",
    "borrow": "borrowed_usd",
    "repay": "repaid_usd",
}


def build_token_prices(balances: DataFrame, reserves: DataFrame) -> DataFrame:
    """Build a daily ``price_usd`` and ``threshold`` lookup, with each asset's maximum ``decimals``.

    The result is materialized so that joins are planned from its own small size, not from an
    estimate based on the balances.
    """
    decimals = balances.groupBy("underlying_asset").agg(
        F.max("decimals").alias("decimals")
    )
    prices = parse_reserve_terms(reserves).select(
        "day", "underlying_asset", "price_usd", "threshold"
    )
    return materialize(prices.join(decimals, "underlying_asset"))


def value_events(
    events: DataFrame, prices: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events and add their ``usd`` value at that day's price; null if unknown.

    Event amounts already include interest, so no index applies. ``keep`` lists extra output columns.
    """
    usd = (scaled_tokens("amount") * F.col("price_usd")).alias("usd")
    return (
        events.join(broadcast_if_small(prices), ["day", "underlying_asset"], "left")
        .select(*EVENT_KEY, *ACCOUNT_KEY, "event_type", usd, *keep)
        .distinct()
    )


def flows_by_decile(
    valued_events: DataFrame, ranked_accounts: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Aggregate valued events by day and by the account's decile in the previous snapshot.

    Unranked accounts go in decile 0. Events are pre-aggregated per day and account before the
    decile join, so a high-volume account contributes one row per day and does not skew the join.
    """
    agg_exprs = {
        "event_count": F.count("*"),
        "unvalued_events": F.count_if(F.col("usd").isNull()),
        "accounts": F.lit(1),
        **{
            name: sum_if(F.col("event_type") == event_type, "usd")
            for event_type, name in _FLOW_NAMES.items()
        },
    }
    deciles = ranked_accounts.select(
        F.col("day").alias("ranked_on"), "user_address", "decile"
    )
    return (
        valued_events.groupBy(*ACCOUNT_KEY)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("ranked_on", _latest_before(F.col("day"), snapshot_days))
        .join(deciles, ["ranked_on", "user_address"], "left")
        .groupBy("day", F.zeroifnull("decile").alias("decile"))
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )


def _latest_before(day: Column, sorted_days: Sequence[date]) -> Column:
    """Return the latest of ``sorted_days`` strictly before ``day``.

    The expression needs only one ``when`` branch per run of consecutive dates.
    """
    latest = F.when(day.isNull(), day)
    indexed_days = enumerate(reversed(sorted_days))
    for _, entries in groupby(
        indexed_days, lambda entry: entry[0] + entry[1].toordinal()
    ):
        run_days = [run_day for _, run_day in entries]
        latest = latest.when(
            day > run_days[-1], F.least(F.date_sub(day, 1), F.lit(run_days[0]))
        )
    return latest
