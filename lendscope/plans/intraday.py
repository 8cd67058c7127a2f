"""Intraday account health, computed by replaying events on top of the previous snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import utc_day
from lendscope.functions.lending import is_borrower, weighted_collateral
from lendscope.operators.running import KeyedOrder
from lendscope.plans.event_patterns import EVENT_KEY
from lendscope.plans.money_flows import value_events
from lendscope.plans.valuation import ACCOUNT_KEY
from lendscope.rules import EMODE_THRESHOLD

_SUM_COLUMNS = ("deposit_usd", "debt_usd", "weighted_off_usd", "weighted_on_usd")
_INTRADAY_ORDER = KeyedOrder(ACCOUNT_KEY, EVENT_KEY)


def moves(
    events: DataFrame, prices: DataFrame, snapshot_days: Sequence[date]
) -> DataFrame:
    """Compute the balance deltas of each event on the day after a snapshot; null means no change.

    ``day`` is the snapshot day, whose prices and thresholds apply. Events are deduplicated.
    """
    next_day_events = events.withColumn(
        "day", F.date_sub(utc_day("block_time"), 1)
    ).filter(F.col("day").isin(list(snapshot_days)))
    event_type = F.col("event_type")
    usd = F.col("usd")
    deposit_delta = F.when(event_type == "supply", usd).when(
        event_type == "withdraw", -usd
    )
    return value_events(next_day_events, prices, keep=["threshold"]).select(
        *ACCOUNT_KEY,
        *EVENT_KEY,
        deposit_delta.alias("deposit_usd"),
        F.when(event_type == "borrow", usd)
        .when(event_type == "repay", -usd)
        .alias("debt_usd"),
        (F.col("threshold") * deposit_delta).alias("weighted_off_usd"),
        (EMODE_THRESHOLD * deposit_delta).alias("weighted_on_usd"),
    )


def get_opening_balances(deltas: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up the snapshot totals for each day and account in ``moves``; null if it has none."""
    active_accounts = deltas.select(*ACCOUNT_KEY).distinct()
    return active_accounts.join(
        accounts.select(*ACCOUNT_KEY, *_SUM_COLUMNS), list(ACCOUNT_KEY), "left"
    )


def replay_events(
    opening_balances: DataFrame, deltas: DataFrame, stretches: int | None = None
) -> DataFrame:
    """Compute each account's running totals and health factor after every event.

    ``opening_balances`` is the output of ``get_opening_balances`` with ``emode`` added. It is
    unioned in as the first row of each account's day rather than joined to every event, which
    avoids join skew on high-volume accounts. ``stretches`` affects only parallelism.
    """
    partitioned_rows = _INTRADAY_ORDER.split(
        deltas.unionByName(opening_balances, allowMissingColumns=True), stretches
    )
    running_totals = _INTRADAY_ORDER.before(
        partitioned_rows,
        sums={f"earlier_{name}": F.col(name) for name in _SUM_COLUMNS},
        maxima={"emode": F.col("emode")},
    )
    factor = F.when(is_borrower(), F.col("weighted_usd") / F.col("debt_usd"))
    return (
        running_totals.filter(F.col("block_number").isNotNull())
        .withColumns(
            {
                name: F.col(f"earlier_{name}") + F.zeroifnull(name)
                for name in _SUM_COLUMNS
            }
        )
        .withColumns(
            {"day": F.date_add("day", 1), "weighted_usd": weighted_collateral()}
        )
        .select(*EVENT_KEY, *ACCOUNT_KEY, "deposit_usd", "debt_usd", "weighted_usd")
        .withColumn("health_factor", factor)
    )
