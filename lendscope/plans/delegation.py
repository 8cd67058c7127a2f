"""Addresses that supply or borrow on behalf of others: routers, managers and related wallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.dates import month_start
from lendscope.functions.lending import is_borrower
from lendscope.operators.graphs import connected_components, find_nearest_sources
from lendscope.operators.joins import find_hot_keys, salted_join
from lendscope.operators.ranking import top_rows
from lendscope.plans.activity import count_of_type
from lendscope.plans.event_patterns import EVENT_KEY
from lendscope.rules import DELEGABLE_EVENTS
from lendscope.storage.workspace import materialize


def get_delegations(actions: DataFrame) -> DataFrame:
    """Return supplies and borrows whose ``sender`` and ``beneficiary`` are non-null and differ."""
    return (
        actions.filter(F.col("event_type").isin(*DELEGABLE_EVENTS))
        .withColumnsRenamed({"user_address": "sender", "on_behalf_of": "beneficiary"})
        .filter(F.col("sender") != F.col("beneficiary"))
    )


def top_delegates(actions: DataFrame, top_n: int) -> DataFrame:
    """Return each month's top senders by distinct beneficiaries. Duplicate rows count once."""
    month = month_start("feed_day").alias("month_start")
    senders = (
        get_delegations(actions)
        .select(month, "sender", "beneficiary", "event_type", *EVENT_KEY)
        .distinct()
        .groupBy("month_start", "sender")
        .agg(
            F.count_distinct("beneficiary").alias("beneficiaries"),
            count_of_type("supply"),
            count_of_type("borrow"),
        )
    )
    event_count = F.col("supplies") + F.col("borrows")
    order = [F.desc("beneficiaries"), event_count.desc(), F.asc("sender")]
    return top_rows(senders, ["month_start"], order, top_n).select(
        "month_start", "place", "sender", "beneficiaries", "supplies", "borrows"
    )


def find_delegation_clusters(actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each address in the delegation graph with its cluster and one day's cluster totals."""
    components = connected_components(_build_edges(actions))
    members = materialize(components.withColumnRenamed("node", "user_address"))
    totals = materialize(
        members.join(accounts, "user_address", "left")
        .groupBy("component")
        .agg(
            F.min("user_address").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.zeroifnull(F.sum("deposit_usd")).alias("cluster_deposit_usd"),
            F.zeroifnull(F.sum("debt_usd")).alias("cluster_debt_usd"),
        )
    )
    hot_keys = find_hot_keys(totals, "component", "cluster_size")
    return salted_join(members, totals, "component", hot_keys).drop("component")


def distance_to_defaulters(actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each reachable address's nearest defaulter and hop count in the delegation graph.

    Defaulters are borrowers with no deposits in ``accounts``, which must cover a single day.
    """
    defaulters = accounts.filter(is_borrower() & (F.col("deposit_usd") == 0))
    sources = defaulters.select(F.col("user_address").alias("node"))
    return find_nearest_sources(_build_edges(actions), sources).select(
        F.col("node").alias("user_address"),
        F.col("hops").cast("int"),
        F.col("source").alias("nearest_defaulter"),
    )


def _build_edges(actions: DataFrame) -> DataFrame:
    return (
        get_delegations(actions)
        .select("sender", "beneficiary")
        .toDF("node", "neighbour")
    )
