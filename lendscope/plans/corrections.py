"""Deduplication and upserts for records that were refetched or overlap with stored data.

Conflicts are resolved by taking a maximum, so each rule is idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.versions import latest
from lendscope.plans.event_patterns import EVENT_KEY
from lendscope.sources.responses import FETCH_ORDER

_BALANCE_KEY = ("snapshot_day", "user_address", "underlying_asset")
_BALANCE_VALUES = ("decimals", "scaled_atoken_balance", "scaled_variable_debt")
_RESERVE_KEY = ("snapshot_day", "underlying_asset")

# Same as the fetch order, except that a page rewritten in place overrides its stored records.
_MERGE_ORDER = ("fetched_at", "response_id", "is_fresh", "record_no")


def get_latest_balances(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record per day, account and asset."""
    return _get_latest_records(records, _BALANCE_KEY)


def get_latest_reserves(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record per day and asset, including any null values."""
    return _get_latest_records(records, _RESERVE_KEY)


def get_latest_events(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record per event."""
    return _get_latest_records(records, EVENT_KEY)


def latest_symbols(records: DataFrame) -> DataFrame:
    """Return each asset's latest symbol by ``file_day``. A null never overwrites a known symbol."""
    candidates = records.withColumn(
        "file_day", F.when(F.col("symbol").isNotNull(), F.col("file_day"))
    )
    return latest(candidates, ["underlying_asset"], ["file_day", "symbol"])


def merge_balances(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert fetched records into stored balances.

    Rows from the initial load have a null ``fetched_at``, so any fetched record replaces them.
    Their values are preserved in ``loaded`` so that ``with_merge_outcome`` can detect changes.
    """
    is_fetched = F.col("fetched_at").isNotNull()
    initial_values = F.when(is_fetched, F.col("loaded")).otherwise(
        F.struct(*_BALANCE_VALUES)
    )
    return (
        _union_with_updates(stored, records)
        .groupBy(*_BALANCE_KEY)
        .agg(
            F.max(F.struct(*_MERGE_ORDER, *_BALANCE_VALUES)).alias("winner"),
            F.max(initial_values).alias("loaded"),
        )
        .select(*_BALANCE_KEY, "winner.*", "loaded")
        .withColumn("loaded", F.when(is_fetched, F.col("loaded")))
        .drop("is_fresh")
    )


def merge_reserves(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert fetched records into stored reserves. Any fetched record overrides the initial load."""
    return latest(
        _union_with_updates(stored, records), _RESERVE_KEY, _MERGE_ORDER
    ).select(*stored.columns)


def with_merge_outcome(merged: DataFrame) -> DataFrame:
    """Label merged balances ``inserted``, ``updated`` or ``kept`` relative to the initial load."""
    initial_values = F.col("loaded")
    outcome = (
        F.when(
            F.col("fetched_at").isNull()
            | initial_values.eqNullSafe(F.struct(*_BALANCE_VALUES)),
            "kept",
        )
        .when(initial_values.isNull(), "inserted")
        .otherwise("updated")
    )
    return merged.select(*_BALANCE_KEY, *_BALANCE_VALUES, outcome.alias("outcome"))


def find_new_events(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidate events that are not yet stored.

    Only stored events in the candidates' block range are read. They are semi-joined to the
    candidates first, so that a small batch is broadcast and the stored history is not shuffled.
    """
    min_block, max_block = candidates.agg(
        F.min("block_number"), F.max("block_number")
    ).first()
    stored_in_range = stored.filter(
        F.col("block_number").between(F.lit(min_block), F.lit(max_block))
    )
    existing = stored_in_range.join(candidates, list(EVENT_KEY), "left_semi")
    return candidates.join(existing, list(EVENT_KEY), "left_anti")


def _union_with_updates(stored: DataFrame, records: DataFrame) -> DataFrame:
    return stored.unionByName(
        records.withColumn("is_fresh", F.lit(True)), allowMissingColumns=True
    )


def _get_latest_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently fetched record per key, dropping rows with any null key column."""
    return latest(records.dropna(subset=list(keys)), keys, FETCH_ORDER)
