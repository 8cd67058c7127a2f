"""Deposit deciles, computed separately for each day over accounts above the deposit floor.

Boundaries are interpolated quantiles, and a value on a boundary goes to the higher decile. Unlike
``ntile``, ties share a decile, so deciles can be uneven or empty and a sole account is in decile 10.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.aggregates import max_if, sum_if
from lendscope.functions.lending import is_depositor
from lendscope.functions.numbers import round_for_ranking
from lendscope.operators.ranking import (
    assign_tiles,
    compute_quantiles,
    compute_tile_boundaries,
    top_rows,
)
from lendscope.storage.workspace import materialize

DECILES = 10


def deposit_size() -> Column:
    """Return the rounded deposit value used to rank accounts."""
    return round_for_ranking("deposit_usd")


def rank_depositors(
    accounts: DataFrame, extra_columns: Sequence[str], by_rows: bool = False
) -> DataFrame:
    """Return each depositor's ``day``, ``deposit_usd``, ``extra_columns`` and ``decile``.

    With ``by_rows``, accounts are weighted by their balance row count, including zero-valued rows.
    """
    weight = "position_rows" if by_rows else None
    depositors = _materialize_depositors(
        accounts, [*extra_columns, weight] if by_rows else extra_columns
    )
    boundaries = compute_tile_boundaries(
        depositors, ["day"], deposit_size(), DECILES, weight
    )
    return with_decile(depositors, boundaries)


def with_decile(
    accounts: DataFrame, boundaries: DataFrame, output_column: str = "decile"
) -> DataFrame:
    """Add each account's decile, given the nine decile ``boundaries`` for each day."""
    return assign_tiles(
        accounts, boundaries, ["day"], deposit_size(), DECILES, output_column
    )


def with_account_and_row_deciles(
    accounts: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Like ``rank_depositors``, but add ``decile`` and ``row_decile`` from one boundary search."""
    depositors = _materialize_depositors(accounts, [*extra_columns, "position_rows"])
    weights = F.create_map(
        F.lit("decile"), F.lit(1), F.lit("row_decile"), F.col("position_rows")
    )
    weighted = depositors.select(
        "day", "deposit_usd", F.explode(weights).alias("sense", "weight")
    )
    boundaries = compute_tile_boundaries(
        weighted, ["day", "sense"], deposit_size(), DECILES, "weight"
    )
    for column in ("decile", "row_decile"):
        depositors = with_decile(
            depositors,
            boundaries.filter(boundaries.sense == column).drop("sense"),
            column,
        )
    return depositors


def decile_bounds(accounts: DataFrame) -> DataFrame:
    """Return each day's eleven interpolated deposit quantiles, from the minimum to the maximum."""
    quantiles = compute_quantiles(
        _materialize_depositors(accounts, []), ["day"], F.col("deposit_usd"), DECILES
    )
    return quantiles.toDF("day", "tenth", "cut_usd", "accounts")


def decile_migration(accounts: DataFrame, from_day: date, to_day: date) -> DataFrame:
    """Count accounts by decile transition between two days; 0 means absent or below the floor."""
    is_from_day = F.col("day") == from_day
    is_to_day = F.col("day") == to_day
    both_days = accounts.filter(is_from_day | is_to_day)
    totals = materialize(both_days.select("day", "user_address", "deposit_usd"))
    boundaries = compute_tile_boundaries(
        totals.filter(is_depositor()), ["day"], deposit_size(), DECILES
    )
    transitions = (
        with_decile(totals, boundaries)
        .groupBy("user_address")
        .agg(
            F.zeroifnull(max_if(is_from_day & is_depositor(), "decile")).alias(
                "from_decile"
            ),
            F.zeroifnull(max_if(is_to_day & is_depositor(), "decile")).alias(
                "to_decile"
            ),
            sum_if(is_from_day, "deposit_usd").alias("from_usd"),
            sum_if(is_to_day, "deposit_usd").alias("to_usd"),
        )
    )
    return (
        transitions.filter(F.greatest("from_decile", "to_decile") > 0)
        .groupBy("from_decile", "to_decile")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("from_usd").alias("from_usd"),
            F.sum("to_usd").alias("to_usd"),
        )
    )


def audit_sample(accounts: DataFrame, per_decile: int) -> DataFrame:
    """Draw a stratified sample of one day's accounts by lowest SHA-256 address hash per decile.

    ``weight`` is the number of accounts in the decile that each sampled account represents.
    """
    ranked = rank_depositors(accounts, ["user_address", "debt_usd"])
    sample = top_rows(ranked, ["decile"], [F.sha2("user_address", 256)], per_decile)
    weight = F.col("count") / F.count("*").over(Window.partitionBy("decile"))
    return sample.join(ranked.groupBy("decile").count(), "decile").select(
        "user_address", "decile", "deposit_usd", "debt_usd", weight.alias("weight")
    )


def _materialize_depositors(
    accounts: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Materialize depositors so that boundaries are computed from and applied to identical sums."""
    return materialize(
        accounts.filter(is_depositor()).select("day", "deposit_usd", *extra_columns)
    )
