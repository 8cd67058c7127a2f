"""USD valuation of balances at the four grains used by the analyses.

* A *position* is one balance row. Its values are null when they cannot be determined.
* A *holding* sums an account's positions in one asset on one day, including duplicate rows.
* An *account* sums them over all assets. Both aggregations treat null values as 0.
* A *portfolio* is an account with arrays of its collateral and debts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.lending import scaled_tokens, usd_value
from lendscope.functions.numbers import digits_to_double
from lendscope.operators import gathering
from lendscope.operators.joins import broadcast_if_small
from lendscope.rules import BASIS_POINT, EMODE_THRESHOLD

ACCOUNT_KEY = ("day", "user_address")
HOLDING_KEY = (*ACCOUNT_KEY, "underlying_asset")

# Every grain carries these additive measures. Deposits are weighted for both efficiency modes, so
# that the mode can be joined to accounts afterwards rather than to the far more numerous positions.
MEASURES = (
    "deposit_usd",
    "debt_usd",
    "weighted_off_usd",
    "weighted_on_usd",
    "position_rows",
)


def parse_reserve_terms(reserves: DataFrame) -> DataFrame:
    """Parse daily reserves into numeric columns. Invalid indices and missing prices become null."""
    return reserves.select(
        F.col("snapshot_day").alias("day"),
        "underlying_asset",
        digits_to_double("liquidity_index").alias("deposit_index"),
        digits_to_double("variable_borrow_index").alias("debt_index"),
        F.when(~F.isnan("price_usd"), F.col("price_usd")).alias("price_usd"),
        (F.col("liquidation_threshold") * BASIS_POINT).alias("threshold"),
    )


def listed_assets(reserves: DataFrame) -> DataFrame:
    """Return the assets that have a reserve on each day."""
    return reserves.select(F.col("snapshot_day").alias("day"), "underlying_asset")


def value_positions(balances: DataFrame, reserves: DataFrame) -> DataFrame:
    """Value each balance row in USD using the reserve for the same day and asset."""
    return value_tokens(_select_token_amounts(balances), reserves)


def token_holdings(balances: DataFrame) -> DataFrame:
    """Sum ``deposit_tokens`` and ``debt_tokens``, before interest, per day, account and asset.

    For large tables only hot accounts are shuffled, so a holding may span several rows that the
    caller must sum.
    """

    def sum_token_amounts(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in ("deposit_tokens", "debt_tokens")
        )
        return df.groupBy(*HOLDING_KEY).agg(*agg_exprs)

    amounts = _select_token_amounts(balances)
    if gathering.is_large(amounts):
        return gathering.combine_hot_keys(amounts, "user_address", sum_token_amounts)
    return sum_token_amounts(amounts)


def value_tokens(amounts: DataFrame, reserves: DataFrame) -> DataFrame:
    """Convert token amounts into positions valued in USD."""
    terms = broadcast_if_small(parse_reserve_terms(reserves))
    positions = amounts.join(terms, ["day", "underlying_asset"], "left").select(
        *HOLDING_KEY,
        F.col("threshold").alias("deposit_weight"),
        usd_value(F.col("deposit_tokens"), "deposit_index").alias("deposit_usd"),
        usd_value(F.col("debt_tokens"), "debt_index").alias("debt_usd"),
    )
    return _with_weighted_deposits(positions).withColumn("position_rows", F.lit(1))


def with_symbol(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add each row's asset ``symbol``, or null if it has none. Symbols are not unique."""
    return rows.join(broadcast_if_small(symbols), "underlying_asset", "left")


def holdings(positions: DataFrame) -> DataFrame:
    """Sum positions per day, account and asset."""
    return positions.groupBy(*HOLDING_KEY).agg(*_sum_measures(positions.columns))


def aggregate_valued_holdings(positions: DataFrame) -> DataFrame:
    """Aggregate like ``holdings``, grouping all positions without value under a null asset.

    Only listed assets have a value, so this bounds the rows per account regardless of the input.
    """
    return holdings(_pool_unvalued_assets(positions))


def accounts(positions: DataFrame) -> DataFrame:
    """Sum positions per day and account."""
    return positions.groupBy(*ACCOUNT_KEY).agg(*_sum_measures(positions.columns))


def accounts_by_address(positions: DataFrame) -> DataFrame:
    """Aggregate like ``accounts``; for large tables, a later join on address reuses the shuffle."""
    if gathering.should_repartition(positions, "user_address"):
        positions = _repartition_by_address(positions)
    return accounts(positions)


def accounts_with_valuation_flag(positions: DataFrame) -> DataFrame:
    """Aggregate like ``accounts``, adding ``is_valued``: true if no position has a null value."""
    is_valued = F.bool_and((F.col("deposit_usd") + F.col("debt_usd")).isNotNull())
    totals = _sum_measures(positions.columns)
    return positions.groupBy(*ACCOUNT_KEY).agg(*totals, is_valued.alias("is_valued"))


def portfolios(positions: DataFrame) -> DataFrame:
    """Return accounts with ``collateral`` and ``debts`` arrays of (asset, usd) where usd > 0.

    Duplicate rows are summed into holdings first, so an array is never longer than the number of
    listed assets. Holdings are partitioned by address alone, so a later join to the e-modes can
    reuse the partitioning.
    """

    def collect_legs(column: str) -> Column:
        leg = F.struct(
            F.col("underlying_asset").alias("asset"), F.col(column).alias("usd")
        )
        return F.collect_list(F.when(F.col(column) > 0, leg))

    if gathering.should_repartition(positions, "user_address"):
        partitioned_holdings = aggregate_valued_holdings(
            _repartition_by_address(positions)
        )
    else:
        partitioned_holdings = aggregate_valued_holdings(positions).repartition(
            "user_address"
        )
    return partitioned_holdings.groupBy(*ACCOUNT_KEY).agg(
        *_sum_measures(positions.columns),
        collect_legs("deposit_usd").alias("collateral"),
        collect_legs("debt_usd").alias("debts"),
    )


def _repartition_by_address(positions: DataFrame) -> DataFrame:
    """Repartition positions by address, weighting deposits afterwards to reduce shuffle size."""
    group_keys = (*HOLDING_KEY, "deposit_weight")
    measures = ("position_rows", "deposit_usd", "debt_usd")

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return (
            _pool_unvalued_assets(df).groupBy(*group_keys).agg(*_sum_measures(measures))
        )

    return _with_weighted_deposits(
        gathering.repartition_by_key(
            positions.select(*group_keys, *measures), "user_address", pre_aggregate
        )
    )


def _with_weighted_deposits(positions: DataFrame) -> DataFrame:
    return positions.withColumns(
        {
            "weighted_off_usd": F.col("deposit_weight") * F.col("deposit_usd"),
            "weighted_on_usd": EMODE_THRESHOLD * F.col("deposit_usd"),
        }
    )


def _pool_unvalued_assets(positions: DataFrame) -> DataFrame:
    has_value = F.greatest("deposit_usd", "debt_usd") > 0
    return positions.withColumn(
        "underlying_asset", F.when(has_value, F.col("underlying_asset"))
    )


def _select_token_amounts(balances: DataFrame) -> DataFrame:
    return balances.withColumnRenamed("snapshot_day", "day").select(
        *HOLDING_KEY,
        scaled_tokens("scaled_atoken_balance").alias("deposit_tokens"),
        scaled_tokens("scaled_variable_debt").alias("debt_tokens"),
    )


def _sum_measures(columns: Sequence[str]) -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES if name in columns
    ]
