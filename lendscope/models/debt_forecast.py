"""A short-term forecast of each asset's total debt.

Debt in USD is tokens owed times price. The last known price is carried forward. Tokens owed drift
with interest and demand, so they are extrapolated using the median daily change, which is robust to
a single large borrower. The drift's damping factor is chosen by backtesting up to the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.lending import scaled_tokens
from lendscope.plans.valuation import parse_reserve_terms
from lendscope.rules import INDEX_UNIT

HORIZON_DAYS = 7

_DRIFT_DAYS = 14
_DAMPING_FACTORS = (0.0, 0.5, 1.0)


def compute_daily_debt(balances: DataFrame, reserves: DataFrame) -> DataFrame:
    """Compute ``tokens`` owed (null without balances) and ``debt_usd`` per day and listed asset."""
    scaled_debt = balances.groupBy(
        F.col("snapshot_day").alias("day"), "underlying_asset"
    ).agg(F.sum(scaled_tokens("scaled_variable_debt")).alias("scaled"))
    tokens = F.col("scaled") * F.col("debt_index") * INDEX_UNIT
    return (
        parse_reserve_terms(reserves)
        .join(scaled_debt, ["day", "underlying_asset"], "left")
        .select(
            "day",
            "underlying_asset",
            "price_usd",
            tokens.alias("tokens"),
            F.zeroifnull(tokens * F.col("price_usd")).alias("debt_usd"),
        )
    )


def choose_damping(series: DataFrame, cutoff: date) -> float:
    """Return the damping factor with the lowest backtest error on the days up to the cutoff."""
    backtest = _build_backtest_rows(series).filter(
        (F.col("day") <= cutoff) & (F.col("actual_usd") > 0)
    )
    errors = backtest.agg(
        *(
            _total_absolute_error(_projected_debt(damping))
            for damping in _DAMPING_FACTORS
        )
    ).first()
    return min(zip(errors, _DAMPING_FACTORS, strict=True))[1]


def forecast(series: DataFrame, cutoff: date, damping: float) -> DataFrame:
    """Return forecast, actual and baseline debt per horizon day and asset listed at the cutoff."""
    return (
        _build_backtest_rows(series)
        .filter(F.col("origin") == cutoff)
        .withColumn("forecast_usd", _projected_debt(damping))
        .select(
            "day", "underlying_asset", "actual_usd", "forecast_usd", "unchanged_usd"
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Compute the daily total absolute error of the forecast and of the no-change baseline."""
    return forecasts.groupBy("day").agg(
        F.sum("actual_usd").alias("total_debt_usd"),
        _total_absolute_error(F.col("forecast_usd")).alias("forecast_error_usd"),
        _total_absolute_error(F.col("unchanged_usd")).alias("baseline_error_usd"),
    )


def _build_backtest_rows(series: DataFrame) -> DataFrame:
    """Join each asset's features as of each ``origin`` to its actual debt per horizon ``day``."""
    by_day = Window.partitionBy("underlying_asset").orderBy(F.unix_date("day"))
    daily_change = (F.col("tokens") - F.lag("tokens").over(by_day)) / F.datediff(
        "day", F.lag("day").over(by_day)
    )
    changes = F.array_sort(
        F.collect_list("change").over(by_day.rangeBetween(1 - _DRIFT_DAYS, 0))
    )
    features = series.withColumn("change", daily_change).select(
        F.col("day").alias("origin"),
        "underlying_asset",
        F.col("debt_usd").alias("unchanged_usd"),
        F.last("tokens", ignorenulls=True).over(by_day).alias("level"),
        F.last("price_usd", ignorenulls=True).over(by_day).alias("price_usd"),
        F.get(changes, F.shiftright(F.size(changes), 1)).alias("drift"),
    )
    actuals = series.select(
        "day", "underlying_asset", F.col("debt_usd").alias("actual_usd")
    )
    return (
        features.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
        )
        .withColumn("day", F.date_add("origin", "days_ahead"))
        .join(actuals, ["day", "underlying_asset"], "left")
        .fillna(0.0)
    )


def _projected_debt(damping: float) -> Column:
    tokens = F.col("level") + damping * F.col("drift") * F.col("days_ahead")
    return F.greatest(tokens, F.lit(0.0)) * F.col("price_usd")


def _total_absolute_error(predicted: Column) -> Column:
    return F.zeroifnull(F.sum(F.abs(predicted - F.col("actual_usd"))))
