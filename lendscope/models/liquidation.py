"""Features and labels for predicting which healthy borrowers become liquidatable within a week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.aggregates import max_if
from lendscope.functions.lending import is_depositor
from lendscope.models.classifier import PredictionTask
from lendscope.period import Period

HORIZON_DAYS = 7
PROBLEM = PredictionTask(
    "liquidation_risk",
    HORIZON_DAYS,
    features=("headroom", "volatility"),
    baseline="closeness",
)

# Clip health factors to this range; outside it an account is clearly insolvent or clearly safe.
_HEALTH_FACTOR_BOUNDS = (0.5, 20.0)

# Larger daily health factor changes usually come from transactions or bad rows, not prices.
_MAX_TYPICAL_CHANGE = 0.05

# Added before taking logarithms so that zero headroom or zero volatility stays finite.
_SMOOTHING = 0.005


def days_needed(cutoff: date, training_weeks: int) -> Period:
    """Return the snapshot period needed for examples at the cutoff and each training week."""
    week = timedelta(HORIZON_DAYS)
    return Period(cutoff - (training_weeks + 1) * week + timedelta(1), cutoff + week)


def build_weekly_examples(accounts: DataFrame, cutoff: date) -> DataFrame:
    """Build one example per healthy borrower at the cutoff and every seventh ``day`` before it.

    Features cover the week ending on that day and ``label`` covers the following week. Label
    windows therefore never overlap, and labels of earlier examples are all known by the cutoff.
    ``volatility`` is based on the median daily health factor change, a proxy for price exposure.
    """
    days_to_week_end = F.pmod(F.datediff(F.lit(cutoff), "day"), F.lit(HORIZON_DAYS))
    min_factor, max_factor = _HEALTH_FACTOR_BOUNDS
    log_factor = F.log(
        F.greatest(F.lit(min_factor), F.least("health_factor", F.lit(max_factor)))
    )
    user_window = Window.partitionBy("user_address").orderBy(F.unix_date("day"))
    week_end_columns = ("deposit_usd", "debt_usd", "health_factor", "level")
    weekly_stats = (
        accounts.withColumn("level", log_factor)
        .withColumn("move", F.abs(F.col("level") - F.lag("level").over(user_window)))
        .groupBy("user_address", F.date_add("day", days_to_week_end).alias("week_end"))
        .agg(
            *(
                max_if(days_to_week_end == 0, name).alias(name)
                for name in week_end_columns
            ),
            F.min("health_factor").alias("lowest_factor"),
            F.least(F.zeroifnull(F.median("move")), F.lit(_MAX_TYPICAL_CHANGE)).alias(
                "move"
            ),
        )
        .withColumnRenamed("week_end", "day")
    )
    next_week_min_factor = F.min("lowest_factor").over(
        user_window.rangeBetween(1, HORIZON_DAYS)
    )
    is_healthy_borrower = (
        is_depositor() & (F.col("debt_usd") > 0) & (F.col("health_factor") >= 1)
    )
    return (
        weekly_stats.withColumn(
            "label", F.coalesce(next_week_min_factor < 1, F.lit(False))
        )
        .filter(is_healthy_borrower & (F.col("day") <= cutoff))
        .select(
            "day",
            "user_address",
            "health_factor",
            "label",
            (1 / F.col("health_factor")).alias("closeness"),
            F.log(F.col("level") + _SMOOTHING).alias("headroom"),
            F.log(F.col("move") + _SMOOTHING).alias("volatility"),
        )
    )
