"""Features and labels for predicting account inactivity."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.aggregates import sum_if
from lendscope.models.classifier import PredictionTask
from lendscope.period import Period
from lendscope.plans.activity import count_daily_events
from lendscope.rules import LOOKBACK_DAYS

HORIZON_DAYS = 30
PREDICTION_TASK = PredictionTask(
    "inactivity",
    HORIZON_DAYS,
    features=(
        "idleness",
        "log_idle_days",
        "log_events",
        "log_active_days",
        "log_recent_days",
    ),
    baseline="idleness",
)


def get_required_period(cutoff: date, training_steps: int) -> Period:
    """Return the feed period needed for examples at the cutoff and each earlier training step."""
    horizon = timedelta(HORIZON_DAYS)
    return Period(
        Period.lookback(cutoff - training_steps * horizon).start, cutoff + horizon
    )


def examples(events: DataFrame, cutoff: date, training_steps: int) -> DataFrame:
    """Build one example per recently active account at the cutoff and each earlier as-of ``day``.

    Features cover the lookback window ending on that day, and ``label`` is true if the account has
    no events within the following horizon. Earlier as-of dates are whole horizons before the
    cutoff, so their labels do not leak data from after it.
    """
    as_of_dates = [
        cutoff - timedelta(step * HORIZON_DAYS) for step in range(training_steps + 1)
    ]
    age = F.col("age")
    is_past = age >= 0
    summary = (
        count_daily_events(events)
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .withColumn("age", F.datediff("as_of", "day"))
        .filter(age.between(-HORIZON_DAYS, LOOKBACK_DAYS))
        .groupBy("user_address", F.col("as_of").alias("day"))
        .agg(
            sum_if(is_past, "events").alias("event_count"),
            F.min(F.when(is_past, age)).alias("idle_days"),
            F.bool_and(is_past).alias("label"),
            F.log1p(F.count_if(is_past)).alias("log_active_days"),
            F.log1p(F.count_if(is_past & (age < HORIZON_DAYS))).alias(
                "log_recent_days"
            ),
        )
    )
    return summary.filter(F.col("event_count") > 0).withColumns(
        {
            "idleness": F.col("idle_days") / LOOKBACK_DAYS,
            "log_idle_days": F.log1p("idle_days"),
            "log_events": F.log1p("event_count"),
        }
    )
