"""Machine learning jobs for pattern mining and prediction on market data.

Predictive jobs train only on data available as of ``cutoff``. They are evaluated against later
outcomes and write their evaluation metrics alongside the model.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.market import Market
from lendscope.models import (
    anomalies,
    classifier,
    debt_forecast,
    inactivity,
    liquidation,
)
from lendscope.plans import strategies, valuation
from lendscope.rules import SNAPSHOT_DAY
from lendscope.storage.sinks import write_csv
from lendscope.storage.workspace import materialize, output_folder

# Default to the latest cutoff whose predictions can still be evaluated on the snapshot day.
_LIQUIDATION_CUTOFF = SNAPSHOT_DAY - timedelta(liquidation.HORIZON_DAYS)
_INACTIVITY_CUTOFF = SNAPSHOT_DAY - timedelta(inactivity.HORIZON_DAYS)
_FORECAST_CUTOFF = SNAPSHOT_DAY - timedelta(debt_forecast.HORIZON_DAYS)


def asset_basket_rules(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY
) -> DataFrame:
    """Mine association rules from single or paired collateral assets to borrowed assets."""
    return strategies.mine_association_rules(
        Market.from_folder(spark, data_dir).on(day).portfolios()
    )


def similar_portfolios(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DAY, neighbours: int = 5
) -> DataFrame:
    """Find borrowers with a similar collateral and debt mix, and thus correlated liquidation risk.

    The similarity reported for each pair is exact. The approximate search widens until, for a
    sample of accounts, 97% of the matches are within 0.02 of the true best similarity.
    """
    portfolios = Market.from_folder(spark, data_dir).on(day).portfolios()
    return strategies.find_similar_portfolios(portfolios, neighbours)


def portfolio_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
    segments: int = 8,
) -> DataFrame:
    """Cluster depositors into segments by asset mix, and write each segment's profile."""
    portfolios = Market.from_folder(spark, data_dir).on(day).portfolios()
    segmented = strategies.segments(portfolios, segments)
    profiles = strategies.segment_profiles(segmented).orderBy(
        "segment", F.desc("mean_share")
    )
    write_csv(profiles, output_folder(spark, output_dir), "segment_profiles")
    return segmented.drop("vector")


def liquidation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = _LIQUIDATION_CUTOFF,
    training_weeks: int = 12,
) -> DataFrame:
    """Predict each healthy borrower's probability of becoming liquidatable within a week.

    To bound the training set, labelled examples are taken from one day per week over the last
    ``training_weeks``. Every borrower that is healthy at the cutoff is scored.
    """
    period = liquidation.days_needed(cutoff, training_weeks)
    market = Market.from_folder(spark, data_dir).during(period)
    examples = liquidation.build_weekly_examples(market.accounts_with_health(), cutoff)
    folder = output_folder(spark, output_dir)
    predictions = _train_and_score(examples, liquidation.PROBLEM, cutoff, folder)
    return predictions.select("user_address", "health_factor", "label", "probability")


def inactivity_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = _INACTIVITY_CUTOFF,
    training_steps: int = 3,
) -> DataFrame:
    """Predict each recently active account's probability of having no events in the next 30 days.

    To bound the training set, labelled examples are the active accounts on ``training_steps``
    earlier days, 30 days apart. Every account that is active at the cutoff is scored.
    """
    market = Market.from_folder(spark, data_dir)
    events = market.events(inactivity.get_required_period(cutoff, training_steps))
    examples = inactivity.examples(events, cutoff, training_steps)
    folder = output_folder(spark, output_dir)
    predictions = _train_and_score(examples, inactivity.PREDICTION_TASK, cutoff, folder)
    return predictions.select(
        "user_address", "event_count", "idle_days", "label", "probability"
    )


def asset_debt_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = _FORECAST_CUTOFF,
    start: date | None = None,
) -> DataFrame:
    """Return each listed asset's forecast and actual total debt for the week after the cutoff.

    The backtest that tunes the forecast covers all history, or the days from ``start`` on.
    """
    horizon = timedelta(debt_forecast.HORIZON_DAYS)
    market = Market.from_folder(spark, data_dir).between(start, cutoff + horizon)
    series = materialize(
        debt_forecast.compute_daily_debt(market.balances(), market.reserves())
    )
    forecasts = debt_forecast.forecast(
        series, cutoff, debt_forecast.choose_damping(series, cutoff)
    )
    folder = f"{output_folder(spark, output_dir)}/debt_forecast"
    write_csv(debt_forecast.quality(forecasts).orderBy("day"), folder, "quality")
    return forecasts.drop("unchanged_usd")


def unusual_accounts(
    spark: SparkSession, data_dir: str, review_score: float = 8.0
) -> DataFrame:
    """Return each depositor's most anomalous day, relative to its history and its deposit decile.

    ``score`` is in standard deviations, and ``main_signal`` names the strongest signal: a change in
    deposits or debt, an e-mode switch, or activity. Accounts that reach ``review_score`` on any
    day are flagged for review. An account whose rows disappear is treated as having zero balances,
    and a row that cannot be valued is treated as missing data rather than a change.
    """
    market = Market.from_folder(spark, data_dir)
    accounts = valuation.accounts_with_valuation_flag(market.positions())
    accounts = anomalies.with_exit_rows(accounts, market.calendar())
    accounts = anomalies.with_event_counts(accounts, market.events())
    signals = anomalies.compute_daily_signals(market.with_mode(accounts))
    return anomalies.find_most_anomalous_days(
        anomalies.compute_daily_scores(signals), review_score
    )


def _train_and_score(
    examples: DataFrame, task: classifier.PredictionTask, cutoff: date, folder: str
) -> DataFrame:
    """Train on earlier days, validate on the last day with known labels, and score the cutoff day.

    Metrics are reported for both held-out days, so some are available even if the cutoff is today.
    """
    examples = materialize(examples)
    day = F.col("day")
    validation_day = cutoff - timedelta(task.horizon_days)
    train_df = examples.filter(day < validation_day)
    validation_df = examples.filter(day == validation_day)
    folder = f"{folder}/{task.name}"
    features = classifier.train(train_df, validation_df, task, f"{folder}/model")
    predictions = classifier.score(
        examples.filter(day >= validation_day), f"{folder}/model"
    )
    metrics = classifier.quality(predictions, task)
    features_used = F.when(F.col("ranking") == "model", " ".join(features)).otherwise(
        task.baseline
    )
    write_csv(metrics.withColumn("features", features_used), folder, "quality")
    return predictions.filter(day == cutoff)
