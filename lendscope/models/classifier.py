"""Train, save and evaluate a logistic regression model for a boolean ``label``."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)

# Light regularization keeps the fit well defined under constant features or perfect separation.
_REGULARIZATION = 1e-3

# An AUC's standard error is roughly this value divided by sqrt(minority class count).
_AUC_NOISE = 0.25

# Scores in [0, 1] are rounded to this many decimals to limit the number of ROC curve points.
_SCORE_DECIMALS = 5


@dataclass(frozen=True)
class PredictionTask:
    """A prediction target, its horizon after an example's ``day``, and its feature columns.

    ``baseline`` names a column in [0, 1] that ranks examples by a simple heuristic.
    """

    name: str
    horizon_days: int
    features: tuple[str, ...]
    baseline: str


def train(
    examples: DataFrame, validation: DataFrame, task: PredictionTask, model_path: str
) -> Sequence[str]:
    """Fit a model that adds ``probability``, overwrite ``model_path`` and return the features used.

    Unless the full model clearly outperforms the baseline on the held-out ``validation`` day,
    the saved model only calibrates the baseline into probabilities.
    """
    features = task.features
    model = _fit(examples, features)
    if not _beats_baseline(model.transform(validation), task):
        _log.info(
            "%s: the features are no clear gain; calibrating the baseline", task.name
        )
        features = [task.baseline]
        model = _fit(examples, features)
    model.write().overwrite().save(model_path)
    return features


def score(df: DataFrame, model_path: str) -> DataFrame:
    """Add the ``probability`` predicted by the saved model to each row."""
    return PipelineModel.load(model_path).transform(df).drop("features")


def quality(scored: DataFrame, task: PredictionTask) -> DataFrame:
    """Compute the daily ROC AUC of the model and the baseline; null unless both classes occur."""
    baseline = F.col(task.baseline)
    rankings = F.stack(
        F.lit(2), F.lit("model"), F.col("probability"), F.lit("baseline"), baseline
    )
    score_counts = (
        scored.select("day", "label", rankings.alias("ranking", "score"))
        .groupBy("day", "ranking", F.round("score", _SCORE_DECIMALS).alias("score"))
        .agg(
            F.count_if("label").alias("hits"),
            F.count_if(~F.col("label")).alias("misses"),
        )
    )
    by_score = Window.partitionBy("day", "ranking").orderBy("score")
    negatives_below = F.sum("misses").over(by_score) - F.col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    concordant_pairs = F.sum(F.col("hits") * F.col("outranked"))
    auc = F.try_divide(concordant_pairs, positives.cast("double") * negatives)
    return (
        score_counts.withColumn("outranked", negatives_below)
        .groupBy("day", "ranking")
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            auc.alias("roc_auc"),
        )
    )


def _fit(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit by iteratively reweighted least squares, which needs only a few passes over the data.

    If either class is missing, the model predicts the smoothed base rate for every row.
    """
    total, positives = examples.agg(F.count("*"), F.count_if("label")).first()
    if 0 < positives < total:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial",
                predictionCol="probability",
                regParam=_REGULARIZATION,
                tol=1e-3,
            ),
        ]
    else:
        _log.warning(
            "%d of %d examples are positive; using the base rate", positives, total
        )
        rate = (positives + 1) / (total + 2)
        stages = [
            SQLTransformer(statement=f"SELECT *, {rate:e} AS probability FROM __THIS__")
        ]
    return Pipeline(stages=stages).fit(
        examples.select(*features, F.col("label").cast("double"))
    )


def _beats_baseline(scored: DataFrame, task: PredictionTask) -> bool:
    metrics = {row.ranking: row for row in quality(scored, task).dropna().collect()}
    if not metrics:
        return False
    model = metrics["model"]
    baseline = metrics["baseline"]
    standard_error = _AUC_NOISE / math.sqrt(min(model.positives, model.negatives))
    return model.roc_auc - baseline.roc_auc > standard_error
