"""Evaluate a click model on held-out examples."""

import math
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from clickprep.models.examples import WeightedExamples
from clickprep.models.linear import ClickModel


@dataclass(frozen=True)
class EvaluationMetrics:
    """Test set metrics. A metric that is undefined or was not computed is None.

    Losses are means and use the natural logarithm. ``baseline_log_loss`` is the loss of always
    predicting the training click rate.
    """

    train_rows: int
    test_rows: int = 0
    test_positives: int = 0
    baseline_log_loss: float | None = None
    log_loss: float | None = None
    mean_probability: float | None = None
    auc: float | None = None


def evaluate(
    model: ClickModel,
    train: WeightedExamples,
    test: WeightedExamples,
    with_auc: bool = True,
) -> EvaluationMetrics:
    if test.rows == 0:
        return EvaluationMetrics(train.rows)
    scored_df = test.frame.select(
        "label", "weight", model.margin(col("features")).alias("margin")
    )
    margin, weight = col("margin"), col("weight")
    # Numerically stable form of log(1 + exp(margin)) that avoids overflow.
    softplus = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    loss_sum, probability_sum = scored_df.agg(
        F.sum(weight * (softplus - col("label") * margin)),
        F.sum(weight * exp(margin - softplus)),
    ).first()

    auc = None
    if with_auc and test.has_both_labels:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="margin", weightCol="weight"
        )
        auc = evaluator.setNumBins(0).evaluate(scored_df)
    return EvaluationMetrics(
        train_rows=train.rows,
        test_rows=test.rows,
        test_positives=test.positives,
        baseline_log_loss=_compute_baseline_log_loss(train, test),
        log_loss=loss_sum / test.rows,
        mean_probability=probability_sum / test.rows,
        auc=auc,
    )


def _compute_baseline_log_loss(
    train: WeightedExamples, test: WeightedExamples
) -> float | None:
    if not train.has_both_labels:
        return None
    train_ctr = train.positives / train.rows
    test_ctr = test.positives / test.rows
    return -test_ctr * math.log(train_ctr) - (1 - test_ctr) * math.log1p(-train_ctr)
