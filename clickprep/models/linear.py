"""Logistic regression on the feature vectors."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit

from clickprep.functions import vectors
from clickprep.models.examples import WeightedExamples
from clickprep.operators.encoding import FeatureLayout

DEFAULT_REG_PARAM = 0.001

# Each optimizer iteration is a Spark job. A task needs _ROWS_PER_TASK rows to amortize its
# scheduling overhead, and up to _SMALL_TASK_COUNT tasks are aggregated without a second stage.
_ROWS_PER_TASK = 200_000
_SMALL_TASK_COUNT = 4

# A fit usually takes under 200 iterations. One that reaches this limit has not converged.
_MOST_STEPS = 2_000

# Margins are clipped to this limit so that a probability never rounds to exactly 0 or 1 as a double.
_MARGIN_LIMIT = 35.0


@dataclass(frozen=True)
class ClickModel:
    """Feature weights and an intercept, which are all an ad server needs to score a view.

    ``encoders`` and ``layout_digest`` identify the feature layout the model was fitted with.
    """

    weights: tuple[float, ...]
    intercept: float
    penalty: float
    encoders: str = ""
    layout_digest: str = ""

    def require_layout(self, layout: FeatureLayout) -> None:
        if len(self.weights) != layout.size:
            raise ValueError(
                f"{len(self.weights)} weights do not fit {layout.size} features"
            )
        if self.encoders != layout.encoders or self.layout_digest not in (
            "",
            layout.digest,
        ):
            raise ValueError(
                f"the model was fitted with other encoders ({self.encoders or 'fixed'})"
            )

    def margin(self, features: Column) -> Column:
        """Return the log-odds of a click."""
        return self.intercept + vectors.dot(features, self.weights)

    def probability(self, features: Column) -> Column:
        """Return the click probability, strictly between 0 and 1."""
        limit = lit(_MARGIN_LIMIT)
        return 1 / (1 + exp(-greatest(least(self.margin(features), limit), -limit)))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``click_probability`` column computed from ``features``."""
        return rows.withColumn("click_probability", self.probability(col("features")))


def fit_click_model(
    examples: WeightedExamples, penalty: float = DEFAULT_REG_PARAM
) -> ClickModel:
    """Fit an L2-regularized logistic regression.

    The objective is mean log loss plus ``penalty / 2`` times the sum of squared weights. Features
    are not standardized and the intercept is not regularized. Unless both classes are present there
    is no minimum, so an intercept-only model that predicts the smoothed click rate is returned.
    """
    layout = examples.layout
    metadata = penalty, layout.encoders, layout.digest
    if not examples.has_both_labels:
        odds = (examples.positives + 1) / (examples.rows - examples.positives + 1)
        return ClickModel((0.0,) * layout.size, math.log(odds), *metadata)
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=penalty, standardization=False
    )
    num_partitions = max(_SMALL_TASK_COUNT, examples.rows // _ROWS_PER_TASK)
    lr_model = estimator.setMaxIter(_MOST_STEPS).fit(
        examples.frame.coalesce(num_partitions)
    )
    if lr_model.summary.totalIterations >= _MOST_STEPS:
        raise RuntimeError(
            f"the fit did not converge in {_MOST_STEPS} steps; raise the penalty"
        )
    return ClickModel(
        tuple(lr_model.coefficients.toArray().tolist()), lr_model.intercept, *metadata
    )
