"""Predicted probabilities from a logistic regression, fitted with Spark ML."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import row_sum


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model: the log-odds are the intercept plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-row_sum([F.lit(self.intercept), *terms])))


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LogisticModel:
    """Fit a logistic regression of a boolean ``label`` on non-null numeric ``features``.

    A ridge penalty equivalent to about one observation keeps the coefficients unique and stable
    when features are collinear or a category is rare. If the label or all features are constant,
    the model always predicts the positive rate, or 0.5 if there are no rows.
    """
    df = train_df.select(*features, F.col(label).cast("double").alias("_label"))
    variation_checks = (F.min(name) < F.max(name) for name in features)
    n_rows, pos_rate, *is_varying = df.agg(
        F.count("*"), F.avg("_label"), *variation_checks
    ).first()
    if n_rows == 0:
        return LogisticModel(0.0, {})
    if pos_rate in (0.0, 1.0):
        return LogisticModel(math.inf if pos_rate else -math.inf, {})
    selected = [
        name for name, varies in zip(features, is_varying, strict=True) if varies
    ]
    if not selected:
        return LogisticModel(math.log(pos_rate / (1 - pos_rate)), {})

    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="_features",
        labelCol="_label",
        regParam=1 / n_rows,
        tol=1e-7,
    )
    fit = regression.fit(
        VectorAssembler(inputCols=selected, outputCol="_features").transform(df)
    )
    return LogisticModel(
        fit.intercept, dict(zip(selected, fit.coefficients.tolist(), strict=True))
    )
