"""Linear models fitted with MLlib and returned as native column expressions."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal L2 regularisation, so collinear or constant features do not make the fit singular.
RIDGE_PENALTY = 1e-4


def fit_linear(
    training: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a least-squares regression and return an expression that predicts ``label``."""
    estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    return _fit(estimator, training, label, features, link=lambda score: score)


def fit_logistic(
    training: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label`` is true."""
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    return _fit(
        estimator, training, label, features, link=lambda score: 1 / (1 + F.exp(-score))
    )


def _fit(
    estimator: Estimator,
    training: DataFrame,
    label: Column,
    features: Sequence[Column],
    link: Callable[[Column], Column],
) -> Column:
    """Fit ``estimator`` and return its prediction expression.

    A constant label is returned as a literal. If there are no labels, the prediction is 0.
    """
    examples = training.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = estimator.fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return link(sum(terms, F.lit(model.intercept)))
