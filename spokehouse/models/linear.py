"""Linear and logistic regression models, fitted on the full dataset and returned as column expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.session import checkpoint_reliably

# A small ridge penalty keeps the fit well-defined when features are collinear.
_PENALTY = 1e-4
_FEATURE_STEP = 0.2


def fit_linear(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    separately_by: str | None = None,
) -> Column:
    """Fit least squares on rows with a non-null ``target`` and return the prediction (0 if there are none).

    The normal equations are computed in a single aggregation. ``separately_by`` names a low-cardinality
    column, such as a fold, and fits one model per value in the same pass.
    """
    terms = ["1D", *features, target]
    upper_indices = np.triu_indices(len(terms))
    products = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(*upper_indices)
    )
    group_col = F.col(separately_by) if separately_by else F.lit("")
    moments_df = (
        train_df.dropna(subset=[target])
        .groupBy(group_col)
        .agg(F.expr(f"array({products})"))
    )
    prediction = F.lit(0.0)
    for group, totals in moments_df.collect():
        moments = np.zeros((len(terms), len(terms)))
        moments[upper_indices] = moments.T[upper_indices] = totals
        ridge = np.diag([0, *[_PENALTY * moments[0, 0]] * len(features)])
        intercept, *weights = np.linalg.lstsq(
            moments[:-1, :-1] + ridge, moments[:-1, -1]
        )[0]
        prediction = F.when(
            group_col == group, _linear_predictor(intercept, weights, features)
        ).otherwise(prediction)
    return prediction


def fit_logistic(
    counts_df: DataFrame, features: Sequence[str], trials: str, events: str
) -> Column:
    """Fit on counts of ``trials`` and ``events`` and return the event probability (0.5 if there is no data).

    Features should be scaled to a range of a few units. They are binned on a fine grid and the counts
    are summed per bin, so MLlib iterates over a table whose size barely depends on the input size.
    """
    binned_features = [
        (F.rint(F.col(name) / _FEATURE_STEP) * _FEATURE_STEP).alias(name)
        for name in features
    ]
    weighted_df = checkpoint_reliably(
        counts_df.groupBy(binned_features)
        .agg(F.sum(trials).alias("trials"), F.sum(events).alias("events"))
        .selectExpr(
            *features, "stack(2, 1D, events, 0D, trials - events) AS (label, weight)"
        )
        .filter("weight > 0")
    )
    if weighted_df.isEmpty():
        return F.lit(0.5)
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(regParam=_PENALTY, tol=1e-4, weightCol="weight").fit(
        train_df
    )
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[str]
) -> Column:
    terms = (F.col(name) * float(weight) for name, weight in zip(features, weights))
    return sum(terms, F.lit(float(intercept)))
