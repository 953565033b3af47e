"""Fit linear models and return their predictions as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Light L2 regularization keeps the fit well defined when features are constant or collinear.
_REG_PARAM = 1e-3


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a linear regression in a single pass and return the prediction column.

    `features` and `label` are SQL expressions.
    """
    examples = _to_training_examples(train_df, features, label)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(examples)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the probability that `label` is true.

    `train_df` must contain both classes.
    """
    examples = _to_training_examples(train_df, features, label)
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(examples)
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _to_training_examples(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(
        F.expr(f"array({', '.join(map(_to_double_sql, features))})")
    )
    return df.select(vector.alias("features"), F.expr(f"double({label}) AS label"))


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = [
        f"{float(weight)!r}D * {_to_double_sql(feature)}"
        for feature, weight in zip(features, weights)
    ]
    return F.expr(" + ".join([f"{intercept!r}D", *terms]))


def _to_double_sql(feature: str) -> str:
    """Return SQL that casts a numeric or boolean expression to double, replacing null with 0."""
    return f"coalesce(double({feature}), 0D)"
