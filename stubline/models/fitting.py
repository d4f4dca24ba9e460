"""Fit linear models, save them as tables and score rows with the saved coefficients.

A saved model is one row with an intercept and a coefficient per feature. Scoring is then a plain
column expression, which any Spark or SQL user can apply to new rows without MLlib.
"""

import math
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, exp, greatest, least, lit

from stubline.sources.warehouse import StoredTable

# Feature name -> a non-null numeric or boolean expression.
Features = Mapping[str, Column]

# A small ridge penalty keeps coefficients finite under collinearity or perfect class separation.
_REG_PARAM = 1e-3


def round_fitted_value(value: float) -> float:
    """Round a fitted value to remove floating-point noise from Spark's summation order."""
    return round(float(value), 6)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``; null becomes ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def as_vector(features: Features) -> Column:
    """Assemble the features into an MLlib vector."""
    return array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    )


def _build_training_data(df: DataFrame, features: Features, label: Column) -> DataFrame:
    return df.select(
        as_vector(features).alias("features"), label.cast("double").alias("label")
    )


def save_row(model_table: StoredTable, params: Mapping[str, object]) -> None:
    """Overwrite ``model_table`` with a single row of scalar or array model parameters."""
    columns = (lit(value).alias(name) for name, value in params.items())
    model_table.replace(
        model_table.folder.spark.range(1, numPartitions=1).select(*columns)
    )


def _save_coefficients(
    model_table: StoredTable, intercept: float, coefficients: Mapping[str, float]
) -> None:
    params = {"intercept": intercept, **coefficients}
    save_row(
        model_table, {name: round_fitted_value(value) for name, value in params.items()}
    )


def fit_linear(
    df: DataFrame, features: Features, label: Column, model_table: StoredTable
) -> None:
    """Fit and save a linear regression, or an intercept-only model if ``label`` does not vary."""
    min_label, max_label = df.select(F.min(label), F.max(label)).first()
    if min_label == max_label:
        _save_coefficients(model_table, min_label or 0.0, dict.fromkeys(features, 0.0))
        return
    model = LinearRegression(regParam=_REG_PARAM).fit(
        _build_training_data(df, features, label)
    )
    _save_coefficients(
        model_table, model.intercept, dict(zip(features, model.coefficients))
    )


def fit_logistic(
    df: DataFrame, features: Features, label: Column, model_table: StoredTable
) -> None:
    """Fit and save a logistic regression, or constant smoothed log odds if a class is missing."""
    positives, negatives = df.select(count_if(label), count_if(~label)).first()
    if not (positives and negatives):
        _save_coefficients(
            model_table,
            math.log((positives + 1) / (negatives + 1)),
            dict.fromkeys(features, 0.0),
        )
        return
    model = LogisticRegression(regParam=_REG_PARAM).fit(
        _build_training_data(df, features, label)
    )
    _save_coefficients(
        model_table, model.intercept, dict(zip(features, model.coefficients))
    )


def linear_score(model_table: StoredTable, features: Features) -> Column:
    """Return the prediction of a saved linear model as a column expression."""
    params = model_table.read().first()
    terms = (params[name] * value.cast("double") for name, value in features.items())
    return sum(terms, lit(params["intercept"]))


def predict_probability(model_table: StoredTable, features: Features) -> Column:
    """Return the positive-class probability from a saved logistic model."""
    return 1 / (1 + exp(-linear_score(model_table, features)))
