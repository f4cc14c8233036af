"""Fitting linear models with MLlib on ``features`` that are SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

Model = GeneralizedLinearRegressionModel


def fit(
    examples: DataFrame,
    features: Sequence[str],
    regression: GeneralizedLinearRegression,
) -> Model:
    """Fit ``regression`` on the given features of the examples."""
    return regression.fit(examples.select("*", feature_vector(features)))


def feature_vector(features: Sequence[str]) -> Column:
    """The features as an MLlib vector. Declaring its size spares MLlib a job to find it."""
    size = {"ml_attr": {"num_attrs": len(features)}}
    return array_to_vector(expr(_feature_array_sql(features))).alias(
        "features", metadata=size
    )


def score(model: Model, features: Sequence[str]) -> Column:
    """The model's linear predictor as a plain expression.

    The last digits of a coefficient depend on the order in which tasks finished. Rounding them
    away makes the predictions the same on every run.
    """
    weights = ", ".join(f"{weight:.6f}D" for weight in model.coefficients)
    terms = f"zip_with({_feature_array_sql(features)}, array({weights}), (value, weight) -> value * weight)"
    return expr(
        f"aggregate({terms}, {model.intercept:.6f}D, (total, term) -> total + term)"
    )


def has_label_variation(examples: DataFrame, label: str) -> bool:
    """Whether the examples show at least two values of ``label``, so there is something to fit."""
    return bool(examples.agg(F.min(label) < F.max(label)).first()[0])


def _feature_array_sql(features: Sequence[str]) -> str:
    return f"array({', '.join(f'double({feature})' for feature in features)})"
