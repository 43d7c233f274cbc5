"""Fit a linear model with MLlib and apply it as a native column expression."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Task completion order affects the last digits of the coefficients, so round for reproducibility.
WEIGHT_DECIMALS = 6


class LinearModel(NamedTuple):
    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        terms = [col(name) * weight for name, weight in self.weights.items()]
        return sum(terms, lit(self.intercept))


def fit_linear_model(
    estimator: Estimator, train_df: DataFrame, feature_names: Sequence[str]
) -> LinearModel:
    """Fit `estimator` to predict the `label` column from the columns in `feature_names`."""
    assembler = VectorAssembler(inputCols=list(feature_names), outputCol="features")
    model = estimator.fit(assembler.transform(train_df).select("features", "label"))
    weights = [
        round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients.toArray()
    ]
    return LinearModel(
        round(model.intercept, WEIGHT_DECIMALS), dict(zip(feature_names, weights))
    )
