"""Linear and logistic regression models, trained with MLlib and scored with native column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeline.session import materialize


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability, treating the linear predictor as log-odds."""
        return 1 / (1 + F.exp(-self.value()))


def fit_least_squares(
    train_df: DataFrame, feature_cols: Sequence[str], target: Column
) -> LinearModel:
    """Fit a ridge regression whose regularization decreases with the row count. Predicts zero if the input is empty."""
    examples = train_df.select(_assemble_features(feature_cols), target.alias("label"))
    count, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=len(feature_cols) / count).fit(
        examples
    )
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, resolution: float
) -> LinearModel:
    """Fit a logistic regression whose regularization decreases with the row count.

    The optimizer makes dozens of passes over its input, so features are quantized to multiples of ``resolution``
    and identical rows are grouped into one weighted example. Every row contributes but is scanned only once.
    If either class is missing, the model predicts the smoothed base rate.
    """
    # Cast to float to drop summation-order noise, which could push a row into a different bin.
    quantized = (
        (F.rint(F.col(name).cast("float") / resolution) * resolution).alias(name)
        for name in feature_cols
    )
    examples = materialize(
        train_df.groupBy(*quantized, F.col(label_col).cast("int").alias("label"))
        .count()
        .select(_assemble_features(feature_cols), "label", "count")
    )
    count, positives = (
        n or 0
        for n in examples.agg(
            F.sum("count"), F.sum(F.col("label") * F.col("count"))
        ).first()
    )
    if positives in (0, count):
        return LinearModel(math.log((positives + 1) / (count - positives + 1)))
    model = LogisticRegression(
        weightCol="count", regParam=1 / count, maxIter=50, tol=1e-4
    ).fit(examples)
    return LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(
        F.array(*(F.col(name).cast("double") for name in feature_cols))
    ).alias("features")
