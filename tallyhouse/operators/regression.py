"""Logistic regression models that are fitted by MLlib, stored as a table and scored as a column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.stored import StoredTable

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model that predicts a probability or proportion, with weights keyed by column name."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        penalty: float = 0.001,
    ) -> "LogisticModel":
        """Fit with a ridge penalty. For empty input or a constant label, predict the smoothed label mean."""
        training_df = materialize(
            df.select(*feature_cols, label.cast("double").alias("label"))
        )
        count, label_sum, stddev = training_df.agg(
            F.count("*"), zero_if_null(F.sum("label")), F.stddev_pop("label")
        ).first()
        if not stddev:
            return cls(math.log((label_sum + 0.5) / (count - label_sum + 0.5)), {})
        assembled_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(training_df)
        model = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-3
        ).fit(assembled_df)
        return cls(
            model.intercept, dict(zip(feature_cols, model.coefficients.tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LogisticModel":
        """Load a saved model from a table with one row per weight."""
        weights = dict(StoredTable(spark, location).read().collect())
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to ``location``, overwriting any existing model."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        terms = F.explode(
            F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
        )
        StoredTable(spark, location).replace(
            spark.range(1, numPartitions=1).select(terms.alias("term", "weight"))
        )

    def prediction(self) -> Column:
        """Return an expression that computes the prediction from a row's feature columns."""
        logit = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-logit))
