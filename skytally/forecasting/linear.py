"""Linear and logistic regression models, fitted with MLlib, saved as a table and scored as a column expression."""

import dataclasses
from collections.abc import Sequence
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, lit

from skytally.operators.frames import single_row_df
from skytally.sources.tables import publish


@dataclasses.dataclass(frozen=True)
class LinearModel:
    """A fitted GLM. ``family`` is ``gaussian`` to predict a continuous value or ``binomial`` for a probability."""

    family: str
    intercept: float
    features: list[str]
    weights: list[float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], label: Column, family: str
    ) -> Self:
        """Fit a model on ``train_df``. If it is empty, all weights are zero."""
        assembled_df = train_df.select(
            array_to_vector(array(*features)).alias("features"), label.alias("label")
        )
        if assembled_df.isEmpty():
            return cls(family, 0.0, list(features), [0.0] * len(features))
        model = GeneralizedLinearRegression(
            family=family, regParam=1e-4, tol=1e-2, maxIter=12
        ).fit(assembled_df)
        return cls(
            family,
            model.intercept,
            list(features),
            model.coefficients.toArray().tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        fields = (
            lit(value).alias(name) for name, value in dataclasses.asdict(self).items()
        )
        publish(single_row_df(spark).select(*fields), path)

    def prediction(self) -> Column:
        score = sum(
            (col(name) * weight for name, weight in zip(self.features, self.weights)),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-score)) if self.family == "binomial" else score
