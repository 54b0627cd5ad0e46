"""Linear models fitted with MLlib and stored as plain weights, so scoring is a SQL expression."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.sources.filesystem import FileSystem


class JsonSerialisable:
    """Mixin that saves and loads a dataclass of plain values as a single JSON file."""

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).write_text(path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(FileSystem(spark, path).read_text(path)))


@dataclass(frozen=True)
class LinearModel(JsonSerialisable):
    """Linear model with one weight per feature column and an intercept.

    If the model could not be fitted, the weights are heuristic and ``not_fitted`` gives the reason.
    """

    weights: dict[str, float]
    intercept: float = 0.0
    not_fitted: str | None = None

    def value(self) -> Column:
        """Return the weighted sum of the feature columns plus the intercept."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_linear(
    estimator: Estimator, train_df: DataFrame, feature_cols: list[str], label_col: str
) -> LinearModel:
    """Fit an MLlib linear or logistic regression on all rows of ``train_df``."""
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = estimator.fit(
        assembled_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    weights = model.coefficients.toArray().tolist()
    return LinearModel(dict(zip(feature_cols, weights)), model.intercept)


def rmse(predicted: Column | str, actual: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(F.try_subtract(predicted, actual), 2)))
