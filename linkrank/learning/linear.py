"""Linear models fitted with Spark ML and evaluated as native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from linkrank.sources.tables import read_json_record, write_json_record


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> LinearModel:
        """Fit a linear ``estimator`` on ``train_df``, which has ``feature_cols`` and ``label``."""
        feature_vector = array_to_vector(array(*feature_cols).cast("array<double>"))
        model = estimator.fit(train_df.withColumn("features", feature_vector))
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a saved model."""
        return cls(**read_json_record(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON, with weights keyed by feature name."""
        write_json_record(spark, path, asdict(self))

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
