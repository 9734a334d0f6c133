"""Logistic regression on a ``features`` array and a binary ``label``, with the model persisted to a folder."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Classifier:
    """Binary classifier saved to the new folder ``path``. ``features`` are SQL expressions over the input columns."""

    def __init__(
        self, features: Sequence[str], path: str, regularization: float = 0.01
    ):
        self.features = list(features)
        self.path = path
        self.regularization = regularization

    def _vectors(self, examples: DataFrame) -> DataFrame:
        features_sql = ", ".join(f"double({feature})" for feature in self.features)
        return examples.withColumn(
            "features", array_to_vector(F.expr(f"array({features_sql})"))
        )

    def train(self, examples: DataFrame) -> None:
        # A low-weight, all-zero example per class keeps the fit defined when the data is empty or has one class.
        dummy_examples = examples.sparkSession.range(2, numPartitions=1).select(
            F.col("id").alias("label"),
            array_to_vector(F.array_repeat(F.lit(0.0), len(self.features))).alias(
                "features"
            ),
            F.lit(0.01).alias("weight"),
        )
        weighted = (
            self._vectors(examples)
            .selectExpr("label", "features", "1D AS weight")
            .unionByName(dummy_examples)
        )
        LogisticRegression(
            regParam=self.regularization, weightCol="weight", tol=1e-4
        ).fit(weighted).save(self.path)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the saved model's predicted probability that the label is 1."""
        scored = LogisticRegressionModel.load(self.path).transform(
            self._vectors(examples)
        )
        return scored.select(
            *examples.columns, vector_to_array("probability")[1].alias("score")
        )
