"""Logistic regression on named feature columns, persisted for scoring without retraining."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.storage.files import Folder
from coread.storage.scratch import materialize_with_metrics

MODEL_FILE = "model.json"
REGULARIZATION = 1e-4
MAX_ITERATIONS = 25


@dataclass(frozen=True)
class Classifier:
    """Binary classifier whose log-odds are ``intercept`` plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Classifier:
        """Fit a model to the boolean ``label_col``. Empty or single-class input yields a constant, smoothed base rate."""
        examples, class_counts = materialize_with_metrics(
            examples.select(
                *feature_cols, F.col(label_col).cast("double").alias("label")
            ),
            yes=F.count_if(F.col("label") == 1),
            no=F.count_if(F.col("label") == 0),
        )
        if not (class_counts["yes"] and class_counts["no"]):
            return cls(
                math.log((class_counts["yes"] + 1) / (class_counts["no"] + 1)), {}
            )
        vectors = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples)
        model = LogisticRegression(regParam=REGULARIZATION, maxIter=MAX_ITERATIONS).fit(
            vectors
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        return cls(**json.loads(Folder(spark, path).read_text(MODEL_FILE)))

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_text(MODEL_FILE, json.dumps(asdict(self), indent=2))

    def probability(self) -> Column:
        """Return the predicted probability as a native Spark expression over the feature columns."""
        log_odds = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))
