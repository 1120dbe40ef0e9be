"""Implicit-feedback matrix factorisation with alternating least squares (Hu, Koren and Volinsky 2008)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import SEED
from coread.operators.dictionaries import (
    encode,
    extract_ids,
    assign_indexes,
    select_dictionary,
)
from coread.operators.reshaping import union_all
from coread.storage.scratch import materialize, materialize_with_count

INTERACTIONS_PER_BLOCK = 5_000_000


@dataclass(frozen=True)
class Factorization:
    """ALS hyperparameters. ``confidence`` weights observed reads relative to unobserved ones."""

    rank: int = 32
    n_iterations: int = 8
    regularization: float = 0.1
    confidence: float = 10.0
    seed: int = SEED

    def fit(self, interactions: DataFrame) -> DataFrame:
        """Fit ALS on ``reader``, ``book`` and ``weight``, and return the ``factors`` for each ``kind`` and ``id``."""
        interactions, n_interactions = materialize_with_count(
            interactions.select("reader", "book", "weight")
        )
        dictionaries = materialize(
            assign_indexes(extract_ids(interactions).distinct()), partition_by="kind"
        )
        if not n_interactions:
            return dictionaries.select(
                "kind", "id", F.array().cast("array<float>").alias("factors")
            )

        encoded = encode(
            interactions, select_dictionary(dictionaries, "reader"), "reader", "user"
        )
        encoded = encode(
            encoded, select_dictionary(dictionaries, "book"), "book", "item"
        )
        parallelism = interactions.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(parallelism, math.ceil(n_interactions / INTERACTIONS_PER_BLOCK))
        model = ALS(
            ratingCol="weight",
            implicitPrefs=True,
            rank=self.rank,
            maxIter=self.n_iterations,
            regParam=self.regularization,
            alpha=self.confidence,
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            seed=self.seed,
        ).fit(materialize(encoded.select("user", "item", "weight")))
        factors = union_all(
            model.userFactors.withColumn("kind", F.lit("reader")),
            model.itemFactors.withColumn("kind", F.lit("book")),
        ).toDF("idx", "factors", "kind")
        return dictionaries.join(factors, ["kind", "idx"]).select(
            "kind", "id", "factors"
        )
