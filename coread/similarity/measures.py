"""Alternatives to plain Jaccard similarity. Each returns one row per ``book1`` < ``book2`` with a shared reader."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import MIN_READERS
from coread.functions.sets import jaccard
from coread.similarity.audiences import Audiences
from coread.similarity.pairs import aggregate_shared_readers
from coread.storage.scratch import materialize

HALF_LIFE_DAYS = 14


def compute_association_measures(audiences: Audiences) -> DataFrame:
    """Compute Jaccard, cosine, overlap, both confidences and lift. Lift's population is all readers of any book."""
    population = audiences.memberships.agg(F.count_distinct("reader")).scalar()
    n_readers1, n_readers2, n_shared = (
        F.col(name).cast("double") for name in ("n_readers1", "n_readers2", "n_shared")
    )
    return aggregate_shared_readers(audiences).select(
        "book1",
        "book2",
        "n_shared",
        jaccard(n_shared, n_readers1, n_readers2).alias("jaccard"),
        (n_shared / F.sqrt(n_readers1 * n_readers2)).alias("cosine"),
        (n_shared / F.least(n_readers1, n_readers2)).alias("overlap"),
        (n_shared / n_readers1).alias("confidence12"),
        (n_shared / n_readers2).alias("confidence21"),
        (n_shared * population / (n_readers1 * n_readers2)).alias("lift"),
    )


def compute_depth_weighted_jaccard(
    reads: DataFrame, min_readers: int = MIN_READERS
) -> DataFrame:
    """Compute weighted Jaccard ``sim``, weighting each reader by the number of distinct chapters they opened."""
    depths = reads.groupBy("reader", "book").agg(
        F.count_distinct("chapter").alias("depth")
    )
    audiences = Audiences.of(depths, min_readers, total=F.sum("depth"))
    pairs = aggregate_shared_readers(
        audiences, lesser=F.sum(F.least("depth1", "depth2"))
    )
    return pairs.select(
        "book1",
        "book2",
        jaccard(F.col("lesser"), F.col("total1"), F.col("total2")).alias("sim"),
    )


def compute_activity_damped_cosine(audiences: Audiences) -> DataFrame:
    """Compute cosine ``sim``, weighting a shared reader of ``m`` books (supported or not) by ``1 / ln(1 + m)``."""
    weights = materialize(
        audiences.memberships.groupBy("reader").agg(
            (1 / F.log1p(F.count("*"))).alias("weight")
        )
    )
    weighted = replace(
        audiences,
        memberships=materialize(audiences.memberships.join(weights, "reader")),
    )
    sim = F.col("weight") / F.sqrt(
        F.col("n_readers1").cast("double") * F.col("n_readers2")
    )
    return aggregate_shared_readers(weighted, weight=F.sum("weight1")).select(
        "book1", "book2", "n_shared", sim.alias("sim")
    )


def compute_time_decayed_cosine(
    reads: DataFrame,
    as_of_date: date,
    half_life_days: float = HALF_LIFE_DAYS,
    min_readers: int = MIN_READERS,
) -> DataFrame:
    """Compute cosine ``sim``, halving a reader's weight every ``half_life_days`` since they last read the book."""
    age = F.datediff(F.lit(as_of_date), F.max("ds"))
    weights = reads.groupBy("reader", "book").agg(
        F.pow(0.5, age / half_life_days).alias("weight")
    )
    audiences = Audiences.of(
        weights, min_readers, norm=F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    )
    pairs = aggregate_shared_readers(
        audiences, product=F.sum(F.col("weight1") * F.col("weight2"))
    )
    return pairs.select(
        "book1",
        "book2",
        (F.col("product") / (F.col("norm1") * F.col("norm2"))).alias("sim"),
    )
