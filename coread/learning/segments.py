"""Reader segmentation using k-means on each category's share of a reader's books.

Profiles are sparse, with one row per reader and category, so any number of categories is supported.
Clusters are initialised from the readers' top categories, which makes the result deterministic and the
segments easy to interpret. The total squared distance to the centroids never increases between iterations.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.operators.ranking import top_k
from coread.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

N_SEGMENTS = 8
# k-means has converged when at most this fraction of readers is closer to another segment's centroid.
MAX_REASSIGNED_FRACTION = 0.01
MAX_STEPS = 100


class ConvergenceError(RuntimeError):
    """Raised when k-means reaches its iteration limit while too many readers are still being reassigned."""


@dataclass(frozen=True)
class Segmentation:
    """Clustering result: ``readers`` has ``n_books`` and ``segment``; ``profiles`` has segment sizes and mean shares."""

    readers: DataFrame
    profiles: DataFrame


def segment_readers(
    books_read: DataFrame, k: int = N_SEGMENTS, max_steps: int = MAX_STEPS
) -> Segmentation:
    """Cluster readers into segments, given one row with ``reader`` and ``category`` per book read.

    Raises :class:`ConvergenceError` if k-means does not converge within ``max_steps`` iterations.
    """
    category_counts = materialize(books_read.groupBy("reader", "category").count())
    sizes_expr = F.array(
        *(F.count_if(F.col("segment") == segment) for segment in range(k))
    )
    readers, metrics = materialize_with_metrics(
        _assign_by_top_category(category_counts, k), sizes=sizes_expr
    )
    # Convergence is only known once the next assignment is computed, so the last two stay checkpointed.
    centroids_checkpoint = IterationCheckpoint()
    for checkpoint in islice(
        cycle([IterationCheckpoint(), IterationCheckpoint()]), max_steps
    ):
        shares = category_counts.join(
            readers.select("reader", "n_books", "segment"), "reader"
        )
        shares = shares.withColumn("share", F.col("count") / F.col("n_books"))
        result = Segmentation(
            readers.select("reader", "n_books", "segment"),
            _compute_profiles(shares, metrics["sizes"]),
        )
        assignments = _assign_to_nearest_centroid(
            shares, result.profiles, k, centroids_checkpoint
        )
        readers, metrics = checkpoint.advance(
            assignments, sizes=sizes_expr, n_moved=F.count_if("moved")
        )
        if metrics["n_moved"] <= MAX_REASSIGNED_FRACTION * sum(metrics["sizes"]):
            return result
    raise ConvergenceError(f"the segments have not settled after {max_steps} steps")


def _assign_by_top_category(category_counts: DataFrame, k: int) -> DataFrame:
    """Assign initial segments: one for each of the ``k - 1`` most common top categories, and one for the rest."""
    top_category = F.min_by("category", F.struct(-F.col("count"), "category")).alias(
        "category"
    )
    readers = materialize(
        category_counts.groupBy("reader").agg(
            F.sum("count").alias("n_books"), top_category
        )
    )
    seed_categories = top_k(
        readers.groupBy("category").count(), [], [F.desc("count"), "category"], k - 1
    )
    assignments = readers.join(F.broadcast(seed_categories), "category", "left")
    return assignments.select(
        "reader", "n_books", (F.coalesce("pos", F.lit(k)) - 1).alias("segment")
    )


def _compute_profiles(shares: DataFrame, segment_sizes: list[int]) -> DataFrame:
    size = F.get(F.lit(segment_sizes), "segment").cast("long")
    totals = shares.groupBy("segment", "category").agg(F.sum("share").alias("total"))
    return totals.select(
        "segment",
        size.alias("n_readers"),
        "category",
        (F.col("total") / size).alias("mean_share"),
    )


def _assign_to_nearest_centroid(
    shares: DataFrame, profiles: DataFrame, k: int, checkpoint: IterationCheckpoint
) -> DataFrame:
    def centroid_col(segment: int) -> Column:
        return F.col(str(segment))

    centroids, metrics = checkpoint.advance(
        profiles.groupBy("category").pivot("segment", list(range(k))).sum("mean_share"),
        squared_lengths=F.array(
            *(
                F.sum(centroid_col(segment) * centroid_col(segment))
                for segment in range(k)
            )
        ),
    )
    # The reader's squared norm is constant across segments, so it is omitted. Empty segments yield null.
    distances = [
        F.lit(squared_norm).cast("double")
        - 2 * F.sum(F.col("share") * F.coalesce(centroid_col(segment), F.lit(0.0)))
        for segment, squared_norm in enumerate(metrics["squared_lengths"])
    ]
    by_reader = shares.join(centroids, "category").groupBy(
        "reader", "n_books", "segment"
    )
    reader_distances = by_reader.agg(F.array(*distances).alias("distances"))
    nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    return reader_distances.select(
        "reader",
        "n_books",
        nearest.alias("segment"),
        (nearest != F.col("segment")).alias("moved"),
    )
