"""Bounded-size theta sketches that approximate a book's set of readers.

A theta sketch retains the ``2 ** precision`` smallest reader hashes. It is exact up to that many
readers; above that, its relative error is about ``1 / sqrt(2 ** precision)``. Unlike a
HyperLogLog estimate, it does not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MIN_READERS
from coread.similarity.lookup import join_pair_books

# Count sketches use up to 64 KB for a 1.1% error; similarity sketches use 8 KB for an error of at most 0.016.
COUNT_PRECISION = 13
SIMILARITY_PRECISION = 10


def build_reader_sketches(
    reads: DataFrame, keys: Sequence[str], precision: int = COUNT_PRECISION
) -> DataFrame:
    """Build one reader ``sketch`` per key. Reads need not be deduplicated, and only sketches are shuffled."""
    return reads.groupBy(*keys).agg(
        F.theta_sketch_agg("reader", precision).alias("sketch")
    )


def estimate_rolling_readers(
    daily_sketches: DataFrame,
    run_dates: Days,
    n_days: int,
    precision: int = COUNT_PRECISION,
) -> DataFrame:
    """Merge sketches keyed by ``ds`` and ``book`` into ``est_readers`` for the ``n_days`` up to each ``run_date``."""
    first_run_date = F.greatest("ds", F.lit(run_dates.first))
    last_run_date = F.least(F.date_add("ds", n_days - 1), F.lit(run_dates.last))
    return (
        daily_sketches.filter(first_run_date <= last_run_date)
        .withColumn("run_date", F.explode(F.sequence(first_run_date, last_run_date)))
        .groupBy("run_date", "book")
        .agg(
            F.theta_sketch_estimate(F.theta_union_agg("sketch", precision)).alias(
                "est_readers"
            )
        )
    )


def build_supported_book_sketches(
    reads: DataFrame,
    min_readers: int = MIN_READERS,
    precision: int = SIMILARITY_PRECISION,
) -> DataFrame:
    """Build a ``sketch`` per supported ``book``. The ``min_readers`` filter is exact, as small sketches are exact."""
    if min_readers > 2**precision:
        raise ValueError(
            f"sketches of precision {precision} cannot count {min_readers} readers exactly"
        )
    return build_reader_sketches(reads, ["book"], precision).filter(
        F.theta_sketch_estimate("sketch") >= min_readers
    )


def estimate_similarity(
    pairs: DataFrame, sketches: DataFrame, precision: int = SIMILARITY_PRECISION
) -> DataFrame:
    """Add the Jaccard estimate ``est_sim``, keeping only pairs whose ``book1`` and ``book2`` both have a sketch."""
    union_sketch = F.col("either")
    # Restrict the intersection to the union's hashes so that both sketches sample the same readers.
    intersection_sketch = F.theta_intersection(
        F.theta_intersection(union_sketch, "sketch1"), "sketch2"
    )
    estimate = F.theta_sketch_estimate(intersection_sketch) / F.theta_sketch_estimate(
        union_sketch
    )
    pair_sketches = join_pair_books(pairs, sketches).withColumn(
        "either", F.theta_union("sketch1", "sketch2", precision)
    )
    return pair_sketches.select(*pairs.columns, estimate.alias("est_sim"))
