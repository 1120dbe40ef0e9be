"""Approximate quantiles of similarity scores, computed from mergeable per-task summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (10, 25, 50, 75, 90, 99)
# Maximum rank error of a reported quantile, as a fraction of the pair count.
RANK_ERROR = 1e-4

# Minimum reader count of a pair's more popular book for each band above 'small'.
MEDIUM_READERS, LARGE_READERS = 30, 300


def quantiles_by_band(
    pairs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the exact ``n_pairs`` and approximate quantile ``est_sim`` per audience-size ``band`` and ``pct``."""
    max_readers = F.greatest("n_readers1", "n_readers2")
    band = (
        F.when(max_readers < MEDIUM_READERS, "small")
        .when(max_readers < LARGE_READERS, "medium")
        .otherwise("large")
    )
    quantiles = F.percentile_approx(
        "sim", [pct / 100 for pct in percentiles], round(1 / RANK_ERROR)
    )
    band_stats = pairs.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_pairs"), quantiles.alias("est_sim")
    )
    return (
        band_stats.withColumn("pct", F.lit(list(percentiles)))
        .select("band", "n_pairs", F.inline(F.arrays_zip("pct", "est_sim")))
        .select("band", "pct", "n_pairs", "est_sim")
    )
