"""Deterministic comparison of floating-point sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_DECIMALS = 9


def score_sort_key(total: Column, decimals: int = SUM_DECIMALS) -> Column:
    """Return an integer sort key for the rounded sum, so that summation order does not affect tie-breaking."""
    return F.floor(total * 10**decimals + 0.5)
