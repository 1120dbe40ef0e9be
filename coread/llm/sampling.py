"""Bounded, deterministic sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 1 << 53


def bounded_sample(df: DataFrame, key: Column, size: int, seed: int = 0) -> DataFrame:
    """Return up to ``size`` rows with the lowest seeded hash of ``key``.

    A pre-filter limits the scan output to about twice that many rows, regardless of the number of tasks.
    """
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    return (
        df.filter(key_hash < _HASH_RANGE * (2 * size + 100) / max(df.count(), 1))
        .orderBy(key_hash)
        .limit(size)
    )
