"""Join an operator's results back to its input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from coread.operators.lookup import LookupTable


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Join ``results`` to ``df`` on ``key``.

    Nearly every row has a result, so ``results`` grows with the corpus and never gets a broadcast hint.
    Only the columns of ``df`` that are used downstream are shuffled.
    """
    return LookupTable(results, max_broadcast_bytes=0).attach(df, key)
