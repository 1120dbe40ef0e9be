"""Extend stored id dictionaries while preserving existing indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.operators.dictionaries import extract_ids, assign_new_indexes
from coread.operators.reshaping import union_all
from coread.storage.scratch import materialize


def extend_dictionaries(entries: DataFrame, reads: DataFrame) -> DataFrame:
    """Return existing ids with their ``old_idx`` as ``idx``, plus new ids from ``reads`` indexed after them.

    ``entries`` has one ``id`` per ``kind`` and ``idx``. An id with multiple indexes keeps the smallest.
    Gaps are never filled, because older files may still reference those indexes.
    """
    entries = materialize(entries.select("kind", "id", "idx"))
    existing_ids = (
        entries.groupBy("kind", "id")
        .agg(F.min("idx").alias("old_idx"))
        .withColumn("idx", F.col("old_idx"))
    )
    new_ids = materialize(
        extract_ids(reads).distinct().join(existing_ids, ["kind", "id"], "left_anti")
    )
    return union_all(existing_ids, assign_new_indexes(new_ids, entries))
