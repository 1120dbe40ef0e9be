"""Dictionary encoding of reader ids and book keys as dense integer indexes.

Both dictionaries share one DataFrame with columns ``kind`` ('reader' or 'book'), ``id`` and ``idx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.operators.ranking import rank_rows
from coread.storage.scratch import materialize

KINDS = ("reader", "book")


def extract_ids(reads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each read into two (``kind``, ``id``) rows, one for the reader and one for the book."""
    stack_args = [expr for kind in KINDS for expr in (F.lit(kind), F.col(kind))]
    return reads.select(
        F.stack(F.lit(len(KINDS)), *stack_args).alias("kind", "id"), *passthrough_cols
    )


def assign_indexes(ids: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Assign contiguous 0-based indexes to distinct ids within each kind, in the given order."""
    return rank_rows(ids, ["kind"], order).select(
        *ids.columns, (F.col("rank") - 1).alias("idx")
    )


def assign_new_indexes(ids: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign contiguous indexes to distinct new ids, starting after their kind's maximum ``idx`` in ``existing``."""
    offsets = materialize(
        existing.groupBy("kind").agg((F.max("idx") + 1).alias("_start"))
    )
    indexed = assign_indexes(ids).join(offsets, "kind", "left")
    return indexed.select(
        *ids.columns, (F.col("idx") + F.coalesce("_start", F.lit(0))).alias("idx")
    )


def select_dictionary(dictionaries: DataFrame, kind: str) -> DataFrame:
    """Return the ``id`` to ``idx`` mapping for the given kind."""
    return dictionaries.filter(F.col("kind") == kind).select("id", "idx")


def encode(
    df: DataFrame, dictionary: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Map ids in ``input_col`` to indexes in ``output_col`` (null if unmatched). Dictionary ids must be unique."""
    return df.join(
        dictionary.select("id", "idx").toDF(input_col, output_col), input_col, "left"
    )


def decode(
    df: DataFrame, dictionary: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Map indexes in ``input_col`` to ids in ``output_col`` (null if unmatched). Dictionary indexes must be unique."""
    return df.join(
        dictionary.select("idx", "id").toDF(input_col, output_col), input_col, "left"
    )
