"""Aggregate each key's values into an array, for formats that store one list per row or line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_PARTS = 64
# A Spark row must be smaller than 2 GiB.
MAX_ROW_BYTES = 2**31 - 2**20
BYTES_PER_ENTRY = 8


def collect_sorted_sets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_buckets: int = N_PARTS,
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Return exactly one row per key, with its distinct ``values`` sorted in ascending order.

    Each key's values are hashed into buckets, which are deduplicated and sorted in parallel. Only the
    partial arrays are merged in a single task. If a list would exceed the row size limit, the job fails
    before the merge; such data must be written in long format, with one row per value.
    """
    bucket = F.pmod(F.xxhash64(value_col), F.lit(n_buckets))
    buckets = df.groupBy(*keys, bucket).agg(
        F.sort_array(F.collect_set(value_col)).alias("values")
    )
    bucket_bytes = (
        F.octet_length(F.col("values").cast("string"))
        + F.size("values").cast("long") * BYTES_PER_ENTRY
    )
    fits = F.sum(bucket_bytes).over(Window.partitionBy(*keys)) <= max_row_bytes
    message = F.format_string(
        "the list of %s does not fit into a row; write the long form",
        F.concat_ws(", ", *keys),
    )
    validated = buckets.select(
        *keys,
        F.when(fits, F.col("values")).otherwise(F.raise_error(message)).alias("values"),
    )
    return validated.groupBy(*keys).agg(
        F.sort_array(F.flatten(F.collect_list("values"))).alias("values")
    )
