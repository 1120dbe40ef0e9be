"""Rank rows within groups without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coread.session import configured
from coread.storage.scratch import materialize

RANGE_SAMPLE_SIZE_KEY = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
TARGET_SAMPLE_SIZE = 20_000
MIN_SAMPLE_SIZE_PER_PARTITION = 10

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``pos`` column.

    Spark applies the limit before and after the shuffle (for ``k`` up to 1,000 by default), so even
    the largest group contributes only ``k`` rows from each task.
    """
    if not keys:
        df = df.orderBy(*order).limit(k)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("pos", position).filter(F.col("pos") <= k)


def rank_rows(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group. Grouping keys must not be null.

    Rows are range-partitioned evenly and sorted, so a large group spans many tasks. A row's rank is its
    position in its partition plus the group's row count in earlier partitions, so the window only processes
    per-partition counts. The sorted partitions are materialized, so executor loss cannot renumber them.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    with configured(
        df.sparkSession,
        {RANGE_SAMPLE_SIZE_KEY: _get_sample_size_per_partition(df.sparkSession)},
    ):
        sorted_runs = materialize(
            sorted_df.withColumns(
                {
                    "_run": F.spark_partition_id(),
                    "_serial": F.monotonically_increasing_id(),
                }
            )
        )
    run_stats = sorted_runs.groupBy(*keys, "_run").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    last_rank = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_run"))
    offsets = run_stats.select(
        *keys, "_run", (last_rank - F.col("_last")).alias("_shift")
    )
    rank = F.col("_serial") + F.col("_shift")
    return sorted_runs.join(offsets, [*keys, "_run"]).select(
        *df.columns, rank.alias("rank")
    )


def _get_sample_size_per_partition(spark: SparkSession) -> int:
    """Return how many rows the driver samples per shuffle partition to pick range boundaries. Ranks are unaffected."""
    sample_size = TARGET_SAMPLE_SIZE // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        max(sample_size, MIN_SAMPLE_SIZE_PER_PARTITION),
        int(spark.conf.get(RANGE_SAMPLE_SIZE_KEY)),
    )
