"""Skew handling that separates hot groups, which must span several tasks, from groups that fit in one."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.storage.scratch import materialize_with_count

MAX_HOT_KEYS = 50_000
MAX_ROWS_PER_TASK = 20_000


def find_hot_keys(sizes: DataFrame, size: Column, threshold: int) -> DataFrame | None:
    """Return the rows (one per key) whose ``size`` exceeds ``threshold``, or None if there are none.

    The result has a broadcast hint, since a shuffle join would itself send each hot key to a single task.
    To bound the broadcast, only the ``MAX_HOT_KEYS`` largest keys count as hot. Any other key holds a
    negligible fraction of the rows, and the caller's non-skewed path gives the same result for it.
    """
    hot_keys, n_hot = materialize_with_count(
        sizes.filter(size > threshold).orderBy(size.desc()).limit(MAX_HOT_KEYS)
    )
    return F.broadcast(hot_keys) if n_hot else None


def estimate_num_partitions(
    members: DataFrame, max_members: int = MAX_ROWS_PER_TASK
) -> int:
    """Return a partition count of one per ``max_members`` rows, and at least one per core.

    AQE would size partitions by compressed input bytes, which greatly underestimates the cost of sorting
    and aggregating the many rows that each member fans out to.
    """
    return max(
        math.ceil(members.count() / max_members),
        members.sparkSession.sparkContext.defaultParallelism,
    )


def transform_groups(
    df: DataFrame,
    members: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    max_members: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``transform_fn(df)`` with skew handling. Its aggregations and windows must not span groups.

    Small groups are shuffled once by key, and every step of the transform reuses that partitioning. Hot
    groups rely on the transform's own shuffles, which distribute them by finer keys with partial aggregation.

    :param members: only the key columns, with one row per group member. Each member must fan out
        to a bounded number of rows in ``df``.
    """
    keys = members.columns
    hot_keys = find_hot_keys(
        members.groupBy(*keys).count(), F.col("count"), max_members
    )
    n_partitions = estimate_num_partitions(members, max_members)
    if hot_keys is None:
        return transform_fn(df.repartition(n_partitions, *keys))
    small_groups = df.join(hot_keys, keys, "left_anti")
    hot_groups = df.join(hot_keys, keys, "left_semi")
    return transform_fn(small_groups.repartition(n_partitions, *keys)).unionByName(
        transform_fn(hot_groups)
    )
