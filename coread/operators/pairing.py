"""Many-to-many joins that split hot keys into tiles.

A key with ``m`` rows on one side and ``n`` on the other produces ``m * n`` matches, all in one task of
a regular join. AQE does not help, because it only sees the small input size. Here each side of a hot
key is hashed into blocks, every pair of blocks (a tile) becomes a separate join key, and the number
of partitions scales with the measured number of matches.

The inputs are scanned more than once and should be materialized tables or cheap views of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from coread.operators.grouping import find_hot_keys
from coread.operators.reshaping import add_column_suffix, union_all
from coread.storage.scratch import materialize_with_metrics

TILE_SIZE = 512
ROWS_PER_TASK = 10_000_000
# Join output is not just streamed through: the task that produces it also buffers it for aggregation or sorting.
MATCHES_PER_TASK = 1_000_000
MAX_TASKS = 200_000


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Inner join on ``keys``, tiling hot keys. The two sides must have no other column names in common."""
    tiling = _Tiling.of(left, right, keys, tile_side, MATCHES_PER_TASK)
    left = tiling.left(left)
    right = tiling.right(right)
    return left.join(right.hint("merge"), tiling.tile).drop("_left", "_right")


def tiled_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int
) -> PandasCogroupedOps:
    """Cogroup both sides by tile, for a function that compares them as matrices.

    Each pair of left and right rows with equal ``keys`` appears in exactly one tile.
    """
    tiling = _Tiling.of(left, right, keys, tile_side, ROWS_PER_TASK)
    left, right = (
        side.toDF(*side.columns) for side in (tiling.left(left), tiling.right(right))
    )
    return left.groupBy(*tiling.tile).cogroup(right.groupBy(*tiling.tile))


def co_occurrences(
    df: DataFrame, keys: Sequence[str], item_col: str, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Self-join on ``keys`` to produce pairs of different items, for the caller to aggregate in the same stage.

    Non-key columns get the suffix 1 for the smaller item and 2 for the larger. For hot keys, only the
    upper-triangular tiles (including the diagonal) are built.
    """
    sizes = df.groupBy(*keys).agg(
        F.count("*").alias("_n_left"), F.count("*").alias("_n_right")
    )
    tiling = _Tiling(sizes, keys, tile_side, MATCHES_PER_TASK, triangular=True)
    left = tiling.left(add_column_suffix(df, "1", keys))
    right = tiling.right(add_column_suffix(df, "2", keys))
    matches = left.join(right.hint("merge"), tiling.tile)
    ascending = F.col(f"{item_col}1") < F.col(f"{item_col}2")
    descending = F.col(f"{item_col}1") > F.col(f"{item_col}2")
    if tiling.grids is None:
        return matches.where(ascending)
    canonical_cols = [
        F.when(ascending, F.col(name + side))
        .otherwise(F.col(name + other_side))
        .alias(name + side)
        for side, other_side in ("12", "21")
        for name in df.columns
        if name not in keys
    ]
    return matches.where(
        ascending | (descending & (F.col("_left") < F.col("_right")))
    ).select(*keys, *canonical_cols)


def repartition_by_output_size(
    df: DataFrame,
    keys: Sequence[str],
    n_output_rows: float,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the expected number of output rows."""
    n_partitions = min(math.ceil(n_output_rows / rows_per_task), MAX_TASKS)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


class _Tiling:
    """The tile layout for a join's hot keys, derived from the per-key row counts on both sides."""

    def __init__(
        self,
        sizes: DataFrame,
        keys: Sequence[str],
        tile_side: int,
        per_task: int,
        triangular: bool = False,
    ) -> None:
        n_left = F.col("_n_left")
        n_right = F.col("_n_right")
        max_size = F.greatest(n_left, n_right)
        sizes, metrics = materialize_with_metrics(
            sizes,
            n_hot=F.count_if(max_size > tile_side),
            n_matches=F.sum(n_left.cast("double") * n_right),
        )
        self.keys = list(keys)
        self.triangular = triangular
        self.n_matches = metrics["n_matches"] or 0
        self.tile = self.keys
        self.grids = None
        self.per_task = per_task
        if metrics["n_hot"]:
            block_counts = {
                "_left_blocks": F.ceil(n_left / tile_side),
                "_right_blocks": F.ceil(n_right / tile_side),
            }
            self.grids = (
                find_hot_keys(sizes, max_size, tile_side)
                .withColumns(block_counts)
                .select(*keys, *block_counts)
            )
            self.tile = [*keys, "_left", "_right"]

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        tile_side: int,
        per_task: int,
    ) -> _Tiling:
        df = union_all(
            left.select(*keys, F.lit(1).alias("_n_left")),
            right.select(*keys, F.lit(1).alias("_n_right")),
        )
        sizes = df.groupBy(*keys).agg(
            *(F.count(name).alias(name) for name in ("_n_left", "_n_right"))
        )
        return cls(sizes, keys, tile_side, per_task)

    def left(self, df: DataFrame) -> DataFrame:
        first_block = F.col("_left") if self.triangular else F.lit(0)
        return self._place(df, "_left", "_right", first_block, _n_blocks("_right") - 1)

    def right(self, df: DataFrame) -> DataFrame:
        last_block = F.col("_right") if self.triangular else _n_blocks("_left") - 1
        return self._place(df, "_right", "_left", F.lit(0), last_block)

    def _place(
        self,
        df: DataFrame,
        side: str,
        other_side: str,
        first_block: Column,
        last_block: Column,
    ) -> DataFrame:
        """Hash each row to a block on its own side, and replicate it across the given blocks of the other side."""
        if self.grids is not None:
            matchable = df.join(self.grids, self.keys, "left").where(
                _n_blocks(other_side) > 0
            )
            with_block = matchable.withColumn(
                side, F.pmod(F.xxhash64(*df.columns), _n_blocks(side))
            )
            df = with_block.select(
                *df.columns,
                side,
                F.explode(F.sequence(first_block, last_block)).alias(other_side),
            )
        return repartition_by_output_size(df, self.tile, self.n_matches, self.per_task)


def _n_blocks(side: str) -> Column:
    return F.coalesce(f"{side}_blocks", F.lit(1))
